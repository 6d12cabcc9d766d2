"""Table definitions and append-only tables."""

from __future__ import annotations

import json
import math
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.errors import TableExistsError, TableNotFoundError
from swipesieve.functions.sql import quote, text
from swipesieve.operators.reshape import conform_to_schema
from swipesieve.storage.folders import Folder, parquet_writer
from swipesieve.storage.workspace import Workspace

ROWS_PER_FILE = 1_000_000

_WRITES = "writes-"
_WRITE = "write-"
_PACKED = "packed-"
_TOKENS_FILE = "_tokens.json"

# SQL expression for the name of the subfolder containing a row's source file.
WRITE_FOLDER = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and metadata.

    ``keys`` is the primary key of a keyed table. ``timestamp_key`` names its timestamp column, if the
    table keeps row history. ``sequence_by`` lists the columns that determine the latest row per key
    regardless of arrival order; without them, the last write wins. Files are clustered by ``lookup_key``,
    which defaults to the first key. The last ``retained_versions`` versions can be read and restored.
    """

    name: str
    schema: StructType
    comment: str
    keys: Sequence[str] = ()
    timestamp_key: str | None = None
    sequence_by: Sequence[str] = ()
    properties: Mapping[str, str] = field(default_factory=dict)
    lookup_key: str | None = None
    retained_versions: int = 200

    def to_dict(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_dict(cls, data: Mapping) -> TableSpec:
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})

    def columns_ddl(self) -> str:
        return ", ".join(
            f"{quote(column.name)} {column.dataType.simpleString()}"
            for column in self.schema
        )

    def description_ddl(self) -> str:
        """Build the ``COMMENT`` and ``TBLPROPERTIES`` clauses for a table or view, including its keys as properties."""
        properties = {
            "keys": ",".join(self.keys),
            "timestamp_key": self.timestamp_key,
            **self.properties,
        }
        pairs = ", ".join(
            f"{text(name)} = {text(value)}"
            for name, value in properties.items()
            if value
        )
        return f"COMMENT {text(self.comment)}" + (
            f" TBLPROPERTIES ({pairs})" if pairs else ""
        )


class Table(ABC):
    """A single-writer Parquet table with one subfolder per write and a catalog entry.

    The definition is persisted in the workspace, so later processes can open the table by name without a
    persistent metastore. Each creation uses a new folder, so a recreated table never exposes dropped rows.
    """

    def __init__(self, workspace: Workspace, definition: Mapping) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.spec = TableSpec.from_dict(definition["spec"])
        self.folder = (
            _table_folder(workspace, self.spec.name, definition["location"])
            / definition["folder"]
        )
        self.qualified_name = workspace.qualified(self.spec.name)
        self._files_name = workspace.qualified(f"{self.spec.name}__files")

    @classmethod
    def exists(cls, workspace: Workspace, name: str) -> bool:
        """Return whether a table with this name exists in the workspace or its database."""
        return workspace.definition(
            name
        ) is not None or workspace.spark.catalog.tableExists(workspace.qualified(name))

    @classmethod
    def create(cls, workspace: Workspace, spec: TableSpec) -> Self:
        """Create an empty table, at its path in ``workspace.locations`` if configured. Raise if it already exists."""
        if cls.exists(workspace, spec.name):
            raise TableExistsError(
                f"table {workspace.qualified(spec.name)} already exists"
            )
        location = (
            Folder(workspace.spark, path).path
            if (path := workspace.locations.get(spec.name))
            else None
        )
        folder = _table_folder(workspace, spec.name, location).make_own("data")
        workspace.define(
            spec.name,
            {"spec": spec.to_dict(), "location": location, "folder": folder.name},
        )
        return cls.open(workspace, spec.name)

    @classmethod
    def create_if_absent(cls, workspace: Workspace, spec: TableSpec) -> Self:
        """Create the table, or open it with its existing definition."""
        return (
            cls.open(workspace, spec.name)
            if workspace.definition(spec.name)
            else cls.create(workspace, spec)
        )

    @classmethod
    def open(cls, workspace: Workspace, name: str) -> Self:
        """Open an existing table and register it in the catalog."""
        definition = workspace.definition(name)
        if definition is None:
            raise TableNotFoundError(
                f"table {workspace.qualified(name)} does not exist"
            )
        table = cls(workspace, definition)
        table._register()
        return table

    @property
    def columns(self) -> list[str]:
        return self.spec.schema.fieldNames()

    def _redefine(self, schema: StructType) -> None:
        self.spec, name = replace(self.spec, schema=schema), self.spec.name
        self.workspace.unregister(name)
        self.workspace.define(
            name, {**self.workspace.definition(name), "spec": self.spec.to_dict()}
        )
        self._register()

    def _register_files(
        self,
        qualified_name: str,
        folder: Folder,
        columns_ddl: str,
        description_ddl: str = "",
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {text(folder.path)} {description_ddl}"
        )

    def _forget_listing(self, qualified_name: str) -> None:
        """Invalidate the cached file listing. ``REFRESH TABLE`` would eagerly relist all files after every write."""
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(qualified_name)
        )

    @abstractmethod
    def _register(self) -> None:
        """Register the table in the Spark catalog."""


class AppendTable(Table):
    """A table that supports idempotent appends from batch and streaming jobs.

    Writes accumulate in ``writes-N``. Compaction closes that folder by publishing ``packed-M-N``, which holds
    the rows of ``writes-M`` through ``writes-N``, and batch readers switch to it atomically. Streams keep reading
    the original writes, which are retained, so they never miss or duplicate a row regardless of lag.
    """

    def append(self, df: DataFrame, token: str | None = None) -> bool:
        """Append rows, matching columns by name.

        Returns False without writing if ``token`` is already committed, which makes reruns and
        replayed micro-batches idempotent.
        """
        if token and self.has(token):
            return False
        conformed_df = conform_to_schema(df, self.spec.schema)
        name = _WRITE + (token or f"unnamed.{uuid.uuid4().hex}")
        self._live()[-1].publish(
            name, lambda staging: parquet_writer(conformed_df).save(staging.path)
        )
        self._forget_listing(self.qualified_name)
        self._forget_listing(self._files_name)
        return True

    def append_if_any(self, df: DataFrame, token: str | None = None) -> bool:
        """Append only if ``df`` has rows, so inputs that are usually empty don't produce empty files."""
        return not df.isEmpty() and self.append(df, token)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not yet in the table, for jobs that reprocess their full input."""
        if self.tokens():
            self.append_if_any(df.join(self.read(), list(keys), "left_anti"))
        else:
            self.append(df)

    def rewrite(self, rows_per_file: int = ROWS_PER_FILE) -> bool:
        """Compact any writes since the last compaction, along with that compaction's output if it is undersized.

        This counts as a write: run it between the micro-batches of an appending stream, never concurrently.
        """
        *compacted, writes_folder = self._live()
        if not _list_tokens(writes_folder):
            return False
        undersized = [
            folder
            for folder in compacted[-1:]
            if self._scan([folder]).count() < rows_per_file
        ]
        df = self._scan([*undersized, writes_folder])
        self._pack(
            df.coalesce(max(1, math.ceil(df.count() / rows_per_file))),
            [*undersized, writes_folder],
        )
        return True

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``, which may be derived from ``read``."""
        self._pack(df, self._live())
        if df.dtypes != self.read().dtypes:
            self._redefine(df.schema.toNullable())

    def has(self, token: str) -> bool:
        """Return whether ``token`` is committed. Compaction retains only the latest token per prefix."""
        return self._folder_of(token) is not None

    def tokens(self) -> list[str]:
        """Return the tokens recognized by ``has``, in sorted order."""
        return sorted(
            [*self._packed_tokens(self._live()), *_list_tokens(self._live()[-1])]
        )

    def read(self, token: str | None = None) -> DataFrame:
        """Read all current rows, or only the original rows of the write identified by ``token``."""
        if token and not self.has(token):
            raise TableNotFoundError(
                f"{self.qualified_name} has no write named {token}"
            )
        return self._scan([self._folder_of(token)] if token else self._live())

    def read_with_files(self) -> DataFrame:
        """Read all rows with their ``data_file`` and write ``token``. The token is null for compacted rows."""
        token = F.nullif(
            F.regexp_extract(F.expr(WRITE_FOLDER), f"^{_WRITE}(.*)", 1), F.lit("")
        )
        return self.read().select(
            "*", F.col("_metadata.file_path").alias("data_file"), token.alias("token")
        )

    def stream(
        self, options: Mapping[str, str], written_by: str | None = None
    ) -> DataFrame:
        """Stream existing and future writes, optionally only those from the stream ``written_by``."""
        pattern = f"{self.folder.path}/{_WRITES}*/{_WRITE}{f'{written_by}.' if written_by else ''}*"
        return (
            self.spark.readStream.options(**options)
            .schema(self.spec.schema)
            .parquet(pattern)
        )

    def _live(self) -> list[Folder]:
        """Return the compacted folders that are not superseded, oldest first, followed by the active writes folder."""
        compacted = [
            self.folder / name
            for name in self.folder.names()
            if name.startswith(_PACKED)
        ]
        live = []
        for folder in sorted(
            compacted, key=lambda folder: _parse_folder_range(folder)[-1]
        ):
            live = [
                *(
                    earlier
                    for earlier in live
                    if _parse_folder_range(earlier)[0] < _parse_folder_range(folder)[0]
                ),
                folder,
            ]
        return [
            *live,
            (
                self.folder
                / f"{_WRITES}{_parse_folder_range(live[-1])[-1] + 1 if live else 0}"
            ).make(),
        ]

    def _packed_tokens(self, live: Sequence[Folder]) -> dict[str, str]:
        """Map the latest compacted token for each prefix to the name of its original writes folder."""
        return json.loads(live[-2].read_text(_TOKENS_FILE)) if len(live) > 1 else {}

    def _folder_of(self, token: str) -> Folder | None:
        live = self._live()
        folder = (
            self.folder
            / self._packed_tokens(live).get(token, live[-1].name)
            / (_WRITE + token)
        )
        return folder if folder.exists() else None

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema)
        return reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )

    def _pack(self, df: DataFrame, superseded: Sequence[Folder]) -> None:
        writes_folder = superseded[-1]
        folders = self._packed_tokens(self._live()) | dict.fromkeys(
            _list_tokens(writes_folder), writes_folder.name
        )
        latest = {
            get_token_prefix(token): token
            for token in sorted(folders, key=lambda token: (len(token), token))
        }

        def write(staging: Folder) -> None:
            parquet_writer(df).save(staging.path)
            staging.write_bytes(
                _TOKENS_FILE,
                json.dumps(
                    {token: folders[token] for token in latest.values()}
                ).encode(),
            )

        self.folder.publish(
            f"{_PACKED}{_parse_folder_range(superseded[0])[0]}-{_parse_folder_range(writes_folder)[0]}",
            write,
        )
        self._forget_listing(self._files_name)
        self._register()

    def _register(self) -> None:
        """Register a plain table before the first compaction, and a view over the live folders afterwards."""
        live = self._live()
        columns = self.spec.columns_ddl()
        description = self.spec.description_ddl()
        if len(live) == 1:
            self._register_files(self.qualified_name, live[0], columns, description)
            return
        if not self.spark.catalog.tableExists(self._files_name):
            self.workspace.unregister(self.spec.name)
            self._register_files(self._files_name, self.folder, columns)
        is_live = " OR ".join(
            f"contains(_metadata.file_path, '/{self.folder.name}/{folder.name}/')"
            for folder in live
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified_name} {description} AS "
            f"SELECT * FROM {self._files_name} WHERE {is_live}"
        )


def quarantine_table(
    workspace: Workspace, owner: str, schema: StructType
) -> AppendTable:
    """Get or create the table of records rejected by the job or table ``owner``, kept for inspection and repair."""
    spec = TableSpec(f"{owner}_quarantine", schema, f"Input that {owner} rejected")
    return AppendTable.create_if_absent(workspace, spec)


def get_token_prefix(token: str) -> str:
    """Return the part of a token before its last dot, which is shared by all batches of a stream."""
    return token.rpartition(".")[0] or token


def load_table_specs(workspace: Workspace) -> list[TableSpec]:
    """Load the specs of all tables in a workspace."""
    definitions = filter(None, map(workspace.definition, workspace.tables.names()))
    return [TableSpec.from_dict(definition["spec"]) for definition in definitions]


def _table_folder(workspace: Workspace, name: str, location: str | None) -> Folder:
    return Folder(workspace.spark, location) if location else workspace.tables / name


def _parse_folder_range(folder: Folder) -> list[int]:
    return [int(number) for number in re.findall(r"\d+", folder.name)]


def _list_tokens(writes_folder: Folder) -> list[str]:
    return [
        name.removeprefix(_WRITE)
        for name in writes_folder.names()
        if name.startswith(_WRITE)
    ]
