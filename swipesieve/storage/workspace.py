"""Workspaces, which group a database with its tables, feeds, schemas and checkpoints."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from swipesieve.errors import UnsafeLocationError
from swipesieve.functions.sql import quote, text
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import get_checkpoint_folder

log = logging.getLogger(__name__)

_GENERATION_PATTERN = re.compile(r"generation-(\d+)-\w+")
_RETIRED_MARKER = "_retired"
_DEFINITIONS = "_definitions"


@dataclass(frozen=True)
class Workspace:
    """The persistent state of one deployment.

    State is stored in a numbered generation under a user-supplied root. Reopening the root resumes
    that generation, or starts an empty one if it has been retired, so a clean start never requires
    deleting data written by an earlier process. ``locations`` maps table names to custom paths for
    tables stored outside the workspace.
    """

    folder: Folder
    database: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        database: str,
        locations: Mapping[str, str] | None = None,
    ) -> Workspace:
        """Open or create the workspace under ``root``, creating the database if it does not exist."""
        root_folder = Folder(spark, root)
        generations = [
            match
            for match in map(_GENERATION_PATTERN.fullmatch, root_folder.names())
            if match
        ]
        if (
            generations
            and not (root_folder / generations[-1][0] / _RETIRED_MARKER).exists()
        ):
            folder = root_folder / generations[-1][0]
        else:
            next_generation = int(generations[-1][1]) + 1 if generations else 1
            folder = root_folder.make_own(f"generation-{next_generation:06d}")
        if not spark.catalog.databaseExists(quote(database)):
            location = folder.make_own("catalog")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {text(location.path)}"
            )
        return cls(folder, database, dict(locations or {}))

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Workspace:
        """Create an empty workspace under the shared checkpoint folder."""
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls.open(spark, f"{get_checkpoint_folder(spark).path}/{name}", name)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def tables(self) -> Folder:
        """Root of the per-table folders, each holding a definition and, unless stored externally, the table's data."""
        return self.folder / "tables"

    @property
    def feeds(self) -> Folder:
        """Folder for the JSON landing zone and streaming output feeds."""
        return self.folder / "feeds"

    @property
    def checkpoints(self) -> Folder:
        """Folder for stream and stage checkpoints."""
        return self.folder / "checkpoints"

    @property
    def schemas(self) -> Folder:
        """Folder for frozen schemas, stored separately from the data files they describe."""
        return self.folder / "schemas"

    @property
    def artifacts(self) -> Folder:
        """Folder for saved models."""
        return self.folder / "artifacts"

    def qualified(self, table: str) -> str:
        """Return the table's quoted, database-qualified name."""
        return f"{quote(self.database)}.{quote(table)}"

    def definition(self, table: str) -> dict | None:
        """Return the table's latest definition, or None if it never existed or was dropped."""
        definitions = self.tables / table / _DEFINITIONS
        filenames = [entry for entry in definitions.names() if entry.endswith(".json")]
        return json.loads(definitions.read_text(filenames[-1])) if filenames else None

    def define(self, table: str, definition: dict | None) -> None:
        """Persist a table definition for later processes. Pass None to mark the table as dropped."""
        definitions = self.tables / table / _DEFINITIONS
        next_version = sum(entry.endswith(".json") for entry in definitions.names())
        definitions.publish_text(f"{next_version:06d}.json", json.dumps(definition))

    def unregister(self, table: str) -> None:
        """Remove a table and its ``table__*`` helpers from the catalog."""
        if not self.spark.catalog.databaseExists(quote(self.database)):
            return
        for kind in ("VIEW", "TABLE"):
            entries_df = self.spark.sql(
                f"SHOW {kind}S IN {quote(self.database)} LIKE {text(f'{table}|{table}__*')}"
            )
            for _, name, is_temporary in entries_df.collect():
                if not is_temporary:
                    self.spark.sql(f"DROP {kind} {self.qualified(name)}")

    def drop_table(self, name: str) -> None:
        """Permanently drop a table, even if its files must be retained. Recreating it yields an empty table."""
        if not (self.tables / name).exists():
            return
        self.unregister(name)
        if self.definition(name):
            self.define(name, None)
        self.discard(self.tables / name)

    def drop_database(self) -> None:
        """Drop the workspace's tables, and the database too if the workspace created it.

        A database created by an earlier run is kept if it contains unrelated tables.
        """
        for name in self.tables.names():
            self.drop_table(name)
        catalog = self.spark.catalog
        database = quote(self.database)
        if not catalog.databaseExists(database):
            return
        location = Folder(self.spark, catalog.getDatabase(database).locationUri)
        if not self.folder.contains(location):
            return
        if location.is_own():
            self.spark.sql(f"DROP DATABASE {database} CASCADE")
        elif all(table.isTemporary for table in catalog.listTables(database)):
            # Dropping a database deletes its folder, so first point it at one created by this run.
            self.spark.sql(
                f"ALTER DATABASE {database} SET LOCATION {text(self.folder.make_own('catalog').path)}"
            )
            self.spark.sql(f"DROP DATABASE {database}")

    def discard(self, folder: Folder) -> None:
        """Delete a folder in this workspace. If an earlier run created it, log a warning and leave it in place."""
        if not self.folder.contains(folder):
            raise UnsafeLocationError(
                f"{folder.path} lies outside the workspace {self.folder.path}"
            )
        if folder.is_own():
            folder.remove()
        elif folder.exists():
            log.warning(
                "%s was written by an earlier run; it is no longer used and can be deleted",
                folder.path,
            )

    def is_retired(self) -> bool:
        return (self.folder / _RETIRED_MARKER).exists()

    def retire(self) -> None:
        """Mark this generation as retired, so the next ``open`` of its root starts an empty one."""
        self.folder.publish_text(_RETIRED_MARKER, "")
