"""Track the CSV files ingested into a bronze table to prevent duplicate loads and file ID collisions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipesieve.operators.hot_keys import join_many_to_one
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize
from swipesieve.storage.tables import AppendTable, TableSpec


@dataclass(frozen=True)
class PendingLoad:
    """The ``lines`` to load, and the ``file_id`` and ``file_name`` of their source ``files``."""

    lines: DataFrame
    files: DataFrame


class CsvLedger:
    """Write-ahead log with one row per file and load. An entry takes effect once its load is committed to bronze.

    Each file is identified by its ``file_name`` and assigned a unique ``file_id`` that is never reused. Sources
    without a ``file_name`` column keep their ``file_id``, which must then refer to the same file in every load.
    """

    def __init__(self, bronze: AppendTable) -> None:
        schema = StructType.fromDDL(
            "load string, file_id bigint, file_name string, next_id bigint"
        )
        spec = TableSpec(
            f"{bronze.spec.name}_csv_files", schema, "The CSV files of each load"
        )
        self._bronze = bronze
        self._entries = AppendTable.create_if_absent(bronze.workspace, spec)

    def loads(self) -> list[str]:
        """Return the tokens of the loads committed to bronze."""
        return [
            load_token
            for load_token in self._entries.tokens()
            if self._bronze.has(load_token)
        ]

    def next_id(self) -> int | None:
        """Return the next unused transaction ID, or None if no load has been committed."""
        return self._of(self.loads()).agg(F.max("next_id")).first()[0]

    def delivery(
        self, source_df: DataFrame, load_token: str, scratch_dir: Folder
    ) -> PendingLoad:
        """Return the files in ``source_df`` not yet loaded or, when retrying ``load_token``, the files recorded for it."""
        has_file_name = "file_name" in source_df.columns
        file_name = (
            F.col("file_name" if has_file_name else "file_id")
            .cast("string")
            .alias("file_name")
        )
        files = source_df.select("file_id", file_name).distinct()
        if not self._entries.tokens():
            return PendingLoad(source_df, files)
        if self._entries.has(load_token):
            files = files.join(self._of([load_token]), "file_name", "left_semi")
        else:
            files = files.join(self._of(self.loads()), "file_name", "left_anti")
        entries = self._entries.read()
        id_offset = (
            (entries.agg(F.max("file_id")).first()[0] or 0) if has_file_name else 0
        )
        known_ids = entries.groupBy("file_name").agg(F.min("file_id").alias("known_id"))
        stable_id = F.coalesce("known_id", F.col("file_id") + id_offset).alias(
            "lasting_id"
        )
        files = materialize(
            files.join(known_ids, "file_name", "left").select(
                "file_id", "file_name", stable_id
            ),
            scratch_dir,
        )
        lines = join_many_to_one(source_df, files.drop("file_name"), "file_id", "inner")
        return PendingLoad(
            *(
                df.drop("file_id").withColumnRenamed("lasting_id", "file_id")
                for df in (lines, files)
            )
        )

    def record(self, load_token: str, pending_load: PendingLoad, next_id: int) -> None:
        self._entries.append(
            pending_load.files.withColumns(
                {"load": F.lit(load_token), "next_id": F.lit(next_id)}
            ),
            load_token,
        )

    def _of(self, load_tokens: list[str]) -> DataFrame:
        return self._entries.read().filter(F.col("load").isin(load_tokens))
