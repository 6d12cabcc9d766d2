"""JSON Lines directories written by this library: landing exports and streaming feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from swipesieve.errors import SwipesieveError, TableNotFoundError
from swipesieve.operators.reshape import conform_to_schema, rename
from swipesieve.sources.json_lines import MALFORMED
from swipesieve.storage.folders import Folder

RECORDS_PER_FILE = 100

# Spark's default timestamp formats truncate to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_EXPORT_PREFIX = "export-"


@dataclass(frozen=True)
class _JsonFolder:
    """A JSON Lines dataset with a fixed ``schema``; ``field_names`` maps column names to JSON field names."""

    folder: Folder
    schema: StructType
    field_names: Mapping[str, str] = field(default_factory=dict)

    def _write(self, df: DataFrame, target_dir: Folder, **options: int) -> None:
        rename(conform_to_schema(df, self.schema), self.field_names).write.options(
            **_LOSSLESS_JSON_OPTIONS, **options
        ).json(target_dir.path)

    def _read(self, source_dir: Folder) -> DataFrame:
        reader = self.folder.spark.read.schema(self._file_schema()).options(
            **_LOSSLESS_JSON_OPTIONS
        )
        return reader.json(
            source_dir.path, mode="FAILFAST", recursiveFileLookup=True
        ).toDF(*self.schema.fieldNames())

    def _file_schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    self.field_names.get(column.name, column.name), column.dataType
                )
                for column in self.schema
            ]
        )


class LandingFolder(_JsonFolder):
    """A landing directory that is fully refreshed on each export.

    Each export is a versioned subdirectory, and reads use the latest version. Readers switch atomically,
    and a failed export leaves the previous version active. Superseded exports are then deleted if this
    run wrote them and hidden otherwise, so reading the whole directory returns only one version.
    """

    def replace(
        self,
        df: DataFrame,
        records_per_file: int = RECORDS_PER_FILE,
        verify: bool = False,
    ) -> None:
        """Replace the current export with ``df``. With ``verify``, check per-file record counts before publishing."""
        if records_per_file < 1:
            raise ValueError("records_per_file must be at least 1")

        def write_export(staging_dir: Folder) -> None:
            self._write(df, staging_dir, maxRecordsPerFile=records_per_file)
            if (
                verify
                and (max_records := max_records_per_file(staging_dir))
                > records_per_file
            ):
                raise SwipesieveError(
                    f"a landing file holds {max_records} records; the cap is {records_per_file}"
                )

        previous_versions = self._exports()
        self.folder.publish(
            f"{_EXPORT_PREFIX}{max(previous_versions, default=0) + 1}", write_export
        )
        for superseded_dir in (
            self.folder / f"{_EXPORT_PREFIX}{version}" for version in previous_versions
        ):
            if superseded_dir.is_own():
                superseded_dir.remove()
            else:
                self.folder.hide(superseded_dir.name)

    def has_export(self) -> bool:
        return bool(self._exports())

    def current(self) -> Folder:
        """Return the directory of the latest export."""
        if not self.has_export():
            raise TableNotFoundError(f"nothing was exported to {self.folder.path}")
        return self.folder / f"{_EXPORT_PREFIX}{max(self._exports())}"

    def read(self) -> DataFrame:
        return self._read(self.current())

    def _exports(self) -> list[int]:
        suffixes = (
            name.removeprefix(_EXPORT_PREFIX)
            for name in self.folder.names()
            if name.startswith(_EXPORT_PREFIX)
        )
        return [int(suffix) for suffix in suffixes if suffix.isdigit()]


class JsonFeed(_JsonFolder):
    """A directory that one stream appends to idempotently and downstream streams consume."""

    def append(self, df: DataFrame, token: str) -> bool:
        """Append ``df``, unless a write with the same idempotency ``token`` was already committed."""
        return self.folder.publish(
            token, lambda staging_dir: self._write(df, staging_dir)
        )

    def tokens(self) -> list[str]:
        return self.folder.names()

    def read(self) -> DataFrame:
        return self._read(self.folder.make())

    def stream(self, options: Mapping[str, str]) -> DataFrame:
        """Stream the feed in the output format of ``RecordFormat.parse``, so streaming jobs can consume either."""
        schema = StructType(
            [*self._file_schema(), StructField("line_text", StringType())]
        )
        reader = self.folder.spark.readStream.schema(schema).options(
            **_LOSSLESS_JSON_OPTIONS, **options
        )
        stream_df = reader.json(
            self.folder.make().path,
            columnNameOfCorruptRecord="line_text",
            recursiveFileLookup=True,
        )
        reject_reason = F.when(F.col("line_text").isNotNull(), MALFORMED)
        return stream_df.toDF(*self.schema.fieldNames(), "line_text").withColumn(
            "problem", reject_reason
        )


def max_records_per_file(folder: Folder) -> int:
    """Return the maximum line count of any file in the directory."""
    line_counts_df = (
        folder.spark.read.text(folder.path).groupBy("_metadata.file_path").count()
    )
    return line_counts_df.agg(F.max("count")).first()[0] or 0
