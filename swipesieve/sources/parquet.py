"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from swipesieve.functions.sql import quote
from swipesieve.storage.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's current contents as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def table_name(data_dir: str, name: str) -> str:
    """Return the path-based SQL identifier for querying the table without a catalog entry."""
    return "parquet." + quote(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream the table's existing files and any that are added later."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .options(**options)
        .parquet(path)
    )
