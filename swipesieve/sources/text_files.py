"""Read text files into the parsers' input format: rows of ``file_id``, ``line_no`` and ``line_text``.

Large files are read in parallel blocks, so no task has to process an entire file.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipesieve.operators.timeline import add_row_numbers
from swipesieve.session import configure_file_listing
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize

# Column holding the start offset of a line's file block, until line numbers are assigned.
BLOCK = "_block"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` into a ``value`` column, one row per line."""
    configure_file_listing(spark)
    return spark.read.text(path, recursiveFileLookup=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` with their ``file_name``. Each call assigns file IDs from 1, in name order."""
    lines_df = read_text(spark, path).selectExpr(
        "_metadata.file_path AS file_name",
        f"_metadata.file_block_start AS {BLOCK}",
        "value AS line_text",
    )
    numbered_df = add_line_numbers(lines_df, "file_name")
    file_ids_df = materialize(
        add_row_numbers(
            numbered_df.select("file_name").distinct(),
            ["file_name"],
            "file_id",
            first=1,
        )
    )
    return numbered_df.join(file_ids_df, "file_name").select(
        "file_id", "line_no", "line_text", "file_name"
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str],
    path_pattern: str | None = None,
) -> DataFrame:
    """Stream lines from files landing under ``path``. Use ``add_line_numbers`` to set ``line_no`` per micro-batch.

    ``landed_at`` is the file's modification time and ``file_id`` is a hash of its path, so neither depends
    on batch boundaries. If the producer encodes them in the path instead, pass a ``path_pattern`` regex
    whose two groups capture the epoch microseconds and the file number.
    """
    configure_file_listing(spark)
    return _with_landing_metadata(
        spark.readStream.options(**options).text(path, recursiveFileLookup=True),
        path_pattern,
    )


def read_landing_lines(
    spark: SparkSession, path: str, path_pattern: str | None = None
) -> DataFrame:
    """Read the files landed so far as the batch equivalent of ``stream_lines``, with line numbers assigned."""
    return add_line_numbers(
        _with_landing_metadata(read_text(spark, path), path_pattern), "file_id"
    )


def add_line_numbers(
    lines_df: DataFrame, file_column: str, scratch_dir: Folder | None = None
) -> DataFrame:
    """Replace the ``BLOCK`` column with ``line_no``. The lines must still be in their original read order.

    The line number is the line's position in its block plus the line count of the file's preceding blocks.
    """
    materialized_df = materialize(
        lines_df.withColumn("_serial", F.monotonically_increasing_id()), scratch_dir
    )
    blocks_df = materialized_df.groupBy(file_column, BLOCK).agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    preceding_line_count = F.sum("size").over(
        Window.partitionBy(file_column).orderBy(BLOCK)
    ) - F.col("size")
    # Materialize the offsets so Spark knows their size and can broadcast them if small, avoiding a shuffle of the lines.
    offsets_df = materialize(
        blocks_df.select(
            file_column,
            BLOCK,
            (preceding_line_count + 1 - F.col("first")).alias("_offset"),
        ),
        scratch_dir,
    )
    numbered_df = materialized_df.join(offsets_df, [file_column, BLOCK]).withColumn(
        "line_no", F.col("_serial") + F.col("_offset")
    )
    return numbered_df.drop(BLOCK, "_serial", "_offset")


def _with_landing_metadata(text_df: DataFrame, path_pattern: str | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    epoch_micros = F.unix_micros("_metadata.file_modification_time")
    file_id = F.xxhash64(path)
    if path_pattern:
        epoch_micros = F.coalesce(
            F.regexp_extract(path, path_pattern, 1).try_cast("bigint"), epoch_micros
        )
        file_id = F.coalesce(
            F.regexp_extract(path, path_pattern, 2).try_cast("bigint"), file_id
        )
    return text_df.select(
        file_id.alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        (
            F.expr("TIMESTAMP_NTZ '1970-01-01'")
            + F.expr("INTERVAL 1 MICROSECOND") * epoch_micros
        ).alias("landed_at"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias(BLOCK),
    )
