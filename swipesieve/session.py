"""SparkSession creation and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Gradient boosting checkpoints its working set every few trees; let Spark clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the cost of building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("swipesieve").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    ):
        # Bucket and streaming state partition counts use this setting, and Spark's default of 200 is sized for a cluster.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def configure_file_listing(spark: SparkSession) -> None:
    """Limit file listing parallelism to a few tasks per core, unless it is already configured.

    By default Spark launches one task per path, up to 10,000, and does so again for every micro-batch.
    """
    if not spark.conf.get(_LISTING_TASKS, None):
        spark.conf.set(
            _LISTING_TASKS,
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))
