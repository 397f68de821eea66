"""SparkSession configuration for mail workloads.

The library returns the same results on any session, regardless of its time zone. These settings
only improve performance or reliability.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Mail is heavily skewed by host and account, so splitting partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default of 4,096 rows uses hundreds of megabytes per task when rows contain attachments.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Recording the call site of every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The UI is disabled, so avoid generating a full plan description on every AQE update.
    "spark.sql.ui.explainMode": "simple",
    # Syncs and streams run the same queries repeatedly. A shared class loader and a larger codegen
    # cache let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("mailframe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether `master` specifies local mode, where all tasks run on the driver."""
    return master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return a partition count for small but expensive rows that Spark would coalesce by size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))
