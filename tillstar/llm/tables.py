"""DataFrame helpers for operators that materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.scratch import materialize

# A hash table of this many ids takes about 32 MB.
MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and have Spark clean up its upstream shuffle files.

    Shuffle files otherwise remain until garbage collection, so an operator would need enough
    disk space for all of its steps at once instead of just the largest.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialized table of ids, and add a broadcast hint only if it is small."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
