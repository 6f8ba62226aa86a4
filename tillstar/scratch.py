"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives Spark accurate size
statistics for join planning. Each table has its own folder, which is deleted when the table is
dropped or the application exits.
"""

import functools
import tempfile
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import make_temporary_folder, remove_temporary_folder

# A function that writes a DataFrame under a label and reads it back, such as `materialize`.
Store = Callable[[DataFrame, str], DataFrame]

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillstar-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_local_temp_folder().name}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors, with `label` in its name."""
    return make_temporary_folder(
        spark, get_checkpoint_folder(spark), f"tillstar-{label}"
    )


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a DataFrame that scans the result."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    rows.write.parquet(f"{folder}/rows", compression=compression)
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_PATHS[table] = folder
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        remove_temporary_folder(table.sparkSession, _MATERIALIZED_PATHS.pop(table))
