"""Helpers for writing output tables as Parquet and reading them back."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.session import run_concurrently

# Compresses ID columns much better than Snappy, Spark's default codec.
COMPRESSION = "zstd"

# For order and item tables. Parquet v2 delta-encodes IDs and row numbers, and there are too few
# rows per order for dictionary encoding to be effective on `order_id`.
DELTA_ENCODING = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#order_id": "false",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def overwrite_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite `path` with `df` and return a DataFrame that reads the written data."""
    df.write.mode("overwrite").options(**options).parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, each to a subfolder named after the table."""

    def write_table(name: str) -> DataFrame:
        return overwrite_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, (partial(write_table, name) for name in builders)),
        )
    )
