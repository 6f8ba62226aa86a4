"""Readers for the order system's raw exports, landed as Parquet."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import RAW_SCHEMAS


def raw_path(folder: str, table: str) -> str:
    """Return a raw table's landing path, which may be a single Parquet file or a folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the tables in `RAW_SCHEMAS` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(folder, table))


class Exports:
    """The four raw exports, each with a `row_no` column that records source file order.

    `read` maps an export name to its DataFrame and is called lazily on first access.
    """

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self.read = read

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.read("order_items")


def read_exports(spark: SparkSession, folder: str) -> Exports:
    """Read `customers_raw`, `products_raw`, `orders_raw` and `order_items_raw` from `folder`."""
    return Exports(
        spark, lambda export_name: read_raw(spark, folder, f"{export_name}_raw")
    )
