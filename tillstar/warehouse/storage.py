"""Warehouse storage: five Parquet tables that are updated atomically.

A status file lists the folders that make up each table. A load or a merge writes new folders and
then commits by replacing that file, so readers see the previous snapshot while it runs or if it
fails. Full loads alternate between blue and green deployment slots.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum
from tillstar.rules import AS_OF, FESTIVE_MONTHS
from tillstar.schemas import (
    DATE,
    EXPORT_SCHEMAS,
    FACT_PARTITION,
    BOOLEAN,
    LONG,
    STAR_SCHEMAS,
    schema_of,
)
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.exports import Exports
from tillstar.sources.parquet_tables import (
    COMPRESSION,
    DELTA_ENCODING,
    create_empty_df,
    overwrite_table,
)
from tillstar.warehouse.dimensions import build_dim_channel, build_dim_date
from tillstar.warehouse.star import Star

FACT = "fact_sales"

DEPLOYMENT_SLOTS = ("blue", "green")

# Each block of consecutive fact IDs maps to one salt bucket.
SALT_BLOCK_SIZE = 65_536
NUM_SALT_BUCKETS = 16

DateRange = tuple[date, date]

# Sorting speeds up date lookups; Bloom filters let customer and product lookups skip row groups.
_FACT_OPTIONS = {
    **DELTA_ENCODING,
    "compression": COMPRESSION,
    "partitionOverwriteMode": "static",
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.enabled#product_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def _read_table(
    spark: SparkSession, base_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    extra_fields = {"updated": BOOLEAN, FACT_PARTITION: DATE} if name == FACT else {}
    schema = schema_of(*STAR_SCHEMAS[name], **extra_fields)
    if not paths:
        return create_empty_df(spark, schema)
    options = {"basePath": f"{base_dir}/{FACT}"} if name == FACT else {}
    reader = spark.read.schema(schema).options(**options)
    return reader.parquet(*(f"{base_dir}/{path}" for path in paths)).select(
        *schema.names
    )


def month_of_path(path: str) -> date:
    """Parse the month from a fact table partition path."""
    return date.fromisoformat(path.rpartition("=")[2])


def repartition_by_month(lines_df: DataFrame) -> DataFrame:
    """Repartition order lines by month to avoid small files. Requires a `fact_id` column."""
    # Salting spreads a large month across several tasks while keeping a small one in few files.
    # Rebalancing then splits and coalesces the partitions to an even size.
    salt = F.expr(f"(fact_id DIV {SALT_BLOCK_SIZE}) % {NUM_SALT_BUCKETS}")
    salted_df = lines_df.withColumns(
        {FACT_PARTITION: F.trunc("order_date", "month"), "salt": salt}
    )
    return salted_df.hint("rebalance", FACT_PARTITION, "salt").drop(
        FACT_PARTITION, "salt"
    )


def write_fact(lines_df: DataFrame, base_dir: str, version: int) -> list[str]:
    """Write order lines that have a `fact_id` and return their monthly partition paths.

    Does not shuffle: each task writes one file per month in its partition. Assigning `fact_id`
    already distributes lines evenly; call `repartition_by_month` first for other inputs.
    """
    batch_path = f"{FACT}/batch={version}"
    (
        lines_df.withColumn(FACT_PARTITION, F.trunc("order_date", "month"))
        .sortWithinPartitions(FACT_PARTITION, "order_date", "fact_id")
        .write.mode("overwrite")
        .options(**_FACT_OPTIONS)
        .partitionBy(FACT_PARTITION)
        .parquet(f"{base_dir}/{batch_path}")
    )
    paths = files.glob_paths(
        lines_df.sparkSession, f"{base_dir}/{batch_path}/{FACT_PARTITION}=*"
    )
    return [f"{batch_path}/{path.rpartition('/')[2]}" for path in paths]


def _write_dim_date(
    star: Star, base_dir: str, version: int, fact_paths: Sequence[str]
) -> list[str]:
    """Write `dim_date` for the fact table's date range, reading only its first and last month."""
    months = sorted(map(month_of_path, fact_paths))
    boundary_paths = [
        path for path in fact_paths if month_of_path(path) in (months[0], months[-1])
    ]
    date_df = build_dim_date(
        _read_table(star.spark, base_dir, FACT, boundary_paths), star.festive_months
    )
    path = f"dim_date/batch={version}"
    overwrite_table(date_df, f"{base_dir}/{path}")
    return [path]


def filter_date_range(df: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter to an inclusive `order_date` range, pruning monthly partitions where possible."""
    start_date, end_date = date_range
    if FACT_PARTITION in df.columns:
        df = df.filter(
            F.col(FACT_PARTITION).between(start_date.replace(day=1), end_date)
        )
    return df.filter(F.col("order_date").between(start_date, end_date))


class StoredStar(Star):
    """A snapshot of the star schema in `root_dir` as of the last committed load or merge.

    `version` is the number of batches merged since the last full load.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self._root = root_dir
        self._status = status = files.require_complete(spark, root_dir)
        super().__init__(
            spark, date.fromisoformat(status["as_of"]), status["festive_months"]
        )
        self.folder = f"{root_dir}/{status['slot']}"
        self.version: int = status["version"]
        self.paths: dict[str, list[str]] = status["paths"]
        # Location of the merge tables. Unique per load, so tables from earlier loads are ignored.
        self.merge_path: str = status["merge_path"]

    def _read(self, name: str) -> DataFrame:
        paths = self.paths[name]
        if name == FACT and paths and not self.version:
            # Before the first merge, all partitions share one folder, which is faster to list.
            paths = [f"{FACT}/batch=0"]
        return _read_table(self.spark, self.folder, name, paths)

    @cached_property
    def corrected_lines(self) -> DataFrame:
        """Order lines with an `updated` flag that is true if a correction changed their header."""
        return self._read(FACT).fillna({"updated": False})

    @cached_property
    def lines(self) -> DataFrame:
        return self._read(FACT).drop("updated")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.lines.drop(FACT_PARTITION)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.scan_table("dim_customers")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.scan_table("dim_products")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.scan_table("dim_date")

    @cached_property
    def dim_channel(self) -> DataFrame:
        return self.scan_table("dim_channel")

    def scan_table(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        where: Column | str | None = None,
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Read a table with column and predicate pushdown. `date_range` prunes fact partitions."""
        df = self._read(name)
        if date_range is not None:
            df = filter_date_range(df, date_range)
        if where is not None:
            df = df.filter(where)
        return df.select(*(columns or STAR_SCHEMAS[name].names))

    def register_views(self) -> None:
        """Register the tables as temp views. Filtering on `order_month` prunes fact partitions."""
        super().register_views()
        self.lines.createOrReplaceTempView(FACT)

    @cached_property
    def last_fact_id(self) -> int:
        """The highest surrogate key assigned so far. A full load assigns keys without gaps."""
        return self._status["last_fact_id"] if self.version else self.lines.count()

    def loaded_rows(self) -> dict[str, DataFrame]:
        """Return the raw source rows of the full load, keyed by table name."""
        if self._status["loaded"] is None:
            raise ValueError(
                f"{self._root} was stored without its exports, so it takes no merges"
            )
        schemas = {
            x: schema_of(*EXPORT_SCHEMAS[x], row_no=LONG)
            for x in self._status["loaded"]
        }
        return {
            f"{export}_raw": self.spark.read.schema(schema).parquet(
                f"{self.folder}/loaded/{export}"
            )
            for export, schema in schemas.items()
        }

    def obsolete_folders(self) -> list[str]:
        """List the fact partitions superseded by merges, for use by a retention policy."""
        all_paths = files.glob_paths(
            self.spark, f"{self.folder}/{FACT}/batch=*/{FACT_PARTITION}=*"
        )
        return [
            path for path in all_paths if not path.endswith(tuple(self.paths[FACT]))
        ]

    def publish(
        self, paths: Mapping[str, list[str]], last_fact_id: int
    ) -> "StoredStar":
        """Commit the next version with the given table paths and a rebuilt date dimension."""
        version = self.version + 1
        dim_date_paths = _write_dim_date(self, self.folder, version, paths[FACT])
        paths = {**self.paths, **paths, "dim_date": dim_date_paths}
        status_updates = {
            "version": version,
            "paths": paths,
            "last_fact_id": last_fact_id,
        }
        files.mark_complete(self.spark, self._root, **self._status | status_updates)
        return StoredStar(self.spark, self._root)


def _publish_load(
    spark: SparkSession, root_dir: str, as_of: date, **metadata: Any
) -> StoredStar:
    merge_path = f"merges/{uuid.uuid4().hex}"
    files.mark_complete(
        spark,
        root_dir,
        as_of=as_of.isoformat(),
        version=0,
        merge_path=merge_path,
        **metadata,
    )
    return StoredStar(spark, root_dir)


def write_star(star: Star, root_dir: str, exports: Exports | None = None) -> StoredStar:
    """Replace the five tables in `root_dir` and return the stored star schema.

    If `exports` is given, their raw rows are also stored, so later deliveries and corrections can
    be merged even if the source files have changed or been deleted.
    """
    spark = star.spark
    active_slot = files.read_status(spark, root_dir).get("slot")
    target_slot = next(name for name in DEPLOYMENT_SLOTS if name != active_slot)
    target_dir = f"{root_dir}/{target_slot}"

    def write_fact_and_dim_date() -> dict[str, list[str]]:
        fact_paths = write_fact(star.fact_sales, target_dir, 0)
        return {
            FACT: fact_paths,
            "dim_date": _write_dim_date(star, target_dir, 0, fact_paths),
        }

    def write_dimension(name: str) -> None:
        overwrite_table(getattr(star, name), f"{target_dir}/{name}")

    def write_export(export: str) -> None:
        raw_df = exports.read(export).select(*EXPORT_SCHEMAS[export].names, "row_no")
        overwrite_table(raw_df, f"{target_dir}/loaded/{export}", **DELTA_ENCODING)

    dimensions = ("dim_customers", "dim_products", "dim_channel")
    export_names = list(EXPORT_SCHEMAS) if exports else None
    steps = [
        write_fact_and_dim_date,
        *(partial(write_dimension, name) for name in dimensions),
    ]
    paths, *_ = run_concurrently(
        spark, [*steps, *(partial(write_export, x) for x in export_names or ())]
    )
    paths |= {name: [name] for name in dimensions}
    metadata = {
        "slot": target_slot,
        "festive_months": star.festive_months,
        "loaded": export_names,
    }
    return _publish_load(spark, root_dir, star.as_of, paths=paths, **metadata)


def open_or_create_warehouse(spark: SparkSession, root_dir: str) -> StoredStar:
    """Open the warehouse in `root_dir`, or create an empty one for merges to populate."""
    if files.read_status(spark, root_dir):
        return StoredStar(spark, root_dir)
    overwrite_table(
        build_dim_channel(spark), f"{root_dir}/{DEPLOYMENT_SLOTS[0]}/dim_channel"
    )
    paths = dict.fromkeys(STAR_SCHEMAS, []) | {"dim_channel": ["dim_channel"]}
    metadata = {
        "slot": DEPLOYMENT_SLOTS[0],
        "festive_months": FESTIVE_MONTHS,
        "loaded": [],
    }
    return _publish_load(spark, root_dir, AS_OF, paths=paths, **metadata)


def build_model_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its role and row count, plus fact totals over all statuses."""

    def summarize(name: str) -> DataFrame:
        totals = [
            money_sum(f"{x}_amount").alias(f"{x}_total") for x in ("sales", "profit")
        ]
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit("fact" if name == FACT else "dimension").alias("role"),
            F.count("*").alias("n_rows"),
            *(totals if name == FACT else ()),
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(summarize, tables)
    )
