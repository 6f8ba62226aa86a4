"""Data quality reports and defect injection for testing the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import sampling
from tillstar.operators.dedupe import dedupe_by_key
from tillstar.plans import layout, load
from tillstar.quality import audit, constraints, linkage, profile, rehearsal
from tillstar.queries.inputs import resolve_output_folder, prepare_warehouse
from tillstar.schemas import INGESTION_METADATA
from tillstar.sources.csv_exports import check_csv_records
from tillstar.sources.exports import read_exports, read_raw
from tillstar.sources.parquet_tables import overwrite_table

SEED = 42


def profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each exported column: null, empty and padded value counts, and value range."""
    return profile.profile_exports(read_exports(spark, data_dir))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the records the load drops, repairs and retains, and write the counts."""
    path = f"{resolve_output_folder(spark, output)}/{layout.QUALITY_DIR}/cleaning_audit"
    return overwrite_table(audit.cleaning_audit(read_exports(spark, data_dir)), path)


def check_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema and count key and not-null constraint violations."""
    star = load.open_warehouse(spark, prepare_warehouse(spark, data_dir, output))
    return constraints.check_constraints(star.tables())


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine CSV records that fail schema validation, each with its rejection reason."""
    checked_df = check_csv_records(read_raw(spark, data_dir, "export_records"))
    return load.quarantine_csv_records(checked_df, resolve_output_folder(spark, output))


def rejected_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine order items excluded from the fact table, each with its rejection reasons."""
    path = f"{resolve_output_folder(spark, output)}/{layout.QUARANTINE_DIR}/order_items"
    return overwrite_table(
        audit.rejected_order_items(read_exports(spark, data_dir)), path
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values in all four exports."""
    return audit.duplicate_key_conflicts(read_exports(spark, data_dir))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer ID to a person using record linkage."""
    return linkage.link_customer_accounts(read_raw(spark, data_dir, "customers_raw"))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order items with exact duplicates of 0.4% of the rows appended."""
    items_df = read_raw(spark, data_dir, "order_items_raw").drop("loaded_at")
    return rehearsal.inject_duplicates(
        items_df, fraction=0.004, seed=SEED, identity=["row_no"]
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per customer, then inject and flag defects at the default rates."""
    customers_df = dedupe_by_key(
        read_raw(spark, data_dir, "customers_raw"), "customer_id"
    )
    return rehearsal.inject_defects(
        customers_df.drop(*INGESTION_METADATA.names),
        "customer_id",
        rehearsal.CUSTOMER_DEFECTS,
        SEED,
    )


def weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 30,000 products weighted by popularity, capping weights at five times the mean."""
    exports = read_exports(spark, data_dir)
    items_df = dedupe_by_key(exports.order_items, "order_item_id")
    popularity_df = items_df.groupBy("product_id").agg(F.count("*").alias("weight"))
    products_df = exports.products.select("product_id").distinct()
    weights_df = products_df.join(popularity_df, "product_id", "left").fillna(
        {"weight": 0}
    )
    return sampling.weighted_sample(
        weights_df, "product_id", "weight", n_draws=30_000, cap_multiple=5, seed=SEED
    )
