"""Queries for the star schema tables, and for validating each build step on real exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import dedupe, ranking
from tillstar.queries.inputs import open_star
from tillstar.reports.orders import wide_lines
from tillstar.rules import AS_OF
from tillstar.schemas import EXPORT_SCHEMAS, INGESTION_METADATA, ORDER_LINE
from tillstar.sources.csv_exports import check_csv_records, good_records
from tillstar.sources.csv_files import check_csv_texts
from tillstar.sources.exports import read_raw
from tillstar.warehouse import cleaning, fact, slicing


def _read_deduped_export(spark: SparkSession, data_dir: str, export: str) -> DataFrame:
    raw_df = read_raw(spark, data_dir, f"{export}_raw")
    return dedupe.dedupe_by_key(raw_df, EXPORT_SCHEMAS[export].names[0])


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the four CSV exports as typed rows."""
    return good_records(check_csv_records(read_raw(spark, data_dir, "export_records")))


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the partner's whole CSV files into records with typed values or a rejection reason."""
    return check_csv_texts(read_raw(spark, data_dir, "export_files"))


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer rows with their first row number and occurrence count."""
    return dedupe.dedupe_exact(read_raw(spark, data_dir, "customers_raw"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw order items by key, keeping the first row in file order."""
    return _read_deduped_export(spark, data_dir, "order_items").drop("loaded_at")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case each customer's names and gender."""
    columns = ["first_name", "last_name", "gender"]
    customers = _read_deduped_export(spark, data_dir, "customers")
    return cleaning.normalize_text(customers, columns).select("customer_id", *columns)


def derive_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's full name from the cleaned first and last names."""
    customers = cleaning.derive_full_name(normalize_text(spark, data_dir))
    return customers.select("customer_id", "full_name")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's email, replacing empty values with null."""
    customers = _read_deduped_export(spark, data_dir, "customers")
    return cleaning.blank_to_null(customers, ["email"]).select("customer_id", "email")


def impute_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city, state and region, labelling missing values as unknown."""
    customers = cleaning.impute_geography(
        _read_deduped_export(spark, data_dir, "customers")
    )
    return customers.select("customer_id", "city", "state", "region")


def customer_age_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age and days since signup."""
    customers = cleaning.parse_dates(
        _read_deduped_export(spark, data_dir, "customers"), ["signup_date"]
    )
    enriched_df = cleaning.customer_age_tenure(customers, AS_OF)
    return enriched_df.select("customer_id", "age", "tenure_days")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each order."""
    orders = _read_deduped_export(spark, data_dir, "orders").withColumn(
        "exported", F.col("order_date")
    )
    return cleaning.parse_dates(orders, ["order_date"]).select(
        "order_id", "exported", "order_date"
    )


def standardize_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and standardized channel of each order."""
    orders = _read_deduped_export(spark, data_dir, "orders").withColumn(
        "exported", F.col("channel")
    )
    cleaned_df = cleaning.standardize_channel(orders)
    return cleaned_df.select("order_id", "exported", "channel", "known_channel")


def repair_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's quantity, correcting negative values to positive."""
    items = cleaning.repair_quantity(
        _read_deduped_export(spark, data_dir, "order_items")
    )
    return items.select("order_item_id", "quantity")


def impute_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's discount, filling missing values with 0."""
    items = cleaning.impute_discount(
        _read_deduped_export(spark, data_dir, "order_items")
    )
    return items.select("order_item_id", "discount_pct")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per order, with a standardized channel and a parsed date."""
    return open_star(spark, data_dir).headers


def drop_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncleaned order items that match both a product and an order with a valid date."""
    star = open_star(spark, data_dir)
    items = _read_deduped_export(spark, data_dir, "order_items").drop(
        *INGESTION_METADATA.names
    )
    return fact.drop_orphan_items(items, star.headers, star.dim_products)


def join_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order items to their cleaned headers, keeping only orders with a valid date."""
    items = _read_deduped_export(spark, data_dir, "order_items").select(
        "order_item_id", "order_id"
    )
    return fact.join_order_headers(items, clean_orders(spark, data_dir))


def lookup_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join order items to their product's catalogue cost, which is null if unavailable."""
    items = _read_deduped_export(spark, data_dir, "order_items").select(
        "order_item_id", "product_id"
    )
    return fact.lookup_cost(items, build_dim_products(spark, data_dir), how="left")


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, cost and profit for each order item with a matching product."""
    priced_items = open_star(spark, data_dir).priced_items
    return priced_items.select(
        "order_item_id", "sales_amount", "cost_amount", "profit_amount"
    )


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gap-free surrogate key to each order item, ordered by id."""
    item_ids = (
        read_raw(spark, data_dir, "order_items_raw").select("order_item_id").distinct()
    )
    return ranking.assign_surrogate_key(item_ids, ["order_item_id"], "item_key")


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return open_star(spark, data_dir).dim_customers


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return open_star(spark, data_dir).dim_products


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the fact table's date range."""
    return open_star(spark, data_dir).dim_date


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per order line, with amounts and a gap-free key."""
    return open_star(spark, data_dir).fact_sales


def filter_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order lines, which count toward revenue."""
    return slicing.filter_delivered(open_star(spark, data_dir).lines).select(
        *ORDER_LINE.names
    )


def filter_channel(
    spark: SparkSession, data_dir: str, channel: str = "Website"
) -> DataFrame:
    """Return the order lines for one sales channel."""
    lines = slicing.filter_channel(open_star(spark, data_dir).lines, channel)
    return lines.select(*ORDER_LINE.names)


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize registered customers' order lines with product, customer and date attributes."""
    return wide_lines(open_star(spark, data_dir))
