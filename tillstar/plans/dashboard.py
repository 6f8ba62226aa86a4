"""Export all dashboard metrics as a single JSON document.

Spark computes each section as one nested row, combines the rows and writes the JSON. Metrics are
not collected to the driver, and amounts retain full precision.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import layout
from tillstar.plans.load import open_warehouse
from tillstar.reports import channels, cohorts, kpis, orders, rfm
from tillstar.rules import CHANNELS, COMPANY, CURRENCY, DELIVERED
from tillstar.schemas import FACT_PARTITION
from tillstar.scratch import materialize, drop_materialized, create_scratch_folder
from tillstar.session import run_concurrently
from tillstar.sources.files import (
    IncompleteOutputError,
    merge_part_files,
    read_text,
    write_text,
)
from tillstar.sources.parquet_tables import COMPRESSION
from tillstar.warehouse.slicing import filter_delivered, filter_registered_customers
from tillstar.warehouse.star import Star

# Sections computed overall and per channel: name -> (report builder, sort column).
_SLICE_SECTIONS = {
    "kpis": (channels.channel_kpis, "slice"),
    "monthly_trend": (channels.channel_monthly_trend, "month"),
    "category_performance": (channels.channel_category_performance, "position"),
    "top_products": (channels.channel_top_products, "position"),
    "region_performance": (channels.channel_region_performance, "position"),
}

# Slice sections that only need the fact table pre-aggregated by channel and product.
_PRODUCT_SECTIONS = ("category_performance", "top_products")

# Grouping, ordering and identifier columns omitted from the output records.
_EXCLUDED_COLUMNS = ("slice", "position", "customer_id", "order_item_id")

# The deepest path is channels / slice / section / position / column.
_MAX_JSON_DEPTH = 5

# Placeholder in the HTML template's script, replaced with the JSON document.
PLACEHOLDER = "/*{{DASHBOARD_DATA}}*/"


def _collect_sorted(value: Column, *order_by: str) -> Column:
    """Aggregate values into an array sorted by the `order_by` columns."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("entry"))))[
        "entry"
    ]


def _collect_records(report: DataFrame, *order_by: str) -> Column:
    return _collect_sorted(
        F.struct(*(c for c in report.columns if c not in _EXCLUDED_COLUMNS)), *order_by
    )


def _build_list_section(name: str, report: DataFrame, *order_by: str) -> DataFrame:
    return report.agg(_collect_records(report, *order_by).alias(name))


def _combine_sections(section_dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Combine the columns of DataFrames that are unique on `keys` into one row per key."""
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs)
    agg_exprs = (
        F.first(c, ignorenulls=True).alias(c) for c in df.columns if c not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def _aggregate_product_sales(star: Star) -> DataFrame:
    """Sum delivered order lines by product and standard channel, preserving column names.

    Unpriced lines are grouped separately because their quantities do not contribute to profit.
    """
    channel = F.when(F.col("channel").isin(*CHANNELS), F.col("channel")).alias(
        "channel"
    )
    return (
        filter_delivered(star.sold_items)
        .groupBy("product_id", channel, F.isnull("sales_amount").alias("unpriced"))
        .agg(*(F.sum(name).alias(name) for name in ("quantity", "sales_amount")))
        .withColumn("order_status", F.lit(DELIVERED))
    )


def _channel_sections(star: Star) -> DataFrame:
    product_sales = materialize(
        _aggregate_product_sales(star), "product-sums", COMPRESSION
    )
    aggregated_star = star.transform(lambda _: product_sales)

    def build_section(section: str) -> DataFrame:
        builder, order_by = _SLICE_SECTIONS[section]
        report = builder(aggregated_star if section in _PRODUCT_SECTIONS else star)
        section_df = report.groupBy("slice").agg(
            _collect_records(report, order_by).alias(section)
        )
        return materialize(section_df, "section")

    section_dfs = run_concurrently(
        star.spark, (partial(build_section, name) for name in _SLICE_SECTIONS)
    )
    drop_materialized(product_sales)
    section_cols = (
        (F.col(name)[0] if name == "kpis" else F.coalesce(name, F.array())).alias(name)
        for name in _SLICE_SECTIONS
    )
    slices = _combine_sections(section_dfs, "slice").select(
        "slice", F.struct(*section_cols).alias("sections")
    )
    slice_cols = (
        F.first(
            F.when(F.col("slice") == label, F.col("sections")), ignorenulls=True
        ).alias(label)
        for label in channels.SLICES
    )
    return slices.agg(F.struct(*slice_cols).alias("channels"))


def _channel_mix(star: Star) -> DataFrame:
    return _build_list_section("channel_mix", channels.channel_mix(star), "position")


def _rfm_sections(star: Star) -> DataFrame:
    rfm_scores = materialize(
        rfm.rfm_segments_quantile(star), "scored-buyers", COMPRESSION
    )
    segments = _build_list_section(
        "rfm_segments", rfm.rfm_segment_summary(rfm_scores), "segment"
    )
    scatter = _build_list_section(
        "rfm_scatter", rfm.rfm_stratified_sample(rfm_scores), "segment", "position"
    )
    return _combine_sections([segments, scatter])


def _cohort_retention(star: Star) -> DataFrame:
    retention_matrix = F.struct(
        _collect_sorted(F.col("cohort_month"), "cohort_month").alias("cohorts"),
        F.coalesce(F.first("months"), F.array()).alias("months"),
        _collect_sorted(F.col("shares"), "cohort_month").alias("matrix"),
        _collect_sorted(F.col("cohort_size"), "cohort_month").alias("cohort_sizes"),
    )
    return (
        cohorts.cohort_retention_matrix(star)
        .groupBy("cohort_month", "cohort_size")
        .agg(
            _collect_sorted(F.col("month_index"), "month_index").alias("months"),
            _collect_sorted(F.col("retention_pct"), "month_index").alias("shares"),
        )
        .agg(retention_matrix.alias("cohort_retention"))
    )


def _filter_latest_days(star: Star, n: int) -> Star:
    """Filter to dates covering the latest `n` delivered orders, and so their latest `n` lines."""
    days = filter_delivered(star.orders_with()).select(
        F.unix_date("order_date").alias("day")
    )
    latest_days = days.dropna().orderBy(F.desc("day")).limit(n).collect()
    if len(latest_days) < n:
        return star
    start_date = F.date_from_unix_date(F.lit(latest_days[-1].day))

    def filter_from_start_date(df: DataFrame) -> DataFrame:
        if FACT_PARTITION in df.columns:
            df = df.filter(F.col(FACT_PARTITION) >= F.trunc(start_date, "month"))
        return df.filter(F.col("order_date") >= start_date)

    return star.transform(filter_from_start_date)


def _recent_orders(star: Star) -> DataFrame:
    feed = orders.recent_order_feed(_filter_latest_days(star, orders.FEED_LENGTH))
    return _build_list_section("recent_orders", feed, "position")


def _build_metadata(star: Star, company: str) -> DataFrame:
    metadata = F.struct(
        F.lit(company).alias("company"),
        F.lit(CURRENCY).alias("currency"),
        "date_range",
        F.lit("Sales dashboard").alias("generated_for"),
    )
    return kpis.dataset_date_range(star).select(metadata.alias("meta"))


def write_dashboard(star: Star, output_dir: str, company: str = COMPANY) -> None:
    """Overwrite the dashboard JSON with metrics for registered customers."""
    spark, star = (
        star.spark,
        filter_registered_customers(star, many_reports=True).with_stored_orders(),
    )

    def build_section(builder) -> DataFrame:
        return materialize(builder(star), "section")

    builders = [
        _channel_sections,
        _channel_mix,
        _rfm_sections,
        _cohort_retention,
        _recent_orders,
    ]
    builders.append(partial(_build_metadata, company=company))
    section_dfs = run_concurrently(
        spark, (partial(build_section, builder) for builder in builders)
    )
    document = _combine_sections(section_dfs).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    )
    staging_dir = f"{create_scratch_folder(spark, 'dashboard')}/document"
    document.write.text(staging_dir)
    merge_part_files(spark, staging_dir, f"{output_dir}/{layout.DASHBOARD_FILE}")
    drop_materialized(*section_dfs)


def dashboard_payload(
    spark: SparkSession, output_dir: str, company: str = COMPANY
) -> DataFrame:
    """Write the dashboard JSON from the warehouse in `output_dir` and return its values."""
    write_dashboard(open_warehouse(spark, output_dir), output_dir, company)
    return read_dashboard_values(spark, output_dir)


def dashboard_page(spark: SparkSession, output_dir: str, template_path: str) -> None:
    """Embed the stored dashboard JSON in an HTML template and write a standalone page."""
    document = read_text(spark, f"{output_dir}/{layout.DASHBOARD_FILE}")
    if document is None:
        raise IncompleteOutputError(f"{output_dir} has no dashboard document yet")
    prefix, marker, suffix = (read_text(spark, template_path) or "").partition(
        PLACEHOLDER
    )
    if not marker:
        raise ValueError(f"{template_path} is not a page that holds {PLACEHOLDER}")
    # Escape "<" so that a product name cannot close the enclosing script tag.
    escaped_json = document.replace("<", r"\u003c")
    write_text(
        spark, f"{output_dir}/{layout.DASHBOARD_PAGE}", prefix + escaped_json + suffix
    )


def read_dashboard_values(spark: SparkSession, output_dir: str) -> DataFrame:
    """Flatten the stored JSON to one row per scalar, with a `path` like channels/All/kpis/revenue."""
    document = spark.read.text(f"{output_dir}/{layout.DASHBOARD_FILE}", wholetext=True)
    null_key = F.lit(None).cast("string")
    nodes = document.select(
        null_key.alias("path"), F.parse_json("value").alias("value")
    )
    children = F.coalesce(
        F.map_entries(F.try_variant_get("value", "$", "map<string, variant>")),
        F.transform(
            F.try_variant_get("value", "$", "array<variant>"),
            lambda item, index: F.struct(
                index.cast("string").alias("key"), item.alias("value")
            ),
        ),
        F.array(F.struct(null_key.alias("key"), "value")),
    )
    for _ in range(_MAX_JSON_DEPTH):
        nodes = nodes.select("path", F.inline(children))
        nodes = nodes.select(F.concat_ws("/", "path", "key").alias("path"), "value")
    is_text = F.schema_of_variant("value") == "STRING"
    return nodes.select(
        "path",
        F.when(~is_text, F.col("value").cast("double")).alias("number_value"),
        F.when(is_text, F.col("value").cast("string")).alias("text_value"),
    )
