"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, expected_rows
from tillstar import scratch
from tillstar.operators.dedupe import dedupe_by_key
from tillstar.operators.joins import lookup_join
from tillstar.queries.catalog import QUERIES
from tillstar.queries.inputs import open_star
from tillstar.reports.channels import channel_kpis
from tillstar.reports.orders import wide_lines
from tillstar.reports.trends import monthly_revenue
from tillstar.sources.exports import Exports, read_exports
from tillstar.warehouse.slicing import filter_registered_customers
from tillstar.warehouse.star import ExportStar
from tillstar.warehouse.storage import write_star


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_after_dimension_deduplication(spark, nothing_is_small, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    fact_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.nullif(key, F.lit(-1))
    )
    dim_df = spark.range(10_000).select(
        (F.col("id") % 5000).alias("key"), F.col("id").alias("n")
    )
    joined_df = lookup_join(fact_df, dedupe_by_key(dim_df, "key", ["n"]), "key", how)
    assert "skew=true" in executed_plan(joined_df.groupBy("key").agg(F.sum("id")))


@pytest.mark.parametrize(
    "report, hot_keys",
    [
        (monthly_revenue, {"product_id"}),
        (lambda star: star.fact_sales, {"product_id", "order_id"}),
        (
            lambda star: channel_kpis(filter_registered_customers(star)),
            {"product_id", "customer_id"},
        ),
        (wide_lines, {"product_id", "order_id", "customer_id"}),
    ],
)
def test_skew_join_applies_to_every_skewed_join_key(
    spark, data_root, nothing_is_small, report, hot_keys
):
    exports = read_exports(spark, str(data_root / "sf0.01"))

    def read_skewed_export(export: str):
        df = exports.read(export)
        for key in set(df.columns[1:]) & {"product_id", "order_id", "customer_id"}:
            is_hot = F.hash("row_no", F.lit(key)) % 3 == 0
            df = df.withColumn(
                key, F.when(is_hot, df.first()[key]).otherwise(F.col(key))
            )
        return df

    plan = executed_plan(report(ExportStar(Exports(spark, read_skewed_export))))
    assert set(re.findall(r"skew=true\) \[coalesce\((\w+)", plan)) == hot_keys


def test_partial_deduplication_runs_before_shuffle(spark, sample_shop):
    plan = executed_plan(QUERIES["dedupe_by_key"](spark, sample_shop))
    assert re.search(r"Exchange.*WindowGroupLimit [^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_revenue",
        "join_dimensions",
        "channel_top_products",
        "rfm_segments_quantile",
    ],
)
def test_plans_avoid_broadcast_cartesian_single_partition_and_python_udfs(
    spark, sample_shop, nothing_is_small, name
):
    plan = executed_plan(QUERIES[name](spark, sample_shop))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_build_fact_sales_scans_each_export_once(spark, sample_shop, nothing_is_small):
    assert (
        executed_plan(QUERIES["build_fact_sales"](spark, sample_shop)).count("FileScan")
        == 3
    )


def test_lines_are_aggregated_before_product_join(spark, sample_shop, nothing_is_small):
    plan = executed_plan(QUERIES["category_profitability"](spark, sample_shop))
    aggregate_subplan = plan[plan.index("HashAggregate(keys=[product_id") :]
    assert not re.search(r"Join \[coalesce\(product_id", aggregate_subplan)


def test_report_prunes_unused_columns(spark, sample_shop, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(QUERIES["cohort_activity"](spark, sample_shop))
    read_cols = set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )
    assert read_cols == {
        *("order_item_id", "order_id", "product_id", "row_no"),
        *("customer_id", "order_date", "order_status"),
    }


def test_scan_uses_partition_pruning_and_predicate_pushdown(
    spark, worked_shop, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    star = write_star(open_star(spark, worked_shop), str(tmp_path))
    date_range = (date(2024, 3, 2), date(2024, 3, 3))
    lines_df = star.scan_table(
        "fact_sales", ["order_item_id"], "customer_id = 'C2'", date_range
    )
    plan = executed_plan(lines_df)
    assert sorted(row[0] for row in lines_df.collect()) == ["I4", "I5"]
    assert re.search(r"PartitionFilters: \[[^\]]*order_month#\d+ >= 2024-03-01", plan)
    assert "EqualTo(customer_id,C2)" in plan


def test_stored_star_supports_column_and_partition_pruning(
    spark, worked_shop, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    star = write_star(open_star(spark, worked_shop), str(tmp_path))
    (read_schema,) = re.findall(
        r"ReadSchema: struct(<.*>)", executed_plan(monthly_revenue(star))
    )
    expected_cols = [
        "order_id",
        "order_date",
        "order_status",
        "sales_amount",
        "profit_amount",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_cols
    star.register_views()
    plan = executed_plan(
        spark.sql("SELECT * FROM fact_sales WHERE order_month = '2024-03-01'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*order_month#\d+ = 2024-03-01", plan)


def test_channel_kpis_aggregate_by_customer_before_semi_join(
    spark, sample_shop, nothing_is_small
):
    plan = executed_plan(QUERIES["channel_kpis"](spark, sample_shop))
    assert re.search(
        r"LeftSemi.*Aggregate\(keys=\[slice#\d+, customer_id", plan, re.DOTALL
    )


def test_duplicate_count_shuffles_only_row_numbers(spark, sample_shop):
    plan = executed_plan(QUERIES["inject_duplicates"](spark, sample_shop))
    shuffle_subplan = plan[plan.rindex("Exchange hashpartitioning(order_item_id") :]
    assert "Filter" in shuffle_subplan and "partial_count" not in shuffle_subplan


@pytest.mark.parametrize("name", ["build_fact_sales", "customer_revenue_concentration"])
def test_surrogate_keys_and_ranks_are_deterministic_after_shuffle_file_loss(
    spark, odd_shop, many_partitions, name
):
    result_df = QUERIES[name](spark, odd_shop)
    result_df.collect()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected_rows(odd_shop, name))


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    (file_path,) = scratch.materialize(
        spark.range(3, numPartitions=1), "probe"
    ).inputFiles()
    assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in file_path


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
