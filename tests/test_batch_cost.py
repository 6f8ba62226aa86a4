"""Test that a small micro-batch reads only a fraction of the historical data."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from tests.support import executed_plan
from tillstar.operators.joins import lookup_join
from tillstar.streaming.tables import CleanItems

NUM_ORDERS = 12_000


def _get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of rows each recent stage read from files, keyed by stage ID."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    num_jobs = sc.dagScheduler().numTotalJobs()
    jobs = filter(
        None, map(tracker.getJobInfo, range(max(num_jobs - 300, 0), num_jobs))
    )
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return {x: sc.statusStore().lastStageAttempt(x).inputRecords() for x in stage_ids}


@contextmanager
def reading_less_than(spark, limit: int):
    baseline = _get_input_rows_by_stage(spark)
    yield
    assert (
        0
        < sum(
            n
            for stage, n in _get_input_rows_by_stage(spark).items()
            if stage not in baseline
        )
        < limit
    )


def test_skew_join_optimization_applies_in_micro_batch(
    spark, data_root, tmp_path, nothing_is_small
):
    plans = []

    class HotProduct(CleanItems):
        def apply_batch(self, batch_df, version):
            skewed_key = F.when(F.hash("row_no") % 3 == 0, "hot").otherwise(
                F.col("product_id")
            )
            items_df = batch_df.withColumn("product_id", skewed_key).repartition(8)
            plans.append(
                executed_plan(
                    lookup_join(items_df, self.star.dim_products, "product_id", "left")
                )
            )

    HotProduct(spark, str(data_root / "sf0.01"), str(tmp_path)).catch_up()
    assert "skew=true" in plans[0]
