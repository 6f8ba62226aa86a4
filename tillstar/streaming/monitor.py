"""Daily data quality metrics for the order stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_iso_date
from tillstar.functions.text import is_one_of
from tillstar.rules import CHANNELS, ORDER_STATUSES
from tillstar.schemas import DATE, INT, LONG, schema_of
from tillstar.sources.keyed_table import KeyedTable
from tillstar.streaming.job import StreamJob

# A header loaded more than this many days after its order date is late.
ON_TIME_DAYS = 1

_COUNTERS_SCHEMA = schema_of(
    load_date=DATE,
    n_rows=LONG,
    off_list_channel=LONG,
    off_list_status=LONG,
    invalid_date=LONG,
    late_rows=LONG,
    max_lag_days=INT,
)


class QualityCounters(StreamJob):
    """Aggregates quality metrics by load date over all order headers, including duplicates.

    The state is only one row per day, so this uses Spark's built-in streaming aggregation.
    """

    output_mode = "update"

    @cached_property
    def _counters(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/counters", _COUNTERS_SCHEMA, ["load_date"]
        )

    def source(self) -> DataFrame:
        lag_days = F.col("lag")
        return (
            self.landed("orders_raw")
            .withColumn("load_date", F.col("loaded_at").cast(DATE))
            .withColumn("lag", F.datediff("load_date", parse_iso_date("order_date")))
            .groupBy("load_date")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(~is_one_of(F.col("channel"), CHANNELS)).alias(
                    "off_list_channel"
                ),
                F.count_if(~is_one_of(F.col("order_status"), ORDER_STATUSES)).alias(
                    "off_list_status"
                ),
                F.count_if(lag_days.isNull()).alias("invalid_date"),
                F.count_if(lag_days > ON_TIME_DAYS).alias("late_rows"),
                F.max(lag_days).alias("max_lag_days"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, version: int) -> None:
        self._counters.commit(version, batch_df)

    def read(self) -> DataFrame:
        return self._counters.read()
