"""Run user-supplied SQL against the five warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.scratch import materialize, drop_materialized
from tillstar.sources.parquet_tables import overwrite_table
from tillstar.warehouse.storage import StoredStar


def run_user_sql(
    spark: SparkSession, warehouse_dir: str, query: str, output_dir: str
) -> DataFrame:
    """Write the full query result to `result` in `output_dir`, preserving types, and return it.

    The result is materialized first, so a failed query leaves the previous result intact.
    """
    StoredStar(spark, warehouse_dir).register_views()
    result_df = materialize(spark.sql(query), "sql-result")
    stored_df = overwrite_table(result_df, f"{output_dir}/result")
    drop_materialized(result_df)
    return stored_df
