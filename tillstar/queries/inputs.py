"""Helpers for loading query inputs and resolving the output folder."""

from pyspark.sql import SparkSession

from tillstar.operators.dedupe import Dedupe, dedupe_by_key, dedupe_rare
from tillstar.plans import layout
from tillstar.scratch import create_scratch_folder
from tillstar.sources.exports import read_exports
from tillstar.warehouse.slicing import filter_registered_customers
from tillstar.warehouse.star import ExportStar, LoadStar, Star
from tillstar.warehouse.storage import write_star


def open_star(
    spark: SparkSession, data_dir: str, dedupe: Dedupe = dedupe_by_key
) -> ExportStar:
    """Build the star schema lazily over the raw exports in `data_dir`. No data is read yet."""
    return ExportStar(read_exports(spark, data_dir), dedupe=dedupe)


def open_dashboard_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the dashboard's star schema lazily, keeping only orders from registered customers."""
    return filter_registered_customers(open_star(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "output")


def prepare_warehouse(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Write the five star schema tables for a downstream job and return the output folder."""
    output = resolve_output_folder(spark, output)
    star = LoadStar(read_exports(spark, data_dir), dedupe=dedupe_rare)
    write_star(star, f"{output}/{layout.WAREHOUSE_DIR}")
    return output
