"""Full load: build the warehouse, its CSV copies and a data quality report from raw exports."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.dedupe import dedupe_rare
from tillstar.plans import layout
from tillstar.quality.audit import cleaning_audit
from tillstar.rules import AS_OF
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sources.csv_exports import bad_records, csv_exports
from tillstar.sources.csv_tables import write_csv
from tillstar.sources.exports import Exports
from tillstar.sources.files import publishing
from tillstar.sources.markdown import write_markdown
from tillstar.sources.parquet_tables import overwrite_table, overwrite_tables
from tillstar.warehouse.star import ExportStar, LoadStar
from tillstar.warehouse.storage import StoredStar, build_model_manifest, write_star


def open_warehouse(spark: SparkSession, output_dir: str) -> StoredStar:
    """Open the star schema stored in `output_dir`, including all merged changes."""
    return StoredStar(spark, f"{output_dir}/{layout.WAREHOUSE_DIR}")


def _write_data_quality_report(
    source: ExportStar, star: StoredStar, folder: str
) -> DataFrame:
    """Write the cleaning audit and row counts as tables and Markdown; return the row counts."""
    builders = {
        "cleaning_audit": lambda: cleaning_audit(
            source.exports, star.lines, source.dedupe
        ),
        "row_counts": lambda: build_model_manifest(star.tables()),
    }
    tables = overwrite_tables(star.spark, builders, folder)
    sections = {
        "What cleaning removed, repaired and kept": sorted(
            tables["cleaning_audit"].collect()
        ),
        "Tables of the warehouse": sorted(tables["row_counts"].collect()),
    }
    write_markdown(
        star.spark, f"{folder}/report.md", f"Data quality as of {star.as_of}", sections
    )
    return tables["row_counts"]


def load_star_schema(
    exports: Exports, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the warehouse in `output_dir` and return the row counts and totals of its tables.

    The CSV copies and row counts are derived from the stored tables, not from the exports. A full
    load also overwrites previously merged changes, so corrections must be merged again afterwards.
    """
    spark = exports.spark
    csv_dir = f"{output_dir}/{layout.CLEAN_CSV_DIR}"
    quality_dir = f"{output_dir}/{layout.QUALITY_DIR}"
    # Memoize deduplication so the fact table and quality report share one scan for duplicate IDs.
    source = LoadStar(exports, as_of, dedupe=cache(dedupe_rare))
    with publishing(spark, csv_dir), publishing(spark, quality_dir):
        star = write_star(source, f"{output_dir}/{layout.WAREHOUSE_DIR}", exports)
        steps = [
            partial(_write_data_quality_report, source, star, quality_dir),
            partial(write_csv, spark, star.tables(), csv_dir),
        ]
        row_counts, _ = run_concurrently(spark, steps)
    return row_counts


def quarantine_csv_records(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Write CSV records that failed validation to the quarantine table and return them."""
    return overwrite_table(
        bad_records(validated_df), f"{output_dir}/{layout.QUARANTINE_DIR}/csv_records"
    )


def ingest_csv_records(validated_df: DataFrame, output_dir: str) -> Exports:
    """Parse validated CSV records once, quarantine invalid ones and return the rest as exports."""
    invalid_csv_text = F.when(F.isnotnull("reason"), F.col("csv_text"))
    validated_df = materialize(
        validated_df.withColumn("csv_text", invalid_csv_text), "csv-records"
    )
    quarantine_csv_records(validated_df, output_dir)
    return csv_exports(validated_df)


def load_star_from_csv(
    validated_df: DataFrame, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full load from validated CSV records and return each table's row count and totals."""
    return load_star_schema(
        ingest_csv_records(validated_df, output_dir), output_dir, as_of
    )
