"""Build a retail sales warehouse from raw order exports, and run its reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import bi_export, dashboard, eda, incremental, layout, load, refresh
from tillstar.plans.standard_reports import run_sql_reports
from tillstar.plans.user_sql import run_user_sql
from tillstar.quality.constraints import check_constraints
from tillstar.queries.catalog import QUERIES
from tillstar.queries.streams import STREAM_JOBS
from tillstar.reports.catalog import REPORTS, run_report
from tillstar.rules import AS_OF, COMPANY
from tillstar.schemas import EXPORT_SCHEMAS
from tillstar.session import build_session
from tillstar.sources.csv_exports import check_csv_records
from tillstar.sources.csv_files import check_csv_files, check_csv_texts
from tillstar.sources.exports import Exports, read_exports, read_raw
from tillstar.sources.parquet_tables import overwrite_table

Options = argparse.Namespace

# Number of rows printed as a preview. Commands still write their full results.
PREVIEW_ROWS = 60

_FILTER_OPTIONS = ("dates", "regions", "channels", "categories", "brands")

_ARGUMENTS = {
    "--input": {"required": True, "help": "folder of the raw exports"},
    "--output": {
        "required": True,
        "help": "folder of the warehouse and everything made from it",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": AS_OF,
        "help": "anchor of age and recency",
    },
    "--format": {
        "choices": ["parquet", "csv", "csv-records", "csv-texts"],
        "default": "parquet",
    },
    "--company": {"default": COMPANY, "help": "name shown on the dashboard"},
    "--template": {"help": "HTML page to embed the dashboard's document in"},
    "--conf": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "Spark setting; repeatable",
    },
    "--every": {
        "help": "keep running at this interval, like '1 minute', instead of catching up"
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "first and last order date",
    },
    "--regions": {"nargs": "+", "help": "only the customers of these regions"},
    "--channels": {"nargs": "+", "help": "only these sales channels"},
    "--categories": {"nargs": "+", "help": "only the products of these categories"},
    "--brands": {"nargs": "+", "help": "only the products of these brands"},
    "--result": {"help": "folder for the result; by default under the output folder"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of %(choices)s"},
    "statement": {"help": "Spark SQL over the five tables"},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the names that `list` prints",
    },
}


def _read_exports(spark: SparkSession, options: Options) -> Exports:
    if options.format == "parquet":
        return read_exports(spark, options.input)
    if options.format == "csv":
        paths = {
            export: f"{options.input}/{export}_raw.csv" for export in EXPORT_SCHEMAS
        }
        checked_records = check_csv_files(spark, paths)
    elif options.format == "csv-texts":
        checked_records = check_csv_texts(
            read_raw(spark, options.input, "export_files")
        )
    else:
        checked_records = check_csv_records(
            read_raw(spark, options.input, "export_records")
        )
    return load.ingest_csv_records(checked_records, options.output)


def _run_load(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the warehouse, its CSV copies and the quality report."""
    return load.load_star_schema(
        _read_exports(spark, options), options.output, options.as_of
    )


def _run_check(spark: SparkSession, options: Options) -> DataFrame:
    """Count key and not-null constraint violations in the warehouse."""
    return check_constraints(load.open_warehouse(spark, options.output).tables())


def _run_reports(spark: SparkSession, options: Options) -> DataFrame:
    """Write the eleven standard reports from the warehouse."""
    return run_sql_reports(spark, options.output)


def _run_report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a single report on the warehouse, with optional filters, and write its result."""
    star = load.open_warehouse(spark, options.output)
    filters = {name: getattr(options, name) for name in _FILTER_OPTIONS}
    path = f"{options.output}/{layout.SLICED_REPORTS_DIR}/{options.report}"
    return overwrite_table(run_report(options.report, star, **filters), path)


def _run_eda(spark: SparkSession, options: Options) -> DataFrame:
    """Write the exploratory data analysis report from the warehouse."""
    return eda.eda_report(spark, options.output)


def _run_bi_export(spark: SparkSession, options: Options) -> DataFrame:
    """Export the warehouse as CSV for a BI tool."""
    bi_export.export_bi_model(spark, options.output)
    return bi_export.read_bi_table(spark, options.output, "model_overview")


def _run_dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Write the dashboard JSON from the warehouse, plus an HTML page if a template is given."""
    payload_df = dashboard.dashboard_payload(spark, options.output, options.company)
    if options.template:
        dashboard.dashboard_page(spark, options.output, options.template)
    return payload_df


def _run_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Run load, eda, bi-export and dashboard, and reconcile their totals."""
    exports = _read_exports(spark, options)
    return refresh.refresh_all_outputs(
        exports, options.output, options.as_of, options.company
    )


def _run_outputs(spark: SparkSession, options: Options) -> DataFrame:
    """Run eda, bi-export and dashboard on the existing warehouse, and reconcile their totals."""
    return refresh.refresh_outputs(spark, options.output, options.company)


def _run_merge(spark: SparkSession, options: Options) -> None:
    """Merge newly landed export files into the warehouse."""
    incremental.incremental_fact_load(spark, options.input, options.output)


def _run_correct(spark: SparkSession, options: Options) -> None:
    """Merge newly landed order header updates into the warehouse."""
    incremental.merge_order_updates(spark, options.input, options.output)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job."""
    job_dir = f"{options.output}/{layout.STREAMS}/{options.job}"
    STREAM_JOBS[options.job](spark, options.input, job_dir).start(
        options.every
    ).awaitTermination()


def _run_sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a SQL query on the warehouse and write its full result."""
    result_dir = options.result or f"{options.output}/{layout.SQL_RESULTS}"
    return run_user_sql(
        spark, f"{options.output}/{layout.WAREHOUSE_DIR}", options.statement, result_dir
    )


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query directly on the raw exports and write its result."""
    query = QUERIES[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = query(
        spark, options.input, *([options.output] if accepts_output else [])
    )
    return overwrite_table(
        result_df, f"{options.output}/{layout.QUERY_RESULTS}/{options.name}"
    )


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Options], DataFrame | None], list[str]]
] = {
    "load": (_run_load, ["--input", "--output", "--as-of", "--format"]),
    "check": (_run_check, ["--output"]),
    "reports": (_run_reports, ["--output"]),
    "report": (
        _run_report,
        ["report", "--output", *(f"--{name}" for name in _FILTER_OPTIONS)],
    ),
    "eda": (_run_eda, ["--output"]),
    "bi-export": (_run_bi_export, ["--output"]),
    "dashboard": (_run_dashboard, ["--output", "--company", "--template"]),
    "refresh": (
        _run_refresh,
        ["--input", "--output", "--as-of", "--format", "--company"],
    ),
    "outputs": (_run_outputs, ["--output", "--company"]),
    "merge": (_run_merge, ["--input", "--output"]),
    "correct": (_run_correct, ["--input", "--output"]),
    "stream": (_run_stream, ["job", "--input", "--output", "--every"]),
    "sql": (_run_sql, ["statement", "--output", "--result"]),
    "query": (_run_query, ["name", "--input", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in [*arguments, "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig()
    logging.getLogger("tillstar").setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.command]
    settings = dict(setting.split("=", 1) for setting in options.conf or ())
    result_df = handler(build_session(settings=settings), options)
    if result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=50)
