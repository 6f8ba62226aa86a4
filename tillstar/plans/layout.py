"""Output directory layout. Each job reads the warehouse and writes to its own subdirectory."""

WAREHOUSE_DIR = "warehouse"
CLEAN_CSV_DIR = "clean_csv"
QUALITY_DIR = "quality"
QUARANTINE_DIR = "quarantine"
REPORTS_DIR = "reports"
SLICED_REPORTS_DIR = "sliced_reports"
EDA = "eda"
BI_EXPORT = "bi_export"
DASHBOARD_FILE = "dashboard/dashboard.json"
DASHBOARD_PAGE = "dashboard/dashboard.html"
RECONCILIATION = "reconciliation"
SQL_RESULTS = "sql_results"
SKETCHES = "sketches"
STREAMS = "streams"
MODELS = "models"
QUERY_RESULTS = "queries"
