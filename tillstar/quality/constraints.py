"""Validate the star schema's key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import count_sum
from tillstar.schemas import RELATIONSHIPS, STAR_SCHEMAS

# A table's first column is its primary key. Every other column is required, except for these.
OPTIONAL_COLUMNS = {"dim_customers": ("email", "gender", "age")}

UNIQUE_COLUMNS = {"dim_channel": "channel_name", "fact_sales": "order_item_id"}


def _count_violations(
    df: DataFrame, table: str, rule: str, counts: Mapping[str, Column]
) -> DataFrame:
    """Count violations of one rule for each column in a single pass over `df`."""
    return (
        df.agg(*(count.alias(column) for column, count in counts.items()))
        .unpivot([], list(counts), "column_name", "violations")
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.lit(rule).alias("rule"),
            "violations",
        )
    )


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the violation count for each table, column and rule, including zero counts."""
    results = []
    for name, schema in STAR_SCHEMAS.items():
        key, *non_key_cols = schema.names
        key_violations = F.count("*") - F.count_distinct(key)
        results.append(
            _count_violations(tables[name], name, "primary_key", {key: key_violations})
        )
        required_cols = [
            c for c in non_key_cols if c not in OPTIONAL_COLUMNS.get(name, ())
        ]
        null_counts = {c: F.count_if(F.col(c).isNull()) for c in required_cols}
        results.append(_count_violations(tables[name], name, "not_null", null_counts))

    for name, column in UNIQUE_COLUMNS.items():
        duplicate_count = F.count(column) - F.count_distinct(column)
        results.append(
            _count_violations(tables[name], name, "unique", {column: duplicate_count})
        )

    for dimension, (column, key) in RELATIONSHIPS.items():
        fk_counts = (
            tables["fact_sales"]
            .filter(F.col(column).isNotNull())
            .groupBy(column)
            .count()
        )
        orphans = fk_counts.join(
            tables[dimension].select(F.col(key).alias(column)), column, "left_anti"
        )
        orphan_counts = {column: count_sum("count")}
        results.append(
            _count_violations(orphans, "fact_sales", "foreign_key", orphan_counts)
        )

    return reduce(DataFrame.unionByName, results)
