"""Column-level profiling of raw exports before cleaning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillstar.functions.text import is_padded
from tillstar.schemas import EXPORT_SCHEMAS, TEXT
from tillstar.sources.exports import Exports


def _profile_column(field: StructField) -> Column:
    value = F.col(field.name)
    text = value if field.dataType == TEXT else F.lit(None).cast(TEXT)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(text == "").alias("n_empty"),
        F.count_if(is_padded(text)).alias("n_padded"),
        F.max(F.length(text)).alias("max_length"),
        F.min(value).cast(TEXT).alias("lowest"),
        F.max(value).cast(TEXT).alias("highest"),
    )


def profile_exports(exports: Exports) -> DataFrame:
    """Return null, empty and padded value counts and the value range for each exported column.

    This surfaces new data quality issues before they reach a report. Each export is scanned once
    and no input rows are shuffled.
    """
    profiles = (
        exports.read(export)
        .agg(F.array(*map(_profile_column, schema)).alias("columns"))
        .select(F.lit(export).alias("export_name"), F.inline("columns"))
        for export, schema in EXPORT_SCHEMAS.items()
    )
    return reduce(DataFrame.unionByName, profiles)
