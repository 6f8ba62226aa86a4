"""Inject defects and duplicates into full-size tables to test deduplication and cleaning rules.

Sampling hashes the seed and row values, so it is deterministic regardless of storage layout.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.chance import uniform
from tillstar.operators.expand import repeat_rows
from tillstar.operators.joins import lookup_join
from tillstar.scratch import materialize


@dataclass(frozen=True)
class Defect:
    """A rule that corrupts a fraction `rate` of rows. `changes` maps columns to transformations.

    Rules in the same `family` are mutually exclusive. All others are sampled independently.
    """

    name: str
    rate: float
    changes: Mapping[str, Callable[[Column], Column]]
    family: str | None = None


def _set_null(_: Column) -> Column:
    return F.lit(None)


def _pad(text: Column) -> Column:
    return F.concat(F.lit("  "), text, F.lit(" "))


# Known data quality issues in the order system's exports, at their typical rates.
CUSTOMER_DEFECTS = (
    Defect(
        "upper_names",
        0.06,
        {"first_name": F.upper, "last_name": F.upper},
        family="name",
    ),
    Defect(
        "padded_name", 0.04, {"first_name": _pad, "last_name": F.lower}, family="name"
    ),
    Defect("blank_email", 0.02, {"email": lambda _: F.lit("")}),
    Defect(
        "null_geography",
        0.015,
        {"city": _set_null, "state": _set_null, "region": _set_null},
    ),
    Defect("upper_gender", 0.01, {"gender": F.upper}),
)
ORDER_DEFECTS = (
    Defect("upper_channel", 0.025, {"channel": F.upper}, family="channel"),
    Defect("lower_channel", 0.025, {"channel": F.lower}, family="channel"),
)
ITEM_DEFECTS = (
    Defect("negated_quantity", 0.003, {"quantity": F.negative}),
    Defect("null_discount", 0.02, {"discount_pct": _set_null}),
)


def inject_defects(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Apply each defect to rows sampled by `key` and add a flag column named after the defect."""
    cumulative_rates: dict[str, float] = defaultdict(float)
    for defect in defects:
        family = defect.family or defect.name
        start = cumulative_rates[family]
        end = cumulative_rates[family] + defect.rate
        if defect.rate < 0 or end > 1 + 1e-9:
            raise ValueError(f"the rates of {family!r} must add up to between 0 and 1")
        cumulative_rates[family] = end
        random_value = uniform(seed, family, key)
        is_sampled = (random_value >= start) & (random_value < end)
        corrupted_cols = {
            column: F.when(is_sampled, corrupt(F.col(column))).otherwise(F.col(column))
            for column, corrupt in defect.changes.items()
        }
        df = df.withColumns({**corrupted_cols, defect.name: is_sampled})
    return df


def inject_duplicates(
    df: DataFrame, fraction: float, seed: int, identity: Sequence[str] | None = None
) -> DataFrame:
    """Duplicate each row with probability `fraction`, flagging the added rows with `is_copy`.

    Identical rows have the same hash, so per-row sampling would copy all or none of them. Instead,
    their expected number of copies is stochastically rounded using one shared random value.
    `identity` lists columns whose values match only for identical rows. Only these columns are
    shuffled to count existing duplicates.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    identity = list(identity or df.columns)
    group_size = F.coalesce("_alike", F.lit(1))
    n_copies = F.floor(group_size * fraction + uniform(seed, "copy", *identity))
    counts = df.groupBy(*identity).agg(F.count("*").alias("_alike"))
    duplicate_counts = materialize(
        counts.filter((group_size > 1) & (n_copies > 0)), "repeated-rows"
    )
    sampled_df = (
        lookup_join(df, duplicate_counts, identity, "left")
        .select(*df.columns, n_copies.alias("_copies"))
        .filter("_copies > 0")
        .distinct()
    )
    copies = repeat_rows(sampled_df, "_copies").select(
        *df.columns, F.lit(True).alias("is_copy")
    )
    return df.withColumn("is_copy", F.lit(False)).unionByName(copies)
