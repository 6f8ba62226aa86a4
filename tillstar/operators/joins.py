"""Many-to-one joins used for all fact-to-dimension lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.scratch import Store, materialize

# Maximum rows (64-bit words) in a broadcast Bloom filter. The false positive rate is about 1 in 50
# with six million keys, and 1 in 4 with twenty million.
FILTER_WORDS = 1 << 20
# A broadcast row with an id uses about as much memory as this many Bloom filter rows.
BLOOM_WORDS_PER_ROW = 4

# Maximum dimension rows that `skewed_lookup_join` broadcasts, and keys sampled per broadcast row.
POPULAR_ROWS = 250_000
SAMPLES_PER_HOT_KEY = 20


def lookup_join(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per key, allowing hot keys to be split across tasks.

    No broadcast is forced: dimensions grow with the data, so Spark broadcasts one only if its
    size is under the threshold, and shuffles otherwise.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly
    from the join's own shuffles and nothing downstream relies on them. A plain equi-join with a
    freshly deduplicated or aggregated dimension reuses that side's partitioning, which silently
    disables skew handling. Null-safe equality is planned on derived keys, which keeps it enabled.
    It also lets null keys, such as a missing category, match.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skewed_lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    store: Store = materialize,
) -> DataFrame:
    """Run an inner or left `lookup_join` to a narrow table, letting hot keys bypass the shuffle.

    A bounded subset of `dimension` is broadcast, and the remaining rows are joined as usual. The
    subset is chosen eagerly from a sample of the keys, which affects how a row is joined but never
    the result. Both tables are scanned more than once.
    """
    if dimension.count() <= POPULAR_ROWS:
        return lookup_join(df, F.broadcast(dimension), key, how)
    sample_size = POPULAR_ROWS * SAMPLES_PER_HOT_KEY
    sampled_keys = df.select(key).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    key_counts = sampled_keys.groupBy(key).agg(F.count("*").alias("_uses"))
    hot_keys = key_counts.orderBy(F.desc("_uses"), key).limit(POPULAR_ROWS).select(key)
    hot_dim = store(
        lookup_join(dimension, F.broadcast(hot_keys), key, "left_semi"), "popular"
    )
    hot_joined = lookup_join(
        df, F.broadcast(hot_dim.withColumn("_found", F.lit(True))), key, "left"
    )
    cold_joined = lookup_join(
        hot_joined.filter("_found IS NULL").select(*df.columns), dimension, key, how
    )
    return hot_joined.filter("_found").drop("_found").unionByName(cold_joined)


def _flag_possible_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `_possible` using a bounded Bloom filter. It is false only for keys not in `keys_df`."""
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(FILTER_WORDS))
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
        for bit_index in (
            F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12)
        )
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn("_possible", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in `keys_df`, plus false positives, without shuffling `df`."""
    return (
        _flag_possible_matches(df, keys_df, keys).filter("_possible").drop("_possible")
    )


def bloom_filter_rows_by_any_key(
    df: DataFrame, key_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `bloom_filter_rows`, but keep rows that may match on any of several keys, in one pass.

    `key_tables` maps each key column to a table of the values to match.
    """
    flagged = df.withColumn("_any", F.lit(False))
    for key, keys_df in key_tables.items():
        flagged = _flag_possible_matches(flagged, keys_df, [key])
        flagged = flagged.withColumn("_any", F.expr("_any OR _possible"))
    return flagged.filter("_any").select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key may be in `keys_df`, and those whose key definitely is not."""
    flagged = _flag_possible_matches(df, keys_df, [key])
    candidates = flagged.filter("_possible")
    unmatched = flagged.filter("NOT _possible")
    return candidates.drop("_possible"), unmatched.drop("_possible")


def sparse_lookup_join(
    df: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a `lookup_join` with a low match rate, letting unmatched rows bypass the shuffle.

    Both tables may be scanned more than once, so they should be materialized. `dimension` must be
    narrow: when it is no larger than a full Bloom filter, it is broadcast instead of the filter,
    which saves a left or anti join a second pass over `df`.
    """
    matches_only = how in ("inner", "left_semi")
    if not matches_only and dimension.count() * BLOOM_WORDS_PER_ROW <= FILTER_WORDS:
        return lookup_join(df, F.broadcast(dimension), key, how)
    candidates, unmatched = split_by_bloom_filter(df, dimension, key)
    joined = lookup_join(candidates, dimension, key, how)
    if matches_only:
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)
