import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows
from tillstar.llm import bit_slices
from tillstar.llm.top_k import BitSlicedIndex

INT64_LIMIT = 2**63


def _clamp(value):
    return max(-INT64_LIMIT, min(INT64_LIMIT - 1, value))


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.sampled_from([1, 3, 40, 2**20, 2**62]),
)
def test_bit_sliced_scores_and_top_k_match_exact_arithmetic(
    seed, n_rows, max_abs_value
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs_value, max_abs_value + 1, (n, 3)) for n in (n_rows, 4)
    )
    exact_scores = queries.astype(object) @ vectors.T.astype(object)
    scores = bit_slices.inner_products(
        bit_slices.slice_columns(vectors.T), queries, abs(exact_scores).max()
    )
    query_indices, row_indices = bit_slices.top_rows(
        scores, bit_slices.pack_bitmaps(np.ones(exact_scores.shape)), 5
    )
    expected = [
        (query, row, _clamp(query_scores[row]))
        for query, query_scores in enumerate(exact_scores)
        for row in sorted(
            sorted(range(n_rows), key=lambda row: -_clamp(query_scores[row]))[:5]
        )
    ]
    assert (
        list(
            zip(
                query_indices,
                row_indices,
                bit_slices.decode_scores(scores, query_indices, row_indices),
            )
        )
        == expected
    )


def _create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def _brute_force_top_k(rows, k, skip_own_id):
    valid_vectors = {}
    for vec_id, vector in rows:
        if None not in (vec_id, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            quantized = [_clamp(math.floor(64 * x)) for x in vector]
            valid_vectors[vec_id] = min(quantized, valid_vectors.get(vec_id, quantized))
    for query_id in (x for x in valid_vectors if x % 10 == 0):
        candidates = sorted(
            (
                -_clamp(sum(a * b for a, b in zip(valid_vectors[query_id], vector))),
                candidate_id,
            )
            for candidate_id, vector in valid_vectors.items()
            if candidate_id != query_id or not skip_own_id
        )
        for rank, (negated_score, candidate_id) in enumerate(candidates[:k], start=1):
            yield query_id, rank, candidate_id, -negated_score


@pytest.mark.parametrize(("k", "skip_own_id"), [(7, True), (1000, False)])
def test_search_matches_brute_force_across_blocks(spark, k, skip_own_id):
    rng = random.Random(3)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(6)]) for n in range(-20, 200)]
    rows += [(n, [0.5] * 6) for n in range(200, 320)]
    rows += [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [1.0]),
    ]
    rows += [(440, []), (450, [0.25] * 9), (460, [1e30, -2.0]), rows[0], (0, [-9.0])]
    vectors_df = _create_vectors_df(spark, rows)
    actual_df = BitSlicedIndex.build(vectors_df, block_rows=100).search(
        vectors_df.filter("vec_id % 10 = 0"), k, skip_own_id=skip_own_id, block_rows=16
    )
    assert_same_rows(actual_df, _brute_force_top_k(rows, k, skip_own_id))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = _create_vectors_df(spark, rows)
    assert BitSlicedIndex.build(vectors_df).search(vectors_df, 3).collect() == []
