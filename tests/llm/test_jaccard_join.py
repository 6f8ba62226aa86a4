import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from tillstar.llm import size_aware_join
from tillstar.llm.jaccard_join import (
    SimilarityConfig,
    near_duplicate_groups,
    similar_pairs,
)
from tillstar.llm.shingles import shingle_sets
from tillstar.llm.size_aware_join import SizeAwareJoin


def _shingles(text, size=5):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def _expected_similar_pairs(sets, threshold=Fraction(4, 5)):
    valid_sets = [
        (set_id, items) for set_id, items in sets if items and set_id is not None
    ]
    pairs = combinations(valid_sets, 2)
    return [(a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)]


def _expected_component_roots(edges):
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@settings(deadline=None)
@given(
    st.lists(st.text("aAb\x00É \n", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed = shingle_sets(
        pa.array(["skipped", *texts], pa.large_string())[1:], size
    ).to_pylist()
    unhashed = [_shingles(text, size) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def _create_sets_df(spark, sets):
    rows = [(set_id, sorted(items)) for set_id, items in sets]
    return (
        spark.createDataFrame(rows, "set_id long, elements array<long>")
        .coalesce(2)
        .cache()
    )


@pytest.fixture(scope="module")
def families():
    """Build sets of varied sizes from a small universe, with pairs above and below the thresholds."""
    rng, sets = random.Random(4), []
    for size in [1, 2, 3, 4, 5, 8, 10, 15, 20, 30, 45] * 2:
        items = set(rng.sample(range(70), size))
        for _ in range(10):
            items ^= set(
                rng.sample(sorted(items) + rng.sample(range(70), 3), 1 + size // 12)
            )
            sets.append(frozenset(items))
    return list(enumerate(filter(None, sets)))


@pytest.mark.parametrize(
    ("threshold", "boundary"), [("4/5", 0), ("4/5", 12), ("4/5", 999), ("1/3", 6)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, families, monkeypatch, threshold, boundary
):
    monkeypatch.setattr(size_aware_join, "SLICE_POSTINGS", 3)
    join = SizeAwareJoin.prepare(
        _create_sets_df(spark, families), Fraction(threshold), boundary
    )
    assert_same_rows(
        join.links(), _expected_similar_pairs(families, Fraction(threshold))
    )


def test_spanning_links_preserve_connected_components(spark, families, monkeypatch):
    monkeypatch.setattr(size_aware_join, "SLICE_POSTINGS", 3)
    edges_df = SizeAwareJoin.prepare(
        _create_sets_df(spark, families), Fraction(4, 5), 12
    ).spanning_links()
    assert _expected_component_roots(edges_df.collect()) == _expected_component_roots(
        _expected_similar_pairs(families)
    )


def test_connects_near_duplicates_without_enumerating_all_pairs(spark):
    sets = [(n, {*range(20), 1000 + n}) for n in range(3000)]
    sets += [(5000 + n, set(range(10_000 + n, 10_400 + n))) for n in range(2)]
    join = SizeAwareJoin.prepare(_create_sets_df(spark, sets), Fraction(4, 5))
    assert join.boundary == 21
    assert join.spanning_links().count() == 3000


def test_prunes_postings_without_cross_group_candidates(spark):
    group_postings = [
        (list_id, n, 0, 100, 125) for list_id in (1, 2, 3) for n in range(50)
    ]
    out_of_range_posting = (1, 900, 900, 100, 99)
    in_range_posting = (2, 901, 901, 100, 100)
    postings_df = spark.createDataFrame(
        [*group_postings, out_of_range_posting, in_range_posting],
        "list long, set_id long, group long, size long, reach long",
    )
    active_df = size_aware_join._filter_active_postings(postings_df).select(
        "list", "set_id"
    )
    assert_same_rows(active_df, [(2, n) for n in (*range(50), 901)])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    texts = EDGE_CASE_TEXTS * 2
    for length in (1, 4, 5, 8, 9, 30, 44, 45, 120, 30_000):
        words = generate_text(rng, length).split()
        texts += [" ".join(words), "\n ".join(words).upper(), " ".join(words[:-1])]
        for _ in range(3 if length < 1000 else 0):
            words[rng.randrange(length)] = "changed"
            texts.append(" ".join(words))
    texts += [f"{passage} {generate_text(rng, n)}" for n in range(0, 40, 2)] + [
        "Été",
        "été",
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        (900, "one text"),
        (900, "one text"),
        (900, generate_text(rng, 99)),
        (901, "ONE text"),
    ]
    return [*enumerate(texts), (None, passage), *duplicate_id_rows]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    sets = [(doc_id, _shingles(text)) for doc_id, text in rows]
    roots = _expected_component_roots(_expected_similar_pairs(sets))
    expected = [
        (doc_id, len(items), roots.get(doc_id, doc_id)) for doc_id, items in sets
    ]
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_similar_pairs_and_duplicates_cover_all_matches(spark, rows):
    sets = [(doc_id, _shingles(text, 3)) for doc_id, text in rows if doc_id is not None]
    canonical_ids = {items: doc_id for doc_id, items in reversed(sets) if items}
    pairs_df, duplicates_df = similar_pairs(
        documents(spark, rows), SimilarityConfig(words=3, threshold=0.75)
    )
    distinct_sets = sorted(
        ((doc_id, items) for items, doc_id in canonical_ids.items()), key=lambda x: x[0]
    )
    assert_same_rows(pairs_df, _expected_similar_pairs(distinct_sets, Fraction(3, 4)))
    assert_same_rows(
        duplicates_df,
        {
            (x, canonical_ids[items])
            for x, items in sets
            if canonical_ids.get(items, x) != x
        },
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
