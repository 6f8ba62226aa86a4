import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, rows_of
from tillstar.llm.min_cost_flow import FlowNetwork
from tillstar.llm.mixing import (
    mix_sources,
    repeating_weights,
    route_words,
    allocate_targets,
)

ARCS = st.tuples(
    st.integers(0, 3), st.integers(0, 3), st.integers(0, 2), st.integers(0, 5)
)


def _evaluate_flow(arcs, flows):
    """Return (value, -cost) of a flow from node 0 to node 3, or None if flow is not conserved."""
    balance = Counter()
    for (tail, head, _, _), flow in zip(arcs, flows):
        balance[tail] -= flow
        balance[head] += flow
    cost = sum(arc[3] * flow for arc, flow in zip(arcs, flows))
    return None if balance[1] or balance[2] else (balance[3], -cost)


@settings(deadline=None, max_examples=300)
@given(st.lists(ARCS, max_size=7))
def test_solver_finds_min_cost_max_flow(arcs):
    network = FlowNetwork()
    arc_ids = [network.add_arc(*arc) for arc in arcs]
    network.solve(0, 3)
    candidates = (
        _evaluate_flow(arcs, x) for x in product(*(range(arc[2] + 1) for arc in arcs))
    )
    assert _evaluate_flow(arcs, list(map(network.flow, arc_ids))) == max(
        filter(None, candidates)
    )


def test_redistributes_shortfall_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 890, None: 0}
    weights = repeating_weights(5, 2, 1)(list(sizes))
    assert weights == {"a": 5, "b": 2, "c": 1, None: 5}
    targets = allocate_targets(sizes, weights, Fraction(1000), 3)
    assert targets == {"a": 30, "b": 300, "c": 670, None: 0}


def test_routes_shared_text_to_minimize_repetition():
    flows = route_words(
        {("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 100, "b": 200}, 3
    )
    assert flows == {
        (("a",), "a"): 100,
        (("a", "b"), "a"): 0,
        (("a", "b"), "b"): 100,
        (("b",), "b"): 100,
    }


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["Z", "a", None]
    rows = [
        (n, generate_text(rng, rng.randint(1, 20)), rng.choice(sources))
        for n in range(900)
    ]
    rows += [(900, None, "a"), (901, "", "void"), (902, "x y", "tiny")]
    rows += [(None, "no id", "a"), rows[0]]
    return documents(spark, rows, "source string")


def test_mix_approximates_source_targets_and_is_deterministic(corpus, many_partitions):
    mixture = mix_sources(corpus, repeating_weights(5, 2, 1))
    rows = mixture.allocation().collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
    targets = {row.source: row.target for row in rows}
    assert len(rows) == corpus.count()
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert (targets["tiny"], sampled_words["tiny"], targets["void"]) == (6, 6, 0)
    assert all(
        abs(sampled_words[source] - target) <= 21 for source, target in targets.items()
    )

    mixed_df = mixture.documents()
    assert mixed_df.columns == corpus.columns
    expected_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    repartitioned_mixture = mix_sources(
        corpus.repartition(5), repeating_weights(5, 2, 1)
    )
    assert_same_rows(repartitioned_mixture.allocation(), map(tuple, rows))


def test_overlapping_sources_share_documents_without_duplicates(spark):
    memberships = [["a"], ["b", "a", "a"], ["b"], None]
    rows = [(n, "four words of text", memberships[n % 4]) for n in range(400)]
    docs = documents(spark, rows, "tags array<string>")
    mixture = mix_sources(docs, {"a": 2, "b": 3}, sources=F.col("tags"), volume=0.75)
    source_totals_df = mixture.allocation().groupBy("source").agg(F.sum("taken"))
    assert dict(rows_of(source_totals_df)) == {"a": 480, "b": 720, None: 0}
    sampled_ids = sorted(row.doc_id for row in mixture.documents().collect())
    assert sampled_ids == [n for n in range(400) if n % 4 != 3]


def test_counts_words_in_long_text_without_truncation(spark):
    docs = documents(spark, [(1, "word\u00a0on\v" * 200_000, "a")], "source string")
    row = mix_sources(docs, {"a": 1}).allocation().first()
    assert (row.size, row.taken) == (200_000, 200_000)


def test_empty_texts_respect_repetition_limit(spark):
    docs = documents(
        spark, [(n, "" if n else "word", "a") for n in range(50)], "source string"
    )
    assert {
        x.copies for x in mix_sources(docs, {"a": 1}, volume=9).allocation().collect()
    } == {3}


def test_empty_input_returns_empty_allocation(corpus):
    assert mix_sources(corpus.limit(0), {"a": 1}).allocation().isEmpty()


def test_raises_when_max_routes_exceeded(corpus):
    with pytest.raises(ValueError, match="max_routes"):
        mix_sources(corpus, {"a": 1}, max_routes=3)
