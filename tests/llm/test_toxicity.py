import pickle
import random
import tracemalloc

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm import queries, ragged
from tillstar.llm.factorization_machine import FactorizationMachine, TrainingConfig
from tillstar.llm.toxicity import ToxicityModel

# Synthetic terms: each slur is toxic when paired with one group and harmless with the other.
SLURS, GROUPS = ("grub", "vexy"), ("zorn", "quil")


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(6), []
    for doc_id in range(1200):
        slur, group = rng.randrange(2), rng.randrange(2)
        text = f"{generate_text(rng, 4)} {SLURS[slur].title()}, {generate_text(rng, 4)} {GROUPS[group]}!"
        rows.append((doc_id, text, int(slur == group)))
    return documents(spark, rows, "truth int")


def _labels(corpus):
    return corpus.filter("doc_id < 1000").selectExpr("doc_id", "truth AS toxic")


def _held_out_accuracy(model, corpus):
    scored = (
        corpus.filter("doc_id >= 1000").select("truth", model.score("text")).collect()
    )
    return np.mean([truth == (score >= 0.5) for truth, score in scored])


def test_learns_term_interactions_that_a_linear_model_misses(corpus):
    assert _held_out_accuracy(ToxicityModel.fit(corpus, _labels(corpus)), corpus) > 0.97
    linear_model = ToxicityModel.fit(
        corpus, _labels(corpus), training=TrainingConfig(factors=0)
    )
    assert _held_out_accuracy(linear_model, corpus) < 0.7


def test_learns_interaction_among_hundreds_of_more_frequent_terms(spark):
    # Synthetic data: 300 filler terms each appear in 70% of rows, each slur or group in 50%.
    rng, rows = random.Random(9), []
    fillers = [a + b + c for a in "bcdfghjklm" for b in "aeiou" for c in "nprstw"]
    for doc_id in range(-1000, 1400):
        slur, group = rng.randrange(2), rng.randrange(2)
        words = [word for word in fillers if rng.random() < 0.7]
        rows.append(
            (doc_id, " ".join([*words, SLURS[slur], GROUPS[group]]), int(slur == group))
        )
    corpus = documents(spark, rows, "truth int")
    assert _held_out_accuracy(ToxicityModel.fit(corpus, _labels(corpus)), corpus) > 0.97


def test_scores_edge_cases_and_long_texts_without_truncation(spark, corpus):
    dirty_labels = [(None, 1), (3, None), (4, 0), (4, 1), (77_777, 1)]
    labels_df = _labels(corpus).union(
        spark.createDataFrame(dirty_labels, "doc_id long, toxic int")
    )
    model = ToxicityModel.fit(corpus.union(corpus.limit(5)), labels_df)
    filler = "filler " * 300_000
    texts = [f"grub {filler} zorn", f"grub {filler} quil", *EDGE_CASE_TEXTS]
    docs_df = documents(spark, enumerate(texts))
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert scores[0] > 0.8 and scores[1] < 0.2 and scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores.values())
    filtered_df = model.drop_toxic(docs_df, threshold=0.8)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        x for x in scores if scores[x] < 0.8
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    baseline = ToxicityModel.fit(corpus, _labels(corpus), max_rows=200).machine
    repartitioned = ToxicityModel.fit(
        corpus.repartition(5), _labels(corpus), max_rows=200
    ).machine
    assert np.array_equal(baseline.parameters, repartitioned.parameters)
    assert not len(
        ToxicityModel.fit(corpus, _labels(corpus), max_terms=30).machine.terms
    )


def test_model_fit_without_labels_predicts_non_toxic(corpus):
    model = ToxicityModel.fit(corpus.limit(0), _labels(corpus).limit(0))
    assert corpus.select(model.score("text")).first()[0] == pytest.approx(0.25)
    assert model.drop_toxic(corpus.limit(0)).isEmpty()


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.toxic for row in rows if row.predicted]) > 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85


def test_fit_does_not_copy_training_data_and_produces_a_small_model():
    terms = np.tile(np.arange(0, 500_000, 1000, dtype=np.int32), 16_000)
    term_sets = ragged.to_list_array(terms, np.arange(0, len(terms) + 1, 500))
    tracemalloc.start()
    try:
        model = FactorizationMachine.fit(
            term_sets, np.arange(len(term_sets)) % 2, TrainingConfig(steps=3)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < terms.nbytes / 2
    assert len(model.terms) == 500 and len(pickle.dumps(model)) < 50_000
