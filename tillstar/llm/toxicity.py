"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their stems. The model learns term weights and pairwise
interactions, so it can learn that a harsh word is toxic alongside the name of a group and harmless
elsewhere. Spark draws a bounded training sample and extracts its terms. Scoring uses the full text
of each document and requires no shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm import ragged
from tillstar.llm.factorization_machine import FactorizationMachine, TrainingConfig
from tillstar.llm.shipping import prepare_executors
from tillstar.llm.tables import store
from tillstar.llm.words import as_strings, letter_runs, worker_cache
from tillstar.scratch import drop_materialized

HASH_BITS = 22
# Prefix stems let inflected and compound forms of a word share learned weights.
STEM_LENGTHS = (3, 5)
DEFAULT_THRESHOLD = 0.3


def _hash_word_terms(word: str) -> list[int]:
    terms = []
    for token in letter_runs(word):
        terms += [
            token,
            *(f"{token[:length]}-" for length in STEM_LENGTHS if len(token) > length),
        ]
    return [zlib.crc32(term.encode()) >> (32 - HASH_BITS) for term in terms]


def _hash_word_terms_batch(words: pa.Array) -> pa.ListArray:
    return ragged.to_int_list_array(
        [_hash_word_terms(word) for word in as_strings(words)]
    )


def _as_sets(lists: pa.ListArray) -> pa.ListArray:
    return ragged.distinct_sorted(lists.flatten().to_numpy(), ragged.get_offsets(lists))


def _term_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in ragged.iter_text_chunks(batches):
        yield _as_sets(worker_cache(_hash_word_terms_batch).ids_of(texts))


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_terms: int, seed: int
) -> pa.RecordBatch:
    """Collect labelled documents in seeded hash order, up to `max_rows` and `max_terms`."""
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    examples = store(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "toxic",
            F.arrow_udf(_term_sets, "array<int>")("text").alias("terms"),
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("terms").alias("terms")),
        "examples",
    )
    cumulative_terms = F.sum(F.size("terms")).over(Window.orderBy(*sample_order))
    within_budget = examples.select(
        "doc_id", (cumulative_terms <= max_terms).alias("fits")
    ).filter("fits")
    sample = examples.join(F.broadcast(within_budget), "doc_id", "left_semi").toArrow()
    drop_materialized(examples)
    # Release each copy's memory before making the next; Arrow's allocator would otherwise defer it.
    pool = pa.default_memory_pool()
    sample = pa.record_batch(
        [x.combine_chunks() for x in sample.columns], sample.column_names
    )
    pool.release_unused()
    sample = sample.sort_by("doc_id")
    pool.release_unused()
    return sample


@dataclass(eq=False)
class _Scorer:
    machine: FactorizationMachine

    def _rows_of_words(self, words: pa.Array) -> pa.ListArray:
        return self.machine.rows_of(_hash_word_terms_batch(words))

    def score(self, texts: pa.Array) -> pa.Array:
        row_indices = worker_cache(self._rows_of_words).ids_of(texts)
        return pa.array(self.machine.probabilities(_as_sets(row_indices)))


class ToxicityModel:
    """A fitted model broadcast to the executors. `HASH_BITS` bounds its size for any corpus."""

    def __init__(self, spark: SparkSession, machine: FactorizationMachine):
        prepare_executors(spark)
        self.machine = machine
        self._scorer = spark.sparkContext.broadcast(_Scorer(machine))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 20_000,
        max_terms: int = 12_000_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the texts in `docs`, using `labels` with columns `doc_id` and `toxic` (0 or 1).

        The model is fitted on a seeded sample of at most `max_rows` labelled documents and at most
        `max_terms` terms in total. Results are deterministic regardless of partitioning.

        Rows with a missing id or label are ignored. A duplicate id counts once, and is toxic if
        any of its labels is 1. With no labelled rows, every text scores 0.25.
        """
        prepare_executors(docs.sparkSession)
        sample = _training_sample(docs, labels, max_rows, max_terms, training.seed)
        term_sets = sample["terms"]
        targets = sample["toxic"].to_numpy()
        return cls(
            docs.sparkSession, FactorizationMachine.fit(term_sets, targets, training)
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, computed from the full text independently of other rows.

        Null or empty texts, and texts with no known terms, get the bias-only score.
        """
        scorer = self._scorer

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(scorer.value.score, ragged.iter_text_chunks(batches))

        return toxicity(text)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Keep rows whose text scores below `threshold`, preserving all columns."""
        return docs.filter(self.score("text") < threshold)
