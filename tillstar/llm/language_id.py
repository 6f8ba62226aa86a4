"""Word-based language identification with character n-gram backoff for unseen words.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word seen in any language is scored by its log frequency in each. An
out-of-vocabulary (OOV) word gets the mean score of its longest n-grams seen in any language. A
text's score is the sum of its word scores.

Spark counts every word in the training data, and the full model is stored as a table. Common words
are scored map-side from a broadcast variable; only the remaining words are joined to the table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import ragged
from tillstar.llm.shipping import prepare_executors
from tillstar.llm.tables import store
from tillstar.llm.words import as_strings, split_words, letter_runs
from tillstar.operators.joins import lookup_join
from tillstar.scratch import drop_materialized

UNDETERMINED = "und"

# The `order` value for whole-word features. An n-gram has order n.
_WORD_FEATURE_ORDER = 0
# Longer words are looked up in the table, which bounds the broadcast size in bytes.
MAX_WORD_LENGTH = 64


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of each word occurrence, and per-text offsets."""
    tokens = split_words(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    runs = pa.array(
        map(letter_runs, as_strings(encoded_tokens.dictionary)), pa.list_(pa.string())
    )
    words = runs.flatten().dictionary_encode()
    ids_by_token = ragged.to_list_array(words.indices, ragged.get_offsets(runs)).take(
        encoded_tokens.indices
    )
    offsets = ragged.get_offsets(ids_by_token)[ragged.get_offsets(tokens)]
    return words.dictionary, ids_by_token.flatten().to_numpy(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in ragged.iter_text_chunks(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                words, word_ids, _ = _tokenize_words(texts)
                columns = [pa.repeat(lang, len(words)), words, np.bincount(word_ids)]
                yield pa.record_batch(columns, ["lang", "feature", "uses"])


def _explode_ngrams(words: DataFrame, min_order: int, max_order: int) -> DataFrame:
    """Pad each `feature` with a space on both sides and explode it into n-grams with an `order`."""
    return (
        words.withColumn("letters", F.expr("split(concat(' ', feature, ' '), '')"))
        .selectExpr("*", f"explode(sequence({min_order}, {max_order})) AS `order`")
        .filter("`order` <= size(letters)")
        .selectExpr("*", "explode(sequence(1, size(letters) - `order` + 1)) AS at")
        .withColumn("feature", F.expr("array_join(slice(letters, at, `order`), '')"))
        .drop("letters", "at")
    )


def _feature_counts(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Union the word counts with the character n-gram counts derived from them."""
    ngram_counts = (
        _explode_ngrams(word_counts, 1, max_order)
        .groupBy("lang", "order", "feature")
        .agg(F.sum("uses").alias("uses"))
        .filter("feature != ' '")
    )
    return word_counts.withColumn("order", F.lit(_WORD_FEATURE_ORDER)).unionByName(
        ngram_counts
    )


def _gains(frequencies: DataFrame, languages: list[str]) -> DataFrame:
    """Compute each feature's `gains`: per-language log frequency relative to an unseen feature."""
    unseen_frequency = (frequencies.agg(F.min("frequency")).first()[0] or 1) / 3
    gain = F.log(F.col("frequency") / unseen_frequency)
    by_language = (
        F.max(F.when(F.col("lang") == lang, gain).otherwise(0)) for lang in languages
    )
    gains = F.array(*by_language).cast("array<float>")
    return frequencies.groupBy("order", "feature").agg(gains.alias("gains"))


def _word_key() -> Column:
    """Build a join key from `feature`, hashing long words since every n-gram row repeats it."""
    is_long = F.length("feature") > MAX_WORD_LENGTH
    digest = F.concat(F.lit("#"), F.sha2("feature", 256))
    return F.when(is_long, digest).otherwise(F.col("feature")).alias("word")


@dataclass(frozen=True)
class _CommonWords:
    """Lookup table of common `words`. `gains` has one row per language and one column per word."""

    words: pa.Array
    gains: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's total `gains` from common words and counts of its `other` words."""
        words, word_ids, offsets = _tokenize_words(texts)
        columns = pc.index_in(words, self.words).fill_null(-1).to_numpy()[word_ids]
        known = np.flatnonzero(columns >= 0)
        missing = np.flatnonzero(columns < 0)
        columns = columns[known]
        known_offsets = np.searchsorted(known, offsets)
        totals = np.zeros((len(texts), len(self.gains)))
        for lang_index, row in enumerate(self.gains):
            totals[:, lang_index] = ragged.row_sums(
                row[columns].astype(np.float64), known_offsets
            )

        row_indices = np.arange(len(texts) + 1)
        vocab_size = max(len(words), 1)
        text_ids = np.searchsorted(offsets, missing, side="right") - 1
        pair_keys, counts = np.unique(
            text_ids * vocab_size + word_ids[missing], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [words.take(pair_keys % vocab_size), counts], ["feature", "uses"]
        )
        fields = [
            ragged.to_list_array(totals.ravel(), row_indices * len(self.gains)),
            ragged.to_list_array(
                rare_words, np.searchsorted(pair_keys, row_indices * vocab_size)
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["gains", "other"])


def _common_words(gains: DataFrame, n_languages: int, max_entries: int) -> _CommonWords:
    entries = (
        gains.filter(
            (F.col("order") == _WORD_FEATURE_ORDER)
            & (F.length("feature") <= MAX_WORD_LENGTH)
        )
        .orderBy(F.array_max("gains").desc(), "feature")
        .limit(max_entries)
        .toArrow()
    )
    by_word = entries["gains"].combine_chunks().flatten().to_numpy()
    by_language = by_word.reshape(len(entries), n_languages).T.copy()
    return _CommonWords(entries["feature"].combine_chunks(), by_language)


class LanguageModel:
    """A materialized table of word and n-gram frequencies, with the most common words broadcast."""

    def __init__(
        self, gains: DataFrame, languages: list[str], max_order: int, max_entries: int
    ):
        self.languages = languages
        self._gains = gains
        self._max_order = max_order
        common_words = _common_words(gains, len(languages), max_entries)
        self._common = gains.sparkSession.sparkContext.broadcast(common_words)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_order: int = 5,
        max_entries: int = 300_000,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Count the words and n-grams in `text` by `lang`, without truncation or pruning.

        The `max_entries` most common words are also broadcast, an optimization that does not
        affect results. Together with `max_languages`, this bounds the broadcast size. Exceeding
        `max_languages` raises ValueError. A feature unseen in a language is smoothed to a third
        of the lowest observed frequency.

        Rows with a null language or no letters are ignored. Duplicate rows are all counted.
        """
        prepare_executors(docs.sparkSession)
        labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
        word_counts = labelled.mapInArrow(
            _count_words, "lang string, feature string, uses long"
        )
        word_counts = store(
            word_counts.groupBy("lang", "feature").agg(F.sum("uses").alias("uses")),
            "words",
        )
        feature_counts = store(_feature_counts(word_counts, max_order), "features")
        totals = feature_counts.groupBy("lang", "order").agg(
            F.sum("uses").alias("total")
        )

        language_rows = (
            totals.select("lang").distinct().limit(max_languages + 1).collect()
        )
        if len(language_rows) > max_languages:
            raise ValueError(
                f"the texts have more than max_languages={max_languages} languages"
            )
        languages = sorted(row.lang for row in language_rows)
        frequencies = lookup_join(
            feature_counts, F.broadcast(totals), ["lang", "order"]
        ).selectExpr("lang", "`order`", "feature", "uses / total AS frequency")
        gains = store(_gains(frequencies, languages), "gains")
        drop_materialized(word_counts, feature_counts)
        return cls(gains, languages, max_order, max_entries)

    def _by_language(self, agg_func: Callable[[Column], Column]) -> Column:
        gains = (
            agg_func(F.col("gains")[index]) for index in range(len(self.languages))
        )
        return F.array(*gains).cast("array<double>")

    def _word_gains(self, words: DataFrame) -> DataFrame:
        """Return each distinct `word`'s `gains`, backing off to shorter n-grams until one matches."""
        results = []
        for order in (
            _WORD_FEATURE_ORDER,
            *range(self._max_order, _WORD_FEATURE_ORDER, -1),
        ):
            order_gains = self._gains.filter(F.col("order") == order).select(
                "feature", "gains"
            )
            if order == _WORD_FEATURE_ORDER:
                scored = lookup_join(words, order_gains, "feature", "left")
            else:
                ngrams = _explode_ngrams(words, order, order).select("word", "feature")
                matched = lookup_join(ngrams, order_gains, "feature")
                mean_gains = matched.groupBy("word").agg(
                    self._by_language(F.avg).alias("gains")
                )
                scored = words.join(mean_gains, "word", "left")
            results.append(store(scored, "word-gains"))
            words = results[-1].filter("gains IS NULL").drop("gains")
            if words.isEmpty():
                break
        return (
            reduce(DataFrame.unionByName, results)
            .filter("gains IS NOT NULL")
            .drop("feature")
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, most likely `lang`, and its probability as `score`.

        Texts are never truncated, and rows with null or duplicate ids are scored independently.
        Texts that are null or have no letters get `und` with score 0, as do all texts if the model
        was fitted on empty data. Ties go to the first language in code point order.
        """
        common_words = self._common

        @F.arrow_udf(
            "gains array<double>, other array<struct<feature: string, uses: long>>"
        )
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(common_words.value.score, ragged.iter_text_chunks(batches))

        partial_scores = docs.select("doc_id", score("text").alias("begun"))
        row_id = F.monotonically_increasing_id().alias("row_id")
        texts = store(partial_scores.select(row_id, "doc_id", "begun.*"), "texts")
        rare_words = texts.select("row_id", F.inline("other")).select("*", _word_key())
        word_gains = self._word_gains(
            rare_words.select("feature").distinct().select("*", _word_key())
        )
        rare_word_totals = (
            lookup_join(rare_words, word_gains, "word")
            .groupBy("row_id")
            .agg(
                self._by_language(lambda gain: F.sum(gain * F.col("uses"))).alias(
                    "rest"
                )
            )
        )
        totals = F.coalesce(F.zip_with("gains", "rest", lambda x, y: x + y), "gains")
        # An in-vocabulary word always has a positive gain in the language it was seen in.
        is_scorable = F.expr(
            "size(gains) > 0 AND (array_max(gains) > 0 OR size(other) > 0)"
        )
        best_position = F.array_position("totals", F.col("best")).cast("int")
        lang = F.element_at(F.lit(self.languages).cast("array<string>"), best_position)
        softmax_denominator = F.expr(
            "aggregate(totals, 0D, (odds, total) -> odds + exp(total - best))"
        )
        return (
            texts.withColumn("is_judged", is_scorable)
            .join(rare_word_totals, "row_id", "left")
            .withColumn("totals", totals)
            .withColumn("best", F.array_max("totals"))
            .select(
                "doc_id",
                F.when(F.col("is_judged"), lang).otherwise(UNDETERMINED).alias("lang"),
                F.when(F.col("is_judged"), 1 / softmax_denominator)
                .otherwise(0.0)
                .alias("score"),
            )
        )
