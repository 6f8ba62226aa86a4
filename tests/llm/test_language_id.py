import random

import pytest

from tests.llm.corpora import documents, generate_text
from tillstar.llm import queries
from tillstar.llm.language_id import LanguageModel

# Three synthetic languages with disjoint syllable sets.
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "zü ßo ré xa qi", "cc": "да не ко ли му"}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(13)
    rows = [
        (n, generate_text(rng, 30, x), lang)
        for lang, x in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, "bababa", None),
        (3, "züßoréxaqi " * 3, "aa"),
    ]
    return documents(spark, rows, "lang string")


def _predict_languages(spark, model, texts):
    predictions = model.identify(documents(spark, enumerate(texts))).collect()
    return [(lang, score) for _, lang, score in sorted(predictions)]


def test_prefers_known_words_and_backs_off_for_unseen_words(spark, corpus):
    expected = {
        "Züßoréxaqi!": "aa",
        "qiqixaxaréré": "bb",
        "ДАНЕКОЛИ": "cc",
        "wдw": "cc",
        "babade " * 10 + "данеко " * 200_000: "cc",
    }
    non_alphabetic_texts = [None, "", " 12 + 3 \u0301"]
    predictions = _predict_languages(
        spark, LanguageModel.fit(corpus), [*expected, *non_alphabetic_texts, "中文"]
    )
    assert [lang for lang, _ in predictions[:5]] == list(expected.values())
    assert all(0.5 < score <= 1 for _, score in predictions[:5])
    assert predictions[5:] == [("und", 0.0)] * 3 + [("aa", pytest.approx(1 / 3))]


def test_identifies_languages_with_small_max_entries(spark, corpus):
    model = LanguageModel.fit(corpus, max_entries=60)
    rng = random.Random(14)
    predictions = _predict_languages(
        spark, model, [generate_text(rng, 5, x) for x in SYLLABLES.values()]
    )
    assert [lang for lang, _ in predictions] == list(SYLLABLES)


@pytest.mark.parametrize("max_entries", [1, 300_000])
def test_retains_rare_words_regardless_of_broadcast_size(spark, max_entries):
    # Synthetic data: "baba" resembles aa but occurs only in bb, once in 400,002 words.
    rows = [(1, "babab ababa", "aa"), (2, "zo " * 400_000 + "baba q", "bb")]
    model = LanguageModel.fit(
        documents(spark, rows, "lang string"), max_entries=max_entries
    )
    test_rows = [(None, "baba"), (None, "qq"), (7, "babab"), (7, "zo baba baba")]
    predictions = sorted(
        model.identify(documents(spark, test_rows)).collect(), key=lambda row: row.score
    )
    assert [row[:2] for row in predictions] == [
        (None, "bb"),
        (None, "bb"),
        (7, "aa"),
        (7, "bb"),
    ]
    # "qq" backs off to " q" and "q ", the rarest features: each occurs once in 1,200,007 bigrams.
    odds = [3, 3 * 1_200_007 / 400_002]
    assert [row.score for row in predictions[:2]] == pytest.approx(
        [x / (1 + x) for x in odds]
    )


def test_fits_and_scores_text_without_spaces_using_ngrams(spark):
    rows = [(1, "ab" * 150_000, "aa"), (2, "cd" * 150_000, "bb")]
    model = LanguageModel.fit(documents(spark, rows, "lang string"))
    assert [
        lang for lang, _ in _predict_languages(spark, model, ["dcdcd", "ab" * 150_000])
    ] == ["bb", "aa"]


def test_model_fit_on_empty_corpus_predicts_undetermined(spark, corpus):
    model = LanguageModel.fit(corpus.limit(0))
    assert _predict_languages(spark, model, ["word"]) == [("und", 0.0)]
    assert _predict_languages(spark, model, []) == []


def test_raises_when_max_languages_exceeded(corpus):
    with pytest.raises(ValueError, match="max_languages"):
        LanguageModel.fit(corpus, max_languages=2)


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions_df = queries.languages(spark, sf_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows) > 0
