import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from tillstar.llm import queries, ragged
from tillstar.llm.bpe import BytePairCodec, Vocabulary
from tillstar.llm.words import WordCache, as_strings

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "'s",
    "'",
    ".",
    ",",
    "a",
    "the",
    "é",
    "0",
    "-",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(str(file))


@pytest.fixture(scope="module")
def vocabulary(file):
    return Vocabulary(json.loads(file.read_text(encoding="utf-8")))


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == [
        x.ids for x in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_word_cache_returns_correct_ids_when_full():
    cache = WordCache(
        lambda words: ragged.to_int_list_array([x.encode() for x in as_strings(words)]),
        8,
    )
    rng = random.Random(9)
    for _ in range(20):
        texts = [generate_text(rng, 12, "a b"), "", "z" * 600]
        ids = cache.ids_of(pa.array(texts, pa.large_string()))
        assert ids.to_pylist() == [list(text.encode()) for text in texts]


def test_edge_case_rows_round_trip(spark, file, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(10), 150_000)]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice"), (50, "twice")]
    codec = BytePairCodec(spark, file)
    docs = documents(spark, rows)
    ids_col = codec.encode("text")
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_same_rows(docs.select("doc_id", ids_col, codec.decode(ids_col)), expected)
    round_trip_df = docs.select("doc_id", codec.round_trip("text").alias("trip"))
    assert_same_rows(round_trip_df.select("doc_id", "trip.*"), expected)
    assert docs.limit(0).select(codec.decode(ids_col)).collect() == []


def test_decode_matches_reference_for_malformed_and_unknown_ids(spark, file, library):
    rng = random.Random(11)
    id_lists = [rng.choices([*range(256), 50_256, 99_999], k=8) for _ in range(200)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "!",
    ]
    ids_df = spark.createDataFrame(
        [(x,) for x in [*id_lists, None, [None, -1, 0]]], "ids array<int>"
    )
    decoded_df = ids_df.select(BytePairCodec(spark, file).decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, queries.tokenizer_file(queries.WORD_TOKENIZER))


def test_sample_digests_match_reference_tokenizer(spark, sample_shop, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = (
        queries.read_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_shop),
        [compute_digests(*row) for row in rows],
    )
