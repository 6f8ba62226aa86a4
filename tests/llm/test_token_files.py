import random
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from tillstar.llm import queries, token_files
from tillstar.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)


def _expected_token_rows(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize(
    ("tokenizer", "by_word", "end_id"),
    [
        (queries.WORD_TOKENIZER, True, 2),
        (queries.BYTE_TOKENIZER, True, 70_000),
        (queries.WORD_TOKENIZER, False, 2),
    ],
)
def test_token_files_match_reference_ids_in_order(
    spark, many_partitions, tmp_path, tokenizer, by_word, end_id
):
    rng = random.Random(12)
    tokenizer_path = queries.tokenizer_file(tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        "#a #",
        *(generate_text(rng, rng.randint(0, 30)) for _ in range(100)),
    ]
    rows = [
        *enumerate(texts, start=-3),
        (None, "no id"),
        (500, "twice"),
        (500, "twice"),
    ]
    rng.shuffle(rows)
    layout = TokenFileLayout(end_id, sequence_length=16)
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, layout, by_word=by_word
    )
    # Simulate a partial file left behind by a task that failed mid-write.
    (tmp_path / "token files" / "tokens-lost.arrow").write_bytes(b"ARROW1")
    expected = list(_expected_token_rows(rows, tokenizer_path, end_id))
    assert_same_rows(read_token_files(spark, output_dir), expected)

    token_stream = []
    entries = manifest_df.orderBy("first_token").collect()
    for entry in entries:
        with TokenFile(f"{output_dir}/{entry.file}") as sequences:
            assert (entry.first_token, entry.n_sequences) == (
                len(token_stream),
                len(sequences),
            )
            for ids, mask in sequences:
                assert len(ids) == len(mask) == 16
                token_stream += ids.filter(mask).to_pylist()
    assert len(entries) > 1
    assert token_stream == [token for *_, ids in expected for token in ids]


def test_long_texts_span_batches_and_files_with_zero_copy_reads(spark, tmp_path):
    lengths = [3, 2_500_000, 0, (1 << 20) - 2, 5]
    docs = documents(spark, enumerate("a " * length for length in lengths))
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    layout = TokenFileLayout(2, file_tokens=2_000_000)
    manifest = write_token_files(
        docs, str(tmp_path), tokenizer_path, layout, by_word=True
    ).collect()
    rows = (
        read_token_files(spark, str(tmp_path), as_bytes=True)
        .orderBy("doc_id")
        .collect()
    )
    token_id = Tokenizer.from_file(str(tokenizer_path)).token_to_id("a</w>")
    assert len(manifest) > 1
    assert [row.start for row in rows] == [sum(lengths[:n]) + n for n in range(5)]
    for row, length in zip(rows, lengths):
        assert row.ids == np.array([token_id] * length + [2], "<u4").tobytes()

    with TokenFile(
        f"{tmp_path}/{max(manifest, key=lambda x: x.n_tokens).file}"
    ) as sequences:
        allocated_before = pa.total_allocated_bytes()
        ids, mask = sequences[1000]
        assert pa.total_allocated_bytes() - allocated_before < 2048
        assert (
            ids.to_numpy(zero_copy_only=True) == token_id
        ).all() and mask.true_count == 2048


def test_empty_input_writes_no_token_files(spark, tmp_path):
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    assert write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path, TokenFileLayout(2)
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_by_word_rejects_tokenizer_that_crosses_word_boundaries(spark, tmp_path):
    tokenizer_path = tmp_path / "whole_texts.json"
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(str(tokenizer_path))
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            tokenizer_path,
            TokenFileLayout(2),
            by_word=True,
        )


def test_sample_checksums_match_reference_tokenizer(spark, sample_shop):
    rows = (
        queries.read_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_rows = _expected_token_rows(
        rows, queries.tokenizer_file(queries.WORD_TOKENIZER), 2
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in token_rows
    ]
    assert_same_rows(queries.token_files(spark, sample_shop), expected)


@pytest.mark.parametrize("tokenizer", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_batches_uncached_words_without_changing_token_ids(tokenizer):
    # Synthetic words, some of which change length when normalized.
    rng = random.Random(3)
    tokenizer_path = queries.tokenizer_file(tokenizer)
    fragments = [
        *"abcXYZ09İßΣ中😀$-\n\t\xa0\u212b\u0958",
        "e\u0301",
        "'s",
        "<|endoftext|>",
        "ﬁ",
    ]
    texts = [
        "".join(
            f" {''.join(rng.choices(fragments, k=4))}{rng.choice('zİ!😀')}"
            for _ in range(50)
        )
        for _ in range(100)
    ]
    texts += [" ".join(reversed(text.split(" "))) for text in texts]
    encoder = token_files._Encoder(
        tokenizer_path.read_text(encoding="utf-8"), True, TokenFileLayout(2)
    )
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    (encoded,) = encoder.encode(
        [pa.record_batch({"doc_id": range(200), "text": texts})]
    )
    expected = [
        ids for *_, ids in _expected_token_rows(enumerate(texts), tokenizer_path, 2)
    ]
    assert [
        ids.tolist() for ids in np.split(encoded.tokens, encoded.starts[1:])
    ] == expected
    n_batch_inputs = sum(
        len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
    )
    assert n_batch_inputs + tokenizer_spy.encode.call_count < 500
