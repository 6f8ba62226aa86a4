import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tillstar.llm import queries
from tillstar.scratch import materialize

# Synthetic marker: the only word that makes a test document toxic.
TOXIC_WORD = "grub"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(16)
    texts = [
        generate_text(rng, 60) + f" {TOXIC_WORD}" * (n % 10 == 0) for n in range(200)
    ]
    texts += [texts[1].replace(" ", "\n"), texts[2] + " more", *EDGE_CASE_TEXTS]
    rows = [(n, text, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    return rows + [rows[3], (None, "no id", "a"), (300, "long " * 2000, "b")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, rows, "source string")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id % 10 = 0) AS toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, rows, folder):
    docs = queries.read_table(spark, folder, "documents")
    columns = docs.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    raw, non_toxic, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert set(raw - non_toxic) == set(range(0, 200, 10))
    assert set(non_toxic - exact_deduped) == {3, 200, 203, 205}
    assert set(exact_deduped - near_deduped) == {201}
    assert set(mixed) < set(near_deduped) and 1 < max(mixed.values()) <= 3

    encoded = corpus_pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.BYTE_TOKENIZER)))
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    assert Counter(row.doc_id for row in encoded) == mixed
    assert all(
        row.token_ids == tokenizer.encode(texts[row.doc_id]).ids for row in encoded
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    docs = documents(spark, [], "source string")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect() == []
