"""Corpus operators with production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` contains one Parquet file or directory per table. The SQL constants are single-node
DuckDB reference implementations of some of the queries.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.bpe import BytePairCodec
from tillstar.llm.exact_dedup import find_exact_duplicates
from tillstar.llm.jaccard_join import near_duplicate_groups
from tillstar.llm.language_id import LanguageModel
from tillstar.llm.line_dedup import dedup_lines
from tillstar.llm.mixing import mix_sources, repeating_weights
from tillstar.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tillstar.llm.top_k import BitSlicedIndex
from tillstar.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from tillstar.scratch import create_scratch_folder

SOURCE_WEIGHTS = repeating_weights(5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document word allocation for sources mixed with weights 5, 2, 1."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).allocation()


EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its group of exact duplicates."""
    duplicate_groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicate_groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                     lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels, holding out a quarter of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    score = fit_toxicity(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", _in_fold(2, 4).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occurred earlier in the corpus, individually or in runs."""
    return dedup_lines(read_table(spark, data_dir, "documents"), min_lines=1)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's BPE token ids and of the decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_TOKENIZER))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        tokenizer_file(WORD_TOKENIZER),
        TokenFileLayout(end_id=2),
        by_word=True,
    )
    return read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )
