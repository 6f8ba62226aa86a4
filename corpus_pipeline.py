"""Convert raw documents into a tokenized training mix in five materialized stages.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of column names. Null text is treated as empty, text is never truncated, and
empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import queries
from tillstar.llm.bpe import BytePairCodec
from tillstar.llm.exact_dedup import drop_exact_duplicates
from tillstar.llm.jaccard_join import drop_near_duplicates
from tillstar.llm.mixing import mix_sources
from tillstar.llm.tables import store
from tillstar.scratch import drop_materialized
from tillstar.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a text-only classifier fit on the labelled documents in `sf_dir`."""
    return queries.fit_toxicity(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids.

    Rows with a null source are treated as a separate source.
    """
    return mix_sources(docs, queries.SOURCE_WEIGHTS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return `doc_id`, `token_ids` and `n_tokens`."""
    codec = BytePairCodec(spark, queries.tokenizer_file(queries.BYTE_TOKENIZER))
    encoded_df = docs.select("doc_id", codec.encode("text").alias("token_ids"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir), name)
        if stage_index:
            drop_materialized(previous_df)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into the token ids of a mix."
    )
    parser.add_argument("input", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
