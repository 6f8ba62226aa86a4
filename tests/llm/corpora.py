"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "address block copies digest doc document draw elements fingerprint id ids kept key leaf "
    "lines n_shingles n_tokens pattern piece rank root score size state taken target token_ids "
    "toxic turns uses vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "It's  10.5, isn't it?\n\n  We'll see... 'tis 'S",
    "naïve café\u00a0 x\u3000 y\u2003 z \u0085 J\u030c İ ΟΔΟΣ, e\u0301. \u0301a",
    "中文 文本。 かな 😀😀 \U00010000 \u088f\u0558a \x00\x1c \x7f z",
    "a<|endoftext|> <|endoftext|>  <|endoftext|>b <|endoftext <|startoftext|>.",
    "aaaaaaa ....... -------- 0000000 \n\n\n\n\n     ",
    "x" * 5000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, `extra_schema` fields and all conflicting columns."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string {extra_schema and ','} {extra_schema}"
    )
    return with_conflicting_columns(df.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
