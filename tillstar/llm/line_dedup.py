"""Deleting later copies of repeated runs of lines, found with a suffix array.

The corpus is read as one sequence of lines in id order, in which every line has an *address*. A
line's ID is the address where it first occurs. A line that occurs once can be in no repeat, so it
ends a stretch of repeated lines, as the end of a document does. In the suffix array of those
stretches, an interval of neighbours that share at least `min_lines` lines holds all occurrences of
a run. The earliest stays, and the lines that the others cover make up the maximal repeated runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.suffix_array import suffix_array
from tillstar.llm.tables import store
from tillstar.llm.text import WHITE_SPACE, null_to_empty
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import running_total


def _document_key() -> Column:
    """Name a row by its id and text. As a field of a struct, a null id equals a null id."""
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the `document`, `line_no`, `address`, `digest` and `chars` of each visible line."""

    def describe(line: Column, line_no: Column) -> Column:
        digest = F.unhex(F.substring(F.sha2(line, 256), 1, 32)).alias("digest")
        return F.struct(line_no.alias("line_no"), digest, F.length(line).alias("chars"))

    written = F.split(null_to_empty("text"), "\n")
    stripped = F.transform(written, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    lines = F.filter(F.transform(stripped, describe), lambda line: line.chars > 0)
    documents = docs.select(_document_key(), lines.alias("lines")).distinct()
    # One spare address after each document keeps its last line apart from the next one's first.
    spaced = documents.withColumn("span", F.size("lines").cast("long") + 1)
    return (
        running_total(spaced, ["document"], "span")
        .selectExpr(
            "document",
            "running_total - span AS base",
            "posexplode(lines) AS (at, line)",
        )
        .selectExpr("document", "base + at AS address", "line.*")
    )


def _find_repeated_spans(lines: DataFrame) -> DataFrame:
    """Return the repeated lines with their ID as `symbol`, and the stretch that each is in."""
    ids = lines.groupBy("digest").agg(
        F.min("address").alias("symbol"), F.count("*").alias("uses")
    )
    place = F.row_number().over(Window.partitionBy("document").orderBy("address"))
    stretch = Window.partitionBy("document", "skipped")
    return (
        lookup_join(lines, ids.filter("uses > 1"), "digest")
        .withColumn("skipped", F.col("address") - place)
        .select(
            "document",
            "line_no",
            "chars",
            "address",
            "symbol",
            F.min("address").over(stretch).alias("start"),
            (F.max("address").over(stretch) + 1).alias("end"),
        )
    )


def _mark_duplicate_runs(stretches: DataFrame, min_lines: int) -> DataFrame:
    """Say of an `address` whether it is in a `later` copy, and the longest `run` it starts."""
    suffixes = suffix_array(stretches.filter(f"`end` - start >= {min_lines}"))
    opening = suffixes.withColumn("opens", (F.col("lcp") < min_lines).cast("long"))
    members = store(
        running_total(opening, ["place"], "opens")
        .filter("opens = 0")
        .withColumn("address", F.explode(F.array("previous", "address")))
        .selectExpr("running_total AS block", "lcp", "address"),
        "intervals",
    )
    earliest = members.groupBy("block").agg(F.min("address").alias("earliest"))
    return (
        lookup_join(members, earliest, "block")
        .selectExpr(
            f"explode(sequence(address, address + {min_lines - 1})) AS address",
            "address > earliest AS later",
            "lcp",
        )
        .groupBy("address")
        .agg(F.max("later").alias("later"), F.max("lcp").alias("run"))
    )


def dedup_lines(
    docs: DataFrame, *, min_lines: int = 2, long_line: int | None = 100
) -> DataFrame:
    """Delete every run of `min_lines` or more lines that has occurred earlier in the corpus.

    A line of `long_line` or more characters is such a run by itself; a short line such as a
    heading may recur alone. Earlier means in a document with a smaller id, or higher up in the same
    one. Lines are compared without the white space around them. Blank lines are passed over and
    stay.

    Returns a row for every input row: `doc_id`, the remaining `text`, the `removed_lines` by their
    numbers from 0, and `longest_run`, the most lines in a row that also occur elsewhere (0 if
    fewer than `min_lines`).

    A null text stays null, an empty one empty, and texts of any length are read whole. A null id
    comes first. Rows that repeat both id and text are one document and get the same result; other
    ties of id are ordered by a hash of the text. An empty table gives no rows. Built-in functions
    do all of the work.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    stretches = store(
        _find_repeated_spans(store(_explode_lines(docs), "lines")), "stretches"
    )
    is_long_copy = (F.col("chars") >= long_line) & (F.col("address") > F.col("symbol"))
    removed_line = F.when(F.col("later") | is_long_copy, F.col("line_no"))
    edits = store(
        stretches.join(_mark_duplicate_runs(stretches, min_lines), "address", "left")
        .groupBy("document")
        .agg(F.collect_list(removed_line).alias("removed"), F.max("run").alias("run")),
        "edits",
    )
    remaining = """array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\\n')"""
    return (
        docs.select(_document_key(), "text")
        .join(edits, "document", "left")
        .withColumn("lines", F.when(F.size("removed") > 0, F.split("text", "\n")))
        .select(
            "document.doc_id",
            F.when(F.size("removed") > 0, F.expr(remaining))
            .otherwise(F.col("text"))
            .alias("text"),
            F.coalesce(F.sort_array("removed"), F.array()).alias("removed_lines"),
            F.zeroifnull("run").alias("longest_run"),
        )
    )
