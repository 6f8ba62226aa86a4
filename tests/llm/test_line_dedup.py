import random
from os.path import commonprefix

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import assert_same_rows
from tillstar.llm import queries
from tillstar.llm.line_dedup import dedup_lines
from tillstar.llm.suffix_array import suffix_array
from tillstar.llm.text import WHITE_SPACE


def test_suffix_array_matches_naive_sort(spark, many_partitions):
    rng = random.Random(7)
    base = rng.choices(range(3), k=30)
    sequences = [base, base, base[:23] + [5], base[7:], [1] * 19, [2], [0, 1] * 6]
    rows, suffixes, start = [], [], 0
    for sequence in sequences:
        end = start + len(sequence)
        rows += [
            (start + offset, start, end, symbol)
            for offset, symbol in enumerate(sequence)
        ]
        suffixes += [
            (sequence[offset:], start + offset) for offset in range(len(sequence))
        ]
        start = end
    suffixes.sort()
    expected = [
        (rank, address, prev_address, len(commonprefix([suffix, prev_suffix])))
        for rank, ((prev_suffix, prev_address), (suffix, address)) in enumerate(
            zip([([], None), *suffixes], suffixes), start=1
        )
    ]
    symbols_df = spark.createDataFrame(
        rows, "address long, start long, end long, symbol long"
    )
    assert_same_rows(suffix_array(symbols_df), expected)


def _brute_force_dedup_lines(rows, min_lines, long_line):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    non_blank_lines = {}
    for row in sorted_rows:
        stripped = (line.strip(WHITE_SPACE) for line in (row[1] or "").split("\n"))
        non_blank_lines[row] = [
            (line_no, line) for line_no, line in enumerate(stripped) if line
        ]
    suffixes = [
        (row, offset, [line for _, line in lines[offset:]])
        for row, lines in non_blank_lines.items()
        for offset in range(len(lines))
    ]
    removed_lines = {row: set() for row in rows}
    max_lcp = dict.fromkeys(rows, 0)
    for index, (row, offset, suffix) in enumerate(suffixes):
        for other_row, _, other_suffix in suffixes[:index]:
            lcp = len(commonprefix([suffix, other_suffix]))
            if lcp >= min_lines:
                max_lcp[row], max_lcp[other_row] = (
                    max(max_lcp[x], lcp) for x in (row, other_row)
                )
            if lcp >= min_lines or (lcp and long_line and len(suffix[0]) >= long_line):
                duplicate_lines = non_blank_lines[row][
                    offset : offset + (lcp if lcp >= min_lines else 1)
                ]
                removed_lines[row].update(line_no for line_no, _ in duplicate_lines)
    for row in rows:
        doc_id, text = row
        remaining_lines = (
            x
            for n, x in enumerate((text or "").split("\n"))
            if n not in removed_lines[row]
        )
        yield doc_id, text and "\n".join(remaining_lines), sorted(
            removed_lines[row]
        ), max_lcp[row]


@pytest.mark.parametrize(("min_lines", "long_line"), [(2, 100), (3, None), (1, None)])
def test_dedup_lines_matches_brute_force(spark, min_lines, long_line):
    rng = random.Random(8)
    common_lines = ["a", "b", " b\r", "c", "d", "", "long " * 30]
    texts = [
        "\n".join(
            rng.choice([*common_lines, f"own {rng.random()}"])
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "same\n" * 7,
        "y" * 1_000_000 + "\nend",
        "y" * 1_000_000 + "\nend",
    ]
    rows = [*enumerate(texts), (None, "a\nb\nc"), (500, "p\nq\nr"), (500, "p\nq\nr")]
    deduped_df = dedup_lines(
        documents(spark, rows), min_lines=min_lines, long_line=long_line
    )
    assert not uses_python_udf(deduped_df)
    assert_same_rows(deduped_df, _brute_force_dedup_lines(rows, min_lines, long_line))


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "x\na"), (2, "b\ny"), (3, "a\nb"), (4, "title\na\n\nb\nnew")]
    texts = dict(dedup_lines(documents(spark, rows)).select("doc_id", "text").collect())
    assert texts == {**dict(rows), 4: "title\n\nnew"}


def test_query_removes_isolated_short_duplicate_lines(spark, tmp_path):
    # Synthetic data: a footer repeated in different contexts, and a duplicate one-line document.
    rows = [
        (1, "one\nfooter"),
        (2, "two\nfooter\nthree\ntwo"),
        (3, "hello"),
        (4, "hello"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.deduplicated_lines(spark, str(tmp_path)),
        [
            (1, "one\nfooter", [], 1),
            (2, "two\nthree", [1, 3], 1),
            (3, "hello", [], 1),
            (4, "", [0], 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
