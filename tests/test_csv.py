"""Test CSV reading and writing. The malformed records are synthetic."""

import csv
import random
import re
from decimal import Decimal
from itertools import pairwise

import pytest
from tests.support import rows_of
from tillstar.plans.load import open_warehouse
from tillstar.queries.building import read_csv_files
from tillstar.schemas import EXPORT_SCHEMAS, TEXT
from tillstar.sources.exports import read_raw

ITEM_COLUMNS = EXPORT_SCHEMAS["order_items"].names

GOOD_ITEMS = {
    "I,O,P,2.0,5.0,19.990": ("I", "O", "P", 2, 5, Decimal("19.99")),
    'NA, O ,"a ""b"", c",,"",': ("NA", " O ", 'a "b", c', None, None, None),
    '"x\ny",\\,"\\","-2147483648",-999.99,007': (
        ("x\ny", "\\", "\\", -(2**31), Decimal("-999.99"), 7)
    ),
    f"I,O,P,{'0' * 50}1,0,1.{'0' * 50}": ("I", "O", "P", 1, 0, 1),
    '"' + '"",' * 30_000 + '",O,P,,,': ('",' * 30_000, "O", "P", None, None, None),
}

BAD_ITEMS = {
    "malformed": [
        "I,O,P,1,2",
        "I,O,P,1,2,3,",
        'I,O,"P,1,2,3',
        'I,O,P"x,1,2,3',
        'I,O,"P"x,1,2,3',
    ],
    "bad_number": [
        *(
            f"I,O,P,{number},0,0"
            for number in ("2.5", " 2", "+2", "2.", "1e2", "2147483648", "२")
        ),
        *(
            "I,O,P,1,1000,0",
            "I,O,P,1,.5,0",
            "I,O,P,1,0,0.001",
            "I,O,P,1,0,NaN",
            ",O,P,x,0,0",
        ),
    ],
    "missing_id": [",O,P,1,0,0", 'I,"",P,1,0,0', "I,O,,1,0,0"],
}


def split_records_sequentially(export: str, text: str):
    """Split CSV text into records sequentially, skipping headers and empty lines."""
    text_pattern = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
    schema = EXPORT_SCHEMAS[export]
    field_patterns = (
        text_pattern if x.dataType == TEXT else r'(?:"[^"\n]*"|[^",]*)' for x in schema
    )
    record_pattern = re.compile(",".join(field_patterns))
    lines = text.removeprefix("\ufeff").split("\n")
    unbalanced_quote_lines = [i for i, line in enumerate(lines) if line.count('"') % 2]
    end_by_start = dict(pairwise(unbalanced_quote_lines))
    start = 0
    while start < len(lines):
        end = end_by_start.get(start, start)
        if not record_pattern.fullmatch(
            "\n".join(lines[start : end + 1]).removesuffix("\r")
        ):
            end = start
        record = "\n".join(lines[start : end + 1]).removesuffix("\r")
        start = end + 1
        if record and record.replace('"', "") != ",".join(schema.names):
            yield export, record


def test_record_splitting_matches_sequential_reader(spark, sample_shop):
    files_df = read_raw(spark, sample_shop, "export_files").dropDuplicates().dropna()
    texts = rows_of(
        files_df.orderBy("export_name", "row_no").select("export_name", "file_text")
    )
    actual_df = (
        read_csv_files(spark, sample_shop)
        .orderBy("row_no")
        .select("export_name", "csv_text")
    )
    expected = [
        record
        for export, text in texts
        for record in split_records_sequentially(export, text)
    ]
    assert rows_of(actual_df) == expected
    assert max(text.count("\n") for _, text in expected) > 20_000
