"""Small shop datasets for tests. All names, addresses and malformed records are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import EXPORT_SCHEMAS, RAW_SCHEMAS

Rows = list[dict]
Tables = dict[str, Rows]

FIRST_LANDING_TIME = datetime(2025, 10, 1)


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows of a raw table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table])), path
    )


def write_raw_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write each raw table as a single file. Tables missing from `tables` are written empty."""
    for table in RAW_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def append_landing_files(landing_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Append a part file to each given table, and initialize any other missing table as empty."""
    for table in RAW_SCHEMAS:
        table_dir = landing_dir / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            part_number = len(list(table_dir.glob("*.parquet")))
            write_rows(
                table_dir / f"part-{part_number:03d}.parquet",
                table,
                tables.get(table, []),
            )
    return str(landing_dir)


def make_raw_rows(
    export: str, records: Sequence[Sequence], first_row_no: int = 1, **overrides
) -> Rows:
    """Convert tuples in export schema order to raw rows with sequential `row_no` values."""
    columns = EXPORT_SCHEMAS[export].names
    return [
        {
            **dict(
                zip(
                    columns,
                    (Decimal(str(x)) if isinstance(x, float) else x for x in record),
                )
            ),
            "row_no": row_no,
            "loaded_at": FIRST_LANDING_TIME,
            **overrides,
        }
        for row_no, record in enumerate(records, first_row_no)
    ]


def make_worked_example_tables() -> Tables:
    """Build a dataset small enough to verify by hand: 3 customers, 3 products and 5 orders."""
    pune = ("Pune", "Maharashtra", "West")
    kochi = ("Kochi", "Kerala", "South")
    customers = [
        (
            "C1",
            "  asha ",
            "RAO",
            "asha@example.com",
            "FEMALE",
            1990,
            *pune,
            "2024-01-01",
        ),
        (
            "C1",
            "  asha ",
            "RAO",
            "asha@example.com",
            "FEMALE",
            1990,
            *pune,
            "2024-01-01",
        ),
        ("C2", "Dev", "o'neil", "", "Male", 1985, None, None, None, "2024-02-29"),
        ("C3", "Mira", "Sen", "mira@example.com", "Female", 2000, *kochi, "2026-06-01"),
        ("C3", "Mira", "Das", "mira@example.com", "Female", 2000, *kochi, "2026-06-01"),
    ]
    products = [
        (
            "P1",
            " Acme Kettle ",
            "Kitchen",
            "Cookware",
            "Acme",
            1000.0,
            600.0,
            "2023-01-01",
        ),
        (
            "P2",
            "Acme Kettle",
            "Kitchen",
            "Cookware",
            "Acme",
            500.0,
            250.0,
            "2023-01-01",
        ),
        (
            "P3",
            "Orbit Cable",
            "Electronics",
            "Cables",
            "Orbit",
            200.0,
            90.5,
            "2023-01-01",
        ),
    ]
    orders = [
        ("O1", "C1", "2024-01-31", "WEBSITE", "Card", "Delivered", 49.0),
        ("O2", "C1", "2024-03-01", "mobile app", "Card", "Delivered", 0.0),
        ("O3", "C2", "2024-03-02", "Website", "Wallet", "Delivered", 0.0),
        ("O4", "C2", "2024-03-03", "Marketplace", "Card", "Returned", 29.0),
        ("O5", "C3", "2024-03-04", "Website", "Card", "Cancelled", 0.0),
    ]
    items = [
        ("I1", "O1", "P1", 1, 10.0, 1000.0),
        ("I2", "O1", "P3", -2, None, 200.0),
        ("I2", "O1", "P3", -2, None, 200.0),
        ("I3", "O2", "P2", 2, 0.0, 500.0),
        ("I4", "O3", "P3", 1, 25.0, 200.0),
        ("I5", "O4", "P1", 1, 0.0, 1000.0),
        ("I6", "O5", "P2", 1, 0.0, 500.0),
        ("I7", "O9", "P1", -1, 0.0, 1000.0),
        ("I8", "O1", "P9", 1, None, 10.0),
    ]
    exports = zip(EXPORT_SCHEMAS, (customers, products, orders, items))
    return {
        f"{export}_raw": make_raw_rows(export, records) for export, records in exports
    }


class _DirtyDataGenerator:
    """Generates rows from pools of edge-case values, with conflicting duplicate IDs and hot keys."""

    NAMES = (
        *(
            "ana",
            "ANA",
            " ana\t",
            "d'ora-LIN",
            "\u00a0Éli\u3000",
            "ИВАН",
            "देव",
            "NA",
            "",
            " ",
        ),
        *('Jo "JJ", jr', "two\nlines", "back\\slash", "x" * 3000 + " y", None),
    )
    BAD_DATES = (
        "",
        "pending",
        "2025-02-30",
        "2025-1-05",
        " 2025-01-05",
        "2025-01-05\n",
        None,
    )
    CHANNELS = (
        *("Website", "Mobile App", "Marketplace") * 4,
        *("WEBSITE", "\tmobile app\u00a0", "Mobile  App", "pop-up", "all", "", None),
    )
    STATUSES = (
        *["Delivered"] * 12,
        "Returned",
        "Returned",
        "Cancelled",
        "delivered",
        "",
        None,
    )
    PRICES = (0.0, 0.05, 1.01, 19.99, 250.0, 250.0, 99999.95, -5.0, None)

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def id_of(self, prefix: str, count: int, hot_share: float = 0.0) -> str:
        number = (
            1 if self.random.random() < hot_share else self.random.randint(1, count)
        )
        return f"{prefix}{number}" + {7: "é", 8: " ", 9: "\U0001f600", 10: "Ａ"}.get(
            number, ""
        )

    def day(self) -> str | None:
        if self.random.random() < 0.08:
            return self.pick(*self.BAD_DATES)
        if self.random.random() < 0.15:
            return self.pick(
                "2021-12-31", "2024-02-29", "2025-06-30", "2026-06-30", "2026-07-02"
            )
        return (
            date(2024, 9, 1) + timedelta(days=self.random.randrange(660))
        ).isoformat()

    def customer(self) -> tuple:
        email = self.pick(
            "", " ", None, *[f"U{self.random.randrange(40)}@example.invalid "] * 6
        )
        return (
            self.id_of("C", 70),
            self.pick(*self.NAMES),
            self.pick(*self.NAMES[:5], None),
            email,
            self.pick("Female", "MALE", " non-binary", "", None),
            self.pick(1900, 1971, 1972, 1991, 2001, 2002, 2031, None),
            self.pick("Alder", " alder", "Birch, Old", "", None),
            self.pick("Coast", None),
            self.pick("North", "North", "South", "north", "Unknown", "", None),
            self.day(),
        )

    def product(self) -> tuple:
        return (
            self.id_of("P", 30),
            self.pick(
                "Mug",
                " Mug\n",
                "mug",
                "",
                None,
                *[f"Item {self.random.randrange(20)}"] * 6,
            ),
            self.pick("Bath", "Bath", "bath ", "Arts, Crafts", "", None),
            self.pick("Soaps", "Towels", "Yarns", "Easels", "Teas", "", None),
            self.pick('The "A" Co', None),
            self.pick(*self.PRICES),
            self.pick(*self.PRICES),
            self.day(),
        )

    def order(self, count: int = 330) -> tuple:
        return (
            self.id_of("O", count),
            self.id_of("C", 75, hot_share=0.3),
            self.day(),
            self.pick(*self.CHANNELS),
            self.pick("Card", "card", "Cash", None),
            self.pick(*self.STATUSES),
            self.pick(0.0, 35.0, None),
        )

    def item(self) -> tuple:
        return (
            self.id_of("I", 2500, hot_share=0.2),
            self.id_of("O", 350, hot_share=0.2),
            self.id_of("P", 31, hot_share=0.3),
            self.pick(1, 1, 1, 2, 3, 41, 0, -2, None),
            self.pick(0.0, 0.0, 12.5, 33.33, 50.0, 100.0, 110.0, None),
            self.pick(*self.PRICES),
        )

    def landed(self, rows: Rows) -> Rows:
        """Simulate ingestion with `row_no` gaps, out-of-order arrival and duplicate delivery."""
        for row in rows:
            row["row_no"] *= 1_000_003
            row["loaded_at"] += timedelta(hours=self.random.randrange(24 * 300))
        rows = rows + self.random.sample(rows, len(rows) // 20)
        self.random.shuffle(rows)
        return rows

    def csv_record(self, values: Sequence) -> str | None:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(values)
        record = buffer.getvalue().removesuffix("\r\n")
        missing_id = "," + record.partition(",")[2]
        malformed = (
            record + ",",
            record + '"',
            '"' + record,
            record + "x",
            missing_id,
            "",
            None,
        )
        return self.pick(*malformed) if self.random.random() < 0.1 else record


def generate_dirty_tables(seed: int = 7) -> Tables:
    """Generate raw tables with varied data quality issues, frequent ties and skewed keys."""
    generator = _DirtyDataGenerator(seed)
    hot_order = ("O1", "C1", "2025-10-01", "Website", "Card", "Delivered", 35.0)
    records = {
        "customers": [generator.customer() for _ in range(130)],
        "products": [generator.product() for _ in range(70)],
        "orders": [hot_order, *(generator.order() for _ in range(600))],
        "order_items": [generator.item() for _ in range(1600)],
    }
    tables = {}
    csv_rows = [{"export_name": "returns", "csv_text": "R1,O1"}]
    for export, values in records.items():
        values += values[:5]
        tables[f"{export}_raw"] = generator.landed(make_raw_rows(export, values))
        texts = [
            ",".join(EXPORT_SCHEMAS[export].names),
            *map(generator.csv_record, values),
        ]
        csv_rows += [{"export_name": export, "csv_text": text} for text in texts]
    for row_no, row in enumerate(csv_rows):
        row.update(
            file_name=f"{row['export_name']}.csv",
            row_no=row_no,
            loaded_at=FIRST_LANDING_TIME,
        )
    updates = make_raw_rows("orders", [generator.order(count=360) for _ in range(200)])
    for update in updates:
        update["changed_at"] = FIRST_LANDING_TIME + timedelta(
            days=generator.random.randrange(3)
        )
    return {
        **tables,
        "order_updates": generator.landed(updates),
        "export_records": generator.landed(csv_rows),
    }
