"""A small synthetic dataset with a higher density of edge cases than any real extract.

It covers months without sales, a leap day, many ties, half-penny prices, customers with zero or negative totals,
the ID -1, invoices that span customers and months, nulls in every column, and conflicting duplicates.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schemas import FEED_SCHEMA, STAGING_SCHEMA
from tests.support import make_line, write_rows

DAYS = [
    "2022-11-30",
    "2022-12-31",
    "2023-01-01",
    "2023-01-31",
    "2023-02-28",
    "2023-03-05",
    "2023-03-20",
    "2023-06-15",
    "2023-07-01",
    "2023-08-31",
    "2023-09-10",
    "2023-10-10",
    "2023-12-24",
    "2024-01-31",
    "2024-02-28",
    "2024-02-29",
    "2024-03-04",
    "2024-03-09",
    "2024-03-10",
    "2024-03-31",
    "2024-11-11",
    "2025-01-02",
    "2025-02-28",
    "2025-03-09",
]
FEED_DAYS = [
    "2022-10-01",
    "2023-02-28",
    "2024-03-09",
    "2025-03-09",
    "2025-03-31",
    "2025-05-02",
]
CODES = [
    *map(str, range(10000, 10012)),
    " 10002a ",
    "10002A",
    "10003 ",
    "\t10004",
    "１０００５",
    "POST",
    "",
    "9999",
]
DESCRIPTIONS = [
    "RED MUG",
    " RED MUG ",
    "red mug",
    "PARTY BUNTING",
    "XMAS BAG",
    "GEL PEN",
    "PEN POT",
    "CAFÉ SIGN",
    "Unknown",
    "",
    "  ",
    'TRAY, 12"',
    "TWO\nLINES",
    "PLAIN BOX",
    "😀 RING",
]
COUNTRIES = [
    *["United Kingdom"] * 4,
    "EIRE",
    "Ireland",
    "France",
    "france",
    "USA",
    "European Community",
    "Unspecified",
    "",
]
PRICES = ["2.50", "2.50", "2.50", "5", "0.005", "0.0010", "1.2345", "9000", "0", "-1"]
QUANTITIES = [1, 1, 2, 2, 7, 10, 11, 500, -1, -2, 0]


def generate_edge_case_lines(seed, count, days):
    rng = random.Random(seed)
    rows = []
    while len(rows) < count:
        invoice = rng.choice(["", "", "", "", "", "", "C", " c"]) + str(
            rng.randrange(150)
        )
        timestamp = f"{rng.choice(days)} {rng.choice(['00:00:00', '12:00:00.000001', '23:59:59.999999'])}"
        customer = rng.choice(
            [None, None, -1, *range(30)] if rng.random() < 0.9 else range(30, 70)
        )
        for _ in range(rng.randint(1, 4)):
            row = make_line(
                invoice,
                rng.choice(CODES),
                rng.choice(QUANTITIES),
                timestamp,
                rng.choice(PRICES),
                customer,
            )
            if rng.random() < 0.15:
                row[rng.choice(STAGING_SCHEMA.names)] = None
            rows += [
                make_duplicate(rng, row) for _ in range(rng.choice([1, 1, 1, 2, 3]))
            ]
    return [*rows, dict.fromkeys(STAGING_SCHEMA.names)]


def make_duplicate(rng, row):
    return row | {
        "description": (
            None if row["stock_code"] == "10011" else rng.choice([*DESCRIPTIONS, None])
        ),
        "country": rng.choice([*COUNTRIES, None]),
        "source_sheet": rng.choice(["S1", "S2", "S3", "s0", None]),
    }


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    invoice_lines = generate_edge_case_lines(seed, 700, DAYS)
    write_rows(folder / "invoice_lines.parquet", invoice_lines)

    duplicates = [make_duplicate(rng, row) for row in rng.sample(invoice_lines, 150)]
    null_country_lines = [
        row | {"country": None, "source_sheet": "A"}
        for row in rng.sample(invoice_lines, 80)
    ]
    reassigned_lines = [
        row | {"customer_id": 99, "stock_code": "10099"}
        for row in rng.sample(invoice_lines, 10)
    ]
    incoming = [
        *generate_edge_case_lines(seed + 1, 200, FEED_DAYS),
        *duplicates,
        *null_country_lines,
        *reassigned_lines,
    ]
    feed_lines = [
        row
        | {"received_at": datetime(2025, 3, 17) + timedelta(hours=rng.randrange(900))}
        for row in incoming
    ]
    write_rows(folder / "feed_lines.parquet", feed_lines, FEED_SCHEMA)

    rules = {
        "rule_id": [30, 10, 20, 40, 50],
        "category": list("ABCDE"),
        "keyword": ["red", "café", ', 12"', "N ", ".*"],
    }
    pq.write_table(pa.table(rules), folder / "category_rules.parquet")
    selections = {
        "selection_id": [-65, -1, 0, 1, 63, 64, 2**63 - 1],
        "sale_years": pa.array(
            [None, [], [2024, 2024, None], [2025], [1999], [None], None],
            pa.list_(pa.int32()),
        ),
        "regions": [
            None,
            [],
            ["Europe", "Unspecified", "Europe"],
            None,
            None,
            None,
            ["europe", "Americas"],
        ],
        "categories": [
            None,
            [],
            None,
            ["Kitchen & Dining", "Other", None],
            None,
            None,
            None,
        ],
        "segments": [
            None,
            [],
            None,
            ["Champions", "Loyal", None],
            ["Lost"],
            None,
            ["Unscored", "Loyal"],
        ],
    }
    pq.write_table(pa.table(selections), folder / "slicer_selections.parquet")
