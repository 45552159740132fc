"""Tests for reading and writing staging CSV files. All malformed files are synthetic."""

import csv
import io
import logging
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.ingest import (
    REJECTED_FILES,
    STAGING_CSV,
    export_staging_csv,
    load_staging_csv,
)
from tallyhouse.queries import ingest
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.sources import csv_records
from tallyhouse.sources.csv_extracts import parse_records, validate_csv_files
from tallyhouse.sources.csv_records import read_csv_records, unpack_csv_records
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    make_line,
    collect_rows,
    settings,
    make_staging_df,
    values_by,
)

HEADER = ",".join(STAGING_SCHEMA.names)
VALID_RECORD = "500001,10001,RED MUG,1,2024-01-15 10:00:00,1.00,1,United Kingdom,S1"


def record(**fields):
    return ",".join(
        (dict(zip(STAGING_SCHEMA.names, VALID_RECORD.split(","))) | fields).values()
    )


def make_csv_text(*records, ending="\n"):
    return ending.join([HEADER, *records]) + ending


# File stem -> (CSV text, expected (record count, bad record count, first bad record number)).
FILE_CASES = {
    "empty": ("", (0, 0, None)),
    "header_only": ("any,header\r\n", (0, 0, None)),
    "no_last_break": (make_csv_text(VALID_RECORD, VALID_RECORD).rstrip(), (2, 0, None)),
    "quoted": (
        make_csv_text(
            record(description='" a,""b""\r\n\nc\\"'),
            record(country='""'),
            ending="\r\n",
        ),
        (2, 0, None),
    ),
    "signed": (
        make_csv_text(
            record(quantity="+007", unit_price="-0.00005", customer_id='"-3"')
        ),
        (1, 0, None),
    ),
    "all_null": (make_csv_text(",,,,,,,,"), (1, 0, None)),
    "blank_line": (make_csv_text(VALID_RECORD, "", VALID_RECORD), (3, 1, 2)),
    "field_counts": (
        make_csv_text(VALID_RECORD, VALID_RECORD + ",", VALID_RECORD.partition(",")[2]),
        (3, 2, 2),
    ),
    "unclosed": (
        make_csv_text(
            VALID_RECORD, record(description='"cut'), VALID_RECORD, VALID_RECORD
        ),
        (2, 1, 2),
    ),
    "unclosed_header": ('"' + make_csv_text(VALID_RECORD, VALID_RECORD), (1, 1, 1)),
    "inch_marks": (
        make_csv_text(record(description='12" TRAY'), record(description='10" PLATE')),
        (2, 0, None),
    ),
    "bare_quotes": (make_csv_text(record(description='SAY "HI" ""MUG')), (1, 0, None)),
    "after_quote": (
        make_csv_text(
            record(description='"a" b"'), VALID_RECORD + ',"x"y', VALID_RECORD
        ),
        (3, 2, 1),
    ),
    "last_cr": (make_csv_text(VALID_RECORD).rstrip() + "\r", (1, 0, None)),
    "marked 100% a+b": ('\ufeff"a\nb"\r\n' + VALID_RECORD + "\r\n", (1, 0, None)),
    "integers": (
        make_csv_text(
            *[
                record(quantity=text)
                for text in ("12.0", " 1", "2147483648", "１", '"1\n"')
            ]
        ),
        (5, 5, 1),
    ),
    "prices": (
        make_csv_text(
            *[
                record(unit_price=text)
                for text in ("99999999.99994", "99999999.99995", "1e2")
            ]
        ),
        (3, 2, 2),
    ),
    "times": (
        make_csv_text(
            *[record(invoice_ts=text) for text in ("2023-02-29 10:00:00", "2024-01-15")]
        ),
        (2, 2, 1),
    ),
}
EXPECTED_ROWS = [
    make_line(),
    make_line(),
    make_line(description=' a,"b"\r\n\nc\\'),
    make_line(country=None),
    make_line(quantity=7, price="-0.0001", customer=-3),
    dict.fromkeys(STAGING_SCHEMA.names),
    make_line(description='12" TRAY'),
    make_line(description='10" PLATE'),
    make_line(description='SAY "HI" ""MUG'),
    make_line(source_sheet="S1\r"),
    make_line(),
]


def make_records_df(spark, file_texts):
    return unpack_csv_records(
        spark.createDataFrame(
            pa.table(
                {"file_name": list(file_texts), "file_text": list(file_texts.values())}
            )
        )
    )


@pytest.fixture(params=["packed", "packed, by line", "loose", "loose, by line"])
def deliver(request, spark, tmp_path, monkeypatch):
    """Return a function that reads CSV records from a mapping of file name to bytes.

    The "by line" variants force the chunking normally used only for very large files.
    """
    chunk_by_line = request.param.endswith("by line")
    monkeypatch.setattr(
        csv_records, "CHUNK_LINES", 1 if chunk_by_line else csv_records.CHUNK_LINES
    )

    def read_records(contents):
        if request.param.startswith("packed"):
            files_df = spark.createDataFrame(
                pa.table({"file_name": list(contents), "raw": list(contents.values())})
            )
            return unpack_csv_records(
                files_df.selectExpr("file_name", "string(raw) AS file_text")
            )
        (tmp_path / "delivery").mkdir()
        for name, content in contents.items():
            (tmp_path / "delivery" / name).write_bytes(content)
        with settings(
            spark,
            {"spark.sql.files.maxPartitionBytes": "100" if chunk_by_line else "1m"},
        ):
            return materialise(
                read_csv_records(spark, str(tmp_path / "delivery")), "records"
            )

    return read_records


@pytest.fixture
def records(deliver):
    return deliver(
        {f"{name}.csv": text.encode() for name, (text, _) in FILE_CASES.items()}
    )


def test_validation_finds_each_bad_record(records):
    actual = values_by(
        validate_csv_files(parse_records(records)),
        "file_name",
        "records",
        "bad_records",
        "first_bad_record",
    )
    assert {Path(name).stem: counts for name, counts in actual.items()} == {
        name: case[1] for name, case in FILE_CASES.items()
    }


def test_load_overwrites_staging_with_fully_valid_files_only(spark, records, location):
    load_staging_csv(
        make_records_df(spark, {"earlier.csv": make_csv_text(record(invoice_no="1"))}),
        location,
    )
    load_staging_csv(records, location)
    snapshot = TableStore(spark, location).current()
    assert_same_rows(collect_rows(snapshot.read("staging")), EXPECTED_ROWS)
    rejected_files = {
        Path(row["file_name"]).stem
        for row in collect_rows(snapshot.read(REJECTED_FILES))
    }
    assert rejected_files == {
        name for name, (_, (_, bad_count, _)) in FILE_CASES.items() if bad_count
    }
    assert values_by(
        snapshot.read("staging_profile"), "source_sheet", "rows_loaded"
    ) == {"S1": 9, "S1\r": 1, None: 1}


def test_invalid_utf8_is_rejected_except_in_header(deliver):
    latin1_records = [
        VALID_RECORD,
        record(description="CAFÉ"),
        record(description='"a\nÉ\nb"'),
    ]
    contents = {
        "latin.csv": make_csv_text(*latin1_records).encode("latin-1")
        + record(description="CAFÉ").encode(),
        "header.csv": b"\xff" + make_csv_text(record(description="É😀")).encode(),
    }
    parsed_df = parse_records(deliver(contents))
    actual = values_by(
        validate_csv_files(parsed_df),
        "records",
        "bad_records",
        "first_bad_record",
        "reason",
    )
    assert actual == {4: (2, 2, "invalid_utf8"), 1: (0, None, None)}
    assert {row.description for row in parsed_df.where("record_no > 0").collect()} == {
        "RED MUG",
        "CAFÉ",
        "É😀",
        None,
    }


def test_reports_all_rejected_files_including_hidden_files(
    spark, tmp_path, location, caplog
):
    input_dir = tmp_path / "_inbox"
    file_texts = {
        f"bad{i}.csv": make_csv_text(VALID_RECORD, record(quantity="x"))
        for i in range(25)
    }
    well_formed_files = [
        "deep/er/good.csv",
        "folder.csv/good.csv",
        "_y.csv",
        "deep/.z.csv",
        "_old/x.csv",
    ]
    file_texts |= dict.fromkeys(well_formed_files, make_csv_text(VALID_RECORD))
    for name, text in file_texts.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)
    with caplog.at_level(logging.WARNING):
        assert (
            load_staging_csv(read_csv_records(spark, str(input_dir)), location).count()
            == 2
        )
    reasons = values_by(
        TableStore(spark, location).current().read(REJECTED_FILES),
        "file_name",
        "reason",
    )
    assert sorted(reasons.values()) == ["hidden_name"] * 3 + ["malformed_quantity"] * 25
    assert all(name in caplog.text for name in reasons) and "28 in all" in caplog.text


def reference_split_records(text):
    """Split CSV text into records character by character. An unclosed quote produces a final None record."""
    records, start, state = [], 0, "field start"
    for offset, char in enumerate(text):
        if state == "quoted":
            state = "after quote" if char == '"' else state
        elif char == '"' and state != "bare":
            state = "quoted"
        else:
            state = "field start" if char in ",\n" else "bare"
            if char == "\n":
                records.append(text[start:offset].removesuffix("\r"))
                start = offset + 1
    return records + (
        [None] if state == "quoted" else [text[start:]] if text[start:] else []
    )


@pytest.mark.parametrize("chunk_lines", [3, csv_records.CHUNK_LINES])
def test_chunked_record_splitting_matches_reference(
    spark, tmp_path, monkeypatch, chunk_lines
):
    rng = random.Random(8)
    tokens = ["a", "é", ",", "\n", "\r", "\r\n", '"']
    file_texts = {
        f"{i}.csv": "header\n" + "".join(rng.choices(tokens, k=300)) for i in range(20)
    }
    for name, text in file_texts.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (name, *entry)
        for name, text in file_texts.items()
        for entry in enumerate(reference_split_records(text))
    ]
    monkeypatch.setattr(csv_records, "CHUNK_LINES", chunk_lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        for records_df in (
            read_csv_records(spark, str(tmp_path)),
            make_records_df(spark, file_texts),
        ):
            actual = [
                (Path(row.file_name).name, row.record_no, row.record)
                for row in records_df.collect()
            ]
            assert sorted(actual) == sorted(expected)


def test_long_field_is_not_truncated(spark):
    description = 'a "b",\n' * 200_000
    text = make_csv_text(record(description='"' + description.replace('"', '""') + '"'))
    assert (
        parse_records(make_records_df(spark, {"long.csv": text}))
        .where("record_no = 1")
        .first()
        .description
        == description
    )


def reference_parse_record(fields):
    """Parse a record in pure Python, raising ValueError if it is malformed."""
    row = {
        name: text or None
        for name, text in zip(STAGING_SCHEMA.names, fields, strict=True)
    }
    for name, pattern, limit in [
        ("quantity", "", 2**31),
        ("customer_id", "", 2**63),
        ("unit_price", r"(\.\d+)?", 10**8),
    ]:
        if row[name] is not None:
            if (
                not re.fullmatch(rf"[+-]?\d+{pattern}", row[name], re.ASCII)
                or abs(Decimal(row[name])) >= limit
            ):
                raise ValueError(name)
            row[name] = Decimal(row[name]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return row | {
        "invoice_ts": row["invoice_ts"]
        and datetime.strptime(row["invoice_ts"], "%Y-%m-%d %H:%M:%S")
    }


def reference_read_csv(text):
    """Parse text with the csv module and return its data rows, with None for each malformed record."""
    rows = []
    try:
        for fields in csv.reader(io.StringIO(text, newline=""), strict=True):
            try:
                rows.append(reference_parse_record(fields))
            except ValueError:
                rows.append(None)
    except csv.Error:
        rows.append(None)
    return rows[1:]


def test_parsed_sample_files_match_stdlib_csv(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows_by_file = {
        row["file_name"]: reference_read_csv(row["file_text"])
        for row in pq.read_table(data_dir / "csv_files.parquet").to_pylist()
    }
    validation_df = ingest.validate_csv_files(spark, str(data_dir))
    assert values_by(validation_df, *validation_df.columns) == {
        name: (
            len(rows),
            rows.count(None),
            rows.index(None) + 1 if None in rows else None,
            None not in rows,
        )
        for name, rows in rows_by_file.items()
    }
    expected_rows = [
        row for rows in rows_by_file.values() if None not in rows for row in rows
    ]
    assert_same_rows(
        collect_rows(ingest.load_staging_csv(spark, str(data_dir))), expected_rows
    )


def test_export_round_trips_except_empty_strings_and_fractional_seconds(
    spark, location
):
    texts = [
        " a ",
        "  ",
        "\t",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "#a",
        "null",
        "É😀",
    ]
    texts += ["\ufeffa", "a\x00b", "\u2028", "x" * 100_000]
    lossless_rows = [
        make_line(text, text, description=text, country=text, source_sheet=text)
        for text in texts
    ]
    lossless_rows += [
        make_line(at=ts)
        for ts in (
            "2024-03-31 01:30",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31 23:59:59",
        )
    ]
    lossless_rows += [
        make_line(price="0.0001"),
        make_line(price="-99999999.9999", customer=2**63 - 1),
        *[dict.fromkeys(STAGING_SCHEMA.names)] * 2,
    ]
    lossy_row = make_line("", at="2024-01-15 10:00:00.999", description="")
    with settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        export_staging_csv(make_staging_df(spark, [make_line("earlier")]), location)
        export_staging_csv(
            make_staging_df(spark, [*lossless_rows, lossy_row]), location
        )
        assert_same_rows(
            collect_rows(TableStore(spark, location).current().read(STAGING_CSV)),
            [*lossless_rows, make_line(None, description=None)],
        )


def test_export_writes_plain_csv(spark, location):
    export_staging_csv(
        make_staging_df(
            spark, [make_line(description='12" TRAY', country="", customer=700123)]
        ).coalesce(1),
        location,
    )
    (output_dir,) = TableStore(spark, location).current().paths(STAGING_CSV)
    (csv_path,) = Path(output_dir).glob("*.csv")
    assert (
        csv_path.read_text()
        == f'{HEADER}\n500001,10001,"12"" TRAY",1,2024-01-15 10:00:00,1.0000,700123,,S1\n'
    )
