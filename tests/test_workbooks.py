"""Tests for workbook ingestion. The corrupt files used here are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.plans.ingest import REJECTED_FILES, STAGING_CSV, flatten_workbooks
from tallyhouse.queries import ingest
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.sources import xlsx
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import workbook_files
from tallyhouse.sources.workbooks import validate_workbooks, workbook_records
from tests.support import (
    assert_same_rows,
    make_line,
    physical_plan,
    collect_rows,
    values_by,
)
from tests.workbook_writer import HEADERS, make_sheet, build_workbook

VALID_SHEET = make_sheet([make_line()])


def make_files_df(spark, contents):
    return spark.createDataFrame(
        pa.table({"file_name": list(contents), "file_bytes": list(contents.values())})
    )


def workbook_with_values(**overrides):
    return build_workbook({"S1": make_sheet([make_line(), make_line() | overrides])})


def test_validation_assigns_first_matching_status(spark):
    bad_value = ("bad_value", 1, None, None)
    unreadable = ("unreadable", None, None, None)
    cases = {
        "sound": (
            build_workbook(
                {
                    "S1": [*VALID_SHEET, [None] * 8 + ["a note"], [""] * 8],
                    "S2": [HEADERS],
                }
            ),
            ("ok", 2, None, 1),
        ),
        "no bytes": (b"", unreadable),
        "cut short": (build_workbook({"S1": VALID_SHEET})[:-40], unreadable),
        "altered": (
            build_workbook({"S1": VALID_SHEET}).replace(b"RED MUG", b"RED JUG"),
            unreadable,
        ),
        "no sheets": (build_workbook({}), unreadable),
        "lost sheet": (
            build_workbook(
                {"S1": [["Other"]], "S2": VALID_SHEET},
                leave_out=["xl/worksheets/sheet1.xml"],
            ),
            unreadable,
        ),
        "lost link": (
            build_workbook(
                {"S1": VALID_SHEET, "S2": VALID_SHEET}, link_kinds={"S2": None}
            ),
            unreadable,
        ),
        "chart": (
            build_workbook(
                {"S1": VALID_SHEET, "S2": []}, link_kinds={"S2": "chartsheet"}
            ),
            ("ok", 1, None, 1),
        ),
        "lost string": (
            workbook_with_values(description=b't="s"><v>7</v>'),
            unreadable,
        ),
        "broken markup": (workbook_with_values(description=b"><v>"), unreadable),
        "headers": (
            build_workbook(
                {"S1": [["invoice", *HEADERS[1:]]], "S2": [HEADERS[:-1], ["text"] * 8]}
            ),
            ("missing_headers", 2, "Country,Invoice", None),
        ),
        "late headers": (
            build_workbook({"S1": [[], *VALID_SHEET]}),
            ("missing_headers", 1, ",".join(sorted(HEADERS)), None),
        ),
        "blank sheet": (
            build_workbook({"S1": []}),
            ("missing_headers", 1, ",".join(sorted(HEADERS)), None),
        ),
        "text for number": (workbook_with_values(quantity="12"), bad_value),
        "boolean": (workbook_with_values(quantity=b't="b"><v>1</v>'), bad_value),
        "fraction": (workbook_with_values(customer_id=2.5), bad_value),
        "tiny fraction": (workbook_with_values(quantity=1e-50), bad_value),
        "huge quantity": (workbook_with_values(quantity=2**31), bad_value),
        "huge price": (workbook_with_values(unit_price=1e8), bad_value),
        "huge date": (workbook_with_values(invoice_ts=1e300), bad_value),
    }
    validation_df = validate_workbooks(
        workbook_records(
            make_files_df(spark, {name: case[0] for name, case in cases.items()})
        )
    )
    assert values_by(validation_df, *validation_df.columns) == {
        name: case[1] for name, case in cases.items()
    }


def test_cells_are_parsed_into_staging_values(spark, location):
    rich_text = b't="inlineStr"><is><r><t>RED </t></r><r><t>MUG</t></r><rPh><t>ignored</t></rPh></is>'
    cells = {
        "invoice_no": 500001.0,
        "stock_code": b"><v>1.0001E4</v>",
        "description": rich_text,
        "customer_id": 1.0,
    }
    reordered = [
        ["Note", *reversed(HEADERS), "Price"],
        ["x", *reversed(VALID_SHEET[1]), "not the first"],
    ]
    files = {
        "numbers": build_workbook(
            {
                "S1": make_sheet(
                    [make_line(at="2024-01-15 09:59:59.6", price="1.23455") | cells]
                )
            }
        ),
        "shared": build_workbook(
            {
                "A": make_sheet([make_line(" c1 ", description="<É>\n", country="")]),
                "B": reordered,
            },
            shared=True,
        ),
        "1904": build_workbook(
            {"S1": make_sheet([make_line() | {"invoice_ts": 1.5}])},
            properties='<workbookPr date1904="1"/>',
        ),
        "refused": workbook_with_values(quantity="a dozen"),
    }
    expected = [
        make_line(price="1.2346", file_name="numbers"),
        make_line(
            " c1 ",
            description="<É>\n",
            country=None,
            source_sheet="A",
            file_name="shared",
        ),
        make_line(source_sheet="B", file_name="shared"),
        make_line(at="1904-01-02 12:00", file_name="1904"),
    ]
    assert_same_rows(
        collect_rows(flatten_workbooks(make_files_df(spark, files), location)), expected
    )
    snapshot = TableStore(spark, location).current()
    assert_same_rows(
        collect_rows(snapshot.read(STAGING_CSV)),
        [{name: row[name] for name in STAGING_SCHEMA.names} for row in expected],
    )
    assert values_by(snapshot.read(REJECTED_FILES), "file_name", "status") == {
        "refused": "bad_value"
    }


def test_large_workbook_is_split_across_tasks_without_data_loss(spark):
    sheets = {
        name: [make_line(str(i), source_sheet=name) for i in range(3_000)]
        for name in ("S1", "S2")
    }
    content = build_workbook(
        {name: make_sheet(rows) for name, rows in sheets.items()}, shared=True
    )
    records_df = workbook_records(
        make_files_df(spark, {"large": content}), share_bytes=len(content) // 7
    )
    rows = collect_rows(
        records_df.where("kind = 'row'").selectExpr(
            *STAGING_SCHEMA.names, "spark_partition_id() AS task"
        )
    )
    assert (
        len({row.pop("task") for row in rows}) == spark.sparkContext.defaultParallelism
    )
    assert_same_rows(rows, sheets["S1"] + sheets["S2"])
    assert tuple(validate_workbooks(records_df).first()) == (
        "large",
        "ok",
        2,
        None,
        6_000,
    )


def test_small_workbooks_in_many_partitions_are_not_shuffled(spark):
    files_df = spark.range(40, numPartitions=20).selectExpr("string(id) AS file_name")
    records_df = workbook_records(
        files_df.withColumn("file_bytes", lit(build_workbook({"S1": VALID_SHEET})))
    )
    assert "Exchange" not in physical_plan(records_df)
    assert records_df.where("kind = 'row'").count() == 40


def test_rejected_files_include_reason(spark, tmp_path, location):
    missing_rel_workbook = build_workbook(
        {"S1": VALID_SHEET, "S2": VALID_SHEET}, link_kinds={"S2": None}
    )
    for name, content in {
        "_hidden": build_workbook({"S1": VALID_SHEET}),
        "empty": b"",
        "lost": missing_rel_workbook,
    }.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    assert flatten_workbooks(workbook_files(spark, str(tmp_path)), location).isEmpty()
    hidden, empty, missing_rel = sorted(
        TableStore(spark, location).current().read(REJECTED_FILES).collect()
    )
    assert (
        "name starts with" in hidden.reason
        and "BadZipFile" in empty.reason
        and "'S2' is declared" in missing_rel.reason
    )


def test_reader_bug_is_not_treated_as_file_corruption(monkeypatch):
    monkeypatch.setattr(xlsx, "_column_number", lambda address: {}[address])
    batch = pa.record_batch(
        {
            "file_name": ["a"],
            "file_bytes": [build_workbook({"S1": VALID_SHEET})],
            "share": [0],
            "shares": [1],
        }
    )
    with pytest.raises(KeyError):
        list(xlsx.unpack_workbooks([batch], HEADERS))


def test_input_dir_without_workbooks_raises(spark, tmp_path, location):
    with pytest.raises(FileNotFoundError):
        flatten_workbooks(workbook_files(spark, str(tmp_path)), location)


def test_sample_workbook_row_counts_match_validation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    validated_counts = values_by(
        ingest.validate_workbooks(spark, data_dir), "file_name", "data_rows"
    )
    loaded_counts = values_by(
        ingest.flatten_workbooks(spark, data_dir).groupBy("file_name").count(),
        "file_name",
        "count",
    )
    assert loaded_counts == {
        name: row_count for name, row_count in validated_counts.items() if row_count
    }
