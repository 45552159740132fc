"""Test helpers for building small inputs and comparing results."""

import inspect
import json
import math
from collections import namedtuple
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import derive_warehouse
from tallyhouse.schemas import STAGING_SCHEMA

# Per-task record counts for file input, shuffle read, shuffle write and file output.
TASK_METRICS = {
    "read": ("Input", "Records Read"),
    "received": ("Shuffle Read", "Total Records Read"),
    "sent": ("Shuffle Write", "Shuffle Records Written"),
    "written": ("Output", "Records Written"),
}
Task = namedtuple("Task", TASK_METRICS)


def make_line(
    invoice="500001",
    code="10001",
    quantity=1,
    at="2024-01-15 10:00",
    price="1",
    customer=1,
    **overrides,
):
    """Build a staging row that defaults to a regular sale."""
    return {
        "invoice_no": invoice,
        "stock_code": code,
        "description": "RED MUG",
        "quantity": quantity,
        "invoice_ts": at and datetime.fromisoformat(at),
        "unit_price": price and Decimal(price),
        "customer_id": customer,
        "country": "United Kingdom",
        "source_sheet": "S1",
        **overrides,
    }


def arrow_table(rows, schema=STAGING_SCHEMA):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_staging_df(spark, rows, schema=STAGING_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_rows(path, rows, schema=STAGING_SCHEMA):
    pq.write_table(arrow_table(rows, schema), path)


def make_warehouse(spark, rows, **options):
    return derive_warehouse(make_staging_df(spark, rows), **options)


def collect_rows(df):
    return df.toArrow().to_pylist()


def values_by(df, key, *columns):
    """Map each value of a unique key column to the given columns (a scalar for one column, otherwise a tuple)."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    approx_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float | list)
    }
    exact_columns = sorted(actual[0].keys() - approx_columns)

    def sort_key(row):
        return [(row[name] is None, row[name]) for name in exact_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _is_close(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return physical_plan(df)


@contextmanager
def recorded_tasks(spark):
    """Record task metrics using a dedicated event log.

    Yields a list that is populated on exit with one `Task` per task run inside the block.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if metrics := event.get("Task Metrics"):
                tasks.append(
                    Task(
                        *(
                            metrics[f"{group} Metrics"][name]
                            for group, name in TASK_METRICS.values()
                        )
                    )
                )


def discover_queries(*modules):
    """Return the functions with signature `(spark, data_dir)` defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)
        == [
            "spark",
            "data_dir",
        ]
    }


def valid_lines():
    """Return three months of invoice lines that span a year boundary and pass every quality check."""
    return [
        make_line("1", "10001", 10, "2023-12-05 10:00", customer=1),
        make_line(
            "1", "POST", 1, "2023-12-05 10:00", customer=1, description="POSTAGE"
        ),
        make_line(
            "2",
            "10002",
            20,
            "2024-01-10 10:00",
            customer=None,
            description="XMAS BAG",
            country="France",
        ),
        make_line("C3", "10001", -2, "2024-01-20 10:00", customer=1),
        make_line(
            "4", "10002", 10, "2024-02-01 10:00", customer=2, description="XMAS BAG"
        ),
    ]
