"""Tests for building, resuming, storing and publishing a warehouse through the Python API and the CLI."""

import json

import pytest
from pyspark.sql.functions import input_file_name

from tallyhouse import cli, evaluate_measures, open_warehouse
from tallyhouse.operators.sales import kpi_summary
from tallyhouse.plans import publish, storage
from tallyhouse.plans.ingest import export_staging_csv
from tallyhouse.queries.sql import statement
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_line,
    collect_rows,
    valid_lines,
    make_staging_df,
    make_warehouse,
)


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(spark, valid_lines())


def test_fact_table_is_fully_overwritten_and_supports_partition_pruning(
    spark, warehouse, location
):
    storage.write_warehouse(
        make_warehouse(spark, [make_line(at="2020-06-01")]), location, "stored_star"
    )
    stored = storage.write_warehouse(warehouse, location, "stored_star")
    assert stored.fact_sales.dtypes == warehouse.fact_sales.dtypes
    assert_same_rows(
        collect_rows(spark.table("stored_star.fact_sales")),
        collect_rows(warehouse.fact_sales),
    )
    assert (
        "4 rows"
        in spark.sql("DESCRIBE EXTENDED stored_star.fact_sales")
        .where("col_name = 'Statistics'")
        .first()[1]
    )

    returns_plan = executed_plan(
        evaluate_measures(stored, ["net_revenue"], filters={"is_return": True})
    )
    assert "PartitionFilters: [isnotnull(is_return" in returns_plan
    assert "dynamicpruningexpression(year_month" in executed_plan(
        evaluate_measures(stored, ["net_revenue"], filters={"year": 2023})
    )
    assert stored.fact_sales.select(input_file_name()).distinct().count() == 4


def test_managed_table_is_never_dropped(spark, warehouse, location):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.dim_date")
    with pytest.raises(ValueError, match="theirs.dim_date"):
        storage.write_warehouse(warehouse, location, "theirs")
    assert spark.table("theirs.dim_date").count() == 3


def test_published_tables_match_views_after_refresh(spark, warehouse, location):
    with TableStore(spark, location).change() as transaction:
        transaction.write("vw_fact_sales", spark.range(9))
    publish.publish_analytics(warehouse, location)
    snapshot = TableStore(spark, location).current()
    assert set(snapshot.tables) == set(publish.IMPORTED_VIEWS)
    for name in snapshot.tables:
        assert_same_rows(
            collect_rows(snapshot.read(name)), collect_rows(spark.table(name))
        )


def test_cli_runs_end_to_end_from_csv_to_report(spark, tmp_path, location, capsys):
    assert cli.main(["resume", location]) == cli.main(["refresh", location]) == 1
    assert "No build was started" in capsys.readouterr().err

    export_staging_csv(
        make_staging_df(spark, valid_lines()), str(tmp_path / "delivery")
    )
    assert cli.main(["build", location, "--csv", str(tmp_path / "delivery")]) == 0
    assert cli.main(["register", location, "from_csv"]) == 0
    assert spark.table("from_csv.fact_sales").count() == 4
    assert cli.main(["superseded", location]) == 0
    assert capsys.readouterr().out == ""

    assert cli.main(["refresh", location]) == 0
    table_paths = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert len(table_paths) == 7 + 15
    assert spark.read.parquet(table_paths["overview_cards"]).first().net_revenue == 28
