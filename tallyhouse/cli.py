"""The command line: build, load, check and query a warehouse at a location."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.measures.definitions import MEASURES
from tallyhouse.measures.evaluate import drill, evaluate_measures
from tallyhouse.operators.constraints import ConstraintError, enforce_constraints
from tallyhouse.operators.quality import QualityGateError, audit, quality_gate
from tallyhouse.operators.reconciliation import gate_blocking_lines
from tallyhouse.plans import build, ingest, publish
from tallyhouse.plans.storage import open_warehouse, activate_warehouse, read_rules
from tallyhouse.plans.update import update_warehouse
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.session import create_session
from tallyhouse.sources.csv_records import read_csv_records
from tallyhouse.sources.store import NotStoredError, TableStore, superseded_folders
from tallyhouse.sources.tables import workbook_files
from tallyhouse.streaming import feed, tables

STREAMING_JOBS = {
    "clean-lines": tables.store_clean_lines,
    "ledger": tables.update_ledger,
    "daily-sales": tables.update_daily_sales,
    "customer-totals": tables.update_customer_totals,
    "feed-profile": tables.land_and_profile,
}


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the warehouse from a delivery, and publish it if it passes all checks."""
    target = (options.location, options.rules, options.database)
    if options.workbooks:
        build.build_warehouse_from_workbooks(spark, options.workbooks, *target)
    else:
        build.build_warehouse(_read_input(spark, options), *target)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a delivery to the warehouse under its present keys, and publish it if it passes all checks."""
    update_warehouse(_read_input(spark, options), options.location)


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    landing = f"{options.location}/loaded"
    if options.workbooks:
        return ingest.flatten_workbooks(
            workbook_files(spark, options.workbooks), landing
        )
    if options.csv:
        return ingest.load_staging_csv(read_csv_records(spark, options.csv), landing)
    return spark.read.parquet(options.parquet)


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Finish a build that stopped."""
    build.resume_build(spark, options.location, options.database)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the quality checks and key constraints again on the warehouse in service."""
    checks, constraints = audit(open_warehouse(spark, options.location))
    checks.show(truncate=False)
    quality_gate(checks)
    enforce_constraints(constraints)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the imported copies of the views and the data sets of the report."""
    warehouse = open_warehouse(spark, options.location)
    publish.publish_analytics(warehouse, f"{options.location}/report")
    version = publish.refresh_report_datasets(
        warehouse, f"{options.location}/report", _parse_filters(options)
    )
    for name in sorted(version.tables):
        print(name, *version.paths(name))


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enter the tables and views in service in a catalog database, which later builds then keep current."""
    activate_warehouse(TableStore(spark, options.location).current(), options.database)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders that only earlier versions or failed runs have used. Nothing is deleted."""
    for folder in superseded_folders(spark, options.location):
        print(folder)


def _blockers(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the lines for which the latest build fails the checks on lost and repeated lines."""
    candidate = build.candidate_store(spark, options.location).current()
    _write_or_show(
        gate_blocking_lines(candidate.read("staging"), read_rules(candidate)), options
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the analytics views."""
    publish.register_views(open_warehouse(spark, options.location))
    _write_or_show(spark.sql(options.statement), options)


def _measures(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate named measures by any attributes, under any filters."""
    evaluate = drill if options.subtotals else evaluate_measures
    filters = _parse_filters(options)
    _write_or_show(
        evaluate(
            open_warehouse(spark, options.location),
            options.measures,
            options.by,
            filters,
        ),
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one of the streamed tables current from a folder of arriving Parquet files."""
    apply = partial(STREAMING_JOBS[options.job], rules=options.rules)
    location = f"{options.location}/streams/{options.job}"
    feed.follow(
        feed.read_feed(spark, options.feed), location, apply, options.interval
    ).awaitTermination()


def _parse_filters(options: argparse.Namespace) -> dict[str, list[str]]:
    return {attribute: values for attribute, *values in options.where}


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _rules_file(path: str) -> Rules:
    return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores, not on a cluster",
    )
    parser.add_argument(
        "--memory",
        default="4g",
        help="the heap to go with --cores (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    actions = (
        _build,
        _update,
        _resume,
        _check,
        _refresh,
        _register,
        _superseded,
        _blockers,
        _sql,
        _measures,
        _stream,
    )
    for action in actions:
        name = action.__name__.removeprefix("_")
        commands[name] = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        commands[name].add_argument("location", help="the folder of the warehouse")
        commands[name].set_defaults(action=action)

    for name in ("build", "update"):
        delivery = commands[name].add_mutually_exclusive_group(required=True)
        delivery.add_argument("--workbooks", metavar="FOLDER", help=".xlsx files")
        delivery.add_argument(
            "--csv", metavar="FOLDER", help=".csv files with the nine staging columns"
        )
        delivery.add_argument(
            "--parquet", metavar="PATH", help="a table with the nine staging columns"
        )
    for name in ("build", "resume"):
        commands[name].add_argument(
            "--database",
            help="also enter tables, views and statistics in this database",
        )
    for name in ("measures", "refresh"):
        commands[name].add_argument(
            "--where",
            nargs="+",
            action="append",
            default=[],
            metavar=("ATTRIBUTE", "VALUE"),
        )
    commands["register"].add_argument("database")
    commands["sql"].add_argument("statement")
    commands["measures"].add_argument(
        "measures", nargs="+", choices=MEASURES, metavar="measure", help="%(choices)s"
    )
    commands["measures"].add_argument(
        "--by", nargs="+", default=[], metavar="ATTRIBUTE"
    )
    commands["measures"].add_argument("--subtotals", action="store_true")
    commands["stream"].add_argument("job", choices=STREAMING_JOBS)
    commands["stream"].add_argument("feed", help="the folder in which the files arrive")
    commands["stream"].add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    for name in ("build", "stream"):
        commands[name].add_argument(
            "--rules",
            type=_rules_file,
            default=DEFAULT_RULES,
            help="a JSON file of rules",
        )
    for name in ("blockers", "sql", "measures"):
        commands[name].add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        commands[name].add_argument(
            "--rows", type=int, default=50, help="how many rows to print otherwise"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status: 1 if a step or a check failed, or there is no warehouse."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    settings = {"spark.driver.memory": options.memory} if options.cores else {}
    try:
        options.action(
            SparkSession.getActiveSession() or create_session(options.cores, settings),
            options,
        )
    except (
        build.BuildError,
        QualityGateError,
        ConstraintError,
        NotStoredError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
