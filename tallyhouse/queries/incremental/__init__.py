"""Queries that ingest the feed in batch or streaming mode and return the stored result.

The batch queries replay their last batch to simulate a producer retrying after a missed acknowledgement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import year_month
from tallyhouse.plans import upsert
from tallyhouse.schemas import LINE_KEY
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.store import TableStore, distinct_partitions
from tallyhouse.sources.tables import read_table, table_path
