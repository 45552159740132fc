"""A container for the star schema, passed to every view, measure and check."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import update_wrapper
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.sources.scratch import materialise

DIMENSIONS = ("dim_date", "dim_country", "dim_product", "dim_customer")
STAR_TABLES = (*DIMENSIONS, "fact_sales", "fact_sales_exclusions")
FACT_PARTITIONS = ("year_month", "is_return")


@dataclass(frozen=True, eq=False)
class Warehouse:
    """The four dimension tables, the fact table, the exclusions table and a profile of the staging data."""

    staging_profile: DataFrame
    dim_date: DataFrame
    dim_country: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_sales: DataFrame
    fact_sales_exclusions: DataFrame
    rules: Rules = DEFAULT_RULES
    snapshots: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.fact_sales.sparkSession


class Snapshot:
    """A view shared by many jobs, materialised on first call and cached per warehouse.

    A published warehouse includes its snapshots, so its readers never recompute them.
    `compute` is the underlying view function, which neither reads nor populates the cache.
    """

    def __init__(self, view: Callable[[Warehouse], DataFrame]) -> None:
        update_wrapper(self, view)
        self.name = view.__name__
        self.compute = view
        self._computing = Lock()

    def __call__(self, warehouse: Warehouse) -> DataFrame:
        with self._computing:
            if self.name not in warehouse.snapshots:
                warehouse.snapshots[self.name] = materialise(
                    self.compute(warehouse), self.name, lasting=True
                )
        return warehouse.snapshots[self.name]
