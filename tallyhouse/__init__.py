"""Tallyhouse: build a validated sales warehouse and reports from raw invoice lines with Spark."""

from tallyhouse.measures.evaluate import drill, evaluate_measures
from tallyhouse.plans.publish import register_views
from tallyhouse.plans.star_tables import derive_warehouse
from tallyhouse.plans.storage import open_warehouse
from tallyhouse.plans.update import update_warehouse
from tallyhouse.rules import Rules
from tallyhouse.session import create_session
from tallyhouse.warehouse import Warehouse

__all__ = [
    "Rules",
    "Warehouse",
    "create_session",
    "derive_warehouse",
    "drill",
    "evaluate_measures",
    "open_warehouse",
    "register_views",
]
