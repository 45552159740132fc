"""Tests that data quality checks and constraints detect deliberately corrupted data."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr
from tallyhouse.operators.constraints import (
    ConstraintError,
    check_constraints,
    enforce_constraints,
)
from tests.support import valid_lines, values_by, make_warehouse


@pytest.fixture(scope="module")
def warehouse(spark):
    return make_warehouse(spark, valid_lines())


def failed_checks(report_df):
    return values_by(report_df.where("status = 'FAIL'"), "check_no", "observed")


def violations(report_df):
    return {
        f"{row.table_name}.{row.column_name} {row.kind}": row.violations
        for row in report_df.collect()
        if row.status == "FAIL"
    }


def override_first_line(column, value):
    return lambda fact_df: fact_df.withColumn(
        column, expr(f"if(sale_key = 1, {value}, {column})")
    )


def test_constraint_error_names_violated_foreign_key(warehouse):
    report_df = check_constraints(
        replace(warehouse, dim_product=warehouse.dim_product.limit(0))
    )
    with pytest.raises(ConstraintError, match="fact_sales.product_key foreign_key: 4"):
        enforce_constraints(report_df)
