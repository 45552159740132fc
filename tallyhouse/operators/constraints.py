"""Validate the warehouse's unique, not-null and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from tallyhouse.operators.combine import merge_by_key, salted_left_join, union_by_name
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import DIMENSIONS, Warehouse

UNIQUE_COLUMNS = {
    "dim_date": ("date_key", "full_date"),
    "dim_country": ("country_key", "country_name"),
    "dim_product": ("product_key", "stock_code"),
    "dim_customer": ("customer_key", "customer_id"),
    "fact_sales": ("sale_key",),
}
REQUIRED_COLUMNS = {
    "fact_sales": (
        "sale_key",
        "invoice_no",
        "invoice_line",
        "date_key",
        "invoice_ts",
        "product_key",
        "customer_key",
        "country_key",
        "quantity",
        "unit_price",
        "line_revenue",
        "is_return",
        "is_first_order",
    ),
}
# Maps each foreign key to the dimension it references. The referenced column has the same name.
FOREIGN_KEYS = {
    "fact_sales": {
        "date_key": "dim_date",
        "country_key": "dim_country",
        "product_key": "dim_product",
        "customer_key": "dim_customer",
    },
    "dim_customer": {"country_key": "dim_country"},
}


class Constraint(NamedTuple):
    """A constraint declared on a table column."""

    table: str
    column: str
    kind: str

    @property
    def figure(self) -> str:
        """The name of the column that holds this constraint's violation count."""
        return "_".join(self)


CONSTRAINTS = [
    Constraint(table, column, kind)
    for kind, tables in {
        "unique": UNIQUE_COLUMNS,
        "not_null": REQUIRED_COLUMNS,
        "foreign_key": FOREIGN_KEYS,
    }.items()
    for table, columns in tables.items()
    for column in columns
]


class ConstraintError(RuntimeError):
    """Raised when the warehouse violates a unique, not-null or foreign key constraint."""


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Return one row per constraint, with its violation count and status."""
    invalid_keys = find_invalid_foreign_keys(warehouse)
    fact_counts = with_foreign_key_flags(warehouse, "fact_sales", invalid_keys).agg(
        *count_row_violations("fact_sales")
    )
    return build_constraint_report(
        merge_by_key([fact_counts, *count_other_violations(warehouse, invalid_keys)])
    )


def enforce_constraints(report: DataFrame) -> None:
    """Raise `ConstraintError` listing the violated constraints if a `check_constraints` report has any."""
    messages = [
        f"{row.table_name}.{row.column_name} {row.kind}: {row.violations}"
        for row in report.where("violations > 0").collect()
    ]
    if messages:
        raise ConstraintError("; ".join(messages))


def find_invalid_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Find foreign key values that are missing from their dimension or reference a service product.

    All of a table's foreign keys are read in one scan and deduplicated before the shuffle. The result is
    normally empty, which avoids shuffling the fact table to join it to the large dimensions.
    """
    key_dfs = []
    for table, keys in FOREIGN_KEYS.items():
        key_exprs = {
            key: [f"'{table}.{key}' AS foreign_key", f"bigint({key}) AS value"]
            for key in keys
        }
        structs = ", ".join(
            f"struct({name}, {value})" for name, value in key_exprs.values()
        )
        key_dfs.append(
            getattr(warehouse, table).selectExpr(
                f"inline(array({structs}))", "true AS is_used"
            )
        )
        for key, dimension in keys.items():
            flag_columns = ["is_service_line"] if dimension == "dim_product" else []
            key_dfs.append(
                getattr(warehouse, dimension).selectExpr(
                    *key_exprs[key], *flag_columns, "true AS is_member"
                )
            )
    flag_aggs = [
        bool_or(name).alias(name)
        for name in ("is_used", "is_member", "is_service_line")
    ]
    key_values = union_by_name(key_dfs).groupBy("foreign_key", "value").agg(*flag_aggs)
    return materialise(
        key_values.where("is_used AND (is_member IS NULL OR is_service_line)"),
        "faulty-keys",
    )


def with_foreign_key_flags(
    warehouse: Warehouse, table: str, invalid_keys: DataFrame
) -> DataFrame:
    """Add `<key>_missing` and `<key>_service` flags for each of a table's foreign keys. Null means false."""
    df = getattr(warehouse, table)
    invalid_key_names = {
        name for (name,) in invalid_keys.select("foreign_key").distinct().collect()
    }
    for key in FOREIGN_KEYS[table]:
        if f"{table}.{key}" in invalid_key_names:
            flags = invalid_keys.where(
                col("foreign_key") == f"{table}.{key}"
            ).selectExpr(
                f"value AS {key}",
                f"is_member IS NULL AS {key}_missing",
                f"is_service_line AS {key}_service",
            )
            df = salted_left_join(df, flags, key, varied=UNIQUE_COLUMNS[table][0])
        else:
            df = df.withColumns(
                dict.fromkeys([f"{key}_missing", f"{key}_service"], lit(False))
            )
    return df


def count_row_violations(table: str) -> list[Column]:
    """Return aggregates that count not-null and foreign key violations in the output of `with_foreign_key_flags`."""
    predicates = {"not_null": "{} IS NULL", "foreign_key": "{}_missing"}
    return [
        expr(
            f"count_if({predicates[constraint.kind].format(constraint.column)}) AS {constraint.figure}"
        )
        for constraint in CONSTRAINTS
        if constraint.table == table and constraint.kind in predicates
    ]


def count_other_violations(
    warehouse: Warehouse, invalid_keys: DataFrame
) -> list[DataFrame]:
    """Return single-row DataFrames with all violation counts except the fact table's `count_row_violations`.

    Those are computed separately so they can share a scan with other metrics.
    """
    return [
        _count_duplicate_dimension_values(warehouse),
        _count_duplicate_sale_keys(warehouse.fact_sales),
        with_foreign_key_flags(warehouse, "dim_customer", invalid_keys).agg(
            *count_row_violations("dim_customer")
        ),
    ]


def build_constraint_report(violation_counts: DataFrame) -> DataFrame:
    """Unpivot a single row of violation counts into the `check_constraints` report."""
    structs = ", ".join(
        f"('{c.table}', '{c.column}', '{c.kind}', {c.figure} AS count)"
        for c in CONSTRAINTS
    )
    report = violation_counts.selectExpr(
        f"inline(array({structs})) AS (table_name, column_name, kind, violations)"
    )
    return report.withColumn("status", expr("if(violations = 0, 'PASS', 'FAIL')"))


def _count_duplicate_dimension_values(warehouse: Warehouse) -> DataFrame:
    """Count duplicated values in each unique dimension column, unioning them as strings to share one shuffle."""
    constraints = [
        c for c in CONSTRAINTS if c.kind == "unique" and c.table in DIMENSIONS
    ]
    values = union_by_name(
        getattr(warehouse, c.table).selectExpr(
            f"{i} AS place", f"string({c.column}) AS value"
        )
        for i, c in enumerate(constraints)
    )
    duplicates = values.dropna().groupBy("place", "value").count().where("count > 1")
    return duplicates.selectExpr(
        *[f"count_if(place = {i}) AS {c.figure}" for i, c in enumerate(constraints)]
    )


def _count_duplicate_sale_keys(fact: DataFrame) -> DataFrame:
    """Count duplicated sale keys.

    Keys are first packed into 64-bit masks. Only blocks with fewer set bits than rows are then checked key by key.
    """
    keys = fact.selectExpr("sale_key", "sale_key >> 6 AS block").dropna()
    blocks = keys.groupBy("block").agg(
        expr("count(*) > bit_count(bit_or(1L << int(sale_key & 63))) AS repeats")
    )
    flagged_blocks = materialise(blocks.where("repeats"), "suspect-keys")
    candidates = (
        keys.limit(0)
        if flagged_blocks.isEmpty()
        else keys.join(flagged_blocks, "block", "left_semi")
    )
    metric_name = Constraint("fact_sales", "sale_key", "unique").figure
    return (
        candidates.groupBy("sale_key")
        .count()
        .selectExpr(f"count_if(count > 1) AS {metric_name}")
    )
