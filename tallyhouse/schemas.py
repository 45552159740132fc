"""Explicit input schemas and numeric output types. Schema inference is never used."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
LINE_AMOUNT = DecimalType(14, 4)
EXACT_AMOUNT = DecimalType(24, 4)
ROUNDED_AMOUNT = DecimalType(22, 2)
PERCENT = DecimalType(18, 2)
FINE_PERCENT = DecimalType(18, 4)

STAGING_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("unit_price", PRICE),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("source_sheet", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [*STAGING_SCHEMA.fields, StructField("received_at", TimestampNTZType())]
)

# Deduplication key for invoice lines, compared after the codes are normalised.
LINE_KEY = (
    "invoice_no",
    "stock_code",
    "invoice_ts",
    "quantity",
    "unit_price",
    "customer_id",
)
