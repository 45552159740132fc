"""Write staging rows to CSV losslessly, and parse source CSV files that may be malformed.

Spark's CSV reader is used for files written by this package. It can only fail the whole job or tolerate a bad
record, and it doesn't report record positions, so source files are parsed with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from tallyhouse.functions.parsing import (
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    TIMESTAMP_PATTERN,
    cast_if_matches,
)
from tallyhouse.functions.text import first_match, null_if_empty
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.sources.store import Draft

# Shared read and write options: escape quotes by doubling, preserve whitespace, allow multiline quoted fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
    # Multiline CSV files can't be split across tasks, so cap their size.
    "maxRecordsPerFile": 1_000_000,
}

FIELD_PATTERNS = {
    "quantity": INTEGER_PATTERN,
    "invoice_ts": TIMESTAMP_PATTERN,
    "unit_price": PLAIN_DECIMAL_PATTERN,
    "customer_id": INTEGER_PATTERN,
}

# A field is either fully quoted or unquoted. Quotes inside an unquoted field are literal characters.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def write_staging_csv(draft: Draft, name: str, staging: DataFrame) -> DataFrame:
    """Overwrite a CSV dataset with staging rows and return the rows read back from it.

    The round trip is lossless except that empty strings become null and fractional seconds are dropped.
    """
    columns = [
        null_if_empty(col(name)).alias(name) if name not in FIELD_PATTERNS else name
        for name in STAGING_SCHEMA.names
    ]
    return draft.write(
        name, staging.select(columns), file_format="csv", options=CSV_OPTIONS
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed staging columns, with each record's first error in `fault`. Headers aren't validated."""
    has_quotes = col("record").contains('"')
    tokens = when(
        has_quotes, regexp_extract_all(concat("record", lit(",")), lit(_FIELD_PATTERN))
    )
    is_full_match = concat_ws(",", "spelled") == col("record")
    fields = when(~has_quotes, split("record", ",")).when(is_full_match, col("spelled"))
    raw = (
        records.withColumn("spelled", tokens)
        .withColumn("fields", fields)
        .select(
            "file_name",
            "record_no",
            "fault",
            array_size("fields").alias("field_count"),
            *[
                get("fields", index).alias(name)
                for index, name in enumerate(STAGING_SCHEMA.names)
            ],
        )
    )
    unquoted = raw.withColumns(
        {name: null_if_empty(_unquote(col(name))) for name in STAGING_SCHEMA.names}
    )
    typed_columns = {
        name: cast_if_matches(col(name), pattern, STAGING_SCHEMA[name].dataType)
        for name, pattern in FIELD_PATTERNS.items()
    }
    error_checks = [
        (isnull("field_count"), "text_after_closing_quote"),
        (col("field_count") != len(STAGING_SCHEMA), "field_count"),
        *(
            (isnotnull(name) & isnull(f"typed_{name}"), f"malformed_{name}")
            for name in typed_columns
        ),
    ]
    return unquoted.withColumns(
        {f"typed_{name}": value for name, value in typed_columns.items()}
    ).select(
        "file_name",
        "record_no",
        when(col("record_no") > 0, coalesce("fault", first_match(error_checks))).alias(
            "fault"
        ),
        *[
            col(f"typed_{name}" if name in typed_columns else name).alias(name)
            for name in STAGING_SCHEMA.names
        ],
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def validate_csv_files(parsed: DataFrame) -> DataFrame:
    """Return each file's data and bad record counts, first bad record number and `reason`, and `accepted` flag."""
    error_stats = parsed.groupBy("file_name", "fault").agg(
        F.min("record_no").alias("first"),
        F.max("record_no").alias("last"),
        count("*").alias("found"),
    )
    return error_stats.groupBy("file_name").agg(
        F.max("last").alias("records"),
        expr("sum(if(fault IS NULL, 0, found)) AS bad_records"),
        expr("min(first) FILTER (WHERE fault IS NOT NULL) AS first_bad_record"),
        expr("count(fault) = 0 AS accepted"),
        expr("min_by(fault, first) FILTER (WHERE fault IS NOT NULL) AS reason"),
    )
