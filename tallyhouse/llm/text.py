"""Text column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    regexp_count,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as on be by at this from are have".split(),
    *"le la les de des du un une et en est que qui dans pour pas sur au avec".split(),
    *"der die das und den dem zu von mit ist nicht ein eine für auf im sich".split(),
    *"el los las del y por con no se su para una es lo".split(),
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_digest() -> Column:
    """Return a 16-byte hash of the text, for matching rows by content regardless of id."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it repeatedly or in a loop."""
    return get(transform(array(value), lambda x: func(x)), 0)


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct and replace its text. If `n_chars` exists, recompute it where the text changed."""
    row_schema = packed_df.schema["row"].dataType
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in row_schema.names:
        new_length = length("new_text").cast(row_schema["n_chars"].dataType)
        is_unchanged = expr("new_text <=> row.text")
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(new_length)
        )
    return (
        packed_df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
