"""String normalisation and rule-based labelling."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    nullif,
    octet_length,
    replace,
    trim,
    try_element_at,
    upper,
    when,
)


def normalise_code(code: Column | str) -> Column:
    """Trim and uppercase an invoice number or stock code."""
    return upper(trim(code))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in `text`."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal keywords, ignoring case."""
    patterns = [re.escape(keyword.upper()) for keyword in keywords]
    return upper(text).rlike("|".join(patterns)) if patterns else lit(False)


def first_match(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if there is none."""
    labels = [when(condition, label) for condition, label in cases]
    return coalesce(*labels, lit(default).cast("string"))


def map_lookup(key: Column | str, mapping: Mapping[str, str | None]) -> Column:
    """Look up `key` in a small static mapping, returning null if it is missing."""
    map_col = from_json(lit(json.dumps(dict(mapping))), "map<string,string>")
    return try_element_at(map_col, key)
