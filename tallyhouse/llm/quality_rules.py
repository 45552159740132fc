"""Judging texts by a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.text import STOP_WORDS, WORD_PATTERN, let, text_or_empty

REPEAT_WINDOW = 3

_START_BITS = 31


@dataclass(frozen=True)
class Threshold:
    """A count from `COUNTS`, or its ratio to the count `per`, must lie within the bounds, which are inclusive.

    A ratio to a count of 0 is undefined and breaks no rule.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return ~value.between(self.at_least, self.at_most)


THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=50),
    Threshold("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
    Threshold("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("capitals", "n_capitals", "word_chars", at_most=0.4),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.02),
    # One paragraph between a header and the same line as a footer must pass.
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


@dataclass(frozen=True)
class _TextParts:
    """A text, its words, its lines that hold a word, and the stop words to look for."""

    text: Column
    words: Column
    lines: Column
    stop_words: Sequence[str]


COUNTS: dict[str, Callable[[_TextParts], Column]] = {
    "n_words": lambda parts: size(parts.words),
    "word_chars": lambda parts: length(concat_ws("", parts.words)),
    "n_symbols": lambda parts: regexp_count(parts.text, lit("[#*$%&|<>]")),
    "n_capitals": lambda parts: regexp_count(parts.text, lit(r"\p{Lu}")),
    "n_stop_words": lambda parts: _count_matching(
        parts.words, lambda word: lower(word).isin(*parts.stop_words)
    ),
    "n_repeat_words": lambda parts: _count_words_in_repeated_windows(parts.words),
    "n_lines": lambda parts: size(parts.lines),
    "n_dup_lines": lambda parts: _count_duplicates(parts.lines),
    "n_bullet_lines": lambda parts: _count_matching(
        parts.lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
    ),
    "n_ellipsis_lines": lambda parts: _count_matching(parts.lines, _ends_with_ellipsis),
}


def quality_report(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """One expression for a text: a struct of the counts that the thresholds name, `failed_rules` and `kept`."""
    named = {name for rule in thresholds for name in (rule.count, rule.per) if name}
    if not named or named - COUNTS.keys():
        raise ValueError(f"Thresholds must name counts out of {', '.join(COUNTS)}")

    def cut(whole: Column) -> Column:
        lines = F.filter(split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
        words = regexp_extract_all(whole, lit(WORD_PATTERN), 0)
        return struct(whole.alias("text"), words.alias("words"), lines.alias("lines"))

    def count(cuts: Column) -> Column:
        parts = _TextParts(cuts["text"], cuts["words"], cuts["lines"], stop_words)
        return struct(
            *(
                how(parts).cast("bigint").alias(name)
                for name, how in COUNTS.items()
                if name in named
            )
        )

    def judge(counts: Column) -> Column:
        failed = array_compact(
            array(*(when(rule.is_broken(counts), rule.name) for rule in thresholds))
        )
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return let(let(let(coalesce(text, lit("")), cut), count), judge)


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Per document, `doc_id` and the fields of `quality_report`, without a shuffle.

    A null text is the empty text: all its counts are 0, and it is too short. A long text costs one sort of its
    words. Every input row gives one row, also if it is repeated or its id is null; other columns are ignored.
    """
    report = quality_report(text_or_empty(), thresholds, stop_words)
    return documents.select("doc_id", report.alias("report")).select(
        "doc_id", "report.*"
    )


def _count_matching(values: Column, test: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, test))


def _ends_with_ellipsis(line: Column) -> Column:
    bare = rtrim(line, lit(" \t\r"))
    return bare.endswith("...") | bare.endswith("…")


def _count_duplicates(values: Column) -> Column:
    """How many values equal an earlier one. Sorting finds them; `array_distinct` can take quadratic time."""

    def following_equals(ordered: Column) -> Column:
        return F.filter(ordered, lambda value, at: value == get(ordered, at - 1))

    return size(let(sort_array(values), following_equals))


def _keep_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Those values whose key, by which they sort, is also that of another."""

    def beside_equal(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return (key(value) == key(get(ordered, at - 1))) | (
                key(value) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(values), beside_equal)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window of `REPEAT_WINDOW` words that occurs more than once.

    Numbers sort far quicker than texts, so each window is first one number, its hash above its start. Only windows
    that share a hash are compared as texts. The last ones are cut short, each to a length that no other has.
    """

    def members(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def hashed(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*members(start)), _START_BITS) + start

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *members(start)).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(fresh, lit(0), lambda total, more: total + more)

    suspects = _keep_duplicate_keys(
        transform(words, hashed), lambda number: shiftright(number, _START_BITS)
    )
    repeated = _keep_duplicate_keys(
        transform(suspects, spelled), lambda window: window["words"]
    )
    return let(sort_array(repeated["start"]), covered)
