"""Allow or block URLs using explicit rules, falling back to a per-host tree of path templates.

Clearly variable segments (numbers, ids) become wildcards. The tree is then built level by level: a branch keeps its
segment name only if its rate of unwanted pages differs significantly from the median among its siblings. The other
branches merge into `*`, along with their subtrees. A template is blocked if its smoothed unwanted rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.steps import store
from tallyhouse.llm.text import ascii_lower
from tallyhouse.operators.combine import join_metrics, allow_skew_split

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ID_SEGMENT_PATTERN = "(?<=/)(?=[^/0-9]*+[0-9])[0-9A-Fa-f-]{16,}+(?![^/.])"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with `path`, on a lowercase `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A branch stays separate if it has at least `min_labelled` labelled pages and an absolute z-score of at least
    `min_z` against its siblings. Segments beyond `depth` collapse into a final `**`. A template's purity is its rate
    of unwanted pages, smoothed with `prior_pages` pseudo-counts at the corpus-wide rate. A template is blocked if it
    meets both `min_labelled` and `min_purity`.
    """

    depth: int = 5
    min_labelled: int = 5
    min_z: float = 3.0
    prior_pages: float = 5.0
    min_purity: float = 0.7


def filter_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked. `is_unwanted` is a boolean label, or null if unknown.

    Returns `page_id`, `host`, `path`, the longest matching `rule` (block rules win ties), the `verdict`, and the
    page's `template` with its `purity`. A URL that is null or lacks `://` gets an empty host and path and is classified
    as usual. Without labels, only rules can block. Every input row is counted and produces one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_unwanted.alias("unwanted"),
    )
    normalised_df = store(
        parsed_df.withColumn(
            "shape", _normalise_path_segments(col("path"), settings.depth)
        ),
        "urls",
    )
    matched_df = normalised_df.join(
        _build_templates(normalised_df, settings), ["host", "shape"]
    ).withColumn("fit", _match_longest_rule(rules))
    verdict = coalesce("fit.verdict", when(col("is_blocked"), BLOCK).otherwise(ALLOW))
    return matched_df.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalise_path_segments(path: Column, max_depth: int) -> Column:
    """Split a path into segments, replacing ids and numbers with wildcards."""
    normalised_path = regexp_replace(
        regexp_replace(path, _ID_SEGMENT_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.slice(
        regexp_extract_all(normalised_path, lit("[^/]+"), 0), 1, max_depth + 1
    )
    return transform(
        segments,
        lambda segment, level: when(level < max_depth, segment).otherwise("**"),
    )


def _label_sums(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("labelled", "unwanted")]


def _build_templates(normalised_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each `host` and `shape` to its `template`, with the template's `purity` and `is_blocked` flag."""
    label_counts = normalised_df.groupBy("host", "shape").agg(
        count("unwanted").alias("labelled"), count_if("unwanted").alias("unwanted")
    )
    shapes = store(label_counts.withColumn("template", lit("")), "shapes")
    for level in range(shapes.agg(F.max(size("shape"))).first()[0] or 0):
        shapes = store(_extend_templates(shapes, level, settings), "shapes")

    prior = shapes.selectExpr(
        "coalesce(try_divide(sum(unwanted), sum(labelled)), 0) AS prior"
    )
    totals = join_metrics(shapes.groupBy("host", "template").agg(*_label_sums()), prior)
    smoothed_count = col("unwanted") + col("prior") * settings.prior_pages
    purity = try_divide(smoothed_count, col("labelled") + settings.prior_pages)
    is_blocked = (purity >= settings.min_purity) & (
        col("labelled") >= settings.min_labelled
    )
    verdicts = totals.select(
        "host", "template", purity.alias("purity"), is_blocked.alias("is_blocked")
    )
    classified_df = shapes.select("host", "shape", "template").join(
        allow_skew_split(verdicts), ["host", "template"]
    )
    return store(classified_df, "templates")


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the segment at `level` to each template, or `*` if its branch is merged with its siblings."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    shapes = shapes.withColumn("segment", get("shape", level))
    branches = (
        shapes.where("segment IS NOT NULL").groupBy(*branch_keys).agg(*_label_sums())
    )
    # Use the median rate as the baseline because it is robust to outliers. Rounding bounds the aggregation state.
    median_rate = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY round(try_divide(unwanted, labelled), 3))"
    )
    sibling_stats = branches.groupBy(*parent_keys).agg(
        median_rate.alias("typical"),
        expr("try_divide(sum(unwanted), sum(labelled)) AS pooled"),
        count("*").alias("n"),
    )

    squared_z = expr(
        "try_divide(power(unwanted - typical * labelled, 2), pooled * (1 - pooled) * labelled)"
    )
    is_significant = (col("labelled") >= settings.min_labelled) & (
        squared_z >= settings.min_z**2
    )
    named_branches = (
        allow_skew_split(branches)
        .join(allow_skew_split(sibling_stats), parent_keys)
        .where(is_significant | (col("n") == 1))
    )

    joined_df = shapes.join(
        named_branches.select(*branch_keys, col("segment").alias("name")),
        branch_keys,
        "left",
    )
    next_segment = when(isnotnull("segment"), coalesce("name", lit("*")))
    return joined_df.withColumn(
        "template", concat_ws("/", "template", next_segment)
    ).drop("segment", "name")
