"""Weighted source mixing with exact word budgets.

Each source is assigned a word budget. Its documents are ordered by a seeded hash, and a running total of their word
counts is computed over range partitions so that no task holds an entire source. The source is repeated for as many
full epochs as fit in its budget, followed by a partial epoch truncated at the word that exhausts the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    isnull,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.steps import store
from tallyhouse.llm.text import text_or_empty, unpack_with_text, word_count
from tallyhouse.operators.combine import join_metrics, null_safe_join
from tallyhouse.operators.ordering import RunningTotal, add_running_totals

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    `weights` has `source` and `weight` columns. The total budget, `share` times the corpus word count, is split across
    sources by weight. Each source is capped at `max_epochs` times its size, and any excess is redistributed by weight.

    Returns `doc_id`, `source`, `size`, `source_size`, the source's `target`, and `taken`, which includes repeats and
    sums to the rounded target. A null text has zero words, a null source is its own group, and sources without a
    positive weight are not sampled. Each input row produces one output row, including duplicates and rows with null
    ids. Other columns are ignored. The result is deterministic for a given `seed`, regardless of row order or
    partitioning.
    """
    sizes = store(documents.select("doc_id", *_sampling_columns(seed)), "sizes")
    allocations = _allocate_word_budget(
        sizes, sizes, _targets(sizes, weights, share, max_epochs)
    )
    return allocations.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by `plan_mix`, with all their columns, once per epoch in which they are sampled.

    In each source, the copy that exhausts the budget is truncated to fit. Documents with no words are dropped.
    """
    sizes = store(documents.select(*_sampling_columns(seed)), "sizes")
    packed_df = documents.select(struct("*").alias("row"), *_sampling_columns(seed))
    sampled_df = _allocate_word_budget(
        packed_df, sizes, _targets(sizes, weights, share, max_epochs)
    ).where("taken > 0")
    exploded_df = sampled_df.select(
        "row", "size", expr("explode(sequence(taken, 1, -size)) AS words_left")
    )
    truncated = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, col("words_left").cast("int")),
        "",
    )
    return unpack_with_text(
        exploded_df,
        when(expr("words_left < size"), truncated).otherwise(col("row.text")),
    )


def cyclic_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to `period` round-robin to the sources, sorted by name with nulls last."""
    sources = store(documents.select("source").distinct(), "sources")
    ranked_sources = add_running_totals(
        sources, [isnull("source"), "source"], {"place": RunningTotal()}
    )
    return ranked_sources.select(
        "source", ((col("place") - 1) % period + 1).alias("weight")
    )


def _sampling_columns(seed: int) -> list[Column]:
    sort_key = xxhash64(lit(seed), "doc_id", text_or_empty())
    return [
        col("source"),
        sort_key.alias("random"),
        word_count(text_or_empty()).alias("size"),
    ]


def _targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target word count using water-filling.

    Sources saturate in order of capacity-to-weight ratio. For each source, assuming all earlier ones are saturated
    gives a candidate level, in words per unit weight, for the rest. The maximum level is the one that exhausts the
    budget.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weighted_sources = null_safe_join(
        source_sizes, positive_weights, ["source"], "left"
    )
    sources = store(
        weighted_sources.withColumn("capacity", col("source_size") * max_epochs),
        "sources",
    )

    sums = {
        "capacity_so_far": RunningTotal("capacity"),
        "weight_so_far": RunningTotal("weight"),
    }
    cumulative_df = add_running_totals(
        sources.where("weight > 0"), [expr("capacity / weight"), "source"], sums
    )
    grand_totals = sources.agg(
        (F.sum("source_size") * share).alias("budget"),
        F.sum("weight").alias("all_weight"),
    )
    fill_level = join_metrics(cumulative_df, grand_totals).selectExpr(
        "max(try_divide(budget - capacity_so_far + capacity, all_weight - weight_so_far + weight)) AS level"
    )
    target = expr(
        "if(weight > 0, least(double(capacity), level * weight), 0D) AS target"
    )
    return store(
        join_metrics(sources, fill_level).select("source", "source_size", target),
        "targets",
    )


def _allocate_word_budget(
    df: DataFrame, sizes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add `taken`, the number of words allocated to each row. `sizes` holds the stored sampling columns of `df`."""
    cumulative_df = add_running_totals(
        df,
        ["source", "random"],
        {"so_far": RunningTotal("size", within=1)},
        measured_on=sizes,
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    partial_epoch_words = (
        f"least(size, greatest(0, {budget} % {epoch_size} - (so_far - size)))"
    )
    allocated_words = expr(
        f"({budget} div {epoch_size}) * size + {partial_epoch_words}"
    )
    return null_safe_join(cumulative_df, targets, ["source"], "inner").withColumn(
        "taken", allocated_words
    )
