"""Classify products by description to suggest a category for those that matched no keyword.

The model is a decision list: each token maps to its most frequent category, and a description is classified
by its highest-confidence token. Training is a count aggregation and prediction is a join, so there is no
limit on vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    lit,
    struct,
    substring,
    upper,
    when,
)

from tallyhouse.operators.combine import allow_skew_split
from tallyhouse.rules import FALLBACK_CATEGORY
from tallyhouse.warehouse import Warehouse

# Pseudocount added to the confidence denominator to prevent overconfidence in rare tokens.
SMOOTHING_COUNT = 1.0


def _tokenise_descriptions(products: DataFrame) -> DataFrame:
    """Explode each description into distinct tokens, plus an empty token that provides a majority-class fallback."""
    tokens = array_union(
        F.split(upper("description"), r"[^\p{L}\p{N}]+"), array(lit(""))
    )
    return products.select(
        "stock_code", "product_category", explode(tokens).alias("word")
    )


def learn_word_rules(labelled_products: DataFrame) -> DataFrame:
    """Learn a `rule` per token: its most frequent category and the smoothed share of its products in that category."""
    token_counts = (
        _tokenise_descriptions(labelled_products)
        .groupBy("word", "product_category")
        .agg(count("*").alias("products"))
    )
    confidence = F.max("products") / (F.sum("products") + SMOOTHING_COUNT)
    category = F.max(struct("products", "product_category"))["product_category"]
    rule = struct(confidence.alias("confidence"), category.alias("predicted_category"))
    return token_counts.groupBy("word").agg(rule.alias("rule"))


def predict_product_categories(warehouse: Warehouse) -> DataFrame:
    """Predict a category for each product with a description, holding out a fifth of labelled products as 'test'."""
    split = (
        when(col("product_category") == FALLBACK_CATEGORY, "unlabelled")
        .when(substring("stock_code", 5, 1).isin("0", "5"), "test")
        .otherwise("train")
    )
    products = warehouse.dim_product.where(
        col("product_category").isin(
            *warehouse.rules.category_keywords, FALLBACK_CATEGORY
        )
    ).select("stock_code", "description", "product_category", split.alias("split"))
    rules = allow_skew_split(learn_word_rules(products.where("split = 'train'")))
    best_rules = (
        _tokenise_descriptions(products)
        .join(rules, "word")
        .groupBy("stock_code")
        .agg(F.max("rule").alias("rule"))
    )
    return products.join(best_rules, "stock_code", "left").select(
        *products.columns, "rule.predicted_category", "rule.confidence"
    )
