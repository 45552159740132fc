"""Recommend products that a customer has not purchased yet.

A product's score is the probability that the customer's next purchase is in its category, times its share of
recent buyers within the category. The ranking within a category is therefore the same for all customers, so the
exact top N can be found among each category's top products without scoring every customer-product pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    row_number,
    struct,
)

from tallyhouse.models.backtest import known_customer_sales
from tallyhouse.operators.combine import dealt_out
from tallyhouse.operators.ordering import RunningTotal, add_running_totals
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

# Age in days at which a purchase's weight in product popularity decays to one half.
HALF_WEIGHT_AGE_DAYS = 180
# Prior strength: global category shares outweigh a customer's history until they have bought this many products.
PRIOR_PRODUCTS = 20
# Ranks per candidate chunk, so customers with many purchases in a category are processed by multiple tasks.
STRETCH_PLACES = 256


def _summarise_purchases(warehouse: Warehouse, held_out_days: int) -> DataFrame:
    """Return the latest training purchase's `age` and a held-out purchase flag per customer and product."""
    return (
        known_customer_sales(warehouse.fact_sales, held_out_days)
        .groupBy("customer_key", "stock_code", "product_category")
        .agg(
            expr("min(age) FILTER (WHERE age >= 0) AS age"),
            expr("bool_or(age < 0) AS bought_later"),
        )
    )


def _compute_category_affinity(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the purchased product count (`owned`) and popularity multiplier (`taste`) per customer and category."""
    category_stats = products.groupBy("product_category").agg(
        F.sum("popularity").alias("popularity"),
        expr("sum(buyers) / sum(sum(buyers)) OVER () AS usual_share"),
    )
    # The rules allow only a dozen categories, which bounds the size of both the map and the array.
    return (
        train_df.groupBy("customer_key", "product_category")
        .count()
        .groupBy("customer_key")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(product_category, count))) AS counts"
            ),
            F.sum("count").alias("all_owned"),
        )
        .withColumn(
            "categories", category_stats.select(collect_list(struct("*"))).scalar()
        )
        .select("customer_key", "counts", "all_owned", inline("categories"))
        .withColumn(
            "owned", expr("coalesce(try_element_at(counts, product_category), 0)")
        )
        .selectExpr(
            "customer_key",
            "product_category",
            "owned",
            f"(owned + {PRIOR_PRODUCTS} * usual_share) / (all_owned + {PRIOR_PRODUCTS}) / popularity AS taste",
        )
    )


def recommend_products(
    warehouse: Warehouse, top_n: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Return each customer's `top_n` unpurchased products as of the cutoff, flagging those purchased after it."""
    purchases = materialise(_summarise_purchases(warehouse, held_out_days), "purchases")
    train_df = purchases.where("age IS NOT NULL")
    popularity = train_df.groupBy("product_category", "stock_code").agg(
        expr(
            f"sum({HALF_WEIGHT_AGE_DAYS} / ({HALF_WEIGHT_AGE_DAYS} + age)) AS popularity"
        ),
        count("*").alias("buyers"),
    )
    products = materialise(popularity, "popularity")
    sort_keys = ["product_category", -col("popularity"), "stock_code"]
    ranked_products = add_running_totals(
        products, sort_keys, {"place": RunningTotal(within=1)}
    )

    # At worst a customer has bought a category's top-ranked products, so `owned + top_n` candidates always suffice.
    candidate_chunks = (
        _compute_category_affinity(train_df, products)
        .withColumn("depth", col("owned") + top_n)
        .selectExpr("*", f"explode(sequence(1, depth, {STRETCH_PLACES})) AS start")
    )
    num_purchased_pairs, num_categories = products.selectExpr(
        "coalesce(sum(buyers), 0)", "count(DISTINCT product_category)"
    ).first()
    rank_window = Window.partitionBy("customer_key").orderBy(
        desc("score"), "stock_code"
    )
    return (
        dealt_out(
            candidate_chunks,
            num_purchased_pairs
            + warehouse.dim_customer.count() * num_categories * top_n,
        )
        .withColumn(
            "place",
            expr(
                f"explode(sequence(start, least(start + {STRETCH_PLACES - 1}, depth)))"
            ),
        )
        .join(ranked_products, ["product_category", "place"])
        .select("customer_key", "stock_code", expr("taste * popularity AS score"))
        .join(purchases, ["customer_key", "stock_code"], "left")
        .where("age IS NULL")
        .withColumn("product_rank", row_number().over(rank_window))
        .where(col("product_rank") <= top_n)
        .selectExpr(
            "customer_key",
            "product_rank",
            "stock_code",
            "score",
            "coalesce(bought_later, false) AS bought_later",
        )
    )
