"""Market basket analysis. A basket is the set of products on one invoice's sale lines.

All counts are exact and include every basket, regardless of size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.combine import dealt_out, allow_skew_split, union_by_name
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

BLOCK_PRODUCTS = 256
MAX_SET_ASIDE = 64
PAIRS_PER_TASK = 2_000_000


class _Baskets:
    """Materialised basket contents and their size statistics."""

    def __init__(self, fact: DataFrame, block_size: int) -> None:
        basket_items = (
            fact.where("NOT is_return").select("invoice_no", "product_key").distinct()
        )
        self.entries = materialise(basket_items, "baskets")
        self._sizes = materialise(
            self.entries.groupBy("invoice_no").agg(count("*").alias("size")),
            "basket-sizes",
        )
        self._block_products = block_size
        large_pairs_expr = (
            f"coalesce(sum(power(size, 2) / 2) FILTER (WHERE size > {block_size}), 0)"
        )
        agg_exprs = [
            "count(*)",
            "coalesce(sum(size), 0)",
            "coalesce(sum(power(size, 2) / 2), 0)",
            large_pairs_expr,
        ]
        self.count, self._entry_count, self._pairs, self._large_pairs = (
            self._sizes.selectExpr(*agg_exprs).first()
        )

    def per_product(self, min_baskets: int) -> DataFrame:
        """Return products in at least `min_baskets` baskets. Only these can appear in a frequent itemset."""
        counts = self.entries.groupBy("product_key").agg(count("*").alias("baskets"))
        return materialise(
            counts.where(col("baskets") >= min_baskets), "frequent-products"
        )

    def per_pair(self, products: DataFrame, min_baskets: int) -> DataFrame:
        """Return product key pairs `a` < `b` that co-occur in at least `min_baskets` baskets.

        A few very large baskets would dominate the cost. Fewer than `min_baskets` baskets cannot make a pair
        frequent on their own, so up to `min_baskets - 1` of the largest are excluded from pair generation and
        only add to the counts of pairs found in other baskets.
        """
        large = self._sizes.where(col("size") > self._block_products)
        largest = large.orderBy(desc("size"), "invoice_no").take(
            min(min_baskets - 1, MAX_SET_ASIDE)
        )
        is_deferred = col("invoice_no").isin([basket.invoice_no for basket in largest])
        entries = self.entries.join(products, "product_key", "left_semi")
        skipped_pair_count = sum(basket.size**2 / 2 for basket in largest)
        partner_lists = self._partner_lists(
            entries.where(~is_deferred), large, self._large_pairs - skipped_pair_count
        )
        pairs = self._count_partners(
            partner_lists, products, self._pairs - skipped_pair_count
        )
        if largest:
            invoices = allow_skew_split(
                entries.where(is_deferred)
                .groupBy("product_key")
                .agg(collect_list("invoice_no"))
            )
            pairs = (
                pairs.join(invoices.toDF("a", "with_a"), "a", "left")
                .join(invoices.toDF("b", "with_b"), "b", "left")
                .selectExpr(
                    "a",
                    "b",
                    "baskets + coalesce(array_size(array_intersect(with_a, with_b)), 0) AS baskets",
                )
            )
        return pairs.where(col("baskets") >= min_baskets)

    def _partner_lists(
        self, entries: DataFrame, large: DataFrame, large_pair_count: float
    ) -> DataFrame:
        """Return each product `a` with its `partners`: the products with higher keys in the same basket.

        Large baskets are split into blocks to distribute the work across tasks.
        """
        block_count = coalesce(ceil(col("size") / self._block_products), lit(1))
        block_id = pmod(xxhash64("product_key"), block_count)
        blocks = (
            entries.join(large, "invoice_no", "left")
            .groupBy("invoice_no", block_count.alias("blocks"), block_id.alias("block"))
            .agg(sort_array(collect_list("product_key"), asc=False).alias("items"))
        )
        within_block = blocks.selectExpr(
            "posexplode(items) AS (place, a)", "items"
        ).selectExpr("a", "slice(items, 1, place) AS partners")
        split_baskets = blocks.where("blocks > 1")
        cross_block = (
            split_baskets.selectExpr(
                "invoice_no",
                "items",
                "explode(array_remove(sequence(0, blocks - 1), block)) AS block",
            )
            .join(
                split_baskets.selectExpr("invoice_no", "block", "items AS partners"),
                ["invoice_no", "block"],
            )
            .transform(dealt_out, large_pair_count)
            .selectExpr("explode(items) AS a", "partners")
            .selectExpr("a", "filter(partners, b -> b > a) AS partners")
        )
        return union_by_name([within_block, cross_block])

    def _count_partners(
        self, partner_lists: DataFrame, products: DataFrame, pair_count: float
    ) -> DataFrame:
        """Count the pairs in `partner_lists`, using enough partitions for each task's counts to fit in memory.

        Most pairs are too rare to benefit from partial aggregation, so the lists are shuffled by product before
        being exploded. Hot products, with more than one partition's share of all entries, are aggregated before
        the shuffle instead. There are fewer of these than there are partitions.
        """

        def count_pairs(df: DataFrame) -> DataFrame:
            return (
                df.selectExpr("a", "explode(partners) AS b")
                .groupBy("a", "b")
                .agg(count("*").alias("baskets"))
            )

        num_partitions = max(
            partner_lists.sparkSession.sparkContext.defaultParallelism,
            math.ceil(pair_count / PAIRS_PER_TASK),
        )
        hot_products = products.where(
            col("baskets") > self._entry_count / num_partitions
        ).collect()
        is_hot_key = col("a").isin([product.product_key for product in hot_products])
        repartitioned = partner_lists.where(~is_hot_key).repartition(
            num_partitions, "a"
        )
        return union_by_name(
            [
                allow_skew_split(count_pairs(repartitioned)),
                count_pairs(partner_lists.where(is_hot_key)),
            ]
        )


def basket_pairs(
    warehouse: Warehouse, min_baskets: int = 5, block_size: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with lift and confidence in both directions."""
    baskets = _Baskets(warehouse.fact_sales, block_size)
    frequent_products = baskets.per_product(min_baskets)
    product_details = frequent_products.join(warehouse.dim_product, "product_key")
    product_lookup = allow_skew_split(
        product_details.select("product_key", struct("stock_code", "baskets"))
    )
    pairs = (
        baskets.per_pair(frequent_products, min_baskets)
        .join(product_lookup.toDF("a", "one"), "a")
        .join(product_lookup.toDF("b", "other"), "b")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "baskets")
    )
    return pairs.selectExpr(
        "a.stock_code AS code_a",
        "b.stock_code AS code_b",
        "baskets AS baskets_both",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "baskets / a.baskets AS confidence_a_to_b",
        "baskets / b.baskets AS confidence_b_to_a",
        f"double(baskets) * {baskets.count} / (double(a.baskets) * b.baskets) AS lift",
    )


def frequent_itemsets(
    warehouse: Warehouse,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find all itemsets of two or more products that meet both `min_baskets` and `min_support`.

    Itemsets grow by one product per iteration. An itemset is extended only by products that form a frequent pair
    with each of its items, which bounds the number of candidates by the mean basket size divided by `min_support`.
    """
    baskets = _Baskets(warehouse.fact_sales, BLOCK_PRODUCTS)
    threshold = max(min_baskets, math.ceil(min_support * baskets.count))
    pairs = materialise(
        baskets.per_pair(baskets.per_product(threshold), threshold), "frequent-pairs"
    )
    partners = allow_skew_split(
        pairs.groupBy(col("a").alias("item")).agg(collect_list("b").alias("partners"))
    )

    # Each row represents `weight` baskets containing both `itemset` and the candidate extensions in `options`.
    candidates = (
        baskets.entries.join(
            pairs.selectExpr("explode(array(a, b)) AS product_key"),
            "product_key",
            "left_semi",
        )
        .groupBy("invoice_no")
        .agg(sort_array(collect_list("product_key")).alias("options"))
        .where("size(options) > 2")
        .groupBy("options")
        .agg(
            count("*").alias("weight"),
            expr("cast(array() AS array<bigint>) AS itemset"),
        )
    )
    levels = [pairs.selectExpr("array(a) AS itemset", "b AS item", "baskets")]
    while occurrence_count := levels[-1].agg(F.sum("baskets")).first()[0]:
        if len(levels) == 1:
            candidates = _extend_itemsets(candidates, partners, occurrence_count)
        candidates = materialise(
            _extend_itemsets(candidates, partners, occurrence_count), "itemset-openings"
        )
        counts = (
            candidates.withColumn("item", explode("options"))
            .groupBy("itemset", "item")
            .agg(F.sum("weight").alias("baskets"))
        )
        levels.append(
            materialise(counts.where(col("baskets") >= threshold), "frequent-itemsets")
        )
        extensions = allow_skew_split(
            levels[-1].groupBy("itemset").agg(collect_list("item").alias("confirmed"))
        )
        candidates = candidates.join(extensions, "itemset").withColumn(
            "options", array_intersect("options", "confirmed")
        )

    itemset_products = (
        union_by_name(levels)
        .selectExpr("array_append(itemset, item) AS keys", "baskets")
        .withColumn("product_key", explode("keys"))
    )
    return (
        itemset_products.join(warehouse.dim_product, "product_key")
        .groupBy("keys", "baskets")
        .agg(array_join(sort_array(collect_list("stock_code")), "|").alias("itemset"))
        .selectExpr(
            "itemset",
            "size(keys) AS item_count",
            "baskets",
            f"try_divide(baskets, {baskets.count}) AS support",
        )
    )


def _extend_itemsets(
    candidates: DataFrame, partners: DataFrame, occurrence_count: int
) -> DataFrame:
    """Extend each itemset by each item in `options`, narrowing `options` to that item's higher-key frequent partners.

    `occurrence_count` is the total support count of the previous level's frequent itemsets. It bounds the number
    of output rows and determines the partition count.
    """
    return (
        dealt_out(candidates.where("size(options) > 1"), occurrence_count)
        .withColumn("item", explode("options"))
        .join(partners, "item")
        .selectExpr(
            "array_append(itemset, item) AS itemset",
            "array_intersect(partners, options) AS options",
            "weight",
        )
        .where("size(options) > 0")
    )
