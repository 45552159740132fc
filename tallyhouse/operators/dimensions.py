"""The country, product and customer dimensions.

Descriptions and home countries use the most frequent value across all staging rows, including duplicate and excluded
rows. The counts are additive, so they are partially aggregated before the shuffle and can be kept for incremental loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from tallyhouse.functions.text import (
    first_match,
    map_lookup,
    contains_any,
    normalise_code,
    null_if_empty,
)
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.lines import is_service_line
from tallyhouse.operators.ordering import assign_surrogate_keys
from tallyhouse.rules import (
    DEFAULT_RULES,
    FALLBACK_CATEGORY,
    FALLBACK_REGION,
    GUEST_KEY,
    GUEST_LABEL,
    SERVICE_CATEGORY,
    UNDESCRIBED_CATEGORY,
    UNKNOWN_DESCRIPTION,
    Rules,
)
from tallyhouse.sources.scratch import materialise

PRODUCT_COLUMNS = (
    "product_key",
    "stock_code",
    "description",
    "product_category",
    "is_service_line",
)


def dim_country(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per raw ship-to country name, with its display name, ISO code and region."""
    regions = {
        name: region
        for region, codes in rules.region_countries.items()
        for name in codes
    }
    iso_codes = {
        name: code
        for codes in rules.region_countries.values()
        for name, code in codes.items()
    }
    countries = materialise(
        staging.select(col("country").alias("country_name")).dropna().distinct(),
        "countries",
    )
    name = col("country_name")
    return assign_surrogate_keys(countries, [name], "country_key").select(
        col("country_key").cast("int"),
        name,
        coalesce(map_lookup(name, rules.country_display_names), name).alias(
            "country_clean"
        ),
        map_lookup(name, iso_codes).alias("iso2"),
        coalesce(map_lookup(name, regions), lit(FALLBACK_REGION)).alias("region"),
        (name == rules.domestic_country).alias("is_domestic"),
    )


def normalise_product_rows(staging: DataFrame) -> DataFrame:
    """Drop rows with a null stock code, normalise the code, and trim the description (null if empty)."""
    return staging.where(isnotnull("stock_code")).withColumns(
        {
            "stock_code": normalise_code("stock_code"),
            "description": null_if_empty(trim("description")),
        }
    )


def count_descriptions(staging: DataFrame) -> DataFrame:
    """Count rows per stock code and description, including null descriptions."""
    return (
        normalise_product_rows(staging)
        .groupBy("stock_code", "description")
        .agg(count("*").alias("votes"))
    )


def select_canonical_description(description_counts: DataFrame) -> DataFrame:
    """Select each stock code's most frequent description, or null if it has none.

    Ties go to the longest description, then the first in sort order.
    """
    sort_key = expr(
        "struct(isnull(description), -votes, -length(description), description)"
    )
    return description_counts.groupBy("stock_code").agg(
        F.min(sort_key)["description"].alias("description")
    )


def categorise_products(products: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the service flag, the category and the number of keyword groups that match each product.

    Missing descriptions are not filled until this step, so the placeholder never matches a keyword.
    """
    keyword_cases = [
        (contains_any("description", words), name)
        for name, words in rules.category_keywords.items()
    ]
    cases = [
        (is_service_line(rules), SERVICE_CATEGORY),
        (isnull("description"), UNDESCRIBED_CATEGORY),
    ]
    return products.withColumns(
        {
            "is_service_line": is_service_line(rules),
            "product_category": first_match(cases + keyword_cases, FALLBACK_CATEGORY),
            "groups_matched": sum(
                (when(is_match, 1).otherwise(0) for is_match, _ in keyword_cases),
                lit(0),
            ),
            "description": coalesce("description", lit(UNKNOWN_DESCRIPTION)),
        }
    )


def dim_product(
    description_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per stock code from `count_descriptions`, with surrogate keys 1..n in stock code order."""
    products = materialise(select_canonical_description(description_counts), "products")
    keyed = assign_surrogate_keys(products, ["stock_code"], "product_key")
    return categorise_products(keyed, rules).select(*PRODUCT_COLUMNS)


def reuse_surrogate_keys(
    rebuilt: DataFrame, stored: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Reuse stored surrogate keys in a rebuilt dimension. New members get keys above the stored maximum."""
    new_members = materialise(
        rebuilt.select(natural_key).join(stored, natural_key, "left_anti"),
        "new-members",
    )
    offset_key = (
        col(surrogate_key)
        + stored.select(coalesce(F.max(surrogate_key), lit(0))).scalar()
    )
    new_keys = assign_surrogate_keys(
        new_members, [natural_key], surrogate_key
    ).withColumn(surrogate_key, offset_key.cast(stored.schema[surrogate_key].dataType))
    return (
        rebuilt.drop(surrogate_key)
        .join(
            union_by_name([stored.select(natural_key, surrogate_key), new_keys]),
            natural_key,
        )
        .select(rebuilt.columns)
    )


def count_customer_countries(
    staging: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count rows per known customer and country. For pre-aggregated input, `weight` gives the source row count."""
    valid_df = staging.where((col("customer_id") != GUEST_KEY) & isnotnull("country"))
    return valid_df.groupBy("customer_id", "country").agg(
        (count("*") if weight is None else F.sum(weight)).alias("votes")
    )


def select_most_frequent_country(country_counts: DataFrame) -> DataFrame:
    """Select each customer's most frequent raw country name. Ties go to the first in sort order."""
    return country_counts.groupBy("customer_id").agg(
        expr("min(struct(-votes, country)).country").alias("home_country")
    )


def build_customer_members(country_counts: DataFrame) -> DataFrame:
    """Build customers with labels and home countries from `count_customer_countries`, plus one shared guest member."""
    known_customers = select_most_frequent_country(country_counts).select(
        col("customer_id").alias("customer_key"),
        "customer_id",
        concat(lit("Customer "), "customer_id").alias("customer_label"),
        "home_country",
    )
    guest = country_counts.sparkSession.range(1, numPartitions=1).select(
        lit(GUEST_KEY).cast("bigint").alias("customer_key"),
        lit(GUEST_LABEL).alias("customer_label"),
    )
    return union_by_name([known_customers, guest])


def dim_customer(country_counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the customer dimension, with a foreign key to each customer's home country."""
    country_keys = countries.select(
        col("country_name").alias("home_country"), "country_key"
    )
    members = build_customer_members(country_counts).join(
        country_keys, "home_country", "left"
    )
    is_known = isnotnull("customer_id").alias("is_known_customer")
    return members.select(
        "customer_key", "customer_id", "customer_label", "country_key", is_known
    )


def with_home_country(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the home country's display name and region to the customer dimension."""
    country_lookup = countries.select(
        "country_key", col("country_clean").alias("country"), "region"
    )
    return customers.join(country_lookup, "country_key", "left").select(
        *customers.columns, "country", "region"
    )
