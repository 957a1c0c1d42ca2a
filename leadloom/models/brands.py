"""Brand affinity: market basket analysis for bundling, and purchase-history recommendations for cross-selling."""

import math
from datetime import date

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.analytics.customers import customer_purchases
from leadloom.functions.measures import zero_if_null
from leadloom.functions.text import display_name
from leadloom.operators.reshape import union_by_name, top_n_per_group
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, with_columns_no_pushdown
from leadloom.plans.activity import purchases
from leadloom.plans.cleaning import Dataset
from leadloom.session import shuffle_partitions

# Shrinks a brand's link strengths towards zero until its total link count is well above this value.
_LINK_SMOOTHING = 10
# Weight of overall popularity in the recommendation score, as an equivalent number of purchased brands.
_POPULARITY_WEIGHT = 0.25


def _filter_branded_purchases(df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        df, brand=display_name("invoice_brand_name")
    ).filter(F.col("brand") != "")


def brand_basket_rules(
    invoices: DataFrame, min_baskets: int = 2, inverse_min_support: int = 2000
) -> DataFrame:
    """Mine association rules with one or two antecedent brands and one consequent brand.

    A rule must occur in at least `min_baskets` invoices and have support of at least 1 / `inverse_min_support`.
    """
    baskets = stage(
        _filter_branded_purchases(
            purchases(invoices.filter(F.col("invoice_number").isNotNull()))
        )
        .groupBy("invoice_number")
        .agg(F.collect_set("brand").alias("brands"))
        .select("brands")
    )
    num_baskets = baskets.count()
    brand_counts = (
        baskets.select(F.explode("brands").alias("brand"))
        .groupBy("brand")
        .agg(F.count("*").alias("baskets"))
    )
    itemsets = _frequent_itemsets(
        baskets.filter(F.size("brands") > 1),
        max(min_baskets, math.ceil(num_baskets / inverse_min_support)),
    )
    itemset_counts = stage(
        union_by_name(
            [brand_counts.select(F.array("brand").alias("brands"), "baskets"), itemsets]
        )
    )
    rules = (
        itemset_counts.filter(F.size("brands") > 1)
        .withColumn("then_brand", F.explode("brands"))
        .withColumns(
            {
                "given": F.array_remove("brands", F.col("then_brand")),
                "then": F.array("then_brand"),
            }
        )
        .join(itemset_counts.toDF("given", "with_given"), "given")
        .join(itemset_counts.toDF("then", "with_then"), "then")
    )
    confidence = F.col("baskets") / F.col("with_given")
    return rules.select(
        F.get("given", 0).alias("given_a"),
        F.get("given", 1).alias("given_b"),
        "then_brand",
        "baskets",
        (F.col("baskets") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence * num_baskets / F.col("with_then")).alias("lift"),
    )


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted itemsets of two or three brands that occur in at least `min_count` baskets.

    FP-growth can't limit itemset size, so two long, similar invoices would produce millions of itemsets. PrefixSpan
    supports a maximum length, and on single-basket sequences its patterns are exactly the frequent itemsets.
    """
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    patterns = PrefixSpan(
        minSupport=min_support, maxPatternLength=3
    ).findFrequentSequentialPatterns(
        baskets.select(F.array("brands").alias("sequence"))
    )
    itemsets = patterns.select(
        F.sort_array(F.flatten("sequence")).alias("brands"),
        F.col("freq").alias("baskets"),
    )
    return itemsets.filter((F.size("brands") > 1) & (F.col("baskets") >= min_count))


def brand_recommendations(
    invoices: DataFrame, before: date, top_n: int = 3
) -> DataFrame:
    """Recommend unpurchased brands that others most often first bought just before or after the customer's brands.

    Only consecutive brands in a purchase history are linked, so links grow linearly rather than quadratically with
    purchases. Customers with the same set of brands share a `portfolio` key, which is ranked only once.
    """
    training_purchases = _filter_branded_purchases(
        customer_purchases(invoices).filter(F.col("invoice_date") < before)
    )
    customer_brands = stage(
        training_purchases.groupBy("customer", "brand").agg(
            F.min("invoice_date").alias("first_day")
        )
    )
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "brand")) for seed in (1, 2))
    portfolio_key = F.concat_ws(" ", *hash_parts).alias("portfolio")
    customers = stage(
        customer_brands.groupBy("customer").agg(
            portfolio_key, F.count("*").alias("owned")
        )
    )
    total_owned, max_owned = customers.agg(
        *(zero_if_null(agg_fn("owned")) for agg_fn in (F.sum, F.max))
    ).first()
    popularity = stage(
        customer_brands.groupBy("brand").agg(F.count("*").alias("customers"))
    )
    portfolios = stage(
        customers.groupBy("portfolio", "owned").agg(F.min("customer").alias("customer"))
    )
    portfolio_brands = stage(
        customer_brands.join(portfolios, "customer").select(
            "portfolio", "owned", "brand"
        )
    )

    # A shared account can own every brand, so repartition before joining to the links to avoid skew.
    repartitioned = portfolio_brands.repartition(
        shuffle_partitions(invoices.sparkSession), "portfolio", "brand"
    )
    linked_brands = lookup_join(
        repartitioned,
        stage(_links(customer_brands)),
        ["brand"],
        keys_like=portfolio_brands,
    )
    # Unlinked brands are scored on popularity alone, so only the most popular unpurchased ones can reach the top N.
    top_brands = top_n_per_group(
        popularity, [], [F.desc("customers"), "brand"], max_owned + top_n, "place"
    )
    candidate_ranks = portfolios.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("owned") + top_n))
    )
    popular_brands = lookup_join(
        candidate_ranks,
        stage(top_brands.select(F.col("place").cast("bigint"), "brand")),
        ["place"],
    )
    candidates = (
        union_by_name(
            [
                portfolio_brands.withColumn("has", F.lit(True)),
                linked_brands.withColumn("brand", F.col("other")),
                popular_brands,
            ]
        )
        .groupBy(*portfolio_brands.columns)
        .agg(
            F.max("has").alias("has"), zero_if_null(F.sum("strength")).alias("strength")
        )
        .filter(F.col("has").isNull())
    )
    popularity_share = F.col("customers") / total_owned
    score = (F.col("strength") + _POPULARITY_WEIGHT * popularity_share) / (
        F.col("owned") + _POPULARITY_WEIGHT
    )
    scored = lookup_join(candidates, popularity, ["brand"], keys_like=portfolio_brands)
    recommendations = top_n_per_group(
        scored.withColumn("score", score),
        ["portfolio"],
        [F.desc("score"), "brand"],
        top_n,
        "brand_rank",
    )
    return lookup_join(customers, recommendations, ["portfolio"]).select(
        "customer", "brand_rank", "brand", "score"
    )


def _links(customer_brands: DataFrame) -> DataFrame:
    """Compute the smoothed link `strength` from each `brand` to each `other` adjacent to it in first-purchase order."""
    customer_window = Window.partitionBy("customer").orderBy("first_day", "brand")
    adjacent_pairs = customer_brands.select(
        "brand", F.lag("brand").over(customer_window).alias("other")
    ).dropna()
    directed_counts = adjacent_pairs.groupBy("brand", "other").count()
    symmetric_counts = directed_counts.union(
        directed_counts.select("other", "brand", "count")
    )
    links = symmetric_counts.groupBy("brand", "other").agg(
        F.sum("count").alias("count")
    )
    smoothed_total = F.sum("count").over(Window.partitionBy("brand")) + _LINK_SMOOTHING
    return links.select(
        "brand", "other", (F.col("count") / smoothed_total).alias("strength")
    )


def run_brand_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that are bought together on one invoice."""
    return brand_basket_rules(Dataset(spark, data_dir).invoices)


def run_brand_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 4, 1)
) -> DataFrame:
    """Recommend to each customer three brands they haven't bought."""
    return brand_recommendations(Dataset(spark, data_dir).invoices, before)
