"""Per-channel confidence intervals for return on ad spend (ROAS) and spend response curves."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.economics import paid_campaigns
from leadloom.functions.measures import money_sum, ratio, sum_where
from leadloom.plans.campaign import campaign_anchor
from leadloom.plans.cleaning import Dataset
from leadloom.session import shuffle_partitions

# Poisson(1) CDF at 0, 1, 2, ... The remaining tail probability is below double precision.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
)


def roas_confidence_intervals(
    anchor: DataFrame, confidence: float = 0.95, num_resamples: int = 4000
) -> DataFrame:
    """Compute bootstrap percentile intervals for each channel's ROAS (revenue / cost).

    Uses the Poisson bootstrap (Chamandy et al., "Estimating uncertainty for massive data streams", 2012). Weights
    come from a hash of the campaign key and resample index, so draws are independent regardless of partitioning,
    results are reproducible, and resampling shuffles only the sums per channel and resample.
    """
    is_observed = F.col("resample") == 0
    roas = F.col("roas")
    weight = F.when(is_observed, 1)
    for count, cumulative_prob in enumerate(_POISSON_CDF):
        weight = weight.when(F.col("uniform") <= cumulative_prob, count)
    roas_metrics = {
        "roas": sum_where(is_observed, "roas"),
        "roas_low": F.percentile(F.when(~is_observed, roas), (1 - confidence) / 2),
        "roas_high": F.percentile(F.when(~is_observed, roas), (1 + confidence) / 2),
    }
    # Round off the last digits, which depend on Spark's floating-point summation order.
    rounded_metrics = (
        F.format_string("%.11e", value).cast("double").alias(name)
        for name, value in roas_metrics.items()
    )
    weighted_revenue, weighted_cost = (
        F.col("times") * F.col(name) for name in ("revenue", "cost")
    )
    return (
        paid_campaigns(anchor)
        .select("channel", F.xxhash64("utm_key").alias("seed"), "cost", "revenue")
        .repartition(shuffle_partitions(anchor.sparkSession), "seed")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn(
            "uniform",
            F.shiftrightunsigned(F.xxhash64("seed", "resample"), 11) / 2.0**53,
        )
        .withColumn("times", weight)
        .groupBy("channel", "resample")
        # An empty resample has a null ROAS, which the percentiles ignore.
        .agg(
            F.count("*").alias("campaigns"),
            ratio(money_sum(weighted_revenue), F.sum(weighted_cost)).alias("roas"),
        )
        .groupBy("channel")
        .agg(F.max("campaigns").alias("campaigns"), *rounded_metrics)
    )


def fit_spend_response(anchor: DataFrame, min_campaigns: int = 3) -> DataFrame:
    """Regress ln(1 + leads) on ln(cost) for each channel. An elasticity below 1 means diminishing returns."""
    x, y = F.log("cost"), F.log1p("lead")
    can_fit = (F.count("*") >= min_campaigns) & (F.min("cost") < F.max("cost"))
    leads_vary = F.min("lead") < F.max("lead")
    return (
        paid_campaigns(anchor)
        .groupBy("channel")
        .agg(
            F.count("*").alias("campaigns"),
            F.when(can_fit & leads_vary, F.regr_slope(y, x))
            .when(can_fit, 0.0)
            .alias("elasticity"),
            F.when(can_fit & leads_vary, F.regr_intercept(y, x))
            .when(can_fit, F.min(y))
            .alias("intercept"),
            F.when(can_fit & leads_vary, F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def run_roas_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each channel's ROAS."""
    return roas_confidence_intervals(campaign_anchor(*Dataset(spark, data_dir).sheets))


def run_spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of campaign leads against spend for each channel."""
    return fit_spend_response(campaign_anchor(*Dataset(spark, data_dir).sheets))
