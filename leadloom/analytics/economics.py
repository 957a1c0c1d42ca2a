"""Campaign economics: payback period, cost allocation by brand, KPI cube and ROAS rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.channels import send_channel
from leadloom.functions.dates import month_of
from leadloom.functions.measures import (
    money_sum,
    zero_if_null,
    ratio,
    zero_within_tolerance,
)
from leadloom.functions.text import display_name
from leadloom.operators.reshape import union_by_name, top_n_per_group
from leadloom.operators.skew import lookup_join
from leadloom.operators.tally import ID_METRICS, pre_aggregate_activity
from leadloom.plans.activity import all_activity, purchases
from leadloom.plans.campaign import campaign_anchor, campaigns
from leadloom.plans.cleaning import Dataset

_MASTER_CAMPAIGN_COLUMN = "master_campaign_name"
# Maps each cube dimension to the flag column that marks rows aggregated across it.
_CUBE_TOTAL_LABELS = {
    "month": "all_months",
    "business": "all_businesses",
    "channel": "all_channels",
}


def _aggregate_campaign_costs(sends: DataFrame) -> DataFrame:
    return campaigns(sends, money_sum("cost").alias("cost"))


def paid_campaigns(anchor: DataFrame) -> DataFrame:
    """Return anchor rows with a UTM key and a positive cost, mapping `channel` to the reporting channel."""
    return anchor.filter(F.col("utm_key").isNotNull() & (F.col("cost") > 0)).withColumn(
        "channel", send_channel()
    )


def campaign_payback(sends: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find each master campaign's first break-even date by end-of-day cumulative revenue, despite any later refunds."""
    campaign_costs = _aggregate_campaign_costs(sends).dropna(
        subset=["utm_key", _MASTER_CAMPAIGN_COLUMN]
    )
    master_costs = campaign_costs.groupBy(_MASTER_CAMPAIGN_COLUMN).agg(
        F.min("sent_date").alias("sent_date"), money_sum("cost").alias("cost")
    )
    daily_revenue = invoices.groupBy("utm_key", "invoice_date").agg(
        F.sum("invoice_billing_amount").alias("amount")
    )
    master_daily_revenue = (
        daily_revenue.join(
            campaign_costs.select("utm_key", _MASTER_CAMPAIGN_COLUMN), "utm_key"
        )
        .filter(F.col("invoice_date").isNotNull())
        .groupBy(_MASTER_CAMPAIGN_COLUMN, "invoice_date")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "earned",
            F.sum("amount").over(
                Window.partitionBy(_MASTER_CAMPAIGN_COLUMN).orderBy("invoice_date")
            ),
        )
    )
    is_cost_recovered = (F.col("cost") > 0) & (
        zero_within_tolerance(F.col("earned") - F.col("cost"), 2 * F.col("cost")) >= 0
    )
    return (
        master_costs.join(master_daily_revenue, _MASTER_CAMPAIGN_COLUMN, "left")
        .groupBy(_MASTER_CAMPAIGN_COLUMN, "sent_date", "cost")
        .agg(
            zero_if_null(money_sum("amount")).alias("revenue"),
            F.min(F.when(is_cost_recovered, F.col("invoice_date"))).alias(
                "payback_date"
            ),
        )
        .withColumn("days_to_payback", F.datediff("payback_date", "sent_date"))
    )


def brand_cost_allocation(sends: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate campaign cost to brands by revenue share. Cost of campaigns with no sales is reported as unallocated."""
    brand_revenue = (
        purchases(invoices)
        .groupBy("utm_key", display_name("invoice_brand_name").alias("brand"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn(
            "share",
            F.col("revenue") / F.sum("revenue").over(Window.partitionBy("utm_key")),
        )
    )
    prorated_cost = zero_if_null("cost") * F.coalesce("share", F.lit(1))
    return (
        _aggregate_campaign_costs(sends)
        .join(brand_revenue, "utm_key", "left")
        .groupBy("business", "brand", F.col("share").isNotNull().alias("allocated"))
        .agg(
            money_sum(prorated_cost).alias("cost"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("roas", ratio("revenue", "cost"))
    )


def kpi_cube(sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cube cost and results by launch month, business and channel, recomputing distinct counts per grouping set.

    The cube expands its input eightfold, so activity is pre-aggregated by UTM key and then by cube cell.
    """
    campaign_costs = _aggregate_campaign_costs(
        sends.filter(F.col("utm_key").isNotNull())
    ).select(
        "utm_key",
        month_of("sent_date").alias("month"),
        "business",
        send_channel().alias("channel"),
        "cost",
    )
    activity = all_activity(leads, invoices)
    enriched_activity = lookup_join(
        pre_aggregate_activity(activity, ["utm_key"]),
        campaign_costs.drop("cost"),
        ["utm_key"],
        keys_like=activity,
    )
    additive_metrics = ("campaigns", "cost", "pooled_lead", "pooled_sale", "amount")
    pre_aggregated = (
        union_by_name(
            [enriched_activity, campaign_costs.withColumn("campaigns", F.lit(1))]
        )
        .groupBy(*_CUBE_TOTAL_LABELS, *ID_METRICS)
        .agg(*(F.sum(name).alias(name) for name in additive_metrics))
    )
    cube = pre_aggregated.cube(*_CUBE_TOTAL_LABELS).agg(
        *(
            (F.grouping(name) == 1).alias(flag)
            for name, flag in _CUBE_TOTAL_LABELS.items()
        ),
        F.sum("campaigns").alias("campaigns"),
        money_sum("cost").alias("cost"),
        (F.count_distinct("lead_id") + zero_if_null(F.sum("pooled_lead"))).alias(
            "lead"
        ),
        (F.count_distinct("sale_key") + zero_if_null(F.sum("pooled_sale"))).alias(
            "sale"
        ),
        zero_if_null(money_sum("amount")).alias("revenue"),
    )
    return cube.withColumn("roas", ratio("revenue", "cost"))


def top_campaigns_by_month(anchor: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top campaigns by ROAS per launch month and channel, with their shares of the group's total cost."""
    # Wrap the join key in a struct so that the join is null-safe on channel.
    dated_campaigns = (
        paid_campaigns(anchor)
        .filter(F.col("sent_date").isNotNull())
        .withColumn("launch", F.struct(month_of("sent_date").alias("month"), "channel"))
    )
    group_costs = dated_campaigns.groupBy("launch").agg(
        F.sum("cost").alias("group_cost")
    )
    top_campaigns = top_n_per_group(
        dated_campaigns, ["launch"], [F.desc("roas"), "utm_key"], top_n, "roas_rank"
    )
    cost_share = (F.col("cost") / F.col("group_cost")).alias("cost_share")
    return top_campaigns.join(group_costs, "launch").select(
        "launch.*",
        "roas_rank",
        "utm_key",
        _MASTER_CAMPAIGN_COLUMN,
        "cost",
        "lead",
        "revenue",
        "roas",
        cost_share,
    )


def run_campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day on which each master campaign's revenue first covered its cost."""
    dataset = Dataset(spark, data_dir)
    return campaign_payback(dataset.sends, dataset.invoices)


def run_brand_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS) per business and brand."""
    dataset = Dataset(spark, data_dir)
    return brand_cost_allocation(dataset.sends, dataset.invoices)


def run_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost and results by month, business and channel, with subtotals that avoid double counting."""
    return kpi_cube(*Dataset(spark, data_dir).sheets)


def run_top_campaigns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five campaigns by ROAS per launch month and channel."""
    return top_campaigns_by_month(campaign_anchor(*Dataset(spark, data_dir).sheets))
