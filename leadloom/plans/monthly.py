"""Monthly reports by channel. Leads and sales are attributed by their own CRM tags, not by the send's channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.bits import bit_mask
from leadloom.functions.buckets import MONTHLY_AGING
from leadloom.functions.channels import send_channel
from leadloom.functions.dates import month_label, month_of, month_start
from leadloom.functions.measures import money_sum, zero_if_null, ratio, sum_where
from leadloom.operators.reshape import unpivot_metrics, union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.tally import (
    pre_aggregate_activity,
    aggregate_activity,
    aggregate_per_bit,
)
from leadloom.periods import AS_OF
from leadloom.plans.activity import (
    all_activity,
    filter_dated_with_channel,
    filter_dated_with_key,
    filter_with_channel,
)
from leadloom.plans.cleaning import CURRENT, ROLLING, Dataset
from leadloom.plans.funnel import ENGAGEMENT, engagement_sums, funnel_sql
from leadloom.storage.warehouse import Warehouse

CURRENT_CAMPAIGN = "Current Campaign"
OLD_CAMPAIGN = "Old Campaign"
HORIZON_MONTHS = 3
FUNNEL_SQL = funnel_sql(["month", "month_label", "channel"], summed=True)

# Ratio metrics in the channel report, as (numerator, denominator).
CHANNEL_RATIOS = {
    "click_to_lead_pct": ("lead", "clicked"),
    "lead_to_sale_pct": ("sale", "lead"),
    "click_to_sale_pct": ("sale", "clicked"),
    "cpl": ("cost", "lead"),
    "cps": ("cost", "sale"),
    "aov": ("revenue", "sale"),
    "roas": ("revenue", "cost"),
}
_QUALITY_METRICS = (
    "total_lead",
    "total_sale",
    "revenue",
    "open_lead",
    "qualified_lead",
    "unqualified_lead",
)


def monthly_sends(sends: DataFrame) -> DataFrame:
    """Aggregate engagement and cost by `month` and reporting `channel`."""
    enriched = sends.withColumns(
        {"month": month_of("sent_date"), "channel": send_channel()}
    )
    return enriched.groupBy("month", "channel").agg(
        *engagement_sums(), money_sum("cost").alias("cost")
    )


def monthly_results(activity: DataFrame) -> DataFrame:
    """Aggregate leads, sales and revenue by `crm_month` and `crm_channel`. Expects dated activity with a channel."""
    return aggregate_activity(activity, ["month", "channel"]).withColumnsRenamed(
        {"month": "crm_month", "channel": "crm_channel"}
    )


def channel_kpis(results: DataFrame, send_totals: DataFrame) -> DataFrame:
    """Left join `monthly_results` to `monthly_sends` and compute KPIs. Send columns are null if nothing was sent."""
    join_condition = [
        F.col("crm_month") == F.col("month"),
        F.col("crm_channel") == F.col("channel"),
    ]
    # Safe to broadcast: the send totals have at most five rows per calendar month.
    return results.join(F.broadcast(send_totals), join_condition, "left").select(
        "crm_month",
        "crm_channel",
        "month",
        month_label("month").alias("month_label"),
        "channel",
        *ENGAGEMENT,
        "cost",
        "lead",
        "sale",
        "revenue",
        *(ratio(*operands).alias(name) for name, operands in CHANNEL_RATIOS.items()),
        F.lit(CURRENT).alias("stage"),
    )


def monthly_channel_kpi(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one KPI row per month and channel with a lead or invoice line. Those with only sends are omitted."""
    return channel_kpis(
        monthly_results(filter_dated_with_channel(all_activity(leads, invoices))),
        monthly_sends(sends),
    )


def monthly_funnel_long(kpis: DataFrame) -> DataFrame:
    """Unpivot KPIs into funnel stages. Rows without sends have a null month and channel, so they form one funnel."""
    return kpis.sparkSession.sql(FUNNEL_SQL, report=kpis)


def daily_send_funnel(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate engagement by send date and raw channel, with the campaigns' leads and sales from that month onward.

    A lead is attributed to every send date of its campaign. To avoid a join fan-out per date, activity is
    pre-aggregated by key and month, and each month's send days are encoded as a bitmask.
    """
    valid_sends = sends.filter((F.col("sent") > 0) & F.col("sent_date").isNotNull())
    send_day_masks = (
        valid_sends.filter(F.col("channel").isNotNull())
        .groupBy("utm_key", "channel", month_of("sent_date").alias("send_month"))
        .agg(F.bit_or(bit_mask(F.day("sent_date") - 1)).alias("bits"))
    )
    activity = all_activity(leads, invoices)
    pre_aggregated = pre_aggregate_activity(
        filter_dated_with_key(activity), ["utm_key", "month"], keys_like=activity
    )
    attributed = (
        lookup_join(
            pre_aggregated, send_day_masks, ["utm_key"], keys_like=[leads, invoices]
        )
        .filter(F.col("month") >= F.col("send_month"))
        .withColumn("is_current", F.col("month") == F.col("send_month"))
    )
    results = aggregate_per_bit(attributed, ["send_month", "channel", "is_current"])
    period_conditions = {
        "current": F.col("is_current"),
        "rolling": ~F.col("is_current"),
        "total": F.lit(True),
    }
    counts = [
        zero_if_null(sum_where(condition, metric)).alias(f"{period}_{metric}s")
        for metric in ("lead", "sale")
        for period, condition in period_conditions.items()
    ]
    return (
        union_by_name(
            [
                valid_sends,
                results.withColumn("sent_date", F.date_add("send_month", "position")),
            ]
        )
        .groupBy("sent_date", month_label("sent_date").alias("month_label"), "channel")
        .agg(*engagement_sums(), *counts)
        .withColumnRenamed("clicked", "clicks")
    )


def send_months(sends: DataFrame) -> DataFrame:
    """Return the `first_send` date and `master` campaign for each campaign key and send month."""
    return sends.groupBy("utm_key", month_of("sent_date").alias("month")).agg(
        F.min("sent_date").alias("first_send"),
        F.min("master_campaign_name").alias("master"),
    )


def join_send_months(
    activity: DataFrame, months: DataFrame, *sheets: DataFrame
) -> DataFrame:
    """Left join activity that has a date and channel to `send_months`, and add `aging_order`.

    The cleaned `sheets` are used to detect skewed campaign keys.
    """
    joined = lookup_join(
        filter_dated_with_channel(activity),
        months,
        ["utm_key", "month"],
        "left",
        sheets,
    )
    return joined.withColumn(
        "aging_order", MONTHLY_AGING.order(F.datediff("day", "first_send"))
    )


def monthly_aging(sends: DataFrame, leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Bucket results by days since the month's first send. Those with no prior send that month are Old Campaign."""
    bucketed = join_send_months(
        all_activity(leads, invoices), send_months(sends), leads, invoices
    )
    return aggregate_activity(bucketed, ["month", "channel", "aging_order"]).select(
        "month",
        month_label("month").alias("month_label"),
        "channel",
        MONTHLY_AGING.label(F.col("aging_order")).alias("aging_bucket"),
        "aging_order",
        "lead",
        "sale",
        "revenue",
        ratio("sale", "lead").alias("conversion_rate"),
        ratio("revenue", "sale").alias("aov"),
    )


def _recent_activity(leads: DataFrame, invoices: DataFrame, as_of: date) -> DataFrame:
    """Return activity from three months before the `as_of` month onward. Date filters push down to stored tables."""
    start = month_start(as_of, -HORIZON_MONTHS)
    return all_activity(
        leads.filter(F.col("lead_date") >= start),
        invoices.filter(F.col("invoice_date") >= start),
    )


def _lead_quality(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate activity by `keys`, counting leads by exact status.

    Open leads are the remainder, so the count can be negative when leads appear as both Qualified and Unqualified.
    """
    status_filters = {
        f"{status.lower()}_lead": F.col("lead_status") == status
        for status in ("Qualified", "Unqualified")
    }
    lead_flags = {"any_lead": (F.max, "is_lead"), "only_leads": (F.min, "is_lead")}
    return aggregate_activity(
        activity, keys, leads_where=status_filters, also=lead_flags
    ).withColumns(
        {
            "month_label": month_label("month"),
            "total_lead": F.col("lead"),
            "total_sale": F.col("sale"),
            "open_lead": F.col("lead")
            - F.col("qualified_lead")
            - F.col("unqualified_lead"),
        }
    )


def monthly_campaign_quality(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Report recent lead quality by master campaign, falling back to the key if it has no master that month."""
    recent_sends = sends.filter(
        F.col("sent_date") >= month_start(as_of, -HORIZON_MONTHS)
    )
    joined = join_send_months(
        _recent_activity(leads, invoices, as_of),
        send_months(recent_sends),
        leads,
        invoices,
    )
    labeled = joined.withColumns(
        {
            "master_campaign_name": F.coalesce("master", "utm_key"),
            "campaign_type": F.when(
                F.col("first_send").isNull(), OLD_CAMPAIGN
            ).otherwise(CURRENT_CAMPAIGN),
        }
    )
    keys = ["channel", "master_campaign_name", "campaign_type"]
    shares = (
        ratio(f"{status}_lead", "total_lead").alias(f"{status}_percentage")
        for status in ("open", "qualified", "unqualified")
    )
    return _lead_quality(labeled, ["month", *keys]).select(
        "month", "month_label", *keys, *_QUALITY_METRICS, *shares
    )


def monthly_brand_contribution(
    leads: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate recent leads and sales by brand, flagging brands with only leads or only sales."""
    brand_type = (
        F.when(F.col("only_leads"), "Lead Only")
        .when(F.col("any_lead"), CURRENT)
        .otherwise("Sale Only")
    )
    return _lead_quality(
        filter_with_channel(_recent_activity(leads, invoices, as_of)),
        ["month", "channel", "brand"],
    ).select(
        "month",
        "month_label",
        "channel",
        "brand",
        brand_type.alias("brand_type"),
        *_QUALITY_METRICS,
    )


def monthly_financial_summary(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return lead, cost, sale and revenue rows for each month and channel with invoice lines.

    Each month's total spend is allocated by revenue share. Undated invoice lines are grouped under a null month,
    without leads or cost.
    """
    conversion_type = F.col("conversion_type")

    def sum_for_type(target_type: str, metric: str) -> Column:
        return F.sum(
            F.when(conversion_type == target_type, F.col(metric)).when(
                conversion_type.isNotNull(), 0
            )
        )

    by_type = aggregate_activity(
        filter_with_channel(all_activity(leads, invoices)),
        ["month", "channel", "conversion_type"],
    )
    channel_totals = by_type.groupBy("month", "channel").agg(
        F.count(conversion_type).alias("invoiced_kinds"),
        zero_if_null(sum_where(F.col("month").isNotNull(), "lead")).alias("lead"),
        money_sum(F.when(conversion_type.isNotNull(), F.col("revenue"))).alias(
            "revenue"
        ),
        *(
            sum_for_type(target_type, metric).alias(f"{target_type.lower()}_{metric}")
            for target_type in (CURRENT, ROLLING)
            for metric in ("sale", "revenue")
        ),
    )
    # Safe to broadcast: one row per calendar month.
    spend_per_month = sends.groupBy(month_of("sent_date").alias("month")).agg(
        money_sum("cost").alias("spend")
    )
    revenue_share = ratio("revenue", money_sum("revenue", Window.partitionBy("month")))
    with_cost = (
        channel_totals.filter(F.col("invoiced_kinds") > 0)
        .join(F.broadcast(spend_per_month), "month", "left")
        .withColumn("cost", revenue_share * F.col("spend"))
    )
    metrics = {
        metric.capitalize(): (F.col(metric), None, F.col(metric))
        for metric in ("lead", "cost")
    }
    for metric in ("sale", "revenue"):
        current = F.col(f"current_{metric}")
        rolling = F.col(f"rolling_{metric}")
        metrics[metric.capitalize()] = (current, rolling, current + rolling)
    value_cols = ["current_value", "rolling_value", "total_value"]
    return with_cost.select(
        "month",
        "channel",
        unpivot_metrics(metrics, "metric_order", "metric", value_cols, "double"),
    )


def run_monthly_channel_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store engagement, cost, results and seven ratios per month and channel."""
    report = monthly_channel_kpi(*Dataset(spark, data_dir).sheets)
    return Warehouse(spark, output_dir).store("monthly_channel_kpi", report)


def run_monthly_funnel_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each month's funnel per channel as a view over the stored channel report."""
    kpis = run_monthly_channel_kpi(spark, data_dir, output_dir)
    return Warehouse(spark, output_dir).publish_view(
        "monthly_funnel_long", monthly_funnel_long(kpis)
    )


def run_daily_send_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store engagement per send date and channel, with current and rolling leads and sales."""
    return Warehouse(spark, output_dir).store(
        "daily_send_funnel", daily_send_funnel(*Dataset(spark, data_dir).sheets)
    )


def run_monthly_aging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly results per channel, bucketed by days since the campaign's first send that month."""
    return Warehouse(spark, output_dir).store(
        "monthly_aging", monthly_aging(*Dataset(spark, data_dir).sheets)
    )


def run_monthly_campaign_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Store lead quality and sales per channel and master campaign for the last four months."""
    report = monthly_campaign_quality(*Dataset(spark, data_dir).sheets, as_of)
    return Warehouse(spark, output_dir).store("monthly_campaign_quality", report)


def run_monthly_brand_contribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Store lead quality and sales per channel and brand for the last four months."""
    data = Dataset(spark, data_dir)
    report = monthly_brand_contribution(data.leads, data.invoices, as_of)
    return Warehouse(spark, output_dir).store("monthly_brand_contribution", report)


def run_monthly_financial_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store leads, allocated cost, and current and rolling sales and revenue per month and channel."""
    report = monthly_financial_summary(*Dataset(spark, data_dir).sheets)
    return Warehouse(spark, output_dir).store("monthly_financial_summary", report)
