"""Campaign-level reports: cost, results, aging and brand breakdowns.

The `described` parameter is the campaign dimension, with one row of attributes per campaign key. Pass either
`campaigns(sends)` or the stored anchor table, which avoids re-aggregating the sends during a refresh.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.buckets import CAMPAIGN_AGING
from leadloom.functions.measures import (
    bare_sale_key,
    money_sum,
    zero_if_null,
    ratio,
    zero_within_tolerance,
    sum_where,
)
from leadloom.operators.reshape import unpivot_metrics, union_by_name
from leadloom.operators.skew import lookup_join, skewed_left_join
from leadloom.operators.staging import stage
from leadloom.operators.tally import aggregate_activity
from leadloom.plans.activity import all_activity, invoice_activity
from leadloom.plans.cleaning import Dataset
from leadloom.plans.funnel import engagement_sums, funnel_sql
from leadloom.storage.warehouse import Warehouse

TEXT_ATTRIBUTES = ("send_month", "business", "channel", "master_campaign_name")
ATTRIBUTES = (*TEXT_ATTRIBUTES, "sent_date")
RESULT_METRICS = ("lead", "sale", "revenue")
LEAD_STATUSES = ("open", "qualified", "unqualified")
FUNNEL_SQL = funnel_sql(["utm_key", *ATTRIBUTES])


def campaigns(sends: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate sends to one row per campaign key with its attributes, `brand_name` and any `extra_aggs`.

    Sends with the same key often have conflicting values. Taking the minimum is deterministic across reports and runs.
    """
    return sends.groupBy("utm_key").agg(
        *(F.min(name).alias(name) for name in (*ATTRIBUTES, "brand_name")), *extra_aggs
    )


def campaign_dimension(sends: DataFrame) -> DataFrame:
    """Return the attributes of each key, with `conflicting` set if its sends differ on any text attribute."""
    conflict_flags = F.array(*(F.min(name) != F.max(name) for name in TEXT_ATTRIBUTES))
    has_conflict = F.coalesce(F.array_max(conflict_flags), F.lit(False))
    return campaigns(
        sends, F.count("*").alias("send_count"), has_conflict.alias("conflicting")
    ).drop("brand_name")


def invoice_campaign_map(sends: DataFrame, invoices: DataFrame) -> DataFrame:
    """Left join invoice lines to sends: one row per matching send, or one with null campaign columns if unmatched."""
    line_columns = ("invoice_number", "invoice_billing_amount", "invoice_date")
    send_names = sends.select(
        "utm_key",
        "master_campaign_name",
        "utm_campaign_name",
        F.col("utm_key").alias("sent_key"),
    )
    joined = skewed_left_join(
        invoices.select("utm_key", *line_columns), send_names, "utm_key"
    )
    return joined.select(
        "master_campaign_name",
        "utm_campaign_name",
        F.col("sent_key").alias("utm_key"),
        *line_columns,
    )


def campaign_anchor(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute KPIs per campaign key. Sales are counted by the bare sale key; `sale_key_audit` shows the impact."""
    campaign_name = F.min("utm_campaign_name").alias("utm_campaign_name")
    send_totals = campaigns(
        sends, campaign_name, *engagement_sums(), money_sum("cost").alias("cost")
    )
    results = aggregate_activity(
        all_activity(leads, invoices, bare_sale_key()), ["utm_key"]
    )
    return (
        send_totals.join(results, "utm_key", "left")
        .fillna(0, RESULT_METRICS)
        .withColumn("roas", ratio("revenue", "cost"))
    )


def campaign_funnel_long(anchor: DataFrame) -> DataFrame:
    """Unpivot each campaign into six stages, Sent to Sale. Values are as reported and may increase between stages."""
    return anchor.sparkSession.sql(FUNNEL_SQL, report=anchor)


def campaign_aging(
    described: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate leads, sales and revenue by days since the first send.

    To match the dashboard definition, leads and invoice lines are grouped by all campaign attributes but joined only
    on master campaign, send date and bucket. The join therefore duplicates metrics when keys of one master campaign
    start on the same day and differ in another attribute; `report_reconciliation` measures the overcount.
    """
    groups = stage(aging_groups(described, leads, invoices))
    lead_groups = groups.filter("is_lead").drop("is_lead", "sale", "revenue")
    invoice_groups = groups.filter("not is_lead").drop("is_lead", "lead")
    join_keys = ["master_campaign_name", "sent_date", "bucket_order"]
    invoice_renames = {
        name: f"invoice_{name}" for name in ATTRIBUTES if name not in join_keys
    }
    joined = (
        lead_groups.join(
            invoice_groups.withColumnsRenamed(invoice_renames), join_keys, "full"
        )
        .withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in invoice_renames.items()
            }
        )
        .fillna(0, RESULT_METRICS)
    )
    return joined.select(
        *ATTRIBUTES,
        CAMPAIGN_AGING.label(F.col("bucket_order")).alias("aging_bucket"),
        "bucket_order",
        *RESULT_METRICS,
        ratio("sale", "lead").alias("conversion_rate"),
        ratio("revenue", "sale").alias("aov"),
    )


def aging_groups(
    described: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate by campaign attributes and aging bucket, with separate rows for leads (`is_lead`) and invoice lines."""
    described = described.select("utm_key", *ATTRIBUTES)
    activity = all_activity(leads, invoices).drop("channel")
    join_keys = ["utm_key", "is_lead"]
    enriched = lookup_join(
        activity, described, ["utm_key"], keys_like=[leads, invoices]
    )
    # Keep campaigns with no leads or no invoice lines on the dashboard as empty rows of unknown age. An outer join
    # would also keep them, but Spark can't broadcast the preserved side of an outer join.
    expected = described.withColumn("is_lead", F.explode(F.lit([True, False])))
    unmatched = expected.join(
        activity.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    bucket = CAMPAIGN_AGING.order(F.datediff("day", "sent_date"))
    return aggregate_activity(
        union_by_name([enriched, unmatched]).withColumn("bucket_order", bucket),
        [*ATTRIBUTES, "bucket_order", "is_lead"],
    )


def control_totals(aging: DataFrame) -> DataFrame:
    """Sum the aging report's metrics, including values duplicated by its join."""
    return aging.agg(*(F.sum(name).alias(f"total_{name}") for name in RESULT_METRICS))


def campaign_brand(
    described: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate each campaign's leads by brand of interest and its sales by brand purchased.

    Leads and invoice lines with a null brand may belong to different brands, so they stay on separate rows. A
    campaign with no activity gets one row of null metrics.
    """
    activity = all_activity(leads, invoices).withColumn(
        "side", F.when(F.col("brand").isNull(), F.col("is_lead"))
    )
    status_filters = {
        f"{status}_lead": F.lower("lead_status") == status for status in LEAD_STATUSES
    }
    brand_metrics = aggregate_activity(
        activity, ["utm_key", "brand", "side"], leads_where=status_filters
    ).fillna(0, "revenue")
    campaign_dim = described.select(
        "utm_key", *ATTRIBUTES, F.col("brand_name").alias("primary_brand")
    )
    return campaign_dim.join(brand_metrics, "utm_key", "left").select(
        *campaign_dim.columns,
        F.col("brand").alias("brand_name"),
        F.col("lead").alias("total_lead"),
        F.col("sale").alias("total_sale"),
        "revenue",
        *status_filters,
        *(
            ratio(f"{status}_lead", "lead").alias(f"{status}_pct")
            for status in ("qualified", "open", "unqualified")
        ),
    )


def in_launch_month(date_column: str, first_send_column: str) -> Column:
    """Check whether a date is on or before the end of the first send's month; null if either date is null."""
    return F.col(date_column) <= F.last_day(first_send_column)


def current_vs_rolling_metrics(anchor: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute ten metrics per master campaign, split into current (through the launch month) and rolling (later)."""
    master = "master_campaign_name"
    launches = anchor.select("utm_key", master, "sent_date").dropna()
    invoice_lines = invoice_activity(invoices).select(
        "utm_key", "day", "sale_key", "amount"
    )
    enriched = lookup_join(invoice_lines, launches, ["utm_key"], keys_like=invoices)
    period_totals = aggregate_activity(
        enriched.withColumn("is_current", in_launch_month("day", "sent_date")),
        [master, "is_current"],
    )
    period_filters = {"current": F.col("is_current"), "rolling": ~F.col("is_current")}
    revenues = {
        period: F.when(condition, F.col("revenue"))
        for period, condition in period_filters.items()
    }
    totals = (
        union_by_name([anchor.select(master, "lead", "cost"), period_totals])
        .groupBy(master)
        .agg(
            F.sum("lead").alias("lead"),
            money_sum("cost").alias("cost"),
            *(
                zero_if_null(sum_where(condition, "sale")).alias(f"{period}_sale")
                for period, condition in period_filters.items()
            ),
            *(
                zero_if_null(money_sum(amount)).alias(f"{period}_revenue")
                for period, amount in revenues.items()
            ),
        )
    )
    value_columns = ["current_value", "rolling_value", "total_value"]
    unpivoted = totals.select(
        master,
        unpivot_metrics(
            _launch_metrics(), "metric_order", "metric", value_columns, "double"
        ),
    )
    # The delta from later months equals the rolling value, except for Rolling L2S, which has no current value.
    delta = F.when(F.col("metric") != "Rolling L2S", F.col("rolling_value")).alias(
        "delta_value"
    )
    return unpivoted.select(
        master,
        "metric_order",
        "metric",
        "current_value",
        "rolling_value",
        delta,
        "total_value",
    )


def _launch_metrics() -> dict[str, tuple[Column | None, Column | None, Column]]:
    """Return the dashboard metrics in display order, each as (current, rolling, total)."""
    lead, cost = F.col("lead"), F.col("cost")
    current_sales = F.col("current_sale")
    rolling_sales = F.col("rolling_sale")
    current_revenue = F.col("current_revenue")
    rolling_revenue = F.col("rolling_revenue")
    sales = current_sales + rolling_sales
    revenue = zero_within_tolerance(
        current_revenue + rolling_revenue,
        F.abs(current_revenue) + F.abs(rolling_revenue),
    )

    def without_rolling(value: Column) -> tuple[Column, None, Column]:
        return value, None, value

    return {
        "Lead": (F.nullifzero(lead), None, lead),
        "Cost": (F.nullifzero(cost), None, cost),
        "Sale": (F.nullifzero(current_sales), F.nullifzero(rolling_sales), sales),
        "Revenue": (
            F.nullifzero(current_revenue),
            F.nullifzero(rolling_revenue),
            revenue,
        ),
        "Current L2S": without_rolling(ratio(current_sales, lead)),
        "Rolling L2S": (
            None,
            ratio(F.nullifzero(rolling_sales), lead),
            ratio(sales, lead),
        ),
        "ROAS": (
            ratio(current_revenue, cost),
            F.when(rolling_revenue > 0, ratio(rolling_revenue, cost)),
            ratio(revenue, cost),
        ),
        "AOV": (
            ratio(current_revenue, current_sales),
            ratio(rolling_revenue, rolling_sales),
            ratio(revenue, sales),
        ),
        "CPL": without_rolling(ratio(cost, lead)),
        "CPS": without_rolling(ratio(cost, current_sales)),
    }


def run_campaign_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension, flagging keys whose sends have conflicting attributes."""
    return campaign_dimension(Dataset(spark, data_dir).sends)


def run_invoice_campaign_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every invoice line joined to each send of its campaign."""
    data = Dataset(spark, data_dir)
    return Warehouse(spark, output_dir).store(
        "invoice_campaign_map", invoice_campaign_map(data.sends, data.invoices)
    )


def run_campaign_anchor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store engagement, cost, leads, sales, revenue and ROAS per campaign key."""
    return Warehouse(spark, output_dir).store(
        "campaign_anchor", campaign_anchor(*Dataset(spark, data_dir).sheets)
    )


def run_campaign_funnel_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each campaign's funnel as a view over the stored anchor table."""
    anchor = run_campaign_anchor(spark, data_dir, output_dir)
    return Warehouse(spark, output_dir).publish_view(
        "campaign_funnel_long", campaign_funnel_long(anchor)
    )


def run_campaign_aging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store leads, sales and revenue by days since a campaign's first send."""
    data = Dataset(spark, data_dir)
    report = campaign_aging(campaigns(data.sends), data.leads, data.invoices)
    return Warehouse(spark, output_dir).store("campaign_aging", report)


def run_control_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute control totals from the stored aging report for reconciliation."""
    return control_totals(run_campaign_aging(spark, data_dir, output_dir))


def run_campaign_brand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store lead quality, sales and revenue per campaign key and brand."""
    data = Dataset(spark, data_dir)
    report = campaign_brand(campaigns(data.sends), data.leads, data.invoices)
    return Warehouse(spark, output_dir).store("campaign_brand", report)


def run_current_vs_rolling_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store ten metrics per master campaign, split between the launch month and later months."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    anchor = warehouse.store("campaign_anchor", campaign_anchor(*data.sheets))
    return warehouse.store(
        "current_vs_rolling_metrics", current_vs_rolling_metrics(anchor, data.invoices)
    )
