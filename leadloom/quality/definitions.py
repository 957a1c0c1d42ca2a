"""Reconciliation of dashboard totals that use different definitions of a sale, "current" and coverage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.dates import month_of
from leadloom.functions.measures import bare_sale_key, zero_if_null, ratio, sale_key
from leadloom.operators.reshape import union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage
from leadloom.operators.tally import aggregate_activity
from leadloom.plans import campaign, monthly
from leadloom.plans.activity import all_activity, invoice_activity
from leadloom.plans.campaign import RESULT_METRICS
from leadloom.plans.cleaning import CURRENT, ROLLING, Dataset
from leadloom.session import run_concurrently

# Cleaned columns used by the reports; the rest are pruned before staging.
_TAGS = ("utm_key", "marketing_source", "marketing_medium")
_LEAD_COLUMNS = (*_TAGS, "lead_id", "lead_date", "lead_brand", "lead_status")
_INVOICE_COLUMNS = (
    *_TAGS,
    "conversion_type_new",
    *(
        f"invoice_{name}"
        for name in ("number", "model_number", "date", "brand_name", "billing_amount")
    ),
)


def sale_key_audit(invoices: DataFrame) -> DataFrame:
    """Find campaigns where the anchor report's `bare_sale_key` and `sale_key` count sales differently.

    Counts of null model numbers and key collisions explain each discrepancy.
    """
    invoice_col = "invoice_number"
    model_col = "invoice_model_number"
    items = (
        invoices.filter(F.col(invoice_col).isNotNull())
        .groupBy("utm_key", invoice_col, model_col)
        .count()
    )
    exploded_keys = items.select(
        "*", F.posexplode(F.array(sale_key(), bare_sale_key())).alias("scheme", "text")
    )
    key_counts = (
        exploded_keys.filter(F.col("text").isNotNull())
        .groupBy("utm_key", (F.col("scheme") == 1).alias("is_bare"), "text")
        .agg(
            F.count("*").alias("items"),
            F.sum(F.when(F.isnull(model_col), F.col("count"))).alias("without_model"),
        )
    )
    is_bare = F.col("is_bare")
    audit = key_counts.groupBy("utm_key").agg(
        F.count_if(~is_bare).alias("sale"),
        F.count_if(is_bare).alias("anchor_sale"),
        zero_if_null(F.sum("without_model")).alias("lines_without_model"),
        F.count_if(is_bare & (F.col("items") > 1)).alias("collisions"),
    )
    return audit.filter(
        (F.col("sale") != F.col("anchor_sale")) | (F.col("collisions") > 0)
    )


def current_rolling_rule_comparison(sends: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cross-tabulate monthly invoice lines by three dashboards' definitions of a current sale."""
    send_calendars = sends.groupBy("utm_key").agg(
        F.min("sent_date").alias("first_send"),
        F.collect_set(month_of("sent_date")).alias("send_months"),
    )
    lines = invoice_activity(invoices).filter(F.col("day").isNotNull())
    is_launch_month = campaign.in_launch_month("day", "first_send")
    has_send_in_month = F.array_contains("send_months", F.col("month"))
    labels = {
        "by_lead_month": F.col("conversion_type"),
        "by_first_send": F.when(is_launch_month, CURRENT).when(
            ~is_launch_month, ROLLING
        ),
        "by_same_month": F.when(has_send_in_month, monthly.CURRENT_CAMPAIGN).otherwise(
            monthly.OLD_CAMPAIGN
        ),
    }
    joined = lookup_join(lines, send_calendars, ["utm_key"], "left", keys_like=invoices)
    totals = aggregate_activity(
        joined.withColumns(labels),
        ["month", *labels],
        also={"line_count": (F.sum, F.lit(1))},
    )
    return totals.select(
        "month", *labels, "line_count", "sale", zero_if_null("revenue").alias("revenue")
    )


def report_reconciliation(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Divide each report's totals by the source totals. Below 1 means dropped rows; above 1 means double counting."""
    anchor = stage(campaign.campaign_anchor(sends, leads, invoices))
    brands = campaign.campaign_brand(anchor, leads, invoices)
    reports = {
        "source": aggregate_activity(all_activity(leads, invoices), []),
        "campaign_anchor": anchor,
        "campaign_aging": campaign.campaign_aging(anchor, leads, invoices),
        "campaign_brand": brands.withColumnsRenamed(
            {"total_lead": "lead", "total_sale": "sale"}
        ),
        "monthly_channel_kpi": monthly.monthly_channel_kpi(sends, leads, invoices),
        "monthly_aging": monthly.monthly_aging(sends, leads, invoices),
    }
    sums = [zero_if_null(F.sum(metric)).alias(metric) for metric in RESULT_METRICS]
    totals = union_by_name(
        df.select(F.lit(name).alias("report"), *sums) for name, df in reports.items()
    )
    row = F.struct("report", *RESULT_METRICS)
    combined = totals.agg(
        F.collect_list(row).alias("reports"),
        F.max(F.when(F.col("report") == "source", row)).alias("source"),
    )
    return combined.select("source", F.inline("reports")).select(
        "report",
        *RESULT_METRICS,
        *(
            ratio(metric, f"source.{metric}").alias(f"{metric}_ratio")
            for metric in RESULT_METRICS
        ),
    )


def run_sale_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns whose sale count differs between the anchor report and the other reports."""
    return sale_key_audit(Dataset(spark, data_dir).invoices)


def run_current_rolling_rule_comparison(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare the revenue split under three definitions of a current sale."""
    data = Dataset(spark, data_dir)
    return current_rolling_rule_comparison(data.sends, data.invoices)


def run_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of five reports against the source sheets."""
    data = Dataset(spark, data_dir)
    pruned_sheets = (
        data.leads.select(*_LEAD_COLUMNS),
        data.invoices.select(*_INVOICE_COLUMNS),
    )
    leads, invoices = run_concurrently(
        spark, [partial(stage, sheet) for sheet in pruned_sheets]
    )
    return report_reconciliation(data.sends, leads, invoices)
