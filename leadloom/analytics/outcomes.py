"""Lead conversion outcomes. Unlike the campaign reports, these join leads to their invoices on lead number."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.channels import OTHER_CHANNEL, crm_channel
from leadloom.functions.dates import month_number, month_of
from leadloom.functions.measures import money_sum, zero_if_null
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.periods import AS_OF
from leadloom.plans.activity import purchases
from leadloom.plans.cleaning import Dataset


def min_on_first_lead_date(value: Column | str) -> Column:
    """Aggregate to the minimum non-null value among a lead's rows with the earliest `lead_date`."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(
        F.struct("lead_date", value.isNull().alias("missing"), value.alias("value"))
    )["value"]


def lead_outcomes(
    leads: DataFrame, invoices: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per dated lead number, with purchases on or after its first date and any `extra_aggs`."""
    prepared_leads = with_columns_no_pushdown(
        leads,
        lead_date=F.col("lead_date"),
        utm_key=F.col("utm_key"),
        channel=crm_channel(),
    )
    unique_leads = (
        prepared_leads.dropna(subset=["lead_number", "lead_date"])
        .groupBy("lead_number")
        .agg(
            F.min("lead_date").alias("lead_date"),
            min_on_first_lead_date("utm_key").alias("utm_key"),
            F.coalesce(min_on_first_lead_date("channel"), F.lit(OTHER_CHANNEL)).alias(
                "channel"
            ),
            *extra_aggs,
        )
    )
    eligible_days = F.filter(
        "purchase_days", lambda day: day["invoice_date"] >= F.col("lead_date")
    )
    joined = unique_leads.join(
        _aggregate_daily_purchases(invoices), "lead_number", "left"
    ).withColumn("days", eligible_days)
    first_sale_date = F.array_min("days.invoice_date")

    def sum_metric(metric: str, data_type: str) -> Column:
        return zero_if_null(
            F.aggregate(
                f"days.{metric}", F.lit(0).cast(data_type), lambda acc, x: acc + x
            )
        ).alias(metric)

    return joined.select(
        *unique_leads.columns,
        first_sale_date.alias("first_sale_date"),
        F.datediff(first_sale_date, "lead_date").alias("days_to_sale"),
        sum_metric("sale", "bigint"),
        sum_metric("revenue", "double"),
    )


def _aggregate_daily_purchases(invoices: DataFrame) -> DataFrame:
    """Collect daily purchase totals per lead number, so the array size is bounded by days rather than invoice lines.

    Each sale is counted on its last invoice date, so summing from any date gives the distinct sales since that date.
    """
    sale_days = (
        purchases(invoices.filter(F.col("lead_number").isNotNull()))
        .groupBy("lead_number", "sale_key", "invoice_date")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "last_day",
            F.max("invoice_date").over(Window.partitionBy("lead_number", "sale_key")),
        )
    )
    daily_totals = sale_days.groupBy("lead_number", "invoice_date").agg(
        F.count(
            F.when(F.col("invoice_date") == F.col("last_day"), F.col("sale_key"))
        ).alias("sale"),
        money_sum("amount").alias("revenue"),
    )
    entry = F.struct("invoice_date", "sale", "revenue")
    return daily_totals.groupBy("lead_number").agg(
        F.collect_list(entry).alias("purchase_days")
    )


def lead_cohort_conversion(outcomes: DataFrame, as_of: date) -> DataFrame:
    """Compute conversion per monthly lead cohort and channel, for every month up to `as_of`."""
    cohort_keys = ["cohort_month", "channel"]
    months_to_sale = month_number("first_sale_date") - month_number("lead_date")
    # Unconverted leads have a null converted_in and only count toward the cohort size.
    counts = (
        outcomes.filter(F.col("lead_date") <= as_of)
        .groupBy(
            month_of("lead_date").alias("cohort_month"),
            "channel",
            F.when(F.col("first_sale_date") <= as_of, months_to_sale).alias(
                "converted_in"
            ),
        )
        .count()
    )
    cohort_age = month_number(F.lit(as_of)) - month_number("cohort_month")
    exploded = counts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), cohort_age))
    )

    def count_leads_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("count"))))

    cohorts = exploded.groupBy(*cohort_keys, "months_since").agg(
        F.sum("count").alias("cohort_leads"),
        count_leads_where(F.col("converted_in") == F.col("months_since")).alias(
            "converted"
        ),
        count_leads_where(F.col("converted_in") <= F.col("months_since")).alias(
            "cumulative_converted"
        ),
    )
    return cohorts.withColumn(
        "conversion_rate", F.col("cumulative_converted") / F.col("cohort_leads")
    )


def conversion_survival_curve(outcomes: DataFrame, as_of: date) -> DataFrame:
    """Estimate cumulative conversion probability by day (Kaplan-Meier). Unconverted leads are censored at `as_of`."""
    is_converted = F.coalesce(F.col("first_sale_date") <= as_of, F.lit(False))
    duration = F.when(is_converted, F.col("days_to_sale")).otherwise(
        F.datediff(F.lit(as_of), "lead_date")
    )
    day_window = Window.partitionBy("channel").orderBy("days")
    exit_count = F.col("converted") + F.col("censored")
    event_table = (
        outcomes.filter(F.col("lead_date") <= as_of)
        .groupBy("channel", duration.alias("days"))
        .agg(
            F.count_if(is_converted).alias("converted"),
            F.count_if(~is_converted).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(exit_count).over(
                Window.partitionBy("channel").orderBy(F.desc("days"))
            ),
        )
    )
    survival_prob = F.product(1 - F.col("converted") / F.col("at_risk")).over(
        day_window
    )
    return event_table.select(
        "channel",
        "days",
        "at_risk",
        "converted",
        "censored",
        (1 - survival_prob).alias("conversion_probability"),
    )


def run_lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lead's first sale date, time to sale and revenue."""
    data = Dataset(spark, data_dir)
    return lead_outcomes(data.leads, data.invoices)


def run_lead_cohort_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report same-month and delayed conversion for each monthly lead cohort."""
    return lead_cohort_conversion(run_lead_outcomes(spark, data_dir), as_of)


def run_conversion_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the cumulative conversion probability per channel by lead age in days."""
    return conversion_survival_curve(run_lead_outcomes(spark, data_dir), as_of)
