"""Channel KPI trends: period-over-period comparisons and rolling windows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_number
from leadloom.functions.measures import money_sum, zero_if_null, ratio, sum_where
from leadloom.operators.tally import ID_METRICS
from leadloom.periods import AS_OF
from leadloom.plans.activity import all_activity, filter_dated_with_channel
from leadloom.plans.cleaning import Dataset
from leadloom.plans.monthly import monthly_results


def _lag_months(metric: Column | str, months: int) -> Column:
    # A range frame matches the exact month; lag would return an older one if a month is missing.
    month_window = Window.partitionBy("crm_channel").orderBy(month_number("crm_month"))
    return F.sum(metric).over(month_window.rangeBetween(-months, -months))


def monthly_kpi_trend(results: DataFrame) -> DataFrame:
    """Compute growth, year-to-date revenue and channel share from `monthly_results` or the stored channel report."""
    ytd_window = Window.partitionBy("crm_channel", F.year("crm_month")).orderBy(
        "crm_month"
    )
    return results.fillna(0, "revenue").select(
        "crm_month",
        "crm_channel",
        "lead",
        "revenue",
        ratio("lead", _lag_months("lead", 1)).alias("lead_vs_last_month"),
        ratio("revenue", _lag_months("revenue", 1)).alias("revenue_vs_last_month"),
        ratio("revenue", _lag_months("revenue", 12)).alias("revenue_vs_last_year"),
        money_sum("revenue", ytd_window).alias("ytd_revenue"),
        ratio("revenue", money_sum("revenue", Window.partitionBy("crm_month"))).alias(
            "revenue_share"
        ),
    )


def revenue_change_factors(results: DataFrame) -> DataFrame:
    """Decompose each channel's month-over-month revenue change into leads, conversion and order value.

    Revenue is the product of the three. Each contribution is the factor's Shapley value (its marginal effect averaged
    over all orderings), so they sum to the total change. They are null if either month has no leads or no sales.
    """
    factors = {
        "leads": F.col("lead"),
        "conversion": ratio("sale", "lead"),
        "order_value": ratio("revenue", "sale"),
    }
    pairs = {name: (_lag_months(curr, 1), curr) for name, curr in factors.items()}

    def compute_shapley_value(name: str) -> Column:
        prev, curr = pairs[name]
        (a_prev, a_curr), (b_prev, b_curr) = (
            pair for other, pair in pairs.items() if other != name
        )
        return (
            (curr - prev)
            * (
                2 * a_prev * b_prev
                + a_prev * b_curr
                + a_curr * b_prev
                + 2 * a_curr * b_curr
            )
            / 6
        )

    change = (F.col("revenue") - _lag_months("revenue", 1)).alias("revenue_change")
    contributions = (
        compute_shapley_value(name).alias(f"from_{name}") for name in factors
    )
    decomposed = results.fillna(0, "revenue").select(
        "crm_month", "crm_channel", "revenue", change, *contributions
    )
    return decomposed.filter(F.col("revenue_change").isNotNull())


def trailing_kpi(
    leads: DataFrame, invoices: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compute exact distinct lead and sale counts, and revenue, per channel over a rolling window ending on each day.

    Each occurrence of a lead or sale counts until its next occurrence, capped at the window length. This avoids
    exploding every row into every window that contains it: only the aggregates per day and span are exploded.
    """
    occurrences = (
        filter_dated_with_channel(all_activity(leads, invoices))
        .filter(F.col("day") <= as_of)
        .groupBy("channel", *ID_METRICS, "day")
        .agg(F.sum("amount").alias("amount"))
    )
    next_day = F.lead("day").over(
        Window.partitionBy("channel", *ID_METRICS).orderBy("day")
    )
    spans = (
        occurrences.withColumn(
            "span", F.least(F.datediff(next_day, "day"), F.lit(days))
        )
        .groupBy("channel", "day", "span")
        .agg(
            F.count("lead_id").alias("lead"),
            F.count("sale_key").alias("sale"),
            F.sum("amount").alias("amount"),
        )
    )
    in_span = F.col("offset") < F.col("span")
    return (
        spans.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "offset").alias("window_end"), "channel")
        .agg(
            *(
                zero_if_null(sum_where(in_span, metric)).alias(metric)
                for metric in ("lead", "sale")
            ),
            zero_if_null(money_sum("amount")).alias("revenue"),
        )
        .filter(F.col("window_end") <= as_of)
        .withColumn("lead_to_sale", ratio("sale", "lead"))
    )


def _monthly_results(data: Dataset) -> DataFrame:
    return monthly_results(
        filter_dated_with_channel(all_activity(data.leads, data.invoices))
    )


def run_monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel KPIs month over month, year over year and across channels."""
    return monthly_kpi_trend(_monthly_results(Dataset(spark, data_dir)))


def run_revenue_change_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each channel's monthly revenue change into leads, conversion and order value."""
    return revenue_change_factors(_monthly_results(Dataset(spark, data_dir)))


def run_trailing_30_day_kpi(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report leads, sales and revenue per channel over a rolling 30-day window."""
    data = Dataset(spark, data_dir)
    return trailing_kpi(data.leads, data.invoices, as_of, days=30)
