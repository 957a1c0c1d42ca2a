"""Marketing mix model and budget allocation for next month.

A channel's weekly leads are modelled as a baseline plus `ceiling * x / (x + half_saturation)`, where x is its spend
after geometric adstock (functional forms from Jin et al., "Bayesian methods for media mix modeling", 2017). CRM tags
attribute each lead to a channel, so each channel is fitted against its own leads.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.channels import CHANNELS, send_channel
from leadloom.functions.dates import month_start
from leadloom.functions.measures import zero_if_null, ratio
from leadloom.operators.reshape import union_by_name, top_n_per_group
from leadloom.operators.staging import stage
from leadloom.operators.tally import aggregate_activity
from leadloom.periods import AS_OF
from leadloom.plans.activity import all_activity, filter_dated_with_channel
from leadloom.plans.cleaning import Dataset

# Parameter grid: the fraction of an effect retained after a week, and half saturation in units of mean weekly spend.
ADSTOCK_DECAY_RATES = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
SATURATIONS = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
# Number of weeks averaged to get the current spend level.
RECENT_WEEKS = 13
# Half-life of the recency weights used in the fit.
HALF_LIFE_WEEKS = 52


def weekly_channel_results(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate spend, leads and revenue per channel for every week since its first spend. Week 0 ends on `as_of`."""

    def weeks_ago(date_col: str) -> Column:
        return F.floor(F.datediff(F.lit(as_of), date_col) / 7).alias("weeks_ago")

    channel_spend = sends.select(
        send_channel().alias("channel"),
        weeks_ago("sent_date"),
        F.col("cost").alias("spend"),
    )
    week_spine = (
        channel_spend.filter(
            F.col("channel").isNotNull()
            & (F.col("weeks_ago") >= 0)
            & (F.col("spend") > 0)
        )
        .groupBy("channel")
        .agg(
            F.explode(F.sequence(F.lit(0), F.max("weeks_ago"))).alias("weeks_ago"),
            F.lit(True).alias("live"),
        )
    )
    activity = filter_dated_with_channel(all_activity(leads, invoices)).select(
        "*", weeks_ago("day")
    )
    metrics = (
        F.greatest(F.sum(name), F.lit(0)).alias(name)
        for name in ("spend", "lead", "revenue")
    )
    grouped = union_by_name(
        [
            week_spine,
            channel_spend,
            aggregate_activity(activity, ["channel", "weeks_ago"]),
        ]
    ).groupBy("channel", "weeks_ago")
    return (
        grouped.agg(F.max("live").alias("live"), *metrics).filter("live").drop("live")
    )


def fit_response_curves(weekly_df: DataFrame) -> DataFrame:
    """Grid-search each channel's response curve over all its weeks, using weighted least squares per grid point."""
    grid = (
        _with_adstock(
            weekly_df.withColumn(
                "carry_over", F.explode(F.lit(list(ADSTOCK_DECAY_RATES)))
            )
        )
        .withColumn(
            "usual_spend",
            F.avg(F.nullifzero("spend")).over(Window.partitionBy("channel")),
        )
        .filter(F.col("usual_spend") > 0)
        .withColumn("saturation", F.explode(F.lit(list(SATURATIONS))))
        .withColumn("half_saturation", F.col("saturation") * F.col("usual_spend"))
    )
    grid_keys = ["channel", "carry_over", "half_saturation"]
    weight = F.pow(0.5, F.col("weeks_ago") / HALF_LIFE_WEEKS)
    variables = {
        "response": _apply_saturation(F.col("carried")),
        "leads": F.col("lead"),
    }
    window = Window.partitionBy(*grid_keys)
    means = {
        f"mean_{name}": F.sum(weight * value).over(window) / F.sum(weight).over(window)
        for name, value in variables.items()
    }
    x, y = (value - F.col(f"mean_{name}") for name, value in variables.items())
    xx, xy, yy = (F.sum(weight * a * b) for a, b in ((x, x), (x, y), (y, y)))
    has_variance = (F.min("lead") < F.max("lead")) & (
        F.min("carried") < F.max("carried")
    )
    fits = (
        grid.withColumns(means)
        .groupBy(*grid_keys, *means)
        .agg(
            F.when(has_variance, ratio(xy, xx)).alias("ceiling"),
            F.when(has_variance, ratio(xy * xy, xx * yy)).alias("r_squared"),
            zero_if_null(
                ratio(F.sum(weight * F.col("revenue")), F.sum(weight * F.col("lead")))
            ).alias("revenue_per_lead"),
            F.avg(F.when(F.col("weeks_ago") < RECENT_WEEKS, F.col("spend"))).alias(
                "weekly_spend"
            ),
        )
        .withColumn(
            "base", F.col("mean_leads") - F.col("ceiling") * F.col("mean_response")
        )
    )
    is_responsive = F.coalesce(F.col("ceiling") > 0, F.lit(False))
    order_by = [
        ~is_responsive,
        F.col("base") < 0,
        F.desc("r_squared"),
        "carry_over",
        "half_saturation",
    ]
    return top_n_per_group(fits, ["channel"], order_by, 1, "choice").withColumns(
        {
            "base": F.when(is_responsive, F.col("base")).otherwise(F.col("mean_leads")),
            "ceiling": F.when(is_responsive, F.col("ceiling")).otherwise(0.0),
        }
    )


def compute_holdout_errors(
    weekly_df: DataFrame, holdout_weeks: int = RECENT_WEEKS
) -> DataFrame:
    """Hold out the latest weeks and return each channel's mean absolute error for the model and a mean baseline."""
    is_holdout = F.col("weeks_ago") < holdout_weeks
    eval_df = _with_adstock(
        weekly_df.join(
            stage(fit_response_curves(weekly_df.filter(~is_holdout))), "channel"
        )
    )
    predictions = {
        "model": F.col("base") + F.col("ceiling") * _apply_saturation(F.col("carried")),
        "mean": F.col("mean_leads"),
    }
    errors = (
        F.avg(F.abs(prediction - F.col("lead"))).alias(f"error_of_{name}")
        for name, prediction in predictions.items()
    )
    return eval_df.filter(is_holdout).groupBy("channel").agg(*errors)


def _with_adstock(weekly_df: DataFrame) -> DataFrame:
    """Add `carried`, the geometric adstock of spend at the row's `carry_over` rate.

    Each iteration doubles the lookback window, until the weight of older weeks falls below machine epsilon.
    """
    window = Window.partitionBy("channel", "carry_over").orderBy(F.desc("weeks_ago"))
    weekly_df = weekly_df.withColumn(
        "carried", (1 - F.col("carry_over")) * F.col("spend")
    )
    lag_weeks = 1
    while max(ADSTOCK_DECAY_RATES) ** lag_weeks > np.finfo(float).eps:
        lagged_adstock = F.pow("carry_over", lag_weeks) * F.lag(
            "carried", lag_weeks, 0.0
        ).over(window)
        weekly_df = weekly_df.withColumn("carried", F.col("carried") + lagged_adstock)
        lag_weeks = 2 * lag_weeks
    return weekly_df


def _apply_saturation(spend: Column) -> Column:
    return spend / (spend + F.col("half_saturation"))


def channel_budget_plan(
    curves: DataFrame, as_of: date, max_shift: float = 0.3
) -> DataFrame:
    """Allocate next month's spend across channels to maximise revenue at the current total budget.

    Each channel changes by at most a `max_shift` fraction of its spend, since the curves extrapolate poorly.
    """
    curves = stage(curves)
    # Safe to collect: one row per report channel.
    max_revenue = np.zeros(len(CHANNELS))
    half_saturation = np.ones(len(CHANNELS))
    current_spend = np.zeros(len(CHANNELS))
    for row in curves.collect():
        i = CHANNELS.index(row.channel)
        max_revenue[i], half_saturation[i], current_spend[i] = (
            row.ceiling * row.revenue_per_lead,
            row.half_saturation,
            row.weekly_spend,
        )
    allocation = _optimise_allocation(
        max_revenue,
        half_saturation,
        current_spend * (1 - max_shift),
        current_spend * (1 + max_shift),
        current_spend.sum(),
    )

    month = month_start(as_of, 1)
    num_weeks = (month_start(month, 1) - month).days / 7
    planned_spend = F.element_at(
        F.lit(allocation),
        F.array_position(F.lit(list(CHANNELS)), F.col("channel")).cast("int"),
    )
    planned_leads, current_leads = (
        num_weeks * (F.col("base") + F.col("ceiling") * _apply_saturation(spend))
        for spend in (planned_spend, F.col("weekly_spend"))
    )
    slope = (
        F.col("ceiling")
        * F.col("half_saturation")
        / (planned_spend + F.col("half_saturation")) ** 2
    )
    return curves.select(
        F.lit(month).alias("plan_month"),
        "channel",
        "carry_over",
        F.col("half_saturation").alias("half_saturation_weekly_spend"),
        "r_squared",
        "revenue_per_lead",
        (num_weeks * F.col("weekly_spend")).alias("current_spend"),
        (num_weeks * planned_spend).alias("planned_spend"),
        planned_leads.alias("expected_leads"),
        (planned_leads * F.col("revenue_per_lead")).alias("expected_revenue"),
        ((planned_leads - current_leads) * F.col("revenue_per_lead")).alias(
            "revenue_gain"
        ),
        (slope * F.col("revenue_per_lead")).alias("marginal_roas"),
    )


def _optimise_allocation(
    max_revenue: np.ndarray,
    half_saturation: np.ndarray,
    min_spend: np.ndarray,
    max_spend: np.ndarray,
    budget: float,
) -> np.ndarray:
    """Return the bounded spends x that total `budget` and maximise sum(max_revenue * x / (x + half_saturation)).

    The curves are concave, so at the optimum all channels not at a bound share the same slope, found by bisection.
    """

    def allocate_at_slope(slope: float) -> np.ndarray:
        return np.clip(
            np.sqrt(max_revenue * half_saturation / slope) - half_saturation,
            min_spend,
            max_spend,
        )

    low = 0.0
    high = (max_revenue / half_saturation).max() + 1
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if allocate_at_slope(mid).sum() > budget else (low, mid)
    allocation = allocate_at_slope(high)
    # Budget left over once the responsive channels reach their caps goes to the others, in proportion to headroom.
    headroom = max_spend - allocation
    return (
        allocation + headroom * (budget - allocation.sum()) / headroom.sum()
        if headroom.any()
        else allocation
    )


def run_channel_budget_plan(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend next month's budget allocation across channels."""
    return channel_budget_plan(
        fit_response_curves(
            weekly_channel_results(*Dataset(spark, data_dir).sheets, as_of)
        ),
        as_of,
    )
