"""Forecast daily leads per channel from lead history and the calendar of planned sends."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.buckets import WEEKDAYS
from leadloom.functions.channels import CHANNELS, send_channel
from leadloom.functions.dates import month_start
from leadloom.functions.measures import zero_if_null
from leadloom.operators.gram import gram_matrix
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import stage
from leadloom.plans.activity import filter_dated_with_channel, lead_activity
from leadloom.plans.cleaning import Dataset

# Half-life of the recency weights used in the fit.
HALF_LIFE_DAYS = 180
# Lag windows, in days after a send. Each window has its own coefficients.
RESPONSE_SPANS = ((0, 0), (1, 1), (2, 7), (8, 30))
# Volume features: send count, sum of sqrt(size) and sum of size. Together they model diminishing returns.
_VOLUME_EXPONENTS = {"sends": 0.0, "root_size": 0.5, "size": 1.0}
_NUM_PREDICTORS = len(RESPONSE_SPANS) * len(_VOLUME_EXPONENTS) + len(WEEKDAYS)


def daily_lead_forecast(sends: DataFrame, leads: DataFrame, month: date) -> DataFrame:
    """Return forecast and actual leads per channel for each day of a month, training only on earlier leads.

    Each channel is modelled as a day-of-week baseline plus the response to recent sends, with non-negative weights.
    """
    first_day = month_start(month)
    last_day = month_start(month, 1) - timedelta(days=1)
    daily_df = stage(
        _build_daily_series(sends, leads, first_day, last_day).select(
            "channel", "day", "actual", _predictors()
        )
    )

    # Each channel has its own block of the Gram matrix, so one pass yields the normal equations for all channels.
    block_size = _NUM_PREDICTORS + 1
    channel_index = (
        F.array_position(F.lit(list(CHANNELS)), F.col("channel")) - 1
    ).cast("int")
    sqrt_weight = F.pow(0.5, F.datediff(F.lit(first_day), "day") / (2 * HALF_LIFE_DAYS))
    gram = gram_matrix(
        daily_df.filter(F.col("day") < first_day),
        F.sequence(
            channel_index * block_size, channel_index * block_size + _NUM_PREDICTORS
        ),
        F.transform(
            F.array_append("predictors", F.col("actual").cast("double")),
            lambda value: value * sqrt_weight,
        ),
        block_size * len(CHANNELS),
    )
    blocks = (
        gram[start : start + block_size, start : start + block_size]
        for start in range(0, len(gram), block_size)
    )
    weights = F.get(
        F.array(*(F.lit(_fit_non_negative_weights(block)) for block in blocks)),
        channel_index,
    )
    forecast = F.aggregate(
        F.zip_with("predictors", weights, lambda x, w: x * w),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return daily_df.filter(F.col("day") >= first_day).select(
        "channel",
        F.col("day").alias("forecast_date"),
        "actual",
        forecast.alias("forecast"),
    )


def _build_daily_series(
    sends: DataFrame, leads: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return zero-filled daily leads and send volumes, from a channel's first lead before `first_day` to `last_day`."""
    grouped_leads = filter_dated_with_channel(lead_activity(leads)).groupBy(
        "channel", "day"
    )
    grouped_sends = sends.filter(F.col("sent") > 0).groupBy(
        send_channel().alias("channel"), F.col("sent_date").alias("day")
    )
    daily_metrics = stage(
        union_by_name(
            [
                grouped_leads.agg(F.count_distinct("lead_id").alias("actual")),
                grouped_sends.agg(
                    *(
                        F.sum(F.pow("sent", power)).alias(name)
                        for name, power in _VOLUME_EXPONENTS.items()
                    )
                ),
            ]
        )
    )
    date_spine = (
        daily_metrics.filter(F.col("actual").isNotNull() & (F.col("day") < first_day))
        .groupBy("channel")
        .agg(F.explode(F.sequence(F.min("day"), F.lit(last_day))).alias("day"))
    )
    sums = (
        zero_if_null(F.sum(name)).alias(name) for name in ("actual", *_VOLUME_EXPONENTS)
    )
    return (
        date_spine.join(daily_metrics, ["channel", "day"], "left")
        .groupBy("channel", "day")
        .agg(*sums)
    )


def _predictors() -> Column:
    window = Window.partitionBy("channel").orderBy("day")
    lagged_volumes = (
        zero_if_null(F.sum(name).over(window.rowsBetween(-max_lag, -min_lag)))
        for name in _VOLUME_EXPONENTS
        for min_lag, max_lag in RESPONSE_SPANS
    )
    weekday_indicators = (
        (F.weekday("day") == weekday).cast("double") for weekday in range(len(WEEKDAYS))
    )
    return F.array(*lagged_volumes, *weekday_indicators).alias("predictors")


def _fit_non_negative_weights(gram: np.ndarray) -> np.ndarray:
    """Regress the last column on the others by least squares.

    Drops the predictor with the most negative weight and refits until all weights are non-negative.
    """
    scale = np.sqrt(gram.diagonal()[:-1])
    active = scale > 0
    while True:
        weights = np.zeros(len(active))
        scaled_gram = gram[:-1, :-1][np.ix_(active, active)] / np.outer(
            scale[active], scale[active]
        )
        weights[active] = np.linalg.solve(
            scaled_gram + 1e-6 * np.eye(active.sum()),
            gram[:-1, -1][active] / scale[active],
        )
        if weights.min() >= 0:
            return weights / np.where(active, scale, 1)
        active[weights.argmin()] = False


def run_daily_lead_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast a month's daily leads per channel from earlier leads and the send calendar."""
    data = Dataset(spark, data_dir)
    return daily_lead_forecast(data.sends, data.leads, month)
