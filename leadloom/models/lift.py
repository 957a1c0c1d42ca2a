"""Estimate incremental campaign lift from observational data using matched controls.

Recipients are compared with controls who were not messaged that week and share the same history: prior purchase,
enquiry recency and recent messaging. This is exact matching on strata, so people are aggregated per stratum rather
than paired. It is not a randomised experiment: any other factor staff used to select recipients can confound the
estimate, and a person reached by two campaigns in one week counts towards both.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.analytics.attribution import purchases_by_phone
from leadloom.functions.bits import bit_mask, shift_left, shift_right
from leadloom.functions.dates import utc_date
from leadloom.functions.measures import Z_95, zero_if_null, ratio
from leadloom.functions.text import phone_id
from leadloom.operators.reshape import union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, with_columns_no_pushdown
from leadloom.periods import AS_OF
from leadloom.plans.cleaning import Dataset

# Length of the conversion window, including the week of the message. Also the lookback window for recent activity.
EFFECT_WEEKS = 4
# Weeks are indexed backwards from `as_of` and bucketed by year. For each year with a campaign, a person's history is
# three 64-bit bitmaps: one bit per week, from the conversion window after the year to the lookback window before it,
# plus a final bit for all older activity.
_WEEKS_PER_YEAR = 52
_WEEKS_AFTER = EFFECT_WEEKS - 1
_ALL_OLDER = 62
_HISTORY = ("messaged", "enquired", "bought")


def campaign_incremental_lift(
    leads: DataFrame, invoices: DataFrame, messages: DataFrame, as_of: date
) -> DataFrame:
    """Return actual, expected baseline and incremental buyers per campaign, with a 95% confidence interval.

    All metrics except `recipients` cover only `matched_recipients`, those who have matching controls.
    """

    def with_phone_and_week(
        df: DataFrame, phone: Column, date_col: Column | str
    ) -> DataFrame:
        keyed_df = with_columns_no_pushdown(
            df,
            phone=phone,
            week=F.floor(F.datediff(F.lit(as_of), date_col) / 7).cast("int"),
        )
        return keyed_df.filter(F.col("phone").isNotNull() & (F.col("week") >= 0))

    exposures = stage(
        with_phone_and_week(messages, F.col("phone"), utc_date("sent_at"))
        .groupBy("phone", "utm_key")
        .agg(F.collect_set("week").alias("weeks"), F.max("week").alias("week"))
        .withColumn("year", F.floor(F.col("week") / _WEEKS_PER_YEAR))
    )
    campaign_exposures = exposures.filter(F.col("utm_key").isNotNull())
    years = F.lit(
        [row.year for row in campaign_exposures.select("year").distinct().collect()]
    ).cast("array<bigint>")
    events = (
        exposures.withColumn("week", F.explode("weeks")),
        with_phone_and_week(leads, phone_id("lead_phone"), "lead_date"),
        with_phone_and_week(
            purchases_by_phone(invoices), F.col("phone"), "invoice_date"
        ),
    )
    masks = (
        F.when(
            _week_bit(event_type) >= 0,
            bit_mask(F.least(_week_bit(event_type), F.lit(_ALL_OLDER))),
        )
        for event_type in _HISTORY
    )
    histories = stage(
        union_by_name(
            df.select("phone", F.col("week").alias(event_type))
            for event_type, df in zip(_HISTORY, events)
        )
        .withColumn("year", F.explode(years))
        .groupBy("phone", "year")
        .agg(
            (F.count("messaged") > 0).alias("ever_messaged"),
            *(
                zero_if_null(F.bit_or(mask)).alias(event_type)
                for event_type, mask in zip(_HISTORY, masks)
            ),
        )
    )
    recipients = _with_week_features(
        lookup_join(campaign_exposures, histories, ["phone", "year"])
    )
    stratum_counts = recipients.groupBy("utm_key", "week", "stratum").agg(
        F.count("*").alias("people"), F.count_if("buys").alias("buyers")
    )
    return _estimate_lift(
        lookup_join(
            stratum_counts,
            stage(_control_rates(histories)),
            ["week", "stratum"],
            "left",
            keys_like=campaign_exposures,
        )
    )


def _week_bit(week_col: str) -> Column:
    """Return a week's bit position in the history bitmap for the row's `year`."""
    return F.col(week_col) - _WEEKS_PER_YEAR * F.col("year") + _WEEKS_AFTER


def _with_week_features(histories: DataFrame) -> DataFrame:
    """Add the `stratum`, control eligibility (`known`) and conversion outcome (`buys`) for the row's `week`."""
    bit_position = _week_bit("week")
    window_mask = (1 << EFFECT_WEEKS) - 1
    messaged, enquired, bought = (
        shift_right(F.col(event_type), bit_position + 1) for event_type in _HISTORY
    )
    covariates = (
        bought,
        enquired,
        enquired.bitwiseAND(window_mask),
        messaged.bitwiseAND(window_mask),
    )
    return histories.withColumns(
        {
            "stratum": sum(
                F.when(covariate != 0, 1 << i).otherwise(0)
                for i, covariate in enumerate(covariates)
            ),
            # Including never-messaged people who appear only through a later purchase would select on the outcome.
            "known": F.col("ever_messaged") | (enquired != 0) | (bought != 0),
            "buys": F.col("bought").bitwiseAND(
                shift_left(window_mask, bit_position - _WEEKS_AFTER)
            )
            != 0,
        }
    )


def _control_rates(histories: DataFrame) -> DataFrame:
    latest_week = _WEEKS_PER_YEAR * F.col("year")
    weekly_df = histories.withColumn(
        "week", F.explode(F.sequence(latest_week, latest_week + _WEEKS_PER_YEAR - 1))
    )
    is_unexposed = F.col("messaged").bitwiseAND(bit_mask(_week_bit("week"))) == 0
    controls = _with_week_features(weekly_df).filter(F.col("known") & is_unexposed)
    return controls.groupBy("week", "stratum").agg(
        F.count("*").alias("controls"), F.avg(F.col("buys").cast("int")).alias("rate")
    )


def _estimate_lift(strata: DataFrame) -> DataFrame:
    num_recipients = F.col("people")
    control_rate = F.col("rate")
    totals = strata.groupBy("utm_key").agg(
        F.sum(num_recipients).alias("recipients"),
        zero_if_null(F.sum(F.when(control_rate.isNotNull(), num_recipients))).alias(
            "matched_recipients"
        ),
        zero_if_null(F.sum(F.when(control_rate.isNotNull(), F.col("buyers")))).alias(
            "buyers"
        ),
        F.sum(num_recipients * control_rate).alias("expected_buyers"),
        F.sum(
            num_recipients**2 * control_rate * (1 - control_rate) / F.col("controls")
        ).alias("control_variance"),
    )
    uplift = F.col("buyers") - F.col("expected_buyers")
    # Add two buyers and two non-buyers (Agresti-Coull) to avoid zero variance for a campaign with no buyers.
    adjusted_rate = (F.col("buyers") + 2) / (F.col("matched_recipients") + 4)
    margin = Z_95 * F.sqrt(
        F.col("matched_recipients") * adjusted_rate * (1 - adjusted_rate)
        + F.col("control_variance")
    )
    return totals.withColumns(
        {
            "incremental_buyers": uplift,
            "incremental_low": uplift - margin,
            "incremental_high": uplift + margin,
            "lift": ratio(uplift, "expected_buyers"),
        }
    ).drop("control_variance")


def run_campaign_incremental_lift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each campaign's incremental buyers against matched controls who weren't messaged."""
    data = Dataset(spark, data_dir)
    return campaign_incremental_lift(data.leads, data.invoices, data.messages, as_of)
