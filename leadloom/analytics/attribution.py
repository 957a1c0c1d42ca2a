"""Attribution models that credit leads, sales and revenue without double counting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import utc_date
from leadloom.functions.measures import money_sum, zero_if_null, sum_where
from leadloom.functions.text import phone_id
from leadloom.operators.asof import as_of_join
from leadloom.operators.reshape import union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.operators.tally import aggregate_activity
from leadloom.plans.activity import all_activity, filter_dated_with_key, purchases
from leadloom.plans.campaign import RESULT_METRICS
from leadloom.plans.cleaning import Dataset, deduplicate_messages, filter_known_phones

LOOKBACK_DAYS = 30
HALF_LIFE_DAYS = 7


def latest_send_attribution(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate results per UTM key and send date, covering activity from that date until the key's next send."""
    send_keys = ["utm_key", "sent_date"]
    valid_sends = sends.filter(F.col("sent") > 0).dropna(subset=send_keys)
    activity = all_activity(leads, invoices)
    attributed = as_of_join(
        filter_dated_with_key(activity),
        valid_sends,
        ["utm_key"],
        "day",
        "sent_date",
        keys_like=activity,
    )
    next_sent_date = F.lead("sent_date").over(
        Window.partitionBy("utm_key").orderBy("sent_date")
    )
    daily_sends = valid_sends.groupBy(*send_keys).agg(
        next_sent_date.alias("next_sent_date"),
        F.sum("sent").alias("sent"),
        money_sum("cost").alias("cost"),
    )
    return daily_sends.join(
        aggregate_activity(attributed, send_keys), send_keys, "left"
    ).fillna(0, RESULT_METRICS)


def purchases_by_phone(invoices: DataFrame) -> DataFrame:
    """Return purchases that have an invoice date and a valid buyer `phone`."""
    purchase_lines = with_columns_no_pushdown(
        purchases(invoices),
        phone=phone_id("lead_phone"),
        invoice_date=F.col("invoice_date"),
    )
    return purchase_lines.dropna(subset=["phone", "invoice_date"])


def multi_touch_attribution(
    invoices: DataFrame,
    messages: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute first-touch, last-touch, linear and time-decay revenue per campaign, using read messages as touchpoints.

    Individual purchases are never joined to individual messages. Both are pre-aggregated by phone and day. Revenue is
    attributed to the touchpoint days in each lookback window, then distributed across each day's campaigns.
    """
    daily_purchases = (
        purchases_by_phone(invoices)
        .groupBy("phone", "invoice_date")
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    touchpoints = _aggregate_touchpoints(messages, daily_purchases, lookback_days)
    daily_touchpoints = touchpoints.groupBy("phone", "day").agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("day_first"),
        F.max("last").alias("day_last"),
    )
    attributed = touchpoints.join(
        _compute_daily_credit(
            daily_purchases, daily_touchpoints, lookback_days, half_life_days
        ),
        ["phone", "day"],
    )
    return attributed.groupBy("utm_key").agg(
        F.sum(F.col("messages") * F.col("purchases")).alias("touches"),
        zero_if_null(
            sum_where(F.col("first") == F.col("day_first"), "first_credit")
        ).alias("first_touch_revenue"),
        zero_if_null(
            sum_where(F.col("last") == F.col("day_last"), "last_credit")
        ).alias("last_touch_revenue"),
        F.sum(F.col("messages") * F.col("linear_credit")).alias("linear_revenue"),
        F.sum(F.col("messages") * F.col("decay_credit")).alias("time_decay_revenue"),
    )


def _aggregate_touchpoints(
    messages: DataFrame, daily_purchases: DataFrame, lookback_days: int
) -> DataFrame:
    """Aggregate read messages by buyer, day and campaign. Most precede no purchase and are filtered out early."""
    lookback_ranges = daily_purchases.groupBy("phone").agg(
        F.date_sub(F.min("invoice_date"), lookback_days).alias("since"),
        F.max("invoice_date").alias("until"),
    )
    read_messages = filter_known_phones(
        messages.dropna(subset=["read_at", "sent_at"])
    ).withColumn("day", utc_date("sent_at"))
    in_range = F.col("day").between(F.col("since"), F.col("until"))
    candidates = lookup_join(
        read_messages, lookback_ranges, ["phone"], keys_like=messages
    ).filter(in_range)
    sort_key = F.struct("sent_at", "message_id")
    return (
        deduplicate_messages(candidates, "phone", "day", "utm_key", "sent_at")
        .groupBy("phone", "day", "utm_key")
        .agg(
            F.count("*").alias("messages"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )


def _compute_daily_credit(
    daily_purchases: DataFrame,
    daily_touchpoints: DataFrame,
    lookback_days: int,
    half_life_days: float,
) -> DataFrame:
    """Compute first-touch, last-touch and per-message (linear and time-decay) credit per phone and touchpoint day."""

    def date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (lookback_days + 1))

    # Buckets are as wide as the lookback window, so a purchase's touchpoints fall in its bucket or the previous one.
    purchase_bucket = date_bucket("invoice_date")
    age_days = F.datediff("invoice_date", "day")
    amount = F.col("amount")
    joined = (
        daily_purchases.withColumn(
            "period", F.explode(F.array(purchase_bucket - 1, purchase_bucket))
        )
        .join(
            daily_touchpoints.withColumn("period", date_bucket("day")),
            ["phone", "period"],
        )
        .filter(age_days.between(0, lookback_days))
    )
    purchase_window = Window.partitionBy("phone", "invoice_date")
    decay_weight = F.pow(0.5, age_days / half_life_days)
    credit_exprs = {
        "first_credit": F.when(
            age_days == F.max(age_days).over(purchase_window), amount
        ),
        "last_credit": F.when(
            age_days == F.min(age_days).over(purchase_window), amount
        ),
        "linear_credit": amount / F.sum("messages").over(purchase_window),
        "decay_credit": amount
        * decay_weight
        / F.sum(decay_weight * F.col("messages")).over(purchase_window),
    }
    return (
        joined.withColumns(credit_exprs)
        .groupBy("phone", "day", "day_first", "day_last")
        .agg(*(F.sum(name).alias(name) for name in ("purchases", *credit_exprs)))
    )


def contact_funnel(
    leads: DataFrame, invoices: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count contacts per campaign at each step of the ordered funnel: messaged, read, enquired, purchased."""
    contact_keys = ["utm_key", "phone"]

    def filter_valid_contacts(df: DataFrame, phone_col: str) -> DataFrame:
        return with_columns_no_pushdown(
            df, utm_key=F.col("utm_key"), phone=phone_id(phone_col)
        ).dropna(subset=contact_keys)

    recipients = (
        filter_valid_contacts(messages, "recipient_phone")
        .groupBy(*contact_keys)
        .agg(utc_date(F.min("read_at")).alias("read_on"))
    )
    enquiries = filter_valid_contacts(leads, "lead_phone").select(
        *contact_keys, "lead_date"
    )
    purchase_lines = filter_valid_contacts(purchases(invoices), "lead_phone").select(
        *contact_keys, "invoice_date"
    )
    responses = (
        union_by_name([enquiries, purchase_lines])
        .groupBy(*contact_keys)
        .agg(
            F.collect_set("lead_date").alias("lead_days"),
            F.max("invoice_date").alias("last_bought_on"),
        )
    )
    enquired_on = F.array_min(
        F.filter("lead_days", lambda day: day >= F.col("read_on"))
    )
    contacts = recipients.join(responses, contact_keys, "left").withColumn(
        "enquired_on", enquired_on
    )
    return contacts.groupBy("utm_key").agg(
        F.count("*").alias("recipients"),
        F.count("read_on").alias("readers"),
        F.count("enquired_on").alias("enquirers"),
        F.count_if(F.col("last_bought_on") >= F.col("enquired_on")).alias("buyers"),
    )


def run_latest_send_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lead and sale to the latest preceding send of its campaign."""
    return latest_send_attribution(*Dataset(spark, data_dir).sheets)


def run_multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the campaigns whose messages the buyer read, using a 30-day lookback window."""
    dataset = Dataset(spark, data_dir)
    return multi_touch_attribution(dataset.invoices, dataset.messages)


def run_contact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message, read, lead and purchase funnel for each campaign."""
    dataset = Dataset(spark, data_dir)
    return contact_funnel(dataset.leads, dataset.invoices, dataset.messages)
