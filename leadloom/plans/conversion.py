"""Conversion curve: a master campaign's sales by lag in days from lead to invoice.

The report is defined as a many-to-many join of leads and invoice lines on campaign key, which is quadratic for a
large campaign. That join is never materialised. Only the distinct lead dates matter, so they are encoded as a bitmap
of a few words per key. Shifting the bitmap by an invoice's date gives all of its conversion lags at once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.bits import WORD_SIZE, add_bitmap_offset, bit_mask, word_index
from leadloom.functions.measures import ratio
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage
from leadloom.operators.tally import aggregate_per_bit
from leadloom.plans.activity import (
    filter_dated_with_key,
    invoice_activity,
    lead_activity,
)
from leadloom.plans.campaign import campaigns
from leadloom.plans.cleaning import Dataset
from leadloom.storage.warehouse import Warehouse

_MASTER_CAMPAIGN_COLUMN = "master_campaign_name"
_DAY_0, _DAY_1 = 0b01, 0b10


def conversion_curve(
    described: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count distinct sales per master campaign and lag, with the cumulative conversion rate over its leads.

    Lags below one day are clamped to 1. A sale counts once per distinct lag from the leads of its key, so the rate
    can exceed 1. Keys without a master campaign form one group with a null rate. `described` has one row per key.
    """
    master_lookup = described.select("utm_key", _MASTER_CAMPAIGN_COLUMN).dropna()
    dated_leads = stage(
        filter_dated_with_key(lead_activity(leads)).select("utm_key", "day", "lead_id")
    )
    negated_day = -F.unix_date("day")
    lead_date_bitmaps = (
        dated_leads.groupBy("utm_key", word_index(negated_day).alias("word"))
        .agg(F.bit_or(bit_mask(negated_day)).alias("bits"))
        .join(master_lookup, "utm_key", "left")
    )
    invoice_lines = lookup_join(
        filter_dated_with_key(invoice_activity(invoices)),
        lead_date_bitmaps,
        ["utm_key"],
        keys_like=invoices,
    )
    lag_bitmaps = invoice_lines.select(
        _MASTER_CAMPAIGN_COLUMN,
        "sale_key",
        add_bitmap_offset(F.col("word"), F.col("bits"), F.unix_date("day")),
    )

    leads_with_master = lookup_join(
        dated_leads, master_lookup, ["utm_key"], keys_like=leads
    )
    lead_totals = leads_with_master.groupBy(_MASTER_CAMPAIGN_COLUMN).agg(
        F.count_distinct("lead_id").alias("master_leads")
    )
    lag_days = F.col("word") * WORD_SIZE + F.col("position")
    running_total = F.sum("conversions").over(
        Window.partitionBy(_MASTER_CAMPAIGN_COLUMN).orderBy("conversion_days")
    )
    return (
        aggregate_per_bit(
            _clamp_gaps_to_min_one_day(lag_bitmaps), [_MASTER_CAMPAIGN_COLUMN, "word"]
        )
        .select(
            _MASTER_CAMPAIGN_COLUMN,
            lag_days.alias("conversion_days"),
            F.col("sale").alias("conversions"),
        )
        .join(lead_totals, _MASTER_CAMPAIGN_COLUMN, "left")
        .withColumns(
            {
                "cumulative_conversions": running_total,
                "cumulative_conversion_pct": ratio(running_total, "master_leads"),
            }
        )
        .drop("master_leads")
    )


def _clamp_gaps_to_min_one_day(lag_bitmaps: DataFrame) -> DataFrame:
    word, bits = F.col("word"), F.col("bits")
    has_day_0 = (word == 0) & (bits.bitwiseAND(_DAY_0) != 0)
    clamped = (
        F.when(word < 0, _DAY_1)
        .when(has_day_0, bits.bitwiseXOR(_DAY_0).bitwiseOR(_DAY_1))
        .otherwise(bits)
    )
    return lag_bitmaps.filter(bits != 0).withColumns(
        {"word": F.greatest(word, F.lit(0)), "bits": clamped}
    )


def run_conversion_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each master campaign's sales by days from lead to invoice."""
    data = Dataset(spark, data_dir)
    curve = conversion_curve(campaigns(data.sends), data.leads, data.invoices)
    return Warehouse(spark, output_dir).store("conversion_curve", curve)
