"""A common schema for lead rows and invoice lines, so that a report can count both in a single aggregation.

Columns: `is_lead`, `utm_key`, `day`, `month`, `channel` (from the CRM tags), `brand` (display name), `lead_id`,
`lead_status`, `sale_key`, `amount` and `conversion_type`. Spark prunes the columns that a report doesn't use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.channels import crm_channel
from leadloom.functions.dates import month_of
from leadloom.functions.measures import sale_key
from leadloom.functions.text import display_name
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import with_columns_no_pushdown


def _shared_columns(
    is_lead: bool, date_column: str, brand_column: str
) -> list[Column | str]:
    return [
        F.lit(is_lead).alias("is_lead"),
        "utm_key",
        F.col(date_column).alias("day"),
        month_of(date_column).alias("month"),
        crm_channel().alias("channel"),
        display_name(brand_column).alias("brand"),
    ]


def lead_activity(leads: DataFrame) -> DataFrame:
    """Map leads to activity. `amount` is 0, so a group with leads but no valid invoice amount has 0 revenue, not null."""
    return leads.select(
        *_shared_columns(True, "lead_date", "lead_brand"),
        "lead_id",
        "lead_status",
        F.lit(0.0).alias("amount"),
    )


def invoice_activity(
    invoices: DataFrame, sale_key_expr: Column | None = None
) -> DataFrame:
    """Map invoice lines to activity. `sale_key_expr` overrides the default sale key."""
    return invoices.select(
        *_shared_columns(False, "invoice_date", "invoice_brand_name"),
        (sale_key() if sale_key_expr is None else sale_key_expr).alias("sale_key"),
        F.col("invoice_billing_amount").alias("amount"),
        F.col("conversion_type_new").alias("conversion_type"),
    )


def all_activity(
    leads: DataFrame, invoices: DataFrame, sale_key_expr: Column | None = None
) -> DataFrame:
    """Union lead rows and invoice lines. A row has a `lead_id` or a `sale_key`, never both."""
    return union_by_name(
        [lead_activity(leads), invoice_activity(invoices, sale_key_expr)]
    )


def filter_with_channel(activity: DataFrame) -> DataFrame:
    """Keep rows attributed to one of the four channels, including those with a null date."""
    projected = with_columns_no_pushdown(
        activity, day=F.col("day"), channel=F.col("channel")
    )
    return projected.filter(F.col("channel").isNotNull()).withColumn(
        "month", month_of("day")
    )


def filter_dated_with_channel(activity: DataFrame) -> DataFrame:
    """Keep rows with both a channel and a date, as required by monthly reports."""
    return filter_with_channel(activity).filter(F.col("day").isNotNull())


def filter_dated_with_key(activity: DataFrame) -> DataFrame:
    """Keep rows with both a campaign key and a date."""
    projected = with_columns_no_pushdown(
        activity, day=F.col("day"), utm_key=F.col("utm_key")
    )
    return projected.dropna(subset=["day", "utm_key"]).withColumn(
        "month", month_of("day")
    )


def purchases(invoices: DataFrame) -> DataFrame:
    """Keep invoice lines with a positive `amount` and add `sale_key`. Excludes returns and unparseable amounts."""
    with_amount = with_columns_no_pushdown(
        invoices, amount=F.col("invoice_billing_amount")
    )
    return with_amount.filter(F.col("amount") > 0).withColumn("sale_key", sale_key())
