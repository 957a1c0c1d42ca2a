"""The cleaned layer: preserves every source row and adds a campaign key and parsed dates and amounts.

`utm_key`, the normalised UTM campaign name, is the join key from leads and invoice lines to sends.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.cells import parse_date, parse_number
from leadloom.functions.dates import month_of
from leadloom.functions.text import normalize, phone_id
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.sources.tables import read_table
from leadloom.storage.warehouse import Warehouse

CURRENT, ROLLING = "Current", "Rolling"

# Columns of the cleaned invoice table, in the order downstream consumers expect.
CLEAN_INVOICE_COLUMNS = """
    lead_first_name close_date lead_phone lead_email city_name marketing_source marketing_campaign marketing_medium
    lead_os_name created lead_statuses lead_sub_statuses invoice_costomer_number invoice_number
    invoice_billing_amount invoice_type invoice_brand_name invoice_date invoice_model_number brands__brand_name
    lead_brand__brand_name utm_key conversion_type_new
""".split()


def clean_leads(raw: DataFrame) -> DataFrame:
    """Add `utm_key`, the creation date as `lead_date` and the closing date as `invoice_date_clean`."""
    return raw.select(
        "*",
        normalize("final_utm_campaign").alias("utm_key"),
        parse_date("lead_created_at").alias("lead_date"),
        parse_date("close_date").alias("invoice_date_clean"),
    )


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Add `utm_key`, `sent_date_clean` and a numeric `cost` parsed from `spend`."""
    return raw.select(
        "*",
        normalize("utm_campaign_name").alias("utm_key"),
        F.col("sent_date").alias("sent_date_clean"),
        parse_number("spend").alias("cost"),
    )


def typed_invoices(raw: DataFrame) -> DataFrame:
    """Parse the amount and add `invoice_date`, `created_date`, `utm_key` and `conversion_type_new`.

    A line is Current if its lead was created in the invoice month. Otherwise, or if either date is null, it is Rolling.
    """
    typed = raw.withColumns(
        {
            "invoice_billing_amount": parse_number("invoice_billing_amount"),
            "invoice_date": parse_date("date_of_invoice"),
            "created_date": parse_date("created"),
            "utm_key": normalize("final_utm_campaign"),
        }
    )
    same_month = month_of("created_date") == month_of("invoice_date")
    return typed.withColumn(
        "conversion_type_new", F.when(same_month, CURRENT).otherwise(ROLLING)
    )


def clean_invoices(raw: DataFrame) -> DataFrame:
    """Return `typed_invoices` without the tracking columns that no dashboard uses."""
    return typed_invoices(raw).select(*CLEAN_INVOICE_COLUMNS)


def clean_messages(raw: DataFrame) -> DataFrame:
    """Add `utm_key`, the recipient as `phone` and `is_read`. Duplicate messages are kept."""
    return raw.select(
        "*",
        normalize("utm_campaign_name").alias("utm_key"),
        phone_id("recipient_phone").alias("phone"),
        F.col("read_at").isNotNull().alias("is_read"),
    )


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `message_id` and the given columns, dropping exact duplicates caused by overlapping exports.

    Duplicates match on every column, so projecting first gives the same result and shuffles only these columns.
    """
    return messages.select("message_id", *columns).distinct()


def filter_known_phones(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `phone`."""
    return with_columns_no_pushdown(df, phone=F.col("phone")).filter(
        F.col("phone").isNotNull()
    )


def is_deletion() -> Column:
    """Check whether a change feed row deletes its lead. Any other change type is an upsert."""
    return F.col("change_type") == "delete"


@dataclass(frozen=True)
class Dataset:
    """The source tables in a data directory, cleaned on read."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def leads(self) -> DataFrame:
        return clean_leads(self.raw("leads_raw"))

    @cached_property
    def sends(self) -> DataFrame:
        return clean_campaigns(self.raw("campaign_raw"))

    @cached_property
    def invoices(self) -> DataFrame:
        return typed_invoices(self.raw("invoice_raw"))

    @cached_property
    def messages(self) -> DataFrame:
        return clean_messages(self.raw("message_log"))

    @property
    def sheets(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return sends, leads and invoices, in the argument order of the report functions."""
        return self.sends, self.leads, self.invoices


def run_clean_leads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned leads with campaign keys and parsed dates."""
    return Warehouse(spark, output_dir).store(
        "clean_leads", Dataset(spark, data_dir).leads
    )


def run_clean_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned sends with campaign keys and numeric costs."""
    return Warehouse(spark, output_dir).store(
        "clean_campaigns", Dataset(spark, data_dir).sends
    )


def run_clean_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned invoices with campaign keys, amounts, dates and conversion types."""
    cleaned = clean_invoices(read_table(spark, data_dir, "invoice_raw"))
    return Warehouse(spark, output_dir).store("clean_invoices", cleaned)
