"""Mappings from free-text tags, channels and brands to their normalized values, for spotting misclassifications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.channels import crm_channel, send_channel
from leadloom.functions.measures import money_sum
from leadloom.functions.text import display_name, normalize
from leadloom.operators.reshape import union_by_name
from leadloom.plans.cleaning import Dataset


def crm_channel_mapping(leads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each normalized source and medium pair with its channel and its lead and invoice row counts."""
    tags = [
        normalize("marketing_source").alias("source"),
        normalize("marketing_medium").alias("medium"),
    ]
    inputs = ((leads, True), (invoices, False))
    combined = union_by_name(
        sheet.select(*tags, F.lit(is_lead).alias("is_lead"))
        for sheet, is_lead in inputs
    )
    return combined.groupBy("source", "medium").agg(
        crm_channel("source", "medium").alias("channel"),
        F.count_if("is_lead").alias("lead_rows"),
        F.count_if(~F.col("is_lead")).alias("invoice_rows"),
    )


def send_channel_mapping(sends: DataFrame) -> DataFrame:
    """Return each raw channel value in the send sheet with its reporting channel, volume and cost."""
    renamed = sends.withColumnRenamed("channel", "raw_channel")
    return renamed.groupBy("raw_channel").agg(
        send_channel("raw_channel").alias("channel"),
        F.count("*").alias("send_count"),
        F.sum("sent").alias("sent"),
        money_sum("cost").alias("cost"),
    )


def brand_name_variants(
    sends: DataFrame, leads: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each brand spelling with its display name and the number of variants that share that name."""
    brand_sources = (
        (sends, "brand_name"),
        (leads, "lead_brand"),
        (invoices, "invoice_brand_name"),
    )
    spellings = (
        union_by_name(
            sheet.select(F.col(name).alias("spelling")) for sheet, name in brand_sources
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.count("*").alias("row_count"))
    )
    with_brand = spellings.select(
        "spelling", display_name("spelling").alias("brand"), "row_count"
    )
    # Window partitions stay small even for large brands: one row per case or whitespace variant.
    return with_brand.withColumn(
        "variants", F.count("*").over(Window.partitionBy("brand"))
    )


def run_crm_channel_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source and medium pair with the channel it maps to."""
    data = Dataset(spark, data_dir)
    return crm_channel_mapping(data.raw("leads_raw"), data.raw("invoice_raw"))


def run_send_channel_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw channel value in the send sheet with the channel it maps to."""
    return send_channel_mapping(Dataset(spark, data_dir).sends)


def run_brand_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each brand spelling with the display name used in reports."""
    return brand_name_variants(
        *map(Dataset(spark, data_dir).raw, ("campaign_raw", "leads_raw", "invoice_raw"))
    )
