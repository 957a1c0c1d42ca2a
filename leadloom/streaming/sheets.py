"""Streaming jobs over the sheet data: invoice ingestion, the campaign anchor and monthly lead aging."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.functions.buckets import MONTHLY_AGING
from leadloom.functions.measures import bare_sale_key, money_sum, zero_if_null, ratio
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import stage
from leadloom.operators.tally import ID_METRICS
from leadloom.plans.activity import all_activity, invoice_activity, lead_activity
from leadloom.plans.campaign import campaigns
from leadloom.plans.cleaning import (
    CLEAN_INVOICE_COLUMNS,
    Dataset,
    clean_leads,
    typed_invoices,
)
from leadloom.plans.monthly import join_send_months, send_months
from leadloom.sources.sheets import LINE_KEY, accepted_rows, rejected_lines
from leadloom.storage.keyed import KeyedTable, hash_layout
from leadloom.storage.warehouse import Batch
from leadloom.streaming.copies import deduplicate_stream
from leadloom.streaming.runner import StreamTarget, feed

INVOICES = "live_invoices"
INVOICE_REJECTS = "live_invoice_rejects"
ANCHOR = "live_campaign_anchor"
LEAD_AGING = "live_monthly_lead_aging"


def start_invoice_ingest(
    sheet_lines: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append cleaned invoice lines to `live_invoices` and malformed lines to `live_invoice_rejects`."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        cleaned_df = typed_invoices(accepted_rows(batch_df, "invoices")).select(
            *LINE_KEY, *CLEAN_INVOICE_COLUMNS
        )
        target.warehouse.table(INVOICES).append(cleaned_df, batch=batch)
        target.warehouse.table(INVOICE_REJECTS).append(
            rejected_lines(batch_df, "invoices"), batch=batch
        )

    return target.start(
        INVOICES,
        sheet_lines.filter(F.col("tab_name") == "invoices"),
        "append",
        write_batch,
    )


def start_campaign_anchor(
    sends: DataFrame, leads_raw: DataFrame, invoice_raw: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Upsert running totals into `live_campaign_anchor` for the campaigns in the cleaned, static table `sends`.

    Deduplication state has a row per ID, distributed across all tasks. Each campaign's state is just three aggregates.
    """
    cost_df = stage(
        campaigns(sends, money_sum("cost").alias("cost")).select(
            "utm_key", "master_campaign_name", "cost"
        )
    )
    anchor = KeyedTable(
        target.warehouse.table(ANCHOR), hash_layout("utm_key", target.partitions)
    )
    roas = ratio("revenue", "cost")
    if not anchor.table.exists():
        initial_metrics = {
            "lead": F.lit(0).cast("bigint"),
            "sale": F.lit(0).cast("bigint"),
            "revenue": F.lit(0.0),
        }
        anchor.create(cost_df.withColumns(initial_metrics).withColumn("roas", roas))

    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        anchor.upsert(
            cost_df.join(updates_df, "utm_key").withColumn("roas", roas),
            ["utm_key"],
            batch,
        )

    invoices_df = typed_invoices(invoice_raw)
    ids_df = all_activity(clean_leads(leads_raw), invoices_df, bare_sale_key()).select(
        "utm_key", *ID_METRICS
    )
    count_exprs = (
        F.count(id_column).alias(metric) for id_column, metric in ID_METRICS.items()
    )
    totals_df = (
        union_by_name(
            [
                deduplicate_stream(ids_df),
                invoice_activity(invoices_df).select("utm_key", "amount"),
            ]
        )
        .groupBy("utm_key")
        .agg(*count_exprs, zero_if_null(money_sum("amount")).alias("revenue"))
    )
    return target.start(ANCHOR, totals_df, "update", upsert_batch)


def start_monthly_lead_aging(
    sends: DataFrame,
    leads_raw: DataFrame,
    target: StreamTarget,
    past_leads: DataFrame | None = None,
) -> StreamingQuery:
    """Overwrite `live_monthly_lead_aging` on each micro-batch. The table has at most 24 rows per month.

    The cleaned `past_leads` are not counted; they are only used to detect skewed campaign keys for the join.
    """
    keys = ["month", "channel", "aging_order"]
    skew_samples = [] if past_leads is None else [past_leads]
    aged_df = join_send_months(
        lead_activity(clean_leads(leads_raw)), stage(send_months(sends)), *skew_samples
    )
    counts_df = (
        deduplicate_stream(aged_df.select(*keys, "lead_id"))
        .groupBy(*keys)
        .agg(F.count("lead_id").alias("lead"))
    )
    label = MONTHLY_AGING.label(F.col("aging_order")).alias("aging_bucket")
    return target.fill_table(
        LEAD_AGING,
        counts_df.select("month", "channel", label, "aging_order", "lead"),
        "complete",
    )


def run_stream_invoice_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the invoice exports into a stored table of cleaned lines."""
    invoices_df = feed(
        spark, data_dir, output_dir, start_invoice_ingest, "sheet_lines"
    ).read(INVOICES)
    invoice_columns = (
        "invoice_number",
        "invoice_model_number",
        "invoice_billing_amount",
        "invoice_date",
    )
    return invoices_df.select(
        *LINE_KEY, *invoice_columns, "utm_key", "conversion_type_new"
    )


def run_stream_campaign_anchor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream leads and invoice lines into per-campaign running totals and return on ad spend (ROAS)."""
    start_query = partial(start_campaign_anchor, Dataset(spark, data_dir).sends)
    return feed(
        spark, data_dir, output_dir, start_query, "leads_raw", "invoice_raw"
    ).read(ANCHOR)


def run_stream_monthly_lead_aging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the leads into live monthly counts by channel and campaign age."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        start_monthly_lead_aging, dataset.sends, past_leads=dataset.leads
    )
    return feed(spark, data_dir, output_dir, start_query, "leads_raw").read(LEAD_AGING)
