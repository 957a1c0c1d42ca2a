"""Row-level data quality checks on the three source sheets, for errors that would silently affect the reports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.channels import crm_channel
from leadloom.functions.dates import month_of
from leadloom.functions.measures import money_sum, zero_if_null, ratio
from leadloom.operators.reshape import union_by_name
from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.plans.cleaning import clean_campaigns, clean_leads, typed_invoices
from leadloom.plans.funnel import ENGAGEMENT
from leadloom.sources.tables import RAW_TABLES, read_table
from leadloom.storage.warehouse import Warehouse

REPEATED_ROW = "repeated_row"


@dataclass(frozen=True)
class SheetChecks:
    """A raw table's cleaning function and the failure conditions for its cleaned rows, keyed by check name."""

    clean: Callable[[DataFrame], DataFrame]
    failures: dict[str, Column]


def sheet_checks() -> dict[str, SheetChecks]:
    """Return the checks for each raw table."""

    def build_common_checks(date_col: str) -> dict[str, Column]:
        return {
            "missing_key": F.coalesce("utm_key", F.lit("")) == "",
            "no_date": F.isnull(date_col),
            REPEATED_ROW: F.col("copies") > 1,
        }

    stages = [F.col(name) for name in ENGAGEMENT.values()]
    violates_funnel_order = F.array_max(
        F.array(*(later > earlier for earlier, later in zip(stages, stages[1:])))
    )
    lead_checks = {
        "missing_id": F.isnull("lead_id"),
        "no_channel": F.isnull(crm_channel()),
    }
    send_checks = {"no_amount": F.isnull("cost"), "funnel_order": violates_funnel_order}
    invoice_checks = {
        "missing_id": F.isnull("invoice_number"),
        "no_amount": F.isnull("invoice_billing_amount"),
    }
    return {
        "leads_raw": SheetChecks(
            clean_leads, build_common_checks("lead_date") | lead_checks
        ),
        "campaign_raw": SheetChecks(
            clean_campaigns, build_common_checks("sent_date") | send_checks
        ),
        "invoice_raw": SheetChecks(
            typed_invoices, build_common_checks("invoice_date") | invoice_checks
        ),
    }


def _with_duplicate_count(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))


def failing_rows(table_name: str, raw: DataFrame, checks: SheetChecks) -> DataFrame:
    """Return deduplicated failing rows with their raw `cells` as JSON, number of `copies` and `failed_checks`."""
    cleaned = checks.clean(
        _with_duplicate_count(raw).withColumn("cells", F.struct(*raw.columns))
    )
    failed = F.array_remove(
        F.array(
            *(
                F.when(cond, name).otherwise("")
                for name, cond in checks.failures.items()
            )
        ),
        "",
    )
    return (
        with_columns_no_pushdown(cleaned, failed_checks=failed)
        .filter(F.size("failed_checks") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "failed_checks",
            "copies",
            F.to_json("cells").alias("cells"),
        )
    )


def source_quality_report(
    raw_tables: dict[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Store the failing rows as `source_quarantine`, and count them per table and check."""
    checks = sheet_checks()
    invalid_rows = union_by_name(
        failing_rows(name, raw, checks[name]) for name, raw in raw_tables.items()
    )
    quarantine = warehouse.store("source_quarantine", invalid_rows)
    # The first occurrence of a row does not count as a duplicate.
    failures = quarantine.select(
        "table_name", "copies", F.explode("failed_checks").alias("check_name")
    ).withColumn(
        "failed_rows",
        F.col("copies") - (F.col("check_name") == REPEATED_ROW).cast("int"),
    )
    totals = (
        raw.agg(F.count("*").alias("total_rows"))
        .withColumn("table_name", F.lit(name))
        .withColumn("check_name", F.explode(F.lit(list(checks[name].failures))))
        for name, raw in raw_tables.items()
    )
    return (
        union_by_name([failures, *totals])
        .groupBy("table_name", "check_name")
        .agg(
            zero_if_null(F.sum("failed_rows")).alias("failed_rows"),
            F.sum("total_rows").alias("total_rows"),
        )
        .withColumn("failed_share", ratio("failed_rows", "total_rows"))
    )


def repeated_line_revenue(invoice_raw: DataFrame) -> DataFrame:
    """Sum revenue from duplicate invoice lines by month and channel.

    Reports count a duplicated sale once, but include the revenue of every copy.
    """
    lines = typed_invoices(_with_duplicate_count(invoice_raw))
    copies = F.col("copies")
    amount = F.col("invoice_billing_amount")
    return (
        lines.groupBy(
            month_of("invoice_date").alias("month"), crm_channel().alias("channel")
        )
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(copies - 1).alias("repeated_lines"),
            zero_if_null(money_sum(copies * amount)).alias("revenue"),
            zero_if_null(money_sum((copies - 1) * amount)).alias("repeated_revenue"),
        )
        .withColumn("repeated_share", ratio("repeated_revenue", "revenue"))
    )


def run_source_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and quarantine the source rows that reports would drop or miscount."""
    raw_tables = {
        name: read_table(spark, data_dir, name) for name in RAW_TABLES.values()
    }
    return source_quality_report(raw_tables, Warehouse(spark, output_dir))


def run_repeated_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate invoice lines overstate each month's revenue."""
    return repeated_line_revenue(read_table(spark, data_dir, "invoice_raw"))
