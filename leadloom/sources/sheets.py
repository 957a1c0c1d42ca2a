"""Ingest spreadsheet exports that arrive as one row per CSV line.

Spark's CSV parser silently repairs malformed quoting, which shifts cells into the wrong columns. Lines are therefore
validated against the CSV grammar and split with regular expressions; malformed lines are quarantined with a reason.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.staging import with_columns_no_pushdown
from leadloom.session import run_concurrently
from leadloom.sources.schemas import TABS
from leadloom.sources.tab_cells import parse_valid_rows, rejection, malformed_rows
from leadloom.sources.tables import read_table
from leadloom.storage.warehouse import Warehouse

LINE_KEY = ("export_id", "line_no")

# Possessive quantifiers never backtrack, so matching takes linear time and long lines can't overflow the stack.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def split_record(line: Column) -> Column:
    """The unquoted cells of one CSV record, empty ones as null; null if it has an unclosed or stray quote."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.transform(
        F.when(~line.contains('"'), F.split(line, ",")).when(
            line.rlike(_RECORD_PATTERN), raw_cells
        ),
        _unquote,
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )


def _with_cells(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(lines, cells=split_record(F.col("line_text")))


def _data_lines(lines: DataFrame, tab: str) -> DataFrame:
    return _with_cells(
        lines.filter((F.col("tab_name") == tab) & (F.col("line_no") > 1))
    )


def accepted_rows(
    lines: DataFrame, tab: str, keep: tuple[str, ...] = LINE_KEY
) -> DataFrame:
    """Parse a tab's valid lines into its schema, preceded by the `keep` columns. Supports streaming input."""
    return parse_valid_rows(_data_lines(lines, tab), tab, *keep)


def rejected_lines(lines: DataFrame, tab: str) -> DataFrame:
    """Return a tab's malformed lines unchanged, with a `reason` column. Supports streaming input."""
    return malformed_rows(_data_lines(lines, tab), tab)


def ingest_tab(lines: DataFrame, tab: str, warehouse: Warehouse) -> DataFrame:
    """Write a tab's accepted rows to `<tab>_sheet` and its rejected lines to `<tab>_sheet_rejects`."""
    accepted, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.store(f"{tab}_sheet", accepted_rows(lines, tab)),
            lambda: warehouse.store(f"{tab}_sheet_rejects", rejected_lines(lines, tab)),
        ],
    )
    return accepted


def validate_exports(lines: DataFrame) -> DataFrame:
    """Validate each export's header names and order, and count its data, rejected, blank and over-wide lines."""
    flags = F.coalesce(
        *(F.when(F.col("tab_name") == tab, _line_validation_flags(tab)) for tab in TABS)
    )
    flagged_lines = with_columns_no_pushdown(
        _with_cells(lines.filter(F.col("tab_name").isin(*TABS))), finding=flags
    )
    is_data = F.col("line_no") > 1
    is_accepted = is_data & ~F.col("finding.rejected")
    return flagged_lines.groupBy("export_id", "tab_name").agg(
        (F.count_if("finding.good_header") > 0).alias("header_ok"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("finding.rejected")).alias("rejected_lines"),
        F.count_if(is_accepted & F.col("finding.blank")).alias("blank_lines"),
        F.count_if(is_accepted & F.col("finding.wide")).alias("wide_lines"),
    )


def _line_validation_flags(tab: str) -> Column:
    column_names = TABS[tab].fieldNames()
    schema_cells = F.slice("cells", 1, len(column_names))
    extra_cells = F.slice("cells", len(column_names) + 1, F.array_size("cells"))
    normalized_headers = F.transform(
        schema_cells, lambda header: F.regexp_replace(F.lower(header), "[^a-z]+", "")
    )
    expected_headers = F.split(
        F.lit(re.sub("[^a-z ]", "", " ".join(column_names))), " "
    )
    return F.struct(
        ((F.col("line_no") == 1) & (normalized_headers == expected_headers)).alias(
            "good_header"
        ),
        rejection(tab).isNotNull().alias("rejected"),
        (F.array_join(schema_cells, "") == "").alias("blank"),
        (F.array_join(extra_cells, "") != "").alias("wide"),
    )


def run_ingest_lead_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lead tab exports, quarantining malformed lines."""
    return ingest_tab(
        read_table(spark, data_dir, "sheet_lines"),
        "leads",
        Warehouse(spark, output_dir),
    )


def run_ingest_send_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the send tab exports, quarantining malformed lines."""
    return ingest_tab(
        read_table(spark, data_dir, "sheet_lines"),
        "sends",
        Warehouse(spark, output_dir),
    )


def run_ingest_invoice_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the invoice tab exports, quarantining malformed lines."""
    return ingest_tab(
        read_table(spark, data_dir, "sheet_lines"),
        "invoices",
        Warehouse(spark, output_dir),
    )


def run_sheet_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header and count its rejected, blank and over-wide lines."""
    return validate_exports(read_table(spark, data_dir, "sheet_lines"))
