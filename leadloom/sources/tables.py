"""Read input tables from a data folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.csv_folder import read_csv_folder, rejected_csv_rows
from leadloom.sources.schemas import TABLES
from leadloom.storage.folders import Folder

_log = logging.getLogger(__name__)

# Maps each spreadsheet tab to its raw table.
RAW_TABLES = {"leads": "leads_raw", "sends": "campaign_raw", "invoices": "invoice_raw"}
_TABS = {table_name: tab for tab, table_name in RAW_TABLES.items()}


def find_csv_folder(spark: SparkSession, data_dir: str, table_name: str) -> str | None:
    """Return the path of a tab's `<table_name>.csv` export, or None if it is missing or a Parquet version exists."""
    folder = Folder(spark, str(data_dir))
    is_csv = (
        table_name in _TABS
        and not folder.holds(f"{table_name}.parquet")
        and folder.holds(f"{table_name}.csv")
    )
    return (folder / f"{table_name}.csv").path if is_csv else None


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or a folder of files, with its declared schema.

    Spreadsheet tabs fall back to `<table_name>.csv`, whose malformed rows are skipped with a warning.
    """
    if csv_path := find_csv_folder(spark, data_dir, table_name):
        if reject := rejected_csv_rows(spark, csv_path, _TABS[table_name]).first():
            _log.warning(
                "Leaving out rows of %s (%s in %s); a refresh stores them",
                table_name,
                reject.reason,
                reject.file,
            )
        return read_csv_folder(spark, csv_path, _TABS[table_name])
    return spark.read.schema(TABLES[table_name]).parquet(
        (Folder(spark, str(data_dir)) / f"{table_name}.parquet").path
    )
