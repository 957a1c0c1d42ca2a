"""Reader for folders of CSV files exported from a spreadsheet tab."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sources.schemas import TABS
from leadloom.sources.tab_cells import parse_valid_rows, malformed_rows

# Spreadsheet CSV dialect: quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
SPREADSHEET_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def read_csv_folder(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    """Read every file in a folder using the schema of the "leads", "sends" or "invoices" tab.

    Headers are skipped without validation, columns are mapped by position, and extra columns are ignored. Empty
    cells become null. Rows with an unparseable id, count or date are excluded; see `rejected_csv_rows`. Multiline
    values make the files non-splittable, so each is read by a single task.
    """
    return parse_valid_rows(_read_as_strings(spark, folder, tab), tab)


def rejected_csv_rows(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    """Return the rows rejected by `read_csv_folder` as strings, with their source `file` and a `reason`."""
    return malformed_rows(_read_as_strings(spark, folder, tab), tab)


def _read_as_strings(spark: SparkSession, folder: str, tab: str) -> DataFrame:
    column_names = TABS[tab].fieldNames()
    reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
    raw = reader.options(
        **SPREADSHEET_CSV_OPTIONS, multiLine=True, mode="PERMISSIVE"
    ).csv(folder)
    return raw.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.array(*column_names).alias("cells"),
    )
