"""Parse a tab's `cells` string array into typed columns, and report why malformed rows are rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, TimestampType

from leadloom.functions.cells import strict_date, strict_integer, strict_timestamp
from leadloom.functions.reuse import reusable
from leadloom.sources.schemas import TABS

_PARSERS = {
    LongType(): strict_integer,
    DateType(): strict_date,
    TimestampType(): strict_timestamp,
}


def _cell_text(index: int) -> Column:
    return F.get("cells", index)


def _cell_value(index: int, field: StructField) -> Column:
    parser = _PARSERS.get(field.dataType)
    return parser(_cell_text(index)) if parser else _cell_text(index)


@reusable
def rejection(tab: str) -> Column:
    """Return a row's rejection reason, or null if the row is valid."""
    reason = F.when(F.col("cells").isNull(), "unclosed or stray quote")
    for index, field in enumerate(TABS[tab]):
        if field.dataType in _PARSERS:
            parse_failed = (
                _cell_text(index).isNotNull() & _cell_value(index, field).isNull()
            )
            reason = reason.when(parse_failed, f"unreadable {field.name}")
    return reason


def parse_valid_rows(df: DataFrame, tab: str, *passthrough_cols: str) -> DataFrame:
    """Parse valid rows into the tab's schema, preceded by `passthrough_cols`."""
    typed_cols = (
        _cell_value(index, field).alias(field.name)
        for index, field in enumerate(TABS[tab])
    )
    return df.filter(rejection(tab).isNull()).select(*passthrough_cols, *typed_cols)


def malformed_rows(df: DataFrame, tab: str) -> DataFrame:
    """Return the rows that fail parsing, with a `reason` column added and `cells` dropped."""
    return (
        df.withColumn("reason", rejection(tab))
        .drop("cells")
        .filter(F.col("reason").isNotNull())
    )
