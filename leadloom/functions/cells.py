"""Date and number parsing for spreadsheet cells. Malformed values return null instead of raising an error.

Spark's casts are too permissive for reporting ("2024" parses as a date and "12d" as a number), so each
cast is guarded by a regex. This also avoids the cost of an internal exception for every malformed cell.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.dates import utc_date
from leadloom.functions.reuse import reusable
from leadloom.functions.text import strip

_PADDING = r"\p{IsWhite_Space}*+"
_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST = _YEAR + r"-\d\d?-\d\d?"
_DAY_FIRST = rf"(\d\d?)-(\d\d?)-({_YEAR})"
_TIME = r"[ T](?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d++)?"
_OFFSET = r"[+-]\d\d?:\d\d?"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _padded_pattern(pattern: str) -> Column:
    return F.lit(rf"\A{_PADDING}{pattern}{_PADDING}\z")


@reusable
def parse_date(cell: Column | str) -> Column:
    """Parse "2025-03-04", "04-03-2025" (day first) or an ISO timestamp with an optional offset into a UTC date."""
    text = strip(cell)
    day_first = _padded_pattern(_DAY_FIRST)
    return (
        F.when(
            F.rlike(cell, _padded_pattern(f"{_YEAR_FIRST}(?:{_TIME}Z?)?")),
            text.try_cast("date"),
        )
        .when(
            F.rlike(cell, day_first),
            F.regexp_replace(cell, day_first, "$3-$2-$1").try_cast("date"),
        )
        .when(
            F.rlike(cell, _padded_pattern(_YEAR_FIRST + _TIME + _OFFSET)),
            utc_date(text.try_cast("timestamp")),
        )
    )


@reusable
def parse_number(cell: Column | str) -> Column:
    """Parse a finite number such as "7", "-3.5" or "1E+3". Thousands separators and currency symbols yield null."""
    value = strip(cell).try_cast("double")
    return F.when(
        F.rlike(cell, _padded_pattern(_NUMBER)) & (F.abs(value) < float("inf")), value
    )


def strict_integer(cell: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional minus sign and no surrounding whitespace."""
    return F.when(cell.rlike(r"\A-?\d++\z"), cell.try_cast("bigint"))


def strict_date(cell: Column) -> Column:
    """Parse a date that exactly matches yyyy-MM-dd."""
    return F.when(cell.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), cell.try_cast("date"))


def strict_timestamp(cell: Column) -> Column:
    """Parse a UTC timestamp that exactly matches yyyy-MM-dd HH:mm:ss."""
    timestamp = F.concat(cell, F.lit("Z")).try_cast("timestamp")
    return F.when(cell.rlike(rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"), timestamp)
