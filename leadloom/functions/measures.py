"""Sale keys and arithmetic helpers for report metrics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

Z_95 = 1.96
# Tolerance for floating-point summation error, relative to the sum of absolute values.
_ROUNDING_TOLERANCE = 1e-13


def sale_key(
    number: Column | str = "invoice_number",
    model: Column | str = "invoice_model_number",
) -> Column:
    """Build a sale key from invoice number and model. A null model becomes "NA"; a null number gives a null key."""
    return F.concat(number, F.lit("_"), F.coalesce(model, F.lit("NA")))


def bare_sale_key(
    number: Column | str = "invoice_number",
    model: Column | str = "invoice_model_number",
) -> Column:
    """Build the campaign anchor's sale key: both parts concatenated without a separator, or null if either is null."""
    return F.concat(number, model)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null for a zero denominator or a null operand."""
    return F.try_divide(numerator, denominator)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def zero_within_tolerance(total: Column, abs_total: Column) -> Column:
    """Return `total`, or 0 if it is within rounding error relative to `abs_total`, the sum of absolute values."""
    return F.when(F.abs(total) < _ROUNDING_TOLERANCE * abs_total, 0.0).otherwise(total)


def money_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum costs or revenues. Amounts that cancel (a full refund, say) give exactly 0, so dividing by it gives null."""
    sums = (F.sum(amount), F.sum(F.abs(amount)))
    return zero_within_tolerance(
        *(sums if window is None else (total.over(window) for total in sums))
    )


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition; null if there are no non-null values."""
    return F.sum(F.when(condition, F.col(column)))


def percent(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts as a percentage to two decimals. Decimal arithmetic ensures half-up rounding."""
    return F.round(ratio(part.cast("decimal(20,0)") * 100, whole), 2).cast("double")


def wilson_lower_bound(rate: Column, trials: Column, z: float = Z_95) -> Column:
    """Return the lower bound of the Wilson score interval, which ranks 90 of 100 above 1 of 1."""
    n = trials.cast("double")
    margin = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return (rate + z * z / (2 * n) - margin) / (1 + z * z / n)
