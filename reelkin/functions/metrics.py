"""Column expressions for computing and formatting precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough that the sum of two bigints cannot overflow.
_COUNT_DECIMAL_TYPE = "decimal(20,0)"


def _precision_denominator(tp: Column, fp: Column) -> Column:
    """Return ``tp + fp``, or null if precision is undefined for these counts."""
    is_valid = (tp >= 0) & (fp >= 0) & ((tp > 0) | (fp > 0))
    return F.when(is_valid, tp.cast(_COUNT_DECIMAL_TYPE) + fp.cast(_COUNT_DECIMAL_TYPE))


def precision(tp: Column, fp: Column) -> Column:
    """Return ``tp / (tp + fp)``, or null if either count is null or negative, or both are zero."""
    return tp / _precision_denominator(tp, fp).cast("double")


def format_precision(tp: Column, fp: Column) -> Column:
    """Format precision as an integer percentage such as ``38%``, using exact half-even rounding."""
    denominator = _precision_denominator(tp, fp)
    numerator = tp.cast(_COUNT_DECIMAL_TYPE) * 100
    quotient = F.call_function("div", numerator, denominator)
    excess_over_half = (numerator % denominator) * 2 - denominator
    should_round_up = (excess_over_half > 0) | (
        (excess_over_half == 0) & (quotient % 2 == 1)
    )
    return F.concat((quotient + should_round_up.cast("int")).cast("string"), F.lit("%"))
