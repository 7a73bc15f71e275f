"""Sums and means that round half away from zero, based on the original decimal values.

Floating-point addition misrounds ties (70.1 + 60.0 is not exactly 130.1) and depends on row
order. Decimal sums are exact but slow. Instead, each value is split into two integers: its
thousandths and a remainder in billionths of a thousandth. Doubles add integers exactly in any
order, so totals are exact for values with up to twelve decimal places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions import sum_of

_REMAINDER_SCALE = 1e9
# Dividing by this halves a sum and converts it from thousandths to tenths.
_HALF_IN_TENTHS = 200


def _split_thousandths(name: str) -> tuple[Column, Column]:
    scaled = F.col(name) * 1000
    thousandths = F.rint(scaled)
    remainder = F.rint((scaled - thousandths) * _REMAINDER_SCALE)
    return thousandths, F.nanvl(remainder, F.lit(0.0))


def _sum_split_parts(*columns: str) -> tuple[Column, Column]:
    thousandths, remainders = zip(*map(_split_thousandths, columns))
    return sum_of(thousandths), sum_of(remainders)


def _total_in_thousandths(*columns: str) -> Column:
    thousandths, remainder = _sum_split_parts(*columns)
    return F.sum(thousandths) + F.sum(remainder) / _REMAINDER_SCALE


def midpoint(high: str, low: str) -> Column:
    """Return (high + low) / 2 rounded to one decimal place, or null if either input is null."""
    thousandths, remainder = _sum_split_parts(high, low)
    tenths = (thousandths + remainder / _REMAINDER_SCALE) / _HALF_IN_TENTHS
    # Equivalent to round(tenths), but avoids a BigDecimal conversion for every row.
    nearest = F.rint(tenths)
    rounded = F.when(F.abs(tenths - nearest) == 0.5, tenths + F.signum(tenths) / 2)
    # Adding zero turns -0.0 into 0.0.
    return rounded.otherwise(nearest + 0.0) / 10


def mean_midpoint(high: str, low: str) -> Column:
    """Average (high + low) / 2 over rows where both are non-null, to one decimal place."""
    row_count = F.count_if(F.isnotnull(high) & F.isnotnull(low))
    return (
        F.round(
            F.try_divide(_total_in_thousandths(high, low), row_count * _HALF_IN_TENTHS)
        )
        / 10
    )


def total(column: str) -> Column:
    """Sum a column to three decimal places, returning null if it has no non-null values."""
    return F.round(_total_in_thousandths(column)) / 1000
