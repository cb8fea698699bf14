"""Exact rounding, NaN handling and safe casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def nan_to_null(value: Column) -> Column:
    """Missing as NULL, never NaN."""
    return F.when(~F.isnan(value), value)


def zero_fill_int(value: Column) -> Column:
    """A whole-valued double stat as INT; NULL and NaN become 0."""
    return F.coalesce(nan_to_null(value).try_cast("int"), F.lit(0))


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _rounded_units(num: Column, den: Column, places: int) -> Column:
    """``num / den`` in units of 10^-places, rounded half away from zero, exactly.

    The arithmetic stays in 38-digit integers, so no binary or intermediate
    decimal rounding creeps in.  NULL when ``den`` is 0 or NULL.
    """
    n = num.cast(_EXACT)
    d = den.cast(_EXACT)
    a = F.abs(n) * (2 * 10 ** places) + d
    b = d * 2
    # Integer division done exactly: (a - a mod b) is a multiple of b.
    units = ((a - a % b) / b).cast(_EXACT)
    return F.when(d != 0, F.when(n < 0, -units).otherwise(units))


def round_ratio_1(num: Column, den: Column) -> Column:
    """``num / den`` rounded to one decimal, half away from zero, as DOUBLE."""
    return (_rounded_units(num, den, 1).cast("bigint") / F.lit(10)).cast("double")


def round_ratio_decimal(num: Column, den: Column, places: int, precision: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, half away from zero, as DECIMAL."""
    units = _rounded_units(num, den, places)
    return (units / F.lit(10 ** places).cast(_EXACT)).cast(f"decimal({precision},{places})")


def round_mean_1(total: Column, count: Column) -> Column:
    """Mean of integers rounded to one decimal, exactly; NULL when count is 0."""
    return round_ratio_1(total, count)


def round_mean_difference_1(s1: Column, n1: Column, s2: Column, n2: Column) -> Column:
    """``s1/n1 - s2/n2`` rounded to one decimal, exactly; NULL if either count is 0."""
    return F.when(
        (n1 != 0) & (n2 != 0),
        round_ratio_1(s1.cast(_EXACT) * n2 - s2.cast(_EXACT) * n1, n1.cast(_EXACT) * n2),
    )


def mean(total: Column, count: Column) -> Column:
    """Unrounded mean as DOUBLE; NULL when count is 0."""
    return F.when(count != 0, total.cast("double") / count.cast("double"))
