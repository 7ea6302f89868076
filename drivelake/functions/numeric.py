"""Null and non-finite number handling, and fixed-point formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    call_function,
    concat,
    concat_ws,
    expr,
    floor,
    greatest,
    lit,
    log2,
    lpad,
    ltrim,
    substr,
    transform,
    when,
    zip_with,
)

# From this magnitude up, a double's shortest round-trip representation has too few digits for nine decimals.
_LARGE_VALUE_THRESHOLD = 2.0**23

# The largest double has 309 digits.
_LIMB_DIGITS = 18
_NUM_LIMBS = 18


def is_finite(value: str) -> Column:
    """Return true if ``value`` is neither NaN nor infinite, or null if it is null."""
    return expr(f"abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return when(is_finite(value), expr(value))


def nan_to_null(value: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return expr(f"nanvl({value}, CAST(NULL AS DOUBLE))")


def pearson(a: str, b: str, min_stddev: float) -> Column:
    """Aggregate the Pearson correlation of two columns; null if either standard deviation is below ``min_stddev``.

    On a constant column, the built-in ``corr`` either fails in ANSI mode or correlates floating-point noise.
    """
    return expr(
        f"IF(least(stddev_samp({a}), stddev_samp({b})) >= {min_stddev},"
        f" try_divide(covar_samp({a}, {b}), stddev_samp({a}) * stddev_samp({b})), NULL)"
    )


def _exact_digits(value: Column) -> Column:
    """Return the exact digits of a positive integral double by repeatedly doubling its leading bits in decimal limbs."""
    base = 10**_LIMB_DIGITS
    exponent = greatest(floor(log2(value)).cast("int") - 56, lit(0))

    def double_limbs(limbs: Column, _: Column) -> Column:
        # A doubled limb is even, so adding the carry from the next limb never causes another carry.
        lower_limbs = F.slice(limbs, 2, _NUM_LIMBS)
        return zip_with(
            limbs,
            lower_limbs,
            lambda limb, low: limb * 2 % base + when(low * 2 >= base, 1).otherwise(0),
        )

    initial = array_append(
        expr(f"array_repeat(0L, {_NUM_LIMBS - 1})"),
        (value / F.pow(2.0, exponent)).cast("long"),
    )
    limbs = aggregate(array_repeat(lit(0), exponent), initial, double_limbs)
    return ltrim(
        concat_ws("", transform(limbs, lambda limb: lpad(limb, _LIMB_DIGITS, "0"))),
        lit("0"),
    )


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format like Python's ``%.{decimals}f``, rounding half to even. Null and NaN are formatted as ``nan``.

    The value is first rounded to nine decimal places, so that the floating-point summation order of a
    mean cannot change the output.
    """
    return format_fixed_point_array(array(value), decimals)[0]


def format_fixed_point_array(values: Column, decimals: int) -> Column:
    """Apply :func:`format_fixed_point` to each element of an array."""

    def format_number(number: Column) -> Column:
        return call_function("format_number", number, lit("0." + "0" * decimals))

    def format_element(value: Column) -> Column:
        magnitude = F.abs(value)
        sign = when(value < 0, "-").otherwise("")
        fraction = format_number(magnitude % 1)
        integer_part = (
            magnitude - magnitude % 1 + fraction.startswith("1").cast("double")
        )
        return (
            when(magnitude < _LARGE_VALUE_THRESHOLD, format_number(F.round(value, 9)))
            .when(
                magnitude < math.inf,
                concat(sign, _exact_digits(integer_part), substr(fraction, lit(2))),
            )
            .when(magnitude == math.inf, concat(sign, lit("inf")))
            .otherwise("nan")
        )

    return transform(values, format_element)
