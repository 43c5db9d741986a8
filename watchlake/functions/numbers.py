"""Numeric expressions for reports that handle zero divisors, rounding ties and infinities."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    nullifzero,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

_DOUBLE_PRECISION_BITS = 53


def is_finite(column: str) -> Column:
    """Check whether a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(column) < math.inf


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two counts and round half up to two decimals. Return null if the divisor is zero.

    Rounding uses integer arithmetic so that floating-point error cannot affect exact ties.
    """
    hundredths = call_function("div", dividend * 200 + divisor, nullifzero(divisor * 2))
    return hundredths / 100


def exceeds_share(count: Column, total: Column, share: float) -> Column:
    """Check `count > share * total` using exact arithmetic."""
    return _compare_to_share(count, total, share) > 0


def reaches_share(count: Column, total: Column, share: float) -> Column:
    """Check `count >= share * total` using exact arithmetic."""
    return _compare_to_share(count, total, share) >= 0


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return zeroifnull(F.sum(when(condition, value)))


def uniform_hash(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a deterministic pseudorandom number in [0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *values), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(2**_DOUBLE_PRECISION_BITS)


def _compare_to_share(count: Column, total: Column, share: float) -> Column:
    """Return an integer with the sign of `count - share * total`, treating 0.1 as exactly 1/10."""
    fraction = Fraction(str(share))
    decimal_type = "decimal(20, 0)"
    return (
        count.cast(decimal_type) * fraction.denominator
        - total.cast(decimal_type) * fraction.numerator
    )
