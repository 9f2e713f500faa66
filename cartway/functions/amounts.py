"""Money and quantity expressions. Sums use decimals, so results do not depend on partitioning."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, lit, try_divide, zeroifnull

AMOUNT_TYPE = "decimal(28,4)"
CENTS_TYPE = "decimal(28,2)"
BIG_INTEGER_TYPE = "decimal(38,0)"


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning null if there are none."""
    return F.sum(column).cast(AMOUNT_TYPE)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zeroifnull(F.sum(column)).cast(AMOUNT_TYPE)


def line_revenue() -> Column:
    """Compute price times quantity minus discount, which may differ from the stored net amount."""
    return col("unit_price") * col("base_qty") - col("disc_amount")


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def format_amount(amount: Column | str) -> Column:
    """Format an amount with exactly two decimal places and no exponent or thousands separators."""
    return round_to_cents(amount).cast("string")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since the product overflows 64 bits at a few billion baskets."""
    return left.cast(BIG_INTEGER_TYPE) * right.cast(BIG_INTEGER_TYPE)


def as_fraction(threshold: float | Fraction) -> Fraction:
    """Convert a threshold to an exact fraction: 0.07 becomes 7/100, not the nearest double."""
    return Fraction(str(threshold))


def ratio_at_least(
    numerator: Column, denominator: Column, threshold: float | Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` in integer arithmetic, so the boundary is exact."""
    min_ratio = as_fraction(threshold)
    scaled_numerator = exact_product(numerator, lit(min_ratio.denominator))
    return scaled_numerator >= exact_product(denominator, lit(min_ratio.numerator))


def quotient_sort_key(dividend: Column, divisor: Column) -> Column:
    """Build a sort key for ``dividend / divisor`` that distinguishes quotients beyond double precision.

    The key is the long division result to 36 decimal places, as an array of 18-digit groups.
    """
    digit_groups = []
    for _ in range(3):
        digit_groups.append(call_function("div", dividend, divisor))
        dividend = exact_product(dividend % divisor, lit(10**18))
    return array(*digit_groups)
