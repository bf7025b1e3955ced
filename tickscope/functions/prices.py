"""Price cleaning and exact decimal arithmetic for averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices are summed as decimals with ten fractional digits, so an average does
# not depend on summation order. A price of 10^17 or more stops the job with an
# overflow error rather than being left out.
PRICE_DECIMAL = "decimal(27,10)"
TOTAL_DECIMAL = "decimal(37,10)"
# Sums that decimal(24,6) holds exactly are narrowed to it before dividing,
# which leaves Spark room for 20 fractional digits in the quotient.
SHORT_DECIMAL = "decimal(24,6)"
COUNT_DECIMAL = "decimal(20,0)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means 'no price' in the feed; Spark would otherwise let it win comparisons."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_price(c) -> Column:
    """True when a price is present: neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def as_price_decimal(c) -> Column:
    return col_of(c).cast(PRICE_DECIMAL)


def exact_mean(total, count) -> Column:
    """Mean from an exact decimal sum and a count, as double.

    Rounded once for sums with up to six fractional digits, and otherwise at
    most once more. Null when the count is zero (the sum is then null as well).
    """
    total, count = col_of(total), col_of(count)
    short = total.try_cast(SHORT_DECIMAL)
    quotient = F.try_divide(F.when(short == total, short), count.cast(COUNT_DECIMAL))
    return F.coalesce(quotient.cast("double"), F.try_divide(total.cast("double"), count.cast("double")))
