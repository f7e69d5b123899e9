"""Exact money arithmetic.

Amounts are aggregated as whole cents with 38-digit precision and converted to ``double`` dollars
only in results. Totals are therefore exact and independent of partitioning. An order with a list
value of 10^24 dollars or more raises an error regardless of ANSI mode; a total can hold a trillion
orders just below that limit without overflowing.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import as_column

CENTS_TYPE = "decimal(38,0)"

# Prices and discounts with at most four decimal places are integers at this scale.
_SCALE = 10_000
# Below this many dollars per order, the scaled product fits into 64 bits.
_SCALED_LIMIT = 9e10
# Below this many dollars per order, the whole cents have at most 18 digits.
_WIDE_LIMIT = 9e15
_ORDER_LIMIT = 1e24


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to ``double`` that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


@cache
def order_cents(price: str = "price", discount: str | None = "discount") -> Column:
    """Compute ``quantity * price * (1 - discount)`` in cents, rounded half up; null if no price.

    Doubles are interpreted as their printed decimal values, so 1.005 dollars is 101 cents. Typical
    values use 64-bit integers; only high-precision values and very large orders fall back to
    slower decimal arithmetic. Pass ``discount=None`` for the list value.
    """
    quantity = F.col("quantity").cast("bigint")
    unit_price = F.col(price)
    discount_rate = F.col(discount) if discount else F.lit(0.0)
    scaled_price = F.rint(unit_price * _SCALE)
    scaled_discount = F.rint(discount_rate * _SCALE)
    fits_bigint = (
        (scaled_price / _SCALE == unit_price)
        & (scaled_discount / _SCALE == discount_rate)
        & (quantity * unit_price < _SCALED_LIMIT)
    )
    scaled_amount = (
        quantity
        * scaled_price.cast("bigint")
        * (_SCALE - scaled_discount.cast("bigint"))
    )
    scaled_cent = _SCALE * _SCALE // 100
    error_message = F.concat(
        F.lit("an order is worth 10^24 dollars or more, at price "), unit_price
    )
    return (
        F.when(
            fits_bigint, integer_divide(scaled_amount + scaled_cent // 2, scaled_cent)
        )
        .when(
            quantity * unit_price < _WIDE_LIMIT,
            _high_precision_cents(quantity, unit_price, discount_rate),
        )
        .when(quantity * unit_price >= _ORDER_LIMIT, F.raise_error(error_message))
        .otherwise(_large_price_cents(quantity, unit_price, discount_rate))
        .cast(CENTS_TYPE)
    )


def _high_precision_cents(quantity: Column, price: Column, discount: Column) -> Column:
    """Compute order cents for up to 20 decimal places of price and 18 of discount.

    The full product exceeds Spark's 38-digit precision, so whole and fractional cents are
    discounted separately.
    """
    scaled_quantity = quantity * 100
    price_fraction = (price.cast("decimal(36,20)") % 1).cast("decimal(20,20)")
    price_fraction_cents = price_fraction * scaled_quantity.cast("decimal(12,0)")
    whole_cents = (
        F.floor(price) * scaled_quantity + price_fraction_cents.cast("bigint")
    ).cast("decimal(18,0)")
    subcent_remainder = (price_fraction_cents % 1).cast("decimal(18,18)")
    multiplier = _discount_multiplier(discount)
    net_cents = (whole_cents * multiplier).cast("decimal(36,18)") + F.floor(
        subcent_remainder * multiplier, F.lit(18)
    )
    return F.round(net_cents).cast("bigint")


def _large_price_cents(quantity: Column, price: Column, discount: Column) -> Column:
    """Compute order cents for prices of millions or more, rounding from a millionth of a cent."""
    cents_multiplier = (quantity * 100).cast("decimal(12,0)") * _discount_multiplier(
        discount
    )
    return F.round(price.cast("decimal(34,10)") * cents_multiplier)


def _discount_multiplier(discount: Column) -> Column:
    # Clamp tiny discounts to 1e-18: any positive discount must make an exact half cent round down.
    discount_rate = F.greatest(discount, F.signum(discount) * 1e-18)
    return (1 - discount_rate.cast("decimal(19,18)")).cast("decimal(19,18)")


def to_cents(amount: Column | str) -> Column:
    """Convert a stored dollar amount, already rounded to two decimal places, to cents."""
    amount = as_column(amount)
    fast_path = F.when(
        F.abs(amount) < _SCALED_LIMIT, F.rint(amount * 100).cast("bigint")
    )
    return fast_path.otherwise((amount.cast("decimal(27,2)") * 100).cast(CENTS_TYPE))


def dollars(cents: Column | str) -> Column:
    """Convert cents to ``double`` dollars."""
    return as_column(cents).cast("double") / 100


def mean_dollars(cents: Column | str, count: Column | str) -> Column:
    """Average a non-negative total in dollars, rounded half up to cents; null for a zero count."""
    cents, count = as_column(cents), as_column(count)
    rounding_increment = ((cents % count) * 2 >= count).cast("int")
    return F.when(
        count > 0, dollars(_wide_integer_divide(cents, count) + rounding_increment)
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, unrounded; null where ``total`` is null or 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def rounded_growth_pct(current: Column | str, previous: Column | str) -> Column:
    """Return percentage growth between two totals, rounded half away from zero to two decimals.

    The result is null where ``previous`` is null or 0.
    """
    change = as_column(current) - as_column(previous)
    base = as_column(previous).cast(CENTS_TYPE)
    basis_points = _wide_integer_divide(
        F.abs(change).cast(CENTS_TYPE) * 20_000 + base, base * 2
    )
    signed_basis_points = F.when(change < 0, -basis_points).otherwise(basis_points)
    return F.when(base > 0, signed_basis_points.cast("double") / 100)


def _wide_integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division where the quotient may exceed 64 bits."""
    dividend = dividend.cast(CENTS_TYPE)
    return (dividend - dividend % divisor) / divisor
