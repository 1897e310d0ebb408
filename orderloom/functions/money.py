"""Prices, discounts and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log10,
    nanvl,
    rint,
    signum,
    sort_array,
    try_divide,
    try_multiply,
    when,
)

from orderloom.schemas import MONEY

# Spark reduces a product of high-precision decimals to scale 6, and double rounding can be off by
# a cent. Scaling one factor up by this many digits first preserves 22 decimal places instead.
_GUARD_PLACES = 16


def money_as_decimal(amount: Column) -> Column:
    """Cast to a decimal rounded to cents (half away from zero), or null on overflow."""
    return amount.try_cast(MONEY)


def to_scaled_decimal(amount: Column) -> dict[str, Column]:
    """Split an amount of any magnitude into decimal ``units`` and a power-of-ten ``unit``.

    Sums grouped by unit are exact and order-independent, and a trillion values cannot overflow.
    The unit is 1 for absolute amounts between one cent and one trillion.
    """
    abs_amount = F.abs(amount)
    magnitude = F.pow(lit(10.0), greatest(floor(log10(abs_amount)), lit(-300)))
    unit = when(abs_amount.between(0.01, 1e12), 1.0).otherwise(magnitude)
    return {
        "unit": unit,
        "units": nanvl(amount / unit, signum(amount)).cast("decimal(38,14)"),
    }


def sum_scaled_decimals() -> Column:
    """Sum per-unit ``to_scaled_decimal`` subtotals into a double, in a deterministic order."""
    amounts = sort_array(collect_list(col("units").cast("double") * col("unit")))
    return aggregate(amounts, lit(0.0), lambda total, amount: total + amount)


def _subtotal(price: Column, quantity: Column) -> Column:
    scale_factor = Decimal(10) ** _GUARD_PLACES
    scaled_price = try_multiply(price.try_cast("decimal(38,20)"), lit(scale_factor))
    scaled_subtotal = try_multiply(scaled_price, quantity.try_cast("decimal(38,20)"))
    exact_subtotal = money_as_decimal(
        F.round(scaled_subtotal, 2 - _GUARD_PLACES) * lit(1 / scale_factor)
    )

    # Fast path for the common case: whole cents times an integer quantity is exact as a double.
    cents = rint(price * 100)
    is_integral = (cents / 100 == price) & (rint(quantity) == quantity)
    fast_subtotal = money_as_decimal(
        (cents * quantity).cast("long") * lit(Decimal("0.01"))
    )
    return when(
        is_integral & (F.abs(cents * quantity) < 1e13), fast_subtotal
    ).otherwise(exact_subtotal)


def price_order(
    price: Column, quantity: Column, discount_pct: Column
) -> dict[str, Column]:
    """Compute the subtotal, discount and total as decimals, rounding to cents at each step."""
    subtotal = _subtotal(price, quantity)
    rate = discount_pct.try_cast("decimal(16,0)") * lit(Decimal("0.01"))
    discount = money_as_decimal(subtotal * rate)
    return {
        "subtotal": subtotal,
        "discount_amount": discount,
        "total_amount": money_as_decimal(subtotal - discount),
    }


def discount_rate(discount_pct: Column) -> Column:
    """Return the discount percentage, or 0 if it is null."""
    return coalesce(discount_pct, lit(0))


def is_discounted(discount_pct: Column) -> Column:
    """Return whether a discount was applied."""
    return discount_rate(discount_pct) > 0


def actual_discount_amount(
    amount: Column, subtotal: Column, discount_pct: Column
) -> Column:
    """Return the recorded discount amount, or derive it from the subtotal and percentage."""
    return coalesce(amount, subtotal * discount_pct / 100)


def revenue_per_item(total: Column, quantity: Column) -> Column:
    """Return the amount paid per item."""
    return try_divide(total, quantity)


def revenue_desc(revenue: Column | str) -> Column:
    """Sort by revenue descending, rounded to cents so floating-point error cannot break ties."""
    return F.round(revenue, 2).desc()
