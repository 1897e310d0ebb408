"""Categorical labels for orders and customers.

Some thresholds differ between the batch and streaming paths. Reports depend on both definitions,
so ``profile`` selects which one to use.
"""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

Profile = Literal["batch", "stream"]

# Each label maps to its exclusive upper bound.
GENERATIONS = {"Gen Z": 25, "Millennial": 40, "Gen X": 55, "Boomer": 70}
ORDER_SIZES = {"Small": 50, "Medium": 200, "Large": 500}
DAY_PARTS = {"Night": 6, "Morning": 12, "Afternoon": 18}

HIGH_VALUE_THRESHOLD = 500


def _bucketize(
    value: Column, upper_bounds: Mapping[str, int], default_label: str
) -> Column:
    (first_label, first_bound), *remaining_bounds = upper_bounds.items()
    bucket = when(value < first_bound, first_label)
    for label, upper_bound in remaining_bounds:
        bucket = bucket.when(value < upper_bound, label)
    return bucket.otherwise(default_label)


def _is_stream(profile: Profile) -> bool:
    if profile not in ("batch", "stream"):
        raise ValueError(f"Unknown profile {profile!r}; use 'batch' or 'stream'.")
    return profile == "stream"


def customer_segment(age: Column, profile: Profile = "batch") -> Column:
    """Map a customer's age to a generation label.

    The batch profile labels null ages and ages of 70 or more "Silent". The stream profile has no
    such label: it treats null ages as 0 and labels ages of 70 or more "Boomer".
    """
    if _is_stream(profile):
        return _bucketize(coalesce(age, lit(0)), GENERATIONS, "Boomer")
    return _bucketize(age, GENERATIONS, "Silent")


def order_size(total: Column) -> Column:
    """Return the order's size bucket, treating a null total as 0."""
    return _bucketize(coalesce(total, lit(0)), ORDER_SIZES, "Extra Large")


def is_high_value(total: Column, profile: Profile = "batch") -> Column:
    """Return whether the total is at least 500 (batch) or strictly above 500 (stream)."""
    is_high = (
        total > HIGH_VALUE_THRESHOLD
        if _is_stream(profile)
        else total >= HIGH_VALUE_THRESHOLD
    )
    return coalesce(is_high, lit(False))


def day_part(hour: Column) -> Column:
    """Map an hour to its six-hour time-of-day bucket."""
    return _bucketize(hour, DAY_PARTS, "Evening")


def format_customer_id(customer_number: Column) -> Column:
    """Format a customer number as a ``cust_<number>`` ID."""
    return concat(lit("cust_"), customer_number.cast("string"))


def placeholder_email(customer_id: Column) -> Column:
    """Build a placeholder email address from a customer ID."""
    return concat(customer_id, lit("@example.com"))
