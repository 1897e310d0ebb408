"""Seeded synthetic order data for demos and load tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.functions.dates import backdate, timestamp_literal, format_iso_timestamp
from orderloom.functions.draws import draw_choice, draw_int, draw_uniform, draw_uuid
from orderloom.functions.labels import format_customer_id
from orderloom.functions.money import price_order
from orderloom.schemas import INPUT_TABLES
from orderloom.session import use_utc

# Values to sample from for each categorical field.
CHOICES = {
    "product_name": [
        "Laptop",
        "Smartphone",
        "Tablet",
        "Headphones",
        "Smartwatch",
        "Camera",
        "Keyboard",
        "Mouse",
        "Monitor",
        "Speaker",
        "USB Drive",
        "External HDD",
        "Webcam",
        "Microphone",
        "Router",
        "Printer",
        "Scanner",
        "Desk Lamp",
        "Power Bank",
        "Cable Set",
    ],
    "category": [
        "Electronics",
        "Computers",
        "Accessories",
        "Audio",
        "Networking",
        "Storage",
        "Mobile",
        "Gaming",
        "Office",
        "Smart Home",
    ],
    "discount_percentage": [0, 5, 10, 15, 20, 25],
    "customer_location": ["NY", "CA", "TX", "FL", "IL", "PA", "OH", "GA", "NC", "MI"],
    "payment_method": [
        "Credit Card",
        "Debit Card",
        "PayPal",
        "Apple Pay",
        "Google Pay",
        "Amazon Pay",
    ],
    "shipping_method": ["Standard", "Express", "Next Day", "Two Day", "Economy"],
    "is_prime_member": [True, False],
    "device_type": ["Mobile", "Desktop", "Tablet", "App iOS", "App Android"],
    "is_returning_customer": [True, False],
    "referral_source": ["Direct", "Google", "Facebook", "Email", "Instagram"],
    "promo_code_used": [None, "SAVE10", "FREESHIP", "WELCOME20"],
}

# Inclusive (min, max) bounds for each sampled integer field.
RANGES = {
    "customer_number": (1000, 9999),
    "customer_age": (18, 70),
    "quantity": (1, 5),
    "session_duration_seconds": (30, 1800),
    "items_viewed": (1, 20),
    "estimated_delivery_days": (2, 7),
    "days_ago": (0, 7),
    "hours_ago": (0, 23),
    "minutes_ago": (0, 59),
}

PRICE_RANGE = (10.0, 2000.0)


def synthesize_orders(
    spark: SparkSession, count: int, seed: int, as_of: datetime, first_sequence: int = 0
) -> DataFrame:
    """Generate ``count`` order events arriving at ``as_of``, dated within the preceding 8 days.

    Fields are sampled independently, keyed by sequence number, so the output is deterministic on
    any cluster. Use ``first_sequence`` to continue a previously generated dataset.
    """
    use_utc(spark)
    key = col("sequence_number")
    now = timestamp_literal(as_of)
    sampled_columns = {
        "order_id": draw_uuid(key, seed, "order_id"),
        "price": F.round(draw_uniform(key, seed, "price", *PRICE_RANGE), 2),
        **{
            name: draw_choice(key, seed, name, values)
            for name, values in CHOICES.items()
        },
        **{name: draw_int(key, seed, name, *bounds) for name, bounds in RANGES.items()},
    }
    placed_at = backdate(now, col("days_ago"), col("hours_ago"), col("minutes_ago"))
    derived_columns = {
        "arrived_at": now,
        "customer_id": format_customer_id(col("customer_number")),
        "order_date": format_iso_timestamp(placed_at),
        **price_order(col("price"), col("quantity"), col("discount_percentage")),
    }
    return (
        spark.range(first_sequence, first_sequence + count)
        .toDF("sequence_number")
        .withColumns(sampled_columns)
        .withColumns(derived_columns)
        .select([col(f.name).cast(f.dataType) for f in INPUT_TABLES["order_events"]])
    )
