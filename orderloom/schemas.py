"""The shapes of the shop's data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)


def struct_of(**fields: DataType) -> StructType:
    """A struct of nullable fields, in the order given."""
    return StructType([StructField(name, kind) for name, kind in fields.items()])


# Quantity and age are doubles on the wire; only the processed table truncates them.
ORDER_FIELDS: dict[str, DataType] = {
    "order_id": STRING,
    "customer_id": STRING,
    "product_name": STRING,
    "category": STRING,
    "quantity": DOUBLE,
    "price": DOUBLE,
    "subtotal": DOUBLE,
    "discount_percentage": LONG,
    "discount_amount": DOUBLE,
    "total_amount": DOUBLE,
    "order_date": STRING,
    "customer_age": DOUBLE,
    "customer_location": STRING,
    "payment_method": STRING,
    "shipping_method": STRING,
    "is_prime_member": BOOLEAN,
    "device_type": STRING,
    "session_duration_seconds": LONG,
    "items_viewed": LONG,
    "is_returning_customer": BOOLEAN,
    "referral_source": STRING,
    "promo_code_used": STRING,
    "estimated_delivery_days": LONG,
}

MONEY_FIELDS = ("price", "subtotal", "discount_amount", "total_amount")

PROFILE_FIELDS: dict[str, DataType] = {
    "customer_id": STRING,
    "age": INT,
    "location": STRING,
    "created_date": STRING,
    "loyalty_tier": STRING,
    "email": STRING,
    "total_purchases": INT,
    "last_purchase_date": STRING,
}

# One delivery of the order stream: the records that a consumer is handed together.
DELIVERY_SCHEMA = struct_of(
    batch_id=LONG,
    delivered_at=TIMESTAMP,
    records=ArrayType(
        struct_of(data=STRING, sequence_number=STRING, partition_key=STRING)
    ),
)

DEAD_LETTER_SCHEMA = struct_of(
    batch_id=LONG,
    record_no=INT,
    item_identifier=STRING,
    partition_key=STRING,
    data=STRING,
    failed_at=TIMESTAMP,
    error=STRING,
)

BATCH_REPORT_SCHEMA = struct_of(
    batch_id=LONG,
    processed_records=LONG,
    failed_records=LONG,
    total_records=LONG,
    status_code=INT,
    reported_at=TIMESTAMP,
    retry_items=ArrayType(STRING),
)

# One published order.
MESSAGE_SCHEMA = struct_of(
    sequence_number=LONG, partition_key=STRING, payload=STRING, published_at=TIMESTAMP
)

_METRIC_FIELDS = {
    "metric_namespace": STRING,
    "metric_name": STRING,
    "dimensions": ArrayType(struct_of(dim_name=STRING, dim_value=STRING)),
}

INPUT_TABLES: dict[str, StructType] = {
    "order_events": struct_of(
        sequence_number=LONG, arrived_at=TIMESTAMP, **ORDER_FIELDS
    ),
    "raw_order_lines": struct_of(
        file_path=STRING, line_no=LONG, landed_at=TIMESTAMP, line_text=STRING
    ),
    "stream_batches": DELIVERY_SCHEMA,
    "order_store": struct_of(
        **{"order_id": STRING, "sequence_number": LONG}
        | ORDER_FIELDS
        | dict.fromkeys(MONEY_FIELDS, MONEY)
    ),
    "customer_store": struct_of(**PROFILE_FIELDS),
    "profile_writes": struct_of(write_id=LONG, written_at=TIMESTAMP, **PROFILE_FIELDS),
    "lookup_requests": struct_of(
        request_id=LONG, request_kind=STRING, lookup_key=STRING
    ),
    "metric_points": struct_of(**_METRIC_FIELDS, ts=TIMESTAMP, metric_value=DOUBLE),
    "alarm_rules": struct_of(
        rule_name=STRING,
        **_METRIC_FIELDS,
        statistic=STRING,
        period_seconds=INT,
        evaluation_periods=INT,
        threshold=DOUBLE,
        missing_policy=STRING,
    ),
    "panel_series": struct_of(
        curve_name=STRING,
        panel=STRING,
        **_METRIC_FIELDS,
        statistic=STRING,
        period_seconds=INT,
    ),
    "log_events": struct_of(
        event_id=LONG, log_group=STRING, call_id=STRING, ts=TIMESTAMP, message=STRING
    ),
}
