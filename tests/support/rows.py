"""Builders for input rows and tables. All test data is synthetic."""

import base64
import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schemas import INPUT_TABLES

BASE_TIME = datetime(2024, 11, 27, 12)

DEFAULT_ORDER = {
    "order_id": "o1",
    "customer_id": "cust_1",
    "product_name": "Kettle",
    "category": "Kitchen",
    "quantity": 2,
    "price": 50.0,
    "subtotal": 100.0,
    "discount_percentage": 10,
    "discount_amount": 10.0,
    "total_amount": 90.0,
    "order_date": "2024-11-27T10:00:00",
    "customer_age": 30,
    "customer_location": "North",
    "payment_method": "Wallet",
    "shipping_method": "Parcel",
    "is_prime_member": True,
    "device_type": "Phone",
    "session_duration_seconds": 120,
    "items_viewed": 4,
    "is_returning_customer": False,
    "referral_source": "Search",
    "promo_code_used": None,
    "estimated_delivery_days": 3,
}


def make_event(sequence_number, **overrides):
    """Build a valid order event with an ID based on its sequence number, then apply ``overrides``."""
    id_fields = {"sequence_number": sequence_number, "order_id": f"o{sequence_number}"}
    return DEFAULT_ORDER | id_fields | {"arrived_at": BASE_TIME} | overrides


def make_order_json(without=(), **overrides):
    return json.dumps(
        {k: v for k, v in (DEFAULT_ORDER | overrides).items() if k not in without}
    )


def record(payload, sequence_number="1", partition_key="cust_1"):
    payload_bytes = payload if isinstance(payload, bytes) else payload.encode()
    data = base64.b64encode(payload_bytes).decode()
    return {
        "data": data,
        "sequence_number": sequence_number,
        "partition_key": partition_key,
    }


def make_delivery(batch_id, *records, at=BASE_TIME):
    return {"batch_id": batch_id, "delivered_at": at, "records": list(records)}


def make_dimensions(**dimensions):
    return [
        {"dim_name": name, "dim_value": value} for name, value in dimensions.items()
    ]


def make_metric_point(minute_offset, value, name="failures", **dimensions):
    return {
        "metric_namespace": "functions",
        "metric_name": name,
        "dimensions": make_dimensions(**dimensions),
        "ts": BASE_TIME + timedelta(minutes=minute_offset),
        "metric_value": value,
    }


def make_alarm_rule(**overrides):
    return {
        "rule_name": "failures",
        "metric_namespace": "functions",
        "metric_name": "failures",
        "dimensions": [],
        "statistic": "Sum",
        "period_seconds": 60,
        "evaluation_periods": 2,
        "threshold": 10.0,
        "missing_policy": None,
    } | overrides


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_df(spark, name, rows):
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def add_file(folder, name, rows):
    """Add a Parquet file to a stream's source directory with a later mtime than existing files."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(folder))
    path = f"{folder}/{file_index:04d}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    os.utime(path, (BASE_TIME.timestamp() + file_index,) * 2)


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def read_rows(folder, name):
    """Read an input table as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]
