"""Pure-Python reference implementation of the library's business rules."""

import base64
import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from orderloom.schemas import DOUBLE, BOOLEAN, LONG, ORDER_FIELDS, STRING
from tests.support.rows import read_rows

_JSON_TYPES = {DOUBLE: (int, float), LONG: (int,), BOOLEAN: (bool,)}
_DATE_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?", re.A
)
MALFORMED = object()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_date(text):
    try:
        return (
            datetime.fromisoformat(text)
            if _DATE_PATTERN.fullmatch(text or "")
            else None
        )
    except ValueError:
        return None


def to_utc(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts and ts.tzinfo else ts


def multiply_to_cents(*factors):
    """Multiply the factors' decimal representations exactly and round half up to cents."""
    if None in factors:
        return None
    with localcontext(prec=80):
        product = Decimal(1)
        for factor in factors:
            product *= Decimal(str(factor))
        return product.quantize(Decimal("0.01"), ROUND_HALF_UP)


def compute_amounts(price, quantity, discount_percentage):
    subtotal = multiply_to_cents(price, quantity)
    discount = multiply_to_cents(subtotal, discount_percentage, "0.01")
    return subtotal, discount, None if discount is None else subtotal - discount


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return MALFORMED


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def parse_order(fields):
    """Extract the order fields from a JSON object, or return ``None`` on a type mismatch."""
    order = {}
    for name, dtype in ORDER_FIELDS.items():
        value = fields.get(name)
        if (
            dtype != STRING
            and value is not None
            and type(value) not in _JSON_TYPES[dtype]
        ):
            return None
        order[name] = as_text(value) if dtype == STRING else value
    return order


def folder_day(file_path):
    return date(*map(int, file_path.split("/")[1:4]))


def raw_records(data_dir):
    """Yield each raw-zone record with its source line, ``value``, ``reason`` and typed ``order``."""
    for line in read_rows(data_dir, "raw_order_lines"):
        if not (line["line_text"] or "").strip(" "):
            continue
        day = folder_day(line["file_path"])
        parsed = parse_json(line["line_text"])
        for element_no, value in (
            enumerate(parsed, 1) if isinstance(parsed, list) else [(0, parsed)]
        ):
            record = line | {
                "element_no": element_no,
                "value": value,
                "day": day,
                "order": None,
            }
            if not isinstance(value, dict):
                yield record | {
                    "reason": "not_json" if value is MALFORMED else "not_object"
                }
            elif order := parse_order(value):
                order = {"sequence_number": value.get("sequence_number")} | order
                yield record | {"reason": None, "order": order}
            else:
                yield record | {"reason": "mistyped"}


def read_raw_objects(data_dir):
    return [
        record for record in raw_records(data_dir) if isinstance(record["value"], dict)
    ]


def _decode_payload(record):
    if None in record.values() or len(record["data"]) % 4:
        return None
    try:
        payload = parse_json(base64.b64decode(record["data"], validate=True).decode())
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    numeric_values = [payload.get(name, 0) for name in ("customer_age", "total_amount")]
    return (
        payload
        if all(type(value) in (int, float) for value in numeric_values)
        else None
    )


def read_stream_records(data_dir):
    """Yield each stream record. Valid records include a decoded ``payload`` and derived fields."""
    for batch in read_rows(data_dir, "stream_batches"):
        for record_no, record in enumerate(batch.pop("records") or [], 1):
            record = record or dict.fromkeys(
                ["data", "sequence_number", "partition_key"]
            )
            payload = _decode_payload(record)
            derived = (
                {}
                if payload is None
                else _derive_stream_fields(payload, batch["delivered_at"])
            )
            yield batch | record | {
                "record_no": record_no,
                "payload": payload,
            } | derived


def read_valid_records(data_dir):
    return [
        record
        for record in read_stream_records(data_dir)
        if record["payload"] is not None
    ]


def read_latest_records(data_dir):
    """Return the latest record for each order, as stored in the keyed table."""
    keyed = [
        r
        for r in read_valid_records(data_dir)
        if isinstance(r["payload"].get("order_id"), str)
    ]
    return [
        max(
            versions,
            key=lambda r: (int(r["sequence_number"]), r["batch_id"], r["record_no"]),
        )
        for order_id, versions in group_by(keyed, lambda r: r["order_id"]).items()
        if order_id
    ]


def classify_order_size(total):
    return ["Small", "Medium", "Large", "Extra Large"][
        sum(total >= n for n in (50, 200, 500))
    ]


def classify_generation(age):
    labels = ["Gen Z", "Millennial", "Gen X", "Boomer", "Silent"]
    return labels[sum(age is None or age >= n for n in (25, 40, 55, 70))]


def _derive_stream_fields(payload, processed_at):
    order_time = parse_date(as_text(payload.get("order_date"))) or processed_at
    return {
        "processed_timestamp": processed_at,
        "order_id": as_text(payload.get("order_id")),
        "total_amount": payload.get("total_amount"),
        "customer_segment": classify_generation(
            min(payload.get("customer_age", 0), 69)
        ),
        "order_size": classify_order_size(payload.get("total_amount", 0)),
        "is_high_value": payload.get("total_amount", 0) > 500,
        "order_year": order_time.year,
        "order_month": order_time.month,
        "order_day": order_time.day,
        "order_hour": order_time.hour,
        "order_weekday": order_time.weekday(),
        "is_weekend": order_time.weekday() > 4,
    }


def has_valid_values(order):
    has_ids = order["order_id"] is not None and order["customer_id"] is not None
    return has_ids and all(
        (order[k] or 0) > 0 for k in ("price", "quantity", "total_amount")
    )


def is_valid(order):
    return has_valid_values(order) and parse_date(order["order_date"]) is not None


def deduplicate_orders(orders):
    return [
        max(versions, key=lambda o: (is_valid(o), int(o["sequence_number"] or 0)))
        for versions in group_by(orders, lambda o: o["order_id"]).values()
    ]


def get_latest_valid_orders(orders):
    """Return the latest valid version of each order, adding its UTC order time as ``at``."""
    valid_orders = filter(is_valid, deduplicate_orders(orders))
    return [
        order | {"at": to_utc(parse_date(order["order_date"]))}
        for order in valid_orders
    ]


def read_feed_orders(data_dir):
    return get_latest_valid_orders(read_rows(data_dir, "order_events"))


def day_of(order):
    return order["at"].date()


def week_start(day):
    return day - timedelta(day.weekday())
