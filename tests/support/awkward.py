"""Generators for small input tables consisting mostly of edge cases.

All data here is synthetic, including the corrupted text and the log lines.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from orderloom.schemas import MONEY_FIELDS
from tests.support.rows import (
    DEFAULT_ORDER,
    make_delivery,
    make_dimensions,
    make_order_json,
    record,
    make_alarm_rule,
)

START = datetime(2024, 10, 5)

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
PRODUCT_NAMES = [
    "Kettle",
    "kettle",
    " Kettle ",
    "",
    'A "b", c',
    "two\nlines",
    "cr\r\nlf",
    "\\",
]
PRODUCT_NAMES += ["\uffee", "\U0001f600"]
CUSTOMERS = ["cust_1000"] * 12 + ["", "CUST_1000", *[f"cust_{n}" for n in range(22)]]

EDGE_CASE_VALUES = {
    "customer_id": CUSTOMERS,
    "product_name": [*PRODUCT_NAMES, "Tent", "Trowel", "#1"],
    "category": ["Kitchen", "Kitchen", "Garden", "kitchen", ""],
    "quantity": [1, 1, 2, 3, 5, 2.5, 0.75, 40, 1, 2, 0, -1],
    "price": [10.7, 2.675, 19.9, 50.0, 1.005, 250.0, 0.004, 99.99, 12.5, 0.0],
    "subtotal": [100.0, 10.7, 2.675, 0.0, -0.0, -1.005],
    "discount_percentage": [0, 0, 5, 10, 25, 100, -5],
    "discount_amount": [0.0, 2.68, 2.67, 10.0],
    "total_amount": [
        49.99,
        50,
        199.99,
        200,
        499.99,
        500,
        500.01,
        10.7,
        8.02,
        0.25,
        90,
        -3,
    ],
    "customer_age": [-1, -0.5, 0, 24, 24.5, 25, 39, 40, 54, 55, 69, 69.9, 70, 124, 3e9],
    "customer_location": ["North", "north", "Süd", ""],
    "payment_method": ["Wallet", "wallet", "Card", ""],
    "is_prime_member": [True, False],
    "device_type": ["Phone", "Slate"],
    "items_viewed": [1, 4, 20],
    "is_returning_customer": [True, False],
    "referral_source": ["Search", "Social", ""],
    "promo_code_used": [None, "", "FROST5"],
    "estimated_delivery_days": [2, 7],
}

TIME_SUFFIXES = [
    "",
    "",
    "T05:59:59.999999",
    "T06:00:00",
    " 12:00:00.5",
    "T18:00:00Z",
    "T23:30:00-05:00",
    "T00:10:00+05:30",
    "T10:00:00.25+19:00",
    "T23:45:00-00:30",
]
INVALID_DATES = [
    "",
    "pending",
    "2024",
    "2024-11-31",
    "2024-1-5",
    "0000-01-01",
    "2024-11-05Z",
    " 2024-11-05",
    "2024-11-05\n",
    "2024-11-05T10:00",
    "2024-11-05t10:00:00",
    "2024-11-05T24:00:00",
    "2024-11-05T10:60:00",
    "2024-11-05T10:00:60",
    "2024-11-05T10:00:00.",
    "2024-11-05T10:00:00.1234567",
    "2024-11-05T10:00:00+0100",
    "2024-11-05T10:00:00+24:00",
    "２０２４-11-05",
]

# Values to inject into any field of a JSON order. Most are of the wrong type for most fields.
JSON_VALUES = [
    "19.90",
    "",
    "NaN",
    7,
    5.0,
    1e3,
    True,
    None,
    [1, "a"],
    {"b": 1, "a": None},
]
EXTRA_FIELDS = [
    "till_code",
    "gift_wrap",
    "delivery_slot",
    "Price",
    "a.b c",
    "order_size",
]

NON_OBJECT_JSON = [
    "404",
    "null",
    "true",
    '"heartbeat"',
    '""',
    json.dumps(make_order_json()),
    "[[{}]]",
]
MALFORMED_JSON = [
    "{order: lost}",
    "{'order_id': 'x'}",
    '{"price": NaN}',
    '{"price": 01}',
    '{"a": 1,}',
    '{"a": "tab\there"}',
    make_order_json()[:-9],
    make_order_json() + " x",
    make_order_json() + make_order_json(),
    make_order_json() + "," + make_order_json(),
    make_order_json() + "]",
    f"[{make_order_json()},",
    f"[{make_order_json()},]",
    f"[{make_order_json()}] x",
    f"[{make_order_json()}],[{make_order_json()}]",
    '[{"tags": [1]',
    "[",
    "\t",
]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    events = _make_events(rng)
    return {
        "order_events": events,
        "order_store": _make_order_store(rng, events),
        "raw_order_lines": _make_raw_lines(rng),
        "stream_batches": _make_deliveries(rng),
        "customer_store": [
            _make_profile(rng, customer_id)
            for customer_id in sorted(set(CUSTOMERS))[::2]
        ],
        "profile_writes": _make_profile_writes(rng),
        "lookup_requests": _make_requests(rng),
        **_make_monitoring_tables(rng),
    }


def _make_order(rng):
    order = DEFAULT_ORDER | {
        name: rng.choice(values) for name, values in EDGE_CASE_VALUES.items()
    }
    order["order_id"] = rng.choice(["hot", "", *[f"o{rng.randrange(600)}"] * 10])
    day = START + timedelta(rng.choice([*range(20), *range(50, 62), *range(85, 112)]))
    order["order_date"] = f"{day:%Y-%m-%d}{rng.choice(TIME_SUFFIXES)}"
    if rng.random() < 0.1:
        order["order_date"] = rng.choice(INVALID_DATES)
    return {
        name: None if rng.random() < 0.04 else value for name, value in order.items()
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_events(rng):
    rows = [
        _make_order(rng)
        | {"sequence_number": n - 5, "arrived_at": START + timedelta(hours=2.7 * n)}
        for n in range(1000)
    ]
    return _add_duplicates(rng, rows)


def _make_order_store(rng, events):
    early_events = {e["order_id"]: e for e in events if e["sequence_number"] < 300}
    stored_orders = [
        row
        for key, row in early_events.items()
        if key is not None and rng.random() < 0.8
    ]
    return [
        row
        | {"sequence_number": row["sequence_number"] + rng.choice([0, 0, 0, -1, 1])}
        | {"quantity": rng.choice([row["quantity"], row["quantity"], None])}
        | {
            k: None if row[k] is None else Decimal(f"{row[k]:.2f}")
            for k in MONEY_FIELDS
        }
        for row in [*stored_orders, stored_orders[0] | {"order_id": "only stored"}]
    ]


def _make_order_json(rng, **overrides):
    order = {
        name: value for name, value in _make_order(rng).items() if rng.random() > 0.03
    }
    for field_names, probability in ((list(DEFAULT_ORDER), 0.2), (EXTRA_FIELDS, 0.5)):
        if rng.random() < probability:
            order[rng.choice(field_names)] = rng.choice(JSON_VALUES)
    fields = list((order | overrides).items())
    return json.dumps(
        dict(rng.sample(fields, len(fields))), ensure_ascii=rng.random() < 0.5
    )


def _make_sequence_numbers(rng):
    """Return an iterator of unique 41- and 42-digit sequence number strings in random order."""
    return iter(str(10**41 + offset) for offset in rng.sample(range(-2000, 2000), 4000))


def _make_raw_lines(rng):
    sequence_numbers = _make_sequence_numbers(rng)

    def make_element():
        if rng.random() < 0.08:
            return rng.choice([*NON_OBJECT_JSON, "{}"])
        return _make_order_json(rng, sequence_number=next(sequence_numbers))

    arrays = [
        f"[{', '.join(make_element() for _ in range(rng.randint(1, 9)))}]"
        for _ in range(60)
    ]
    objects = [f" {make_element()}\t" for _ in range(60)]
    unsequenced = [
        make_order_json(order_id="hot"),
        make_order_json(order_id="lone", huge=10**41, mixed=1),
    ]
    empty = [None, "", "   ", "[]", " [ ] ", '{"mixed": 1.5, "nothing": null}']
    lines = arrays + objects + unsequenced + empty + NON_OBJECT_JSON + MALFORMED_JSON
    return [
        {
            "file_path": f"orders/{START + timedelta(n % 7 * 15):%Y/%m/%d}/batch {n % 21}.json",
            "line_no": n // 21 + 1,
            "landed_at": START + timedelta(n % 7 * 15 + n % 3 * 4),
            "line_text": line,
        }
        for n, line in enumerate(rng.sample(lines, len(lines)))
    ] + [
        {
            "file_path": "orders/2025/02/01/a",
            "line_no": 1,
            "landed_at": START,
            "line_text": "",
        }
    ]


def _make_deliveries(rng):
    sequence_numbers = _make_sequence_numbers(rng)
    payloads = (
        [_make_order_json(rng) for _ in range(200)] + NON_OBJECT_JSON + MALFORMED_JSON
    )
    payloads += [
        "{}",
        " { } ",
        "",
        b"\xff\xfe",
        b'{"a": "\xc3"}',
        f"[{make_order_json()}]",
    ]
    payloads += [
        json.dumps(DEFAULT_ORDER, indent=2) + "\r\n",
        make_order_json(order_id=17),
    ]
    payloads += [
        make_order_json(sequence_number="9" * 42),
        make_order_json(total_amount=2.675),
    ]
    records = [record(payload, next(sequence_numbers)) for payload in payloads]
    records += [
        record("{}") | {"data": data}
        for data in ("e30", "e3 0", "e30=\n", "@@@@", None)
    ]
    records += [
        None,
        record("{}", sequence_number=None),
        record("{}", partition_key=None),
    ]
    rng.shuffle(records)
    batches = [records[i : i + 13] for i in range(0, len(records), 13)]
    batches += [batches[0], batches[1] * 2, [], [record("{oops")]]
    return [
        make_delivery(n * 3 - 2, *batch, at=START + timedelta(days=4 * n, hours=n))
        for n, batch in enumerate(batches)
    ] + [make_delivery(999) | {"records": None}]


def _make_profile(rng, customer_id):
    return {
        "customer_id": customer_id,
        "age": rng.choice([30, 30, 30, None]),
        "location": rng.choice(["North", "North", "North", "north"]),
        "created_date": rng.choice(["2024-01-01", None]),
        "loyalty_tier": rng.choice(["Gold", "Gold", "", None]),
        "email": f"{customer_id}@example.com",
        "total_purchases": 0,
        "last_purchase_date": f"2024-10-{rng.randint(10, 30)}",
    }


def _make_profile_writes(rng):
    rows = [
        _make_profile(rng, rng.choice([None, *CUSTOMERS[:-6]]))
        | {
            "write_id": n - 3,
            "written_at": START + timedelta(days=rng.randrange(5, 110)),
        }
        for n in range(300)
    ]
    return _add_duplicates(rng, rows)


def _make_requests(rng):
    keys = [
        None,
        "",
        "hot",
        "HOT",
        " hot",
        *CUSTOMERS[:18],
        *[f"o{n}" for n in range(30)],
    ]
    kinds = ["order", "customer", "customer_orders", "Order"]
    return [
        {
            "request_id": n,
            "request_kind": rng.choice(kinds),
            "lookup_key": rng.choice(keys),
        }
        for n in range(300)
    ]


def _make_monitoring_tables(rng):
    base_time = datetime(2025, 1, 31, 21)
    dimension_sets = [
        make_dimensions(stack="a", function="processor"),
        make_dimensions(function="processor", stack="a"),
        make_dimensions(stack="a/b", function="producer"),
        make_dimensions(function="processor", **{"function-x": "1"}),
        [],
    ]
    offsets = [*range(0, 3000, 20), *range(6000, 7300, 20), *range(10_500, 10_900, 20)]
    points = [
        {
            "metric_namespace": rng.choice(["functions"] * 5 + ["other"]),
            "metric_name": rng.choice(["failures"] * 3 + ["run_ms"]),
            "dimensions": rng.choice(dimension_sets),
            "ts": base_time
            + timedelta(seconds=rng.choice(offsets) - rng.choice([0, 1e-6])),
            "metric_value": rng.choice(
                [None, -2.0, 0.0, 5.0, 10.0, 10.0, 10.5, 11.0, 40.0]
            ),
        }
        for _ in range(900)
    ]
    rules = [
        make_alarm_rule(),
        make_alarm_rule(rule_name="long", statistic="Maximum", evaluation_periods=3),
        make_alarm_rule(
            rule_name="mean",
            statistic="Average",
            period_seconds=420,
            evaluation_periods=1,
        ),
        make_alarm_rule(
            rule_name="quiet",
            dimensions=dimension_sets[0],
            missing_policy="not_breaching",
        ),
        make_alarm_rule(rule_name="unused", metric_name="none"),
    ]
    messages = [
        None,
        "",
        "Saved order 1",
        "Error saving order: timeout",
        "error saving order",
        "Error landing file: denied",
        "first line\nTERRORS",
        "Batch done: processed=7 failed=0",
        "Batch done: processed=007 failed=2",
        "Batch done: processed=7 failed=0\n",
        "Batch done: processed=1234567890 failed=0",
    ]
    logs = [
        {
            "event_id": n,
            "log_group": rng.choice(
                ["a/processor", "a/b/processor", "ab/etl", "processor"]
            ),
            "call_id": rng.choice([None, "", *map(str, range(25))]),
            "ts": base_time + timedelta(seconds=rng.randrange(-900, 9000, 150)),
            "message": rng.choice(messages),
        }
        for n in range(600)
    ]
    return {
        "metric_points": _add_duplicates(rng, points),
        "alarm_rules": rules,
        "panel_series": [
            r | {"curve_name": r["rule_name"], "panel": "health"} for r in rules
        ],
        "log_events": logs,
    }
