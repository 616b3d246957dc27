"""Small synthetic test tables with many ties, conflicting duplicates, nulls and boundary values."""

import math
from itertools import cycle
from random import Random

from tests.builders import at, make_event, make_inbox_file, make_message

HUGE_ID = 2**62

_EDGE_CASE_VALUES = {
    "order_id": [None],
    "user_id": [None, 0, -3, HUGE_ID, HUGE_ID + 1],
    "product_id": [None, 0, -1, HUGE_ID],
    "order_number": [None, 0, 1, 2**31 - 1],
    "order_dow": [None, -1, 6, 7],
    "order_hour_of_day": [None, 0, 23, 24],
    "days_since_prior_order": [None, -1.0, 0.25, 30.0, 30.5],
    "add_to_cart_order": [None, 0, 1, 63, 64, 2**31 - 1],
    "reordered": [None, 0, 1, 2],
}

# Intentionally malformed payloads.
BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b'"text"',
    b"not json",
    b"\xff\xfe\x00",
    b'[{"order_id": 1}]',
    b'{"order_id": 1, "user_id": 2',
    b'{"order_id": 1, "days_since_prior_order": "unkn',
    b'{"order_id": 1, "note": "\xff"}',
    b'{"order_id": 1, "user_id": "\\u12", "reordered": 1}',
    b'{"order_id": "1", "user_id": 1.0, "product_id": true, "order_number": 3000000000, "order_dow": [1]}',
    b'{"order_id": {"order_id": 4}, "ORDER_DOW": 2, " reordered": 1, "user_id": 99999999999999999999}',
    b'{"order_id": 3, "days_since_prior_order": "7.0", "client": {"user_id": 5}, "tags": [], "": null}',
    b'\n {"days_since_prior_order": "NaN", "order_id": 3, "note": "\\u00e9 \\"x\\""}\n',
]


def make_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a dataset, keyed by table name."""
    rng = Random(seed)
    bronze_rows = make_messy_events(rng, range(-2, 110))
    for row in rng.sample(bronze_rows, 12):
        row["days_since_prior_order"] = rng.choice([math.nan, math.inf])
    order_headers = list({row["order_id"]: row for row in bronze_rows}.values())
    channels = cycle([" Web", "web", "APP ", None, "store", "", "web"])
    return {
        "bronze_orders": bronze_rows,
        "order_messages": make_messy_messages(rng),
        "source_orders": [
            row | {"sales_channel": next(channels)}
            for row in order_headers[5:] + rng.sample(bronze_rows, 25)
        ],
        "source_order_lines": [
            _corrupt_row(rng, row)
            for row in rng.sample(bronze_rows, len(bronze_rows) * 3 // 4)
        ],
        "inbox_files": make_messy_files(),
        "products": [
            {
                "product_id": product_id,
                "product_name": rng.choice([None, "", " Tea ", "Käse"]),
                "aisle_id": rng.choice([None, 1, 1, 1, 2, 9]),
                "department_id": rng.choice([None, 1, 2, 2, 9]),
            }
            for product_id in range(2, 40)
        ],
        "aisles": [{"aisle_id": 1, "aisle": "tea"}, {"aisle_id": 2, "aisle": None}],
        "departments": [
            {"department_id": department_id, "department": "pantry"}
            for department_id in (1, 2, 3)
        ],
        "erasure_requests": [
            {"request_id": request_id, "user_id": user_id}
            for request_id, user_id in enumerate([7, 7, None, 999, 3, HUGE_ID])
        ],
    }


def make_messy_events(rng: Random, order_ids: range) -> list[dict]:
    """Generate two months of order events for a few customers, with exact and conflicting duplicates."""
    rows = []
    for order_id in order_ids:
        order_header = {
            "user_id": rng.choice([7, 7, 7, *range(1, 14)]),
            "order_number": rng.randint(1, 6),
            "order_dow": rng.randint(0, 6),
            "order_hour_of_day": rng.choice([0, 8, 9, 23]),
            "days_since_prior_order": rng.choice([None, 0.0, 7.0, 12.5]),
        }
        product_ids = [1, 2, 3, 4] if rng.random() < 0.4 else []
        product_ids += rng.choices(range(1, 30), k=rng.randint(1, 4))
        day = rng.randint(-3, 45)
        for position, product_id in enumerate(product_ids, start=1):
            event = make_event(
                order_id,
                product_id,
                position,
                reordered=rng.randint(0, 1),
                **order_header,
            )
            for _ in range(rng.choice([1, 1, 2, 3])):
                ingested_at = at(
                    days=day + rng.choice([0, 0, 0, 20]),
                    microseconds=rng.choice([-1, 0]),
                )
                rows.append(
                    _corrupt_row(rng, event) | {"ingestion_timestamp": ingested_at}
                )
    return rows


def make_messy_messages(rng: Random) -> list[dict]:
    """Generate topic messages in arrival order, with out-of-order send timestamps."""
    payloads = make_messy_events(rng, range(95, 125)) + BAD_PAYLOADS
    timed_payloads = [
        (payload, at(days=rng.choice([0, 1, 9]), minutes=15 * rng.randint(-4, 6)))
        for payload in payloads
    ]
    timed_payloads += [
        (None, at(days=day, hours=5)) for day in range(7) for _ in range(20)
    ]
    rng.shuffle(timed_payloads)
    offset, messages = 0, []
    for payload, sent_at in timed_payloads:
        offset += rng.choice([1, 1, 1, 3000])
        row = make_message(offset, payload, sent_at, partition=rng.choice([0, 0, 0, 5]))
        messages.append(
            row | {"msg_key": rng.choice([row["msg_key"]] * 12 + [None, b"", b"0100"])}
        )
    return messages


def make_messy_files() -> list[dict]:
    """Build intentionally malformed inbox files, with order lines arriving before and after their orders."""
    return [
        make_inbox_file(
            "order_lines/a.csv",
            'reordered,order_id,product_id\r\n1,07,"5"\r\n\r\n0,8.0\r\n0,99,1\r\n',
        ),
        make_inbox_file(
            "orders/a.csv",
            "\N{BOM}order_id,user_id,days_since_prior_order\n7, 3 ,NaN\n8,-04,.5\n,1,2",
        ),
        make_inbox_file(
            "orders/b.csv",
            '\n\nnote,"order_id",order_dow,order_dow\n"a, ""b"", ü",9,1,2\n"",7,n/a\n \n',
        ),
        make_inbox_file(
            "orders/c.csv",
            "order_id,ORDER_DOW,order_number\n10,1,3000000000\norder_id\n+7,1,7.5\n",
        ),
        make_inbox_file(
            "order_lines/b.csv",
            "order_id,product_id,add_to_cart_order\n9,1,1\n9,1,1\n7,2,2,extra\n,3,1\n",
        ),
        *(
            make_inbox_file(f"orders/{name}.csv", "order_id\n55\n")
            for name in ("sent", "sent-again")
        ),
        make_inbox_file("orders/empty.csv", ""),
        make_inbox_file("orders/header.csv", "order_id,user_id\n"),
        make_inbox_file("orders/d.CSV", "order_id\n7\n"),
        make_inbox_file("orders/e.csv.tmp", "order_id\n7\n"),
    ]


def _corrupt_row(rng: Random, row: dict) -> dict:
    if rng.random() > 0.2:
        return row
    field = rng.choice(list(_EDGE_CASE_VALUES))
    return row | {field: rng.choice(_EDGE_CASE_VALUES[field])}
