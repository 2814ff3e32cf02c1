"""Edge-case rows for every rule. The malformed values are synthetic test data."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.support.exports import (
    SourceExports,
    make_delivery_item,
    make_payment_line,
    parse_timestamp,
)
from tiffin.sources import schemas

# This local time does not exist in America/New_York because of the DST transition.
_DST_GAP_TS = "2024-03-10 02:30:00.750"
_LEAP_DAY_END_TS = "2024-02-29 23:59:59.999999"
_HOT_KEY_ORDER_COUNT = 300


def add_edge_case_rows(exports: SourceExports) -> SourceExports:
    for add_rows in (
        _add_loyalty_edge_cases,
        _add_document_edge_cases,
        _add_payment_edge_cases,
        _add_page_edge_cases,
        _add_skewed_keys,
    ):
        add_rows(exports)
    return exports


def _add_loyalty_edge_cases(exports: SourceExports) -> None:
    exports.add(schemas.BONUS_RANKS, "я" * 2048, Decimal(1), Decimal(100))
    exports.add(schemas.BONUS_RANKS, "x" * 2049, Decimal(2), Decimal(100))
    for user_id in (None, "", "nobody", "u", "u"):
        exports.add(schemas.BONUS_USERS, user_id)


def _add_document_edge_cases(exports: SourceExports) -> None:
    exports.user("u", " padded ", "Shared")
    exports.user("u", None, "later but incomplete", at="2024-02-01")
    exports.user("", "", "sHARED")
    exports.user("😀", "first", "ÄB", at="2024-01-01")
    exports.user("😀", "tied with the first", "äb", at="2024-01-01")
    exports.user("～", "sorts before the emoji", "ÄB")
    exports.user("too early", at="2022-01-01")
    exports.user("undated", at=None)
    exports.repeat_last(schemas.USER_DOCS)

    exports.restaurant(
        "r", menu=[("p", "1"), ("p", "2"), ("q", "-1"), (None, "1"), ("s", None)]
    )
    exports.restaurant(
        "r", None, [("gone", "5"), ("p", "2")], at="2023-09-01 00:00:00.5"
    )
    exports.restaurant("r", menu=None, at="2023-10-01")
    exports.restaurant("r", menu=[], at="2023-11-01")
    exports.restaurant("r", "Renamed", [("p", "2"), ("free", "0")], at=_DST_GAP_TS)
    exports.repeat_last(schemas.RESTAURANT_DOCS)
    exports.restaurant("", menu=[("p", "3")])
    exports.restaurant("nameless", None, [("orphan", "3")])
    exports.add(
        schemas.RESTAURANT_DOCS, "holed", "Holed", [None], parse_timestamp("2023-09-01")
    )

    exports.order("gap", "u", "r", _DST_GAP_TS, "OPEN", at=_DST_GAP_TS)
    exports.order("gap", "u", "r", _DST_GAP_TS, at="2024-03-10 04:30:00.750")
    exports.order("gap", "nobody", "r", _DST_GAP_TS, "CANCELLED", at="2024-03-11")
    exports.order(
        "same second", "😀", "", "2024-03-10 02:30:00", "closed", at=_DST_GAP_TS
    )
    exports.order("leap", "", "", _LEAP_DAY_END_TS, at="2024-03-01 02:00:00")
    exports.repeat_last(schemas.ORDER_DOCS)
    exports.order("7", "～", "r", "2024-03-31 23:59:59", at="2024-04-01")
    exports.order("at the open end", "u", "r", "2099-12-31")
    exports.order("too old", "u", "r", "2021-12-31 23:59:59.9")
    exports.order("too new", "u", "r", "2500-01-01")
    exports.order("blank", None, None, None, None, at=None)
    exports.add(
        schemas.ORDER_DOCS,
        "bare",
        None,
        "CLOSED",
        None,
        None,
        parse_timestamp("2023-09-01"),
    )


def _add_payment_edge_cases(exports: SourceExports) -> None:
    exports.payment(
        "gap",
        make_payment_line("p", "2.675"),
        None,
        make_payment_line("p", 1e3),
        5,
        make_payment_line("gone", 0.005),
    )
    exports.payment(
        "gap",
        make_payment_line("free", 0),
        make_payment_line("orphan"),
        make_payment_line("gone", -0.004),
    )
    exports.payment(
        "leap",
        make_payment_line("p", 100, 80),
        make_payment_line("p", -0.005),
        {"product_id": "q"},
    )
    exports.payment(
        "same second", make_payment_line("p", quantity="2"), at="2024-03-10 03:00:00"
    )
    exports.payment(
        7,
        make_payment_line("free", 0),
        make_payment_line(True),
        make_payment_line(["p"]),
    )
    for invalid_value in (
        4.5,
        " 5",
        "+5",
        "05",
        "5.",
        "NaN",
        "",
        True,
        [1],
        {},
        2**31,
        1e12,
        None,
    ):
        exports.payment(
            "7",
            make_payment_line("p", quantity=invalid_value),
            make_payment_line("q", invalid_value),
        )
    exports.payment("at the open end", make_payment_line("p", 2))
    exports.payment(None, make_payment_line("p"))
    exports.payment("no lines")
    valid_json = json.dumps(
        {"order_id": "leap", "product_payments": [make_payment_line("free")]}
    )
    for payload in (
        None,
        "",
        "null",
        "5",
        f"[{valid_json}]",
        valid_json[:-2],
        valid_json + "}",
        valid_json * 2,
    ):
        exports.event(payload)
    exports.event(valid_json.replace('"', "'"))
    exports.event(valid_json, "BONUS_TRANSACTION")
    exports.event(
        json.dumps({"order_id": "leap", "product_payments": make_payment_line("free")})
    )


def _add_page_edge_cases(exports: SourceExports) -> None:
    exports.couriers(c='Ф "quoted"', nameless=None, **{"": ""})
    exports.couriers(c=None)
    exports.deliveries(
        make_delivery_item(
            "gap",
            "d",
            "c",
            "5",
            "0.005",
            delivery_ts="2024-03-10T02:59:59.999999",
            address="A",
        ),
        None,
        make_delivery_item(
            "leap", "", "", 1, delivery_ts="2024-03-01 00:00:00", address=""
        ),
        make_delivery_item(
            7, 7, "c", 4, delivery_ts="2024-03-10 04:59:59.999999", address="A"
        ),
        make_delivery_item("same second", "d", "c", None),
        make_delivery_item("gap", "second try", "nobody"),
        make_delivery_item(None, "no order", None),
        at="2024-04-10 00:00:00",
    )
    invalid_timestamps = ("2023-02-29 10:00:00", "2023-08-01")
    for ts in (*invalid_timestamps, "2023-08-01 24:00:00", "2023-08-01 10:00:00Z"):
        exports.deliveries(
            make_delivery_item("leap", "bad time", "c", delivery_ts=ts), at=None
        )
    exports.deliveries(
        *(
            make_delivery_item("leap", "bad rate", "c", rate)
            for rate in (0, 6, 5.0, "five")
        )
    )
    page = json.dumps([make_delivery_item("leap", "cut off", "c")])
    for feed in schemas.PAGE_SOURCES:
        for body in (
            None,
            "[]",
            '{"error": 1}',
            "<html>",
            page[:-1],
            page + "]",
            "[[], 1, null]",
        ):
            exports.response(feed, body)
        for body in (
            '[{"b": 1.0, "a": "é"}]',
            '[ {"a":"\\u00e9", "b":1e0} ]',
            '[{"a":"É","b":1}]',
        ):
            exports.response(feed, body)


def _add_skewed_keys(exports: SourceExports) -> None:
    """Simulate data skew with many orders for a single user, restaurant, product and courier."""
    exports.couriers(busy="Fleet")
    for i in range(_HOT_KEY_ORDER_COUNT):
        order_ts = f"2024-03-{1 + i % 3:02} {i % 24:02}:00:00"
        exports.order(f"busy {i}", "u", "r", order_ts, at=order_ts)
        exports.payment(
            f"busy {i}", make_payment_line("p", 10, i % 4, i % 3), at=order_ts
        )
        key = f"busy {i}"
        delivery_item = make_delivery_item(
            key, key, "busy", 1 + i % 5, delivery_ts=order_ts
        )
        exports.deliveries(delivery_item, at=order_ts)
    exports.repeat_last(schemas.ORDER_DOCS, _HOT_KEY_ORDER_COUNT)
