"""A ten-order example dataset with hand-calculated payouts, plus corrections to it."""

from __future__ import annotations

from tests.support.exports import SourceExports, make_delivery_item, make_payment_line

LATE_ARRIVAL_TS = "2023-09-05 08:00:00"


def build_ten_order_exports() -> SourceExports:
    exports = SourceExports()
    exports.user("u1", "Анна", "anna")
    exports.user("u2", "Boris", "boris")
    exports.restaurant("r1", "Plov", [("p1", "1000"), ("p2", "250.50")])
    exports.restaurant("r2", "Wok", [("p3", "3000")])
    exports.restaurant("r3", "Empty")
    exports.couriers(**{f"c{i}": f"Courier {i}" for i in range(1, 6)})

    exports.order("o1", "u1", "r1", "2023-07-31 23:50:00")
    exports.order("o2", "u2", "r1", "2023-07-31 12:00:00")
    exports.order("o3", "u1", "r2", "2023-08-01 10:00:00")
    exports.order("o4", "u2", "r1", "2023-08-02 11:00:00")
    exports.order("o5", "u1", "r2", "2023-08-02 12:00:00", "CANCELLED")
    exports.order("o6", "u2", "r1", "2023-08-03 09:00:00")
    exports.order("o7", "u1", "r1", "2023-08-03 13:00:00")
    exports.order("o8", "u1", "r1", "2023-08-04 09:00:00", "OPEN")
    exports.order("o9", "u2", "r2", "2023-08-01 10:00:00", "OPEN")
    exports.order("o10", "u9", "r1", "2023-08-05 09:00:00")

    exports.payment(
        "o1",
        make_payment_line("p1", 1000, 100, 50),
        make_payment_line("p2", 501, 0, 25.05),
    )
    exports.payment("o2", make_payment_line("p1", 1000, 0, 50))
    exports.payment("o3", make_payment_line("p3", 3000, 0, 150))
    exports.payment(
        "o4", make_payment_line("p1", 3000, 500), make_payment_line("p2", 250.50)
    )
    exports.payment("o5", make_payment_line("p3", 3000))
    exports.payment("o6", make_payment_line("p2", 250.50))
    exports.payment("o7", make_payment_line("p1", 1000))
    exports.event('{"order_id": "o1", "coupon": 5}', "coupon_issued")

    exports.deliveries(
        make_delivery_item("o1", "d1", "c1", 5, 100),
        make_delivery_item("o2", "d2", "c1", 4),
        make_delivery_item("o3", "d3", "c2", 5, 10.10),
        make_delivery_item("o4", "d4", "c3", 3, 20),
        make_delivery_item("o5", "d5", "c3", 5),
        make_delivery_item("o6", "d6", "c4", 4),
    )
    return exports


def add_corrections(exports: SourceExports) -> SourceExports:
    """Add an example of each kind of late-arriving or corrected data that restates a mart."""
    exports.user("u9", "Late", "late", at=LATE_ARRIVAL_TS)
    exports.restaurant(
        "r2", "Wok & Roll", [("p3", "3100"), ("p2", "260")], at=LATE_ARRIVAL_TS
    )
    exports.couriers(c1="Renamed")
    exports.order("o2", "u2", "r2", "2023-08-10 12:00:00", at=LATE_ARRIVAL_TS)
    exports.order("o8", "u1", "r1", "2023-08-04 09:00:00", at=LATE_ARRIVAL_TS)
    exports.order("o3", "u2", "r1", "2023-08-01 10:00:00", at="2023-07-01 00:00:00")
    exports.payment("o4", make_payment_line("p1", 2000, 1900), at=LATE_ARRIVAL_TS)
    exports.deliveries(
        make_delivery_item("o7", "d7", "c5", 5, 7),
        make_delivery_item("o6", "d6", "c2", 4),
        make_delivery_item("o3", "d3", "c2", 2, 1),
        make_delivery_item("o5", "d5", "c3", 6),
        at=LATE_ARRIVAL_TS,
    )
    return exports
