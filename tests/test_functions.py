"""Tests for the timezone-naive timestamp functions and the payout tariff."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.functions import times
from tiffin.functions.money import to_money
from tiffin.functions.tariff import STANDARD_TARIFF, Tariff, PayoutTier
from tiffin.plans.marts.settlement import in_trailing_month


def test_timestamps_in_dst_gap_are_not_shifted():
    df = make_df(
        "ts timestamp_ntz", [(datetime(2024, 3, 10, 2, 44, 59, 999999),)]
    ).select(
        times.truncate_to_second("ts"),
        times.truncate_to_quarter_hour("ts"),
        times.month_start("ts"),
        times.format_year_month("ts"),
        times.format_time_of_day("ts"),
        times.seconds_between(
            times.timestamp_literal("2024-03-10 01:44:59"), col("ts")
        ),
    )
    second = datetime(2024, 3, 10, 2, 44, 59)
    quarter_hour = datetime(2024, 3, 10, 2, 30)
    assert collect_sorted_tuples(df) == [
        (second, quarter_hour, date(2024, 3, 1), "2024-03", "02:44:59", 3600)
    ]


def test_truncate_to_second_rounds_down_before_unix_epoch():
    df = make_df("ts timestamp_ntz", [(datetime(1969, 12, 31, 23, 59, 59, 500000),)])
    assert collect_sorted_tuples(df.select(times.truncate_to_second("ts"))) == [
        (datetime(1969, 12, 31, 23, 59, 59),)
    ]


def test_parse_http_date_accepts_only_valid_dates_in_http_format():
    expected_by_header = {
        "Sun, 30 Jul 2023 16:00:02 GMT": datetime(2023, 7, 30, 16, 0, 2),
        "Mon, 10 Mar 2024 02:30:00 GMT": datetime(2024, 3, 10, 2, 30),
        "Sun, 31 Jun 2023 16:00:02 GMT": None,
        "Sun, 30 Foo 2023 16:00:02 GMT": None,
        "Sun, 30 Jul 2023 16:00:02 UTC": None,
        "2023-07-30 16:00:02": None,
        "": None,
        None: None,
    }
    df = make_df("header string", [(header,) for header in expected_by_header])
    assert (
        dict(
            collect_sorted_tuples(df.select("header", times.parse_http_date("header")))
        )
        == expected_by_header
    )


def test_trailing_month_of_march_31_starts_on_leap_day():
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 31), date(2024, 4, 1)]
    df = make_df("settlement_date date", [(day,) for day in days])
    assert collect_sorted_tuples(df.where(in_trailing_month(date(2024, 3, 31)))) == [
        (days[1],),
        (days[2],),
    ]


def test_tier_lower_bound_is_inclusive():
    expected_percents = {
        (399, 100): 5,
        (4, 1): 7,
        (9, 2): 8,
        (98_004, 20_001): 8,
        (49, 10): 10,
        (5, 1): 10,
    }
    df = make_df("rate_sum bigint, ratings bigint", expected_percents)
    actual = collect_sorted_tuples(
        df.select("*", STANDARD_TARIFF.percent("rate_sum", "ratings"))
    )
    assert {
        (rate_sum, ratings): percent for rate_sum, ratings, percent in actual
    } == expected_percents


def test_pay_is_greater_of_percentage_and_tariff_minimum():
    df = make_df(
        "amount decimal(14,2), rate int, one int", [(100, 3, 1), (10_000, 3, 1)]
    )
    flat_tariff = Tariff(tiers=(PayoutTier(None, 50, Decimal(60)),))
    pay_columns = (
        tariff.pay(col("amount"), "rate", "one")
        for tariff in (STANDARD_TARIFF, flat_tariff)
    )
    assert collect_sorted_tuples(df.select(*pay_columns)) == [(100, 60), (500, 5000)]


def test_fee_and_reward_are_rounded_independently(spark):
    total = lit(Decimal("250.50"))
    fee = STANDARD_TARIFF.processing_fee(total)
    reward = STANDARD_TARIFF.restaurant_reward(total, lit(0))
    df = spark.range(1).select(to_money(fee), to_money(reward))
    assert collect_sorted_tuples(df) == [(Decimal("62.63"), Decimal("187.88"))]
