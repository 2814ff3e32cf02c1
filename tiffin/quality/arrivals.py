"""Source reliability and latency checks, and the impact of late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    isnull,
    last_day,
    to_date,
    zeroifnull,
)

from tiffin.functions.tariff import PAY_DAY_OF_MONTH
from tiffin.functions.times import month_start, seconds_between, truncate_to_second
from tiffin.operators.joins import lookup
from tiffin.operators.merge import latest, union_all
from tiffin.operators.ordered import build_ordered_frame
from tiffin.plans.detail import candidates
from tiffin.sources.folder import SourceFolder
from tiffin.sources.records import parse_pages
from tiffin.sources.schemas import PAGE_SOURCES

_HOUR, _DAY = 3_600, 86_400


def find_versions_behind_cursor(documents: DataFrame) -> DataFrame:
    """Return the late-arriving or tied versions that a cursor on ``update_ts`` alone would skip.

    ``is_latest`` flags those that would leave their document permanently stale if skipped.
    """
    versions = documents.where("update_ts IS NOT NULL").select(
        "seq", "object_id", "update_ts"
    )
    skipped_versions = (
        build_ordered_frame(versions.distinct(), by=["seq"])
        .max_before(cursor_ts=col("update_ts"))
        .rows()
        .where("update_ts <= cursor_ts")
    )
    latest_versions = latest(versions, ["object_id"], ["update_ts", "seq"])
    latest_versions = latest_versions.selectExpr("object_id", "seq AS newest_seq")
    return lookup(skipped_versions, latest_versions, "object_id").selectExpr(
        "seq", "object_id", "update_ts", "cursor_ts", "seq = newest_seq AS is_latest"
    )


def compute_feed_lag(delivery_pages: DataFrame) -> DataFrame:
    """Summarize feed lag by delivery month, including how many deliveries missed pay day."""
    deliveries = (
        candidates.deliveries(delivery_pages)
        .groupBy("delivery_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            expr(
                "max_by(delivery_ts, struct(page_id, item_no)) FILTER (WHERE reason IS NULL)"
            ).alias("delivery_ts"),
        )
        .dropna()
    )
    lag = seconds_between(truncate_to_second("delivery_ts"), col("first_seen"))
    pay_day = date_add(last_day(to_date("delivery_ts")), PAY_DAY_OF_MONTH)
    return deliveries.groupBy(month_start("delivery_ts").alias("month_start")).agg(
        count("*").alias("deliveries"),
        count_if(lag <= _HOUR).alias("within_hour"),
        count_if(lag <= _DAY).alias("within_day"),
        count_if(to_date("first_seen") >= pay_day).alias("after_pay_day"),
        F.max(lag).alias("max_lag_seconds"),
    )


def count_responses_by_day(sources: SourceFolder) -> DataFrame:
    """Count total, empty and failed responses, and items received, per feed and day.

    The day comes from the date header, and is null if the header is missing or unparseable.
    """
    responses = union_all(
        parse_pages(sources.read(feed)).selectExpr(
            f"'{feed.name}' AS feed",
            "date(fetched_at) AS request_day",
            "array_size(items) AS size",
        )
        for feed in PAGE_SOURCES
    )
    return responses.groupBy("feed", "request_day").agg(
        count("*").alias("responses"),
        count_if(col("size") == 0).alias("empty_pages"),
        count_if(isnull("size")).alias("failed"),
        zeroifnull(F.sum("size")).alias("items"),
    )
