"""Test connectors and batch plans. No server is needed; all URLs and credentials are fake."""

from __future__ import annotations

import io
import json
from datetime import UTC, datetime
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from tests.support.exports import SourceExports, make_delivery_item
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.plans.staging.loads import stage
from tiffin.sources import queries, schemas
from tiffin.sources.batches import VersionCursor, batch_by_time
from tiffin.sources.documents import DocumentStore, read_export
from tiffin.sources.feed_client import HttpFeed, Response
from tiffin.sources.folder import SourceFolder
from tiffin.sources.live import LiveSources
from tiffin.sources.paged_feed import copy_feed, define_feed_table, read_feed
from tiffin.sources.relational import Database


def make_paginated_feed(
    length: int, max_page_size: int = 100, broken_from: int | None = None
):
    """Return a fake feed serving ``range(length)`` in pages of up to ``max_page_size`` items."""

    def fetch(offset: int, limit: int) -> Response:
        if broken_from is not None and offset >= broken_from:
            return Response('{"error": "try later"}')
        return Response(
            json.dumps(
                list(range(offset, min(offset + min(limit, max_page_size), length)))
            )
        )

    return fetch


def collect_page_items(pages_df) -> list[int]:
    pages = collect_sorted_tuples(pages_df, "page_offset", "response")
    return [item for _, body in pages for item in json.loads(body)]


@pytest.mark.parametrize(
    ("length", "most"), [(0, 10), (320, 10), (1_001, 7), (25_003, 10)]
)
def test_read_feed_of_unknown_length_returns_each_item_once(spark, length, most):
    pages_df, end_offset = read_feed(
        spark, make_paginated_feed(length, most), page_size=10, connections=2
    )
    assert (collect_page_items(pages_df), end_offset) == (list(range(length)), length)


def test_copy_feed_fails_on_error_body_and_resumes_from_saved_offset(warehouse):
    table = define_feed_table("numbers")
    copy_feed(warehouse, table, make_paginated_feed(25), page_size=10, start_offset=3)
    with pytest.raises(PythonException, match="not an array"):
        copy_feed(
            warehouse, table, make_paginated_feed(90, broken_from=45), page_size=10
        )
    assert warehouse.read(table).cursor == {"last_loaded_offset": 25}
    snapshot = copy_feed(warehouse, table, make_paginated_feed(90), page_size=10)
    assert collect_page_items(snapshot.rows()) == list(range(3, 90))


class FakeUrlopen:
    """Fake ``urlopen`` that raises the given errors in order, then returns a response."""

    def __init__(self, *errors: Exception) -> None:
        self.errors, self.requests = list(errors), []

    def __call__(self, request, timeout):
        self.requests.append((request.full_url, request.unredirected_hdrs, timeout))
        if self.errors:
            raise self.errors.pop(0)
        response = io.BytesIO(b"[1]")
        response.headers = {"x-request-id": "r1", "date": "today"}
        return response

    def feed(self) -> HttpFeed:
        url = "https://feed.example/couriers"
        headers = {"Key": "made-up"}
        return HttpFeed(
            url, headers, {"from": "a b"}, 5, 3, first_pause_seconds=0, open_url=self
        )


def make_http_error(code: int) -> HTTPError:
    return HTTPError("https://feed.example", code, "", None, None)


def test_http_retries_transient_errors_and_sends_credentials():
    fake_urlopen = FakeUrlopen(
        TimeoutError(), make_http_error(429), make_http_error(503)
    )
    assert fake_urlopen.feed()(20, 10) == Response("[1]", "r1", "today")
    url = "https://feed.example/couriers?from=a+b&limit=10&offset=20"
    assert fake_urlopen.requests == [(url, {"Key": "made-up"}, 5)] * 4


@pytest.mark.parametrize(("code", "attempts"), [(401, 1), (500, 4)])
def test_http_raises_on_non_retryable_error_or_after_max_retries(code, attempts):
    fake_urlopen = FakeUrlopen(*[make_http_error(code)] * 9)
    with pytest.raises(HTTPError):
        fake_urlopen.feed()(0, 10)
    assert len(fake_urlopen.requests) == attempts


def test_connection_settings_read_secrets_from_environment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("SECRET", "made-up")
    (path := tmp_path / "connections.toml").write_text("""
        loyalty = { url = "jdbc:postgresql://db.example/bonus", options.password = "${SECRET}" }
        orders.options."connection.uri" = "mongodb://reader:${SECRET}@store.example"
        deliveries = { url = "https://feed.example/", connections = 3, headers.Key = "${SECRET}" }
        """)
    sources = LiveSources.from_file(spark, str(path))
    feed = sources.feeds["delivery_pages"]
    assert (feed.url, feed.headers) == (
        "https://feed.example/deliveries",
        {"Key": "made-up"},
    )
    assert (sources.loyalty.options, sources.feed_connections) == (
        {"password": "made-up"},
        3,
    )
    assert "made-up" not in repr(sources)


def test_jdbc_read_partitions_rows_after_cursor_by_id_range(spark):
    # Use an embedded in-memory Derby database, so no server is needed.
    url = "jdbc:derby:memory:loyalty"
    users = [(i * 3, f"u{i}") for i in range(50)]
    make_df("ID bigint, ORDER_USER_ID string", users).write.jdbc(
        f"{url};create=true", "users"
    )
    database = Database(url, connections=4)
    schema = schemas.BONUS_USERS.schema
    df = database.rows_after(spark, "users", schema, last_id=30)
    assert (collect_sorted_tuples(df), df.rdd.getNumPartitions()) == (users[11:], 4)
    assert database.rows_after(spark, "users", schema, last_id=147).isEmpty()


def test_stages_new_document_with_same_timestamp_as_cursor(spark, warehouse, tmp_path):
    collection = str(tmp_path / "users")
    update_ts = datetime(2024, 3, 10, 2, 30, 0, 5, UTC)
    store = DocumentStore(format="parquet", collection_option="path")
    sources = LiveSources(
        spark, None, store, {}, remote_names={"user_docs": collection}
    )
    for key in ("b", "a"):
        ddl = "_id string, name string, login string, update_ts timestamp"
        make_df(ddl, [(key, "Name", "login", update_ts)]).write.parquet(
            collection, "append"
        )
        staged = stage(warehouse, sources, schemas.USER_DOCS)
    naive_ts = update_ts.replace(tzinfo=None)
    assert collect_sorted_tuples(staged.rows(), "object_id", "update_ts") == [
        ("a", naive_ts),
        ("b", naive_ts),
    ]
    assert stage(warehouse, sources, schemas.USER_DOCS).number == staged.number == 2


def test_live_feed_staging_resumes_from_saved_offset(spark, warehouse):
    for length in (60, 130):
        sources = LiveSources(
            spark, None, None, {"courier_pages": make_paginated_feed(length)}, 2
        )
        staged = stage(warehouse, sources, schemas.COURIER_PAGES)
    pages = collect_sorted_tuples(staged.rows(), "first_page_id", "item_count")
    assert [size for _, size in pages] == [50, 10, 50, 20]
    assert staged.cursor["last_loaded_offset"] == 130


def test_read_export_uses_utc_and_quarantines_corrupt_lines(spark, tmp_path):
    valid = '{"seq": 1, "_id": {"$oid": "a"}, "update_ts": {"$date": "2024-03-10T02:30:00.5Z"}}'
    # Deliberately malformed lines.
    corrupt = [
        valid[:40],
        valid + valid,
        f"[{valid}]",
        valid.replace("03-10", "13-10"),
        "{}",
    ]
    (path := tmp_path / "users.jsonl").write_text("\n".join([valid, *corrupt, valid]))
    quarantine_dir = str(tmp_path / "quarantine")
    df = read_export(spark, str(path), schemas.USER_DOCS, quarantine_dir)
    assert (
        collect_sorted_tuples(df)
        == [(1, "a", None, None, datetime(2024, 3, 10, 2, 30, 0, 500000))] * 2
    )
    quarantined = collect_sorted_tuples(
        spark.read.parquet(quarantine_dir), "line", "endswith(file_name, 'users.jsonl')"
    )
    assert quarantined == sorted((line, True) for line in corrupt)


def test_resuming_from_any_batch_returns_each_remaining_version_once(spark, tmp_path):
    exports = SourceExports()
    for key, day in zip("cabbaca", (1, 1, 1, 1, 2, 1, 2), strict=True):
        exports.order(key, "u", "r", at=f"2023-08-0{day} 12:00:00")
    folder = exports.write(tmp_path)
    high_water_marks_df = queries.batch_high_water_mark(spark, folder, size=2)
    cursors = collect_sorted_tuples(
        high_water_marks_df, "last_loaded_ts", "last_object_id", "last_loaded_id"
    )

    documents_df = SourceFolder(spark, folder).read(schemas.ORDER_DOCS)
    assert [seq for *_, seq in cursors] == [2, 0, 4, 6]
    for batches_done, cursor in enumerate(cursors, start=1):
        remaining_df = batch_by_time(documents_df, 100, VersionCursor(*cursor))
        remaining_seqs = [
            seq
            for _, seq in collect_sorted_tuples(remaining_df, "batch_position", "seq")
        ]
        assert remaining_seqs == [1, 2, 3, 0, 5, 4, 6][2 * batches_done :]


def test_batch_plans_cover_each_record_once_and_report_cursors(spark, tmp_path):
    exports = SourceExports()
    exports.rows[schemas.BONUS_OUTBOX] = [
        (n, datetime.min, "", None) for n in (0, 4, 5, 9, 30)
    ]
    for key in "cab":
        exports.order(key, "u", "r")
    exports.repeat_last(schemas.ORDER_DOCS)
    for size in (1, 5, 0, 1):
        exports.deliveries(*[make_delivery_item("o", "d", "c")] * size)
    folder = exports.write(tmp_path)

    assert collect_sorted_tuples(queries.scan_id_cursor(spark, folder, size=2)) == [
        (0, 1, 1, 2, -1, 4),
        (4, 1, 2, 2, -1, 4),
        (5, 2, 1, 2, 4, 9),
        (9, 2, 2, 2, 4, 9),
        (30, 3, 1, 1, 9, 30),
    ]
    assert collect_sorted_tuples(
        queries.scan_ts_cursor(spark, folder, size=2).drop("seq", "update_ts")
    ) == [
        ("a", 1, 1, False),
        ("b", 1, 2, True),
        ("c", 2, 1, True),
    ]
    assert collect_sorted_tuples(queries.page_batch_limit(spark, folder, size=2)) == [
        (0, 1, 0, 1, 6, 1),
        (1, 5, 1, 1, 6, 1),
        (3, 1, 6, 4, 1, 3),
    ]
