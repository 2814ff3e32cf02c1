"""Test the staging layer: stored rows, quarantined rows and incremental load cursors."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.support.example import build_ten_order_exports
from tests.support.exports import DEFAULT_TS, SourceExports, make_delivery_item
from tests.support.frames import collect_dicts, collect_sorted_tuples
from tests.support.plain_json import parse_hashable_json
from tiffin.plans.staging import queries
from tiffin.plans.staging.loads import load_staging, stage
from tiffin.plans.staging.tables import STAGING_TABLES
from tiffin.sources import schemas
from tiffin.sources.folder import SourceFolder

HISTORY_START = datetime(2022, 1, 1)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    def run_stage(
        exports: SourceExports, source: schemas.Source, limit: int | None = None
    ):
        return stage(
            warehouse, SourceFolder(spark, exports.write(tmp_path)), source, limit
        )

    return run_stage


@pytest.mark.parametrize(
    ("query", "source", "keys"),
    [
        (queries.stg_users, schemas.USER_DOCS, ["name", "login"]),
        (queries.stg_restaurants, schemas.RESTAURANT_DOCS, ["name", "menu"]),
        (
            queries.stg_orders,
            schemas.ORDER_DOCS,
            ["date", "final_status", "restaurant", "user"],
        ),
    ],
    ids=["users", "restaurants", "orders"],
)
def test_stages_latest_version_as_json_with_sorted_keys(
    spark, messy_dir, messy_exports, query, source, keys
):
    def serialize_value(value: object) -> object:
        return (
            f"{value:%Y-%m-%d %H:%M:%S}"
            if isinstance(value, datetime)
            else float(value)
        )

    expected = {}
    eligible_rows = [
        row for row in messy_exports.rows[source] if row[-1] and row[-1] > HISTORY_START
    ]
    for _, *values in sorted(eligible_rows, key=lambda row: (row[-1], row[0])):
        document = dict(zip(["_id", *keys, "update_ts"], values, strict=True))
        expected[values[0]] = (
            parse_hashable_json(json.dumps(document, default=serialize_value)),
            values[-1],
        )

    rows = collect_sorted_tuples(query(spark, messy_dir))
    assert {
        key: (parse_hashable_json(text), update_ts) for _, key, text, update_ts in rows
    } == expected
    assert len({row[0] for row in rows}) == len(rows) == len(expected)
    for _, _, text, _ in rows:
        assert list(json.loads(text)) == sorted(["_id", *keys, "update_ts"])
        assert "\\u04" not in text


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (queries.stg_couriers, schemas.COURIER_PAGES),
        (queries.stg_deliveries, schemas.DELIVERY_PAGES),
    ],
    ids=["couriers", "deliveries"],
)
def test_deduplicates_pages_by_content(spark, messy_dir, messy_exports, query, source):
    requests_by_content = defaultdict(list)
    for page_id, request_id, _, body in messy_exports.rows[source]:
        if (items := parse_hashable_json(body)) and isinstance(items, tuple):
            requests_by_content[items].append((page_id, request_id))
    expected = [
        (min(requests)[0], *max(requests), len(items), items)
        for items, requests in requests_by_content.items()
    ]
    rows = collect_sorted_tuples(query(spark, messy_dir).drop("request_date"))
    assert [(*row[:-1], parse_hashable_json(row[-1])) for row in rows] == expected


def test_layer_load_reports_counts_and_cursors_and_rerun_commits_nothing(
    spark, messy_dir, messy_exports, warehouse
):
    report = collect_dicts(queries.staging_layer_load(spark, messy_dir, warehouse.root))
    report_by_source = {row["source_table"]: row for row in report}
    assert len(report) == len(schemas.ALL_SOURCES)
    for source, rows in messy_exports.rows.items():
        expected_cursor = dict.fromkeys(
            ["last_loaded_id", "last_loaded_ts", "last_loaded_offset"]
        )
        if source in schemas.RELATIONAL_SOURCES:
            expected_cursor["last_loaded_id"] = rows[-1][0]
        elif source in schemas.DOCUMENT_SOURCES:
            expected_cursor["last_loaded_ts"] = max(
                row[-1] or HISTORY_START for row in rows
            )
        else:
            bodies = (parse_hashable_json(row[-1]) for row in rows)
            expected_cursor["last_loaded_offset"] = sum(
                len(b) for b in bodies if isinstance(b, tuple)
            )
        staged_count = warehouse.read(STAGING_TABLES[source]).rows().count()
        counts = {
            "source_table": source.name,
            "rows_in": len(rows),
            "rows_staged": staged_count,
        }
        assert report_by_source[source.name] == {**counts, **expected_cursor}

    rerun_snapshots = load_staging(warehouse, SourceFolder(spark, messy_dir))
    assert {snapshot.number for snapshot in rerun_snapshots.values()} == {1}


def test_failing_source_does_not_block_other_sources(spark, warehouse, tmp_path):
    class FailingOutboxFolder(SourceFolder):
        def extract(self, source, cursor):
            df = super().extract(source, cursor)
            should_fail = source is schemas.BONUS_OUTBOX
            return (
                df.where("id < 3 OR raise_error('down') IS NULL") if should_fail else df
            )

    sources = [schemas.BONUS_OUTBOX, schemas.USER_DOCS]
    with pytest.raises(ExceptionGroup, match="failed: bonus_outbox"):
        load_staging(
            warehouse,
            FailingOutboxFolder(spark, build_ten_order_exports().write(tmp_path)),
            sources,
        )
    assert [warehouse.read(STAGING_TABLES[source]).number for source in sources] == [
        0,
        1,
    ]


def test_load_resumes_after_last_id_and_is_idempotent_after_cursor_reset(
    run, warehouse
):
    exports = SourceExports()
    source = schemas.BONUS_USERS
    for user in ("a", None):
        exports.add(source, user)
    assert run(exports, source).cursor == {"last_loaded_id": 1}

    exports.add(source, "a")
    snapshot = run(exports, source)
    assert collect_sorted_tuples(snapshot.rejected(), "id", "reason") == [
        (1, "no readable order_user_id")
    ]
    assert collect_sorted_tuples(snapshot.rows(), "id", "load_no") == [(0, 1), (2, 2)]

    warehouse.reset_cursor(snapshot.table)
    reloaded = run(exports, source)
    assert collect_sorted_tuples(reloaded.rows()) == collect_sorted_tuples(
        snapshot.rows()
    )
    assert collect_sorted_tuples(reloaded.rejected()) == collect_sorted_tuples(
        snapshot.rejected()
    )


def test_stages_late_documents_and_timestamp_ties_across_batch_limit(run):
    exports = SourceExports()
    source = schemas.USER_DOCS
    for key in "abc":
        exports.user(key, at=f"{DEFAULT_TS}.000001")
    first = run(exports, source, limit=2)
    assert first.cursor == {"last_loaded_ts": f"{DEFAULT_TS}.000001", "last_seq": 1}

    exports.user("late", at="2022-06-01")
    exports.user("a", "Older", at="2022-06-01")
    second = run(exports, source)
    assert collect_sorted_tuples(second.rows(), "object_id", "seq") == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("late", 3),
    ]
    assert set(collect_sorted_tuples(first.rows())) <= set(
        collect_sorted_tuples(second.rows())
    )


def test_batch_limit_does_not_split_pages(run):
    exports = SourceExports()
    for page in range(2):
        exports.deliveries(
            *(make_delivery_item("o", f"d{page}{i}", "c") for i in range(10))
        )
    assert (
        run(exports, schemas.DELIVERY_PAGES, limit=1).cursor["last_loaded_offset"] == 10
    )
    assert (
        run(exports, schemas.DELIVERY_PAGES, limit=1).cursor["last_loaded_offset"] == 20
    )
    assert run(exports, schemas.DELIVERY_PAGES, limit=1).number == 2


def test_duplicate_page_keeps_id_and_updates_headers(spark, run, tmp_path):
    exports = SourceExports()
    feed = schemas.DELIVERY_PAGES
    for body in ('[{"a": 1, "b": 2}]', "[1]"):
        exports.response(feed, body)
    first = run(exports, feed)

    # The last three bodies simulate failed responses.
    for body in (
        '[{"b":2.0,"a":1e0}]',
        "[1, 2]",
        "[]",
        '{"error": "x"}',
        "[1, 2",
        None,
    ):
        exports.response(feed, body, at="2023-09-01 00:00:00")
    second = run(exports, feed)
    id_columns = ("first_page_id", "id")
    assert collect_sorted_tuples(second.rows(), *id_columns)[
        :2
    ] == collect_sorted_tuples(first.rows(), *id_columns)
    assert second.cursor == {"last_loaded_offset": 5, "last_page_id": 7}
    assert collect_sorted_tuples(second.rejected(), "last_page_id", "reason") == [
        (5, "response is not an array"),
        (6, "response is malformed"),
        (7, "no response body"),
    ]

    merged_df = queries.upsert_pages(
        spark, exports.write(tmp_path), since=date(2023, 9, 1)
    )
    assert collect_sorted_tuples(merged_df) == [
        (0, 2, "request-2", datetime(2023, 9, 1), 1, "updated"),
        (1, 1, "request-1", datetime(2023, 8, 1, 12), 1, "kept"),
        (3, 3, "request-3", datetime(2023, 9, 1), 2, "inserted"),
    ]
