"""Transactional table loads: rewrite the partitions affected by a batch, then commit them."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from tiffin.operators.joins import broadcast_rows, split_by_keys
from tiffin.operators.merge import latest, latest_beside, merge, union_all
from tiffin.operators.ordered import (
    dense_position_sql,
    filter_and_assign_ids,
    collect_task_row_counts,
)
from tiffin.operators.rules import (
    ConstraintViolation,
    first_violation_sql,
    find_key_violations,
    filter_valid,
)
from tiffin.storage.files import ManagedFolder
from tiffin.storage.partitioning import (
    LoadPartitioning,
    MonthPartitioning,
    PartitionScope,
)
from tiffin.storage.scratch import (
    COMPRESSION_OPTIONS,
    NO_SUCCESS_FILE_OPTIONS,
    Metrics,
    materialize,
    observe_metrics,
)
from tiffin.storage.snapshot import (
    REJECTED,
    STORED,
    WAITING,
    Cursor,
    Partition,
    Snapshot,
)
from tiffin.storage.table import Table

log = logging.getLogger(__name__)

_OUTCOME_SQL = f"""
    CASE WHEN set_aside IS NULL THEN '{STORED}'
         WHEN set_aside.reason IS NOT NULL THEN '{REJECTED}'
         ELSE '{WAITING}' END AS outcome
"""


class Load:
    """Context manager for a write transaction on one table. It writes at most one batch.

    Nothing is visible to readers before :meth:`commit`. Exiting without a commit deletes the
    written files and leaves the table and its cursor unchanged.
    """

    def __init__(self, stored: Snapshot, on_commit: Callable[[Snapshot], None]) -> None:
        self.stored = stored
        self.table = stored.table
        if stored.number and stored.marker.columns != self.table.columns:
            raise ValueError(
                f"{self.table.name} is stored with other columns; migrate it first"
            )
        self._number = stored.number + 1
        self._next = replace(
            stored.marker,
            number=self._number,
            columns=self.table.columns,
            received=None,
        )
        self._folder = ManagedFolder(
            stored.spark, stored.folder, prefix=f"{self._number}-"
        )
        self._temporary = ManagedFolder(stored.spark, self._folder.path)
        self._on_commit = on_commit
        self._may_be_published = False

    def __enter__(self) -> Load:
        return self

    def __exit__(self, *_: object) -> None:
        (self._temporary if self._may_be_published else self._folder).remove()

    def temporary_path(self) -> str:
        """Return a unique path that is deleted when the load ends."""
        return self._temporary.new_path()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize rows to temporary storage. The result is valid until the load ends."""
        return materialize(rows, self.temporary_path(), **COMPRESSION_OPTIONS)

    def measure(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Metrics]:
        """Like :meth:`materialize`, but also compute aggregate metrics in the same pass."""
        rows, observation = observe_metrics(rows, **metrics)
        return self.materialize(rows), observation.get

    def keep_input(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, Metrics]:
        """Read the load's input once and persist it to disk for the downstream layer."""
        self._next = replace(self._next, received=f"{self._folder.name}/received")
        rows, observation = observe_metrics(rows, **metrics)
        return (
            materialize(rows, f"{self._folder.path}/received", **COMPRESSION_OPTIONS),
            observation.get,
        )

    def take(self, outcome: str) -> DataFrame | None:
        """Dequeue all waiting or all rejected rows so they can be reprocessed in this batch."""
        if not self.stored.paths(outcome):
            return None
        self._replace_partitions(
            partition._replace(load_no=self._number, folder=None)
            for partition in self._next.partitions
            if partition.outcome == outcome and partition.folder
        )
        return self.stored.set_aside(outcome).select("set_aside.*")

    def upsert(
        self,
        batch: DataFrame,
        replacing: PartitionScope = PartitionScope(()),
        key_count: int | None = None,
        **metrics: Column,
    ) -> Metrics:
        """Merge a batch into the table by key and validate it against the table's constraints.

        Rows with a ``reason`` are quarantined. Other rows with a ``waiting_for`` go to the table's
        waiting list. Both are deduplicated, so a resubmitted record is held only once.

        ``replacing`` is the scope to overwrite: stored and quarantined rows in it that are missing
        from the batch are deleted. ``metrics`` are aggregates to compute over the batch.
        ``key_count`` estimates how many keys the batch stores, if known. A small number of keys
        can be looked up without shuffling the rest of the table.
        """
        rows = self._offered(batch)
        partitioning = self.table.partitioning
        if isinstance(partitioning, LoadPartitioning):
            metrics |= {
                "least": F.min(partitioning.column),
                "greatest": F.max(partitioning.column),
            }
        if self.table.has_surrogate or self._next.partitions:
            observed = self._merge(rows, replacing, key_count, metrics)
        else:
            # With no existing rows to merge and no ids to assign, write the batch directly.
            inserts = self._as_inserted(self._newest(rows))
            needs_rebalance = isinstance(partitioning, MonthPartitioning)
            observed = self._write(
                _gathered(inserts) if needs_rebalance else inserts, metrics
            )
        if isinstance(partitioning, LoadPartitioning):
            high_water_mark = max(self._next.last_id, observed["greatest"] or 0)
            self._next = replace(self._next, last_id=high_water_mark)
        return observed

    def upsert_kept(self, versions: DataFrame, count: int) -> None:
        """Upsert ``count`` wide, materialized rows that have ``reason`` and ``serial`` columns.

        On an initial load, only keys and versions are shuffled, and the latest rows are then copied
        directly to the output files. This requires broadcasting one bit per row, and its overhead
        is not worthwhile for small batches. All other cases fall back to :meth:`upsert`.
        """
        table, batch = self.table, versions.drop("serial")
        broadcast_limit = broadcast_rows(self.stored.spark)
        if (
            self._next.partitions
            or not broadcast_limit / 16 <= count < 64 * broadcast_limit
        ):
            self.upsert(batch)
            return
        latest_versions = latest(filter_valid(versions), table.key, table.version)
        rows, insert_count = filter_and_assign_ids(
            versions, latest_versions, 1, self.temporary_path()
        )
        self._next = replace(self._next, last_id=insert_count)
        rejected = self._offered(batch.where("reason IS NOT NULL").distinct())
        rows = union_all(
            [table.conform(rows, "id", f"'{STORED}' AS outcome"), rejected]
        )
        self._write(self._bare(self._as_inserted(rows)), {})

    def fill(self, updates: DataFrame) -> None:
        """Overwrite selected columns in every row of a table partitioned by id range.

        ``updates`` holds the id, which must be unique, and the columns to set. Unmatched table rows
        get nulls. No rows are inserted, deleted or moved between partitions, so this takes one
        shuffle where a merge would take several.
        """
        table = self.table
        partitioning = self.table.partitioning
        update_columns = [
            name for name in updates.columns if name != partitioning.column
        ]
        packed_updates = updates.selectExpr(
            partitioning.column, f"struct({', '.join(update_columns)}) AS _new"
        )
        new_values_sql = (
            f"any_value(_new, true) OVER (PARTITION BY _stretch, {partitioning.column})"
        )
        is_unchanged = " AND ".join(
            f"{name} <=> _new.{name}" for name in update_columns
        )
        rows = (
            _repartition_by_bucket(
                union_all([self.stored.rows(), packed_updates]), partitioning.stretch
            )
            .withColumn("_new", expr(new_values_sql))
            .where("load_no IS NOT NULL")
            .selectExpr(
                *(
                    f"_new.{n} AS {n}" if n in update_columns else n
                    for n in table.public_columns
                ),
                f"if({is_unchanged}, load_no, {self._number}L) AS load_no",
                f"if({is_unchanged}, action, 'updated') AS action",
                f"'{STORED}' AS outcome",
                f"{partitioning.number} AS part",
                f"{partitioning.number} AS old_part",
            )
        )
        self._write(rows, {})

    def check_keys(self, parents: Mapping[Table, Snapshot]) -> None:
        """Raise if the rows just written contain duplicate keys or violate a foreign key."""
        staged = replace(self.stored, marker=self._next)
        if not staged.partitions(changed_since=self.stored.number):
            return
        references = self.table.references.items()
        parent_ids = {
            column: parents[parent].rows().select("id") for column, parent in references
        }
        changed = staged.changed_since(self.stored.number)
        if violation := find_key_violations(
            changed, self.table.key, parent_ids
        ).first():
            self._refuse(violation.finding)

    def commit(self, cursor: Cursor | None = None) -> Snapshot:
        """Atomically publish the load's rows, quarantine and cursor."""
        if cursor is not None:
            self._next = replace(self._next, cursor=cursor)
        self._may_be_published = True
        published = self.stored.publish(self._next)
        log.info(
            "%s committed load %d at %s",
            self.table.name,
            published.number,
            published.cursor,
        )
        self._on_commit(published)
        return published

    def _offered(self, batch: DataFrame) -> DataFrame:
        """Conform to the table schema, packing rejected and waiting rows into ``set_aside``."""
        table = self.table
        part_sql = (
            "int(NULL)"
            if table.is_partitioned_by_surrogate
            else table.partitioning.number
        )
        if isinstance(table.partitioning, LoadPartitioning):
            part_sql = str(self._number)
        set_aside_sql = "CAST(NULL AS struct<reason: string>)"
        if status_columns := [
            name for name in ("reason", "waiting_for") if name in batch.columns
        ]:
            is_accepted = f"coalesce({', '.join(status_columns)}) IS NULL"
            set_aside_sql = f"if({is_accepted}, NULL, struct(*))"
            part_sql = f"if({is_accepted}, {part_sql}, {self._set_aside_part()})"
        rows = table.conform(
            batch, f"{set_aside_sql} AS set_aside", f"{part_sql} AS part"
        )
        return rows.selectExpr("*", _OUTCOME_SQL)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Keep the latest row per key.

        If the key determines a row's id range, the same shuffle also clusters the rows by range.
        """
        table = self.table
        key = [*self.table.key, "set_aside"]
        if not table.version:
            return rows
        if not table.is_ranged_by_key:
            return latest(rows, key, table.version)
        bucket_sql = f"if(set_aside IS NULL, {table.partitioning.stretch}, hash(set_aside) & 65535)"
        return latest(
            _repartition_by_bucket(rows, bucket_sql), ["_stretch", *key], table.version
        ).drop("_stretch")

    def _set_aside_part(self) -> str:
        return f"if(reason IS NULL, 0, {self.table.quarantine_partitioning.number})"

    def _merge(
        self,
        rows: DataFrame,
        scope: PartitionScope,
        key_count: int | None,
        metrics: Mapping[str, Column],
    ) -> Metrics:
        # An outdated version only matters in an overwrite, where it protects its key from deletion.
        is_relevant = "true" if scope.partitions else "NOT is_outdated"
        if self.table.version and not metrics:
            # Avoid shuffling and writing every value of a rejected or waiting row twice.
            rows = self._bare(rows)
        # Materialize the batch once, collecting the affected partitions in the same pass.
        rows, observed = self.measure(
            self._located(rows, key_count),
            **metrics,
            broken=self._broken_rule(),
            entered=expr(
                f"collect_set(if({is_relevant} AND part IS NOT NULL, struct(outcome, part), NULL))"
            ),
            left=expr(
                f"collect_set(if({is_relevant} AND set_aside IS NULL, old_part, NULL))"
            ),
            new_rows=collect_task_row_counts("serial"),
            contenders=expr(f"count_if({is_relevant} AND may_be_stored)"),
        )
        self._refuse(observed["broken"])
        rows = rows.where(is_relevant)
        affected_parts = {
            STORED: {*scope.partitions},
            REJECTED: {*scope.partitions},
            WAITING: set(),
        }
        for outcome, part in observed["entered"]:
            affected_parts[outcome].add(part)
        affected_parts[STORED].update(
            observed["left"], self._also_touched(rows, observed)
        )
        if self.table.has_surrogate:
            rows = self._with_ids(rows, observed["new_rows"])
        self._write(
            self._rewritten(rows, observed["contenders"], affected_parts, scope), {}
        )
        return observed

    def _located(self, rows: DataFrame, key_count: int | None) -> DataFrame:
        """Deduplicate by key, look up each row's current partition and give new rows a ``serial``.

        The lookup is skipped if the table is empty or the key determines the partition.
        """
        table, key = self.table, self.table.key
        skip_lookup = self.stored.is_empty or table.partitioning.column in key
        if skip_lookup:
            defaults = ("int(NULL) AS old_part", "false AS is_outdated")
            rows = self._newest(rows).selectExpr("*", *defaults)
        else:
            old_part_sql = f"{table.partitioning.number} AS old_part"
            key_index = self.stored.rows().selectExpr(
                *dict.fromkeys([*key, *table.version]), old_part_sql
            )
            can_broadcast = key_count is not None and key_count < broadcast_rows(
                self.stored.spark
            )
            if can_broadcast and not self.stored.is_small:
                rows = self.materialize(rows)
                key_index, _ = split_by_keys(
                    key_index, rows.where("set_aside IS NULL"), key
                )
            if table.version:
                rows = latest_beside(
                    rows, key_index, [*key, "set_aside"], table.version, "old_part"
                )
            else:
                rows = self.stored.join(rows, key_index, key).selectExpr(
                    "*", "false AS is_outdated"
                )
        is_match_unknown = skip_lookup or not set(key).isdisjoint(table.nullable)
        is_new = "set_aside IS NULL AND old_part IS NULL"
        return rows.selectExpr(
            "*",
            f"set_aside IS NULL AND ({is_match_unknown} OR old_part IS NOT NULL) AS may_be_stored",
            f"if({is_new}, monotonically_increasing_id(), NULL) AS serial",
        )

    def _also_touched(self, rows: DataFrame, observed: Metrics) -> list[int]:
        """Return additional partitions to rewrite.

        These are the last id range if new ids extend it or, for a log table, the earlier loads
        that share keys with the batch.
        """
        partitioning = self.table.partitioning
        min_position = observed.get("least")
        if self.table.is_partitioned_by_surrogate and observed["new_rows"]:
            return sorted(self.stored.partitions())[-1:]
        if min_position is None or min_position > self._next.last_id:
            return []
        overlap = self.stored.rows().where(col(partitioning.column) >= min_position)
        duplicates = overlap.join(rows, list(self.table.key), "left_semi")
        return [
            part
            for (part,) in duplicates.selectExpr(partitioning.number)
            .distinct()
            .collect()
        ]

    def _with_ids(self, rows: DataFrame, new_rows: list | None) -> DataFrame:
        """Assign the next ids to new rows. The rows are on disk, so retries get the same ids."""
        # Rows created on the driver get serials from one task, but several tasks write and count them.
        counts_by_task = Counter()
        for task, count in new_rows or ():
            counts_by_task[int(task)] += int(count)
        new_id = dense_position_sql(
            "serial", counts_by_task, first=self._next.last_id + 1
        )
        self._next = replace(
            self._next, last_id=self._next.last_id + sum(counts_by_task.values())
        )
        return rows.selectExpr("*", f"{new_id} AS id")

    def _as_inserted(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *self.table.public_columns,
            f"{self._number}L AS load_no",
            "'inserted' AS action",
            "set_aside",
            "outcome",
            f"coalesce(part, {self.table.partitioning.number}) AS part",
            "int(NULL) AS old_part",
        )

    def _rewritten(
        self,
        rows: DataFrame,
        contenders: int,
        affected_parts: Mapping[str, set[int]],
        scope: PartitionScope,
    ) -> DataFrame:
        """Return the new contents of the affected partitions, including rows marked as deleted.

        Only rows that may have a match go through the merge. The rest are written directly.
        """
        current = replace(self.stored, marker=self._next)
        existing = {
            outcome: self._old_rows(outcome, parts, scope)
            for outcome, parts in affected_parts.items()
            if current.paths(outcome, parts)
        }
        if self._next.set_aside_type not in (None, _get_set_aside_type(rows)):
            # Union with an empty DataFrame to retain the fields of the earlier ``set_aside`` schema.
            rows = union_all(
                [current.set_aside(REJECTED, ()).select("set_aside"), rows]
            )

        to_merge, passthrough, to_rebalance = [], [], []
        if set_aside_outcomes := sorted(existing.keys() - {STORED}):
            needs_merge = col("outcome").isin(set_aside_outcomes)
            to_merge.append(rows.where(needs_merge))
            rows = rows.where(~needs_merge)
        if STORED in existing:
            candidates = rows.where("may_be_stored")
            rows = rows.where("NOT may_be_stored")
            keys = (
                None
                if scope.partitions
                else self._few_keys(existing[STORED], candidates, contenders)
            )
            if keys is not None:
                existing[STORED], unchanged = split_by_keys(
                    existing[STORED], keys, self.table.key
                )
                passthrough.append(self._as_kept(unchanged))
                if keys is not candidates:
                    candidates, unmatched = split_by_keys(
                        candidates, keys, self.table.key
                    )
                    rows = union_all([rows, unmatched])
            to_merge.append(candidates)
        if existing:
            to_rebalance.append(self._merged(existing.values(), union_all(to_merge)))

        inserts = self._bare(self._as_inserted(rows))
        has_multiple_parts = len(affected_parts[STORED]) > 1
        # Some inserts need no rebalance: each task's new ids are consecutive, and all new rows of
        # a log table share one partition.
        is_log = isinstance(self.table.partitioning, LoadPartitioning)
        if has_multiple_parts and not (
            self.table.is_partitioned_by_surrogate or is_log
        ):
            is_bucketed = self.table.version and self.table.is_ranged_by_key
            is_clustered = col("outcome").isin(
                [WAITING, STORED] if is_bucketed else [WAITING]
            )
            to_rebalance.append(inserts.where(~is_clustered))
            inserts = inserts.where(is_clustered)
        if to_rebalance and has_multiple_parts:
            to_rebalance = [_gathered(union_all(to_rebalance))]
        return union_all([inserts, *to_rebalance, *passthrough])

    def _few_keys(
        self, existing: DataFrame, candidates: DataFrame, count: int
    ) -> DataFrame | None:
        """Return a superset of the keys on both sides, or None if it is too large to broadcast."""
        key = self.table.key
        broadcast_limit = broadcast_rows(self.stored.spark)
        if count < broadcast_limit:
            return candidates
        key_hashes = existing.select(xxhash64(*key).alias("stored")).hint("merge")
        matched_keys = candidates.select(*key).join(
            key_hashes, xxhash64(*key) == col("stored"), "semi"
        )
        matched_keys, observed = self.measure(matched_keys, count=F.count("*"))
        return matched_keys if observed["count"] < broadcast_limit else None

    def _as_kept(self, existing: DataFrame) -> DataFrame:
        metadata_columns = (
            "load_no",
            "last_action AS action",
            "outcome",
            "old_part AS part",
            "old_part",
        )
        return existing.selectExpr(*self.table.public_columns, *metadata_columns)

    def _bare(self, rows: DataFrame) -> DataFrame:
        """Null out the table's columns for rows whose values are held in ``set_aside``."""
        names = [name for name in rows.columns if name in self.table.public_columns]
        return rows.withColumns(
            {n: expr(f"if(set_aside IS NULL, {n}, NULL)") for n in names}
        )

    def _merged(self, existing: Iterable[DataFrame], rows: DataFrame) -> DataFrame:
        table = self.table
        # ``set_aside`` is part of the merge key, so rejected and waiting rows only match duplicates.
        set_aside_columns = [
            "set_aside",
            "outcome",
            "if(set_aside IS NULL, NULL, part) AS aside_part",
        ]
        incoming = self._bare(self._as_inserted(rows)).selectExpr(
            *set_aside_columns, *table.public_columns
        )
        merged = merge(
            union_all([incoming.limit(0), *existing]),
            incoming,
            [*table.key, "set_aside"],
            version=table.version,
            write_once=[
                *table.write_once,
                *table.public_columns.keys() - table.columns.keys(),
            ],
            replacing=col("in_scope"),
        )
        return merged.selectExpr(
            *table.public_columns,
            f"if(action = 'kept', load_no, {self._number}L) AS load_no",
            "if(action = 'kept', last_action, action) AS action",
            "set_aside",
            "outcome",
            f"if(set_aside IS NULL, {self._stored_part()}, aside_part) AS part",
            "old_part",
        )

    def _stored_part(self) -> str:
        if isinstance(self.table.partitioning, LoadPartitioning):
            return f"if(action = 'kept', old_part, {self._number})"
        return self.table.partitioning.number

    def _old_rows(
        self, outcome: str, parts: set[int], scope: PartitionScope
    ) -> DataFrame:
        if outcome == STORED:
            rows = self.stored.rows(parts)
            part_sql = self.table.partitioning.number
            columns = [*self.table.public_columns, "action AS last_action"]
        else:
            rows = self.stored.set_aside(outcome, parts).select("*", "set_aside.*")
            part_sql = self._set_aside_part()
            columns = [
                "set_aside",
                "'inserted' AS last_action",
                f"{part_sql} AS aside_part",
            ]
        in_scope = (
            expr(part_sql).isin(*scope.partitions) if scope.partitions else lit(False)
        )
        if scope.condition is not None:
            in_scope &= scope.condition
        columns += ["load_no", f"'{outcome}' AS outcome", f"{part_sql} AS old_part"]
        return rows.select(*map(expr, columns), in_scope.alias("in_scope"))

    def _write(self, rows: DataFrame, metrics: Mapping[str, Column]) -> Metrics:
        rows, observation = observe_metrics(
            rows,
            **metrics,
            broken=self._broken_rule(),
            effects=expr(f"""collect_set(struct(
                outcome, part, old_part,
                action != 'deleted' AS stays, load_no = {self._number} AS new
            ))"""),
        )
        live_rows = rows.where("action != 'deleted'").drop("old_part")
        writer = live_rows.write.options(
            **NO_SUCCESS_FILE_OPTIONS, **COMPRESSION_OPTIONS
        )
        writer.partitionBy("outcome", "part").parquet(f"{self._folder.path}/rows")
        observed = observation.get
        self._refuse(observed["broken"])
        self._record(observed["effects"])
        if any(effect.outcome != STORED for effect in observed["effects"]):
            self._next = replace(self._next, set_aside_type=_get_set_aside_type(rows))
        return observed

    def _record(self, effects: list) -> None:
        """Point written partitions at their new folders, and update ``load_no`` on changed ones."""
        non_empty = {
            (effect.outcome, effect.part) for effect in effects if effect.stays
        }
        changed = {
            (effect.outcome, part)
            for effect in effects
            for part in (effect.part, effect.old_part)
            if effect.new and part is not None
        }
        load_numbers = {
            partition[:2]: partition.load_no for partition in self._next.partitions
        }
        load_numbers.update(dict.fromkeys(changed, self._number))
        folders = {
            key: f"{self._folder.name}/rows/outcome=%s/part=%d" % key
            for key in non_empty
        }
        self._replace_partitions(
            Partition(*key, load_numbers[key], folders.get(key))
            for key in non_empty | changed
        )

    def _replace_partitions(self, updated: Iterable[Partition]) -> None:
        by_key = {
            partition[:2]: partition for partition in (*self._next.partitions, *updated)
        }
        self._next = replace(self._next, partitions=sorted(by_key.values()))

    def _broken_rule(self) -> Column:
        return expr(
            f"min(if(outcome = '{STORED}', {first_violation_sql(self.table.rules)}, NULL))"
        )

    def _refuse(self, violation: str | None) -> None:
        if violation:
            raise ConstraintViolation(f"{self.table.name}: {violation}")


def _gathered(rows: DataFrame) -> DataFrame:
    """Rebalance by output partition to avoid small files. Large partitions are split."""
    return rows.hint("rebalance", "outcome", "part")


def _repartition_by_bucket(rows: DataFrame, bucket_sql: str) -> DataFrame:
    """Repartition by a new bucket column, ``_stretch``. Windows on it need no further shuffle."""
    return rows.selectExpr("*", f"{bucket_sql} AS _stretch").repartition("_stretch")


def _get_set_aside_type(rows: DataFrame) -> str:
    return rows.schema["set_aside"].dataType.simpleString()
