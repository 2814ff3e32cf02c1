"""Incremental loads for the detail layer.

Every table is loaded the same way. New source rows become candidates and are unioned with those
pending from earlier loads. Source ids are resolved to surrogate keys. Invalid candidates are
quarantined, unresolved ones stay pending indefinitely, and the rest are upserted, keeping the
latest version. Dimension keys are never deleted, so the final tables do not depend on batch
boundaries or input order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, as_completed
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct

from tiffin.concurrency import wait_for_jobs, start
from tiffin.operators import joins
from tiffin.operators.merge import union_all
from tiffin.plans.detail import candidates, tables
from tiffin.plans.detail.inputs import Input
from tiffin.plans.detail.order_totals import refresh_order_totals
from tiffin.plans.detail.views import LINE_COLUMNS
from tiffin.sources import schemas
from tiffin.sources.schemas import Source
from tiffin.storage.load import Load
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.snapshot import WAITING, Cursor, Snapshot
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

ParentSnapshots = Mapping[Table, Snapshot]


@dataclass(frozen=True)
class Lookup:
    """A lookup join from candidates to a parent table.

    Attributes:
        subject: the ``waiting_for`` value of a candidate with no matching parent row.
        on: the join key, as a (candidate column, parent column) pair.
        columns: maps each column to add to its source column in the parent.
        many: whether a candidate can match multiple parent rows.
    """

    subject: str
    parent: Table
    on: tuple[str, str]
    columns: Mapping[str, str]
    many: bool = False

    @property
    def selection(self) -> list[str]:
        """SQL expressions that select the added columns from the parent."""
        return [
            f"{parent_column} AS {alias}"
            for alias, parent_column in self.columns.items()
        ]


@dataclass(frozen=True)
class DetailLoad:
    """The load of one detail table from one source.

    Attributes:
        candidates: transforms source rows into candidates.
        revisit: rebuilds candidates from the stored rows affected by a change in a parent.
    """

    table: Table
    source: Source
    candidates: Callable[[DataFrame], DataFrame]
    lookups: tuple[Lookup, ...] = ()
    revisit: Callable[[Load, ParentSnapshots], DataFrame | None] | None = None

    @property
    def parents(self) -> tuple[Table, ...]:
        """The tables that must be loaded first."""
        lookup_tables = (lookup.parent for lookup in self.lookups)
        return tuple(dict.fromkeys([*lookup_tables, *self.table.references.values()]))

    def run(
        self,
        warehouse: Warehouse,
        source_input: Input,
        check_keys: bool = False,
        parent_futures: Collection[Future[Snapshot]] = (),
    ) -> Snapshot:
        """Load the table incrementally. This is a no-op unless its input or a parent has changed.

        ``parent_futures`` are parent loads that are still running. Incremental loads scan their
        candidates several times, so they materialize them while the last parent is running. The
        initial load scans them once and skips this step.
        """
        with warehouse.load(self.table) as load:
            saved_cursor = load.stored.cursor
            batch = source_input.after(self.source, saved_cursor.get(source_input.name))
            candidate_dfs = [self.candidates(batch.rows) if batch else None]

            completed_futures = as_completed(parent_futures)
            for remaining in range(len(parent_futures), 0, -1):
                if batch and saved_cursor and remaining == 1:
                    candidate_dfs = [load.materialize(candidate_dfs[0])]
                next(completed_futures).result()
            parents = warehouse.read_together(self.parents)
            cursor = {**saved_cursor, **self._positions(parents)}
            if batch:
                cursor[source_input.name] = batch.position
            if cursor == saved_cursor:
                return load.stored

            candidate_dfs.append(load.take(WAITING))
            if self.revisit and not load.stored.is_empty:
                candidate_dfs.append(self.revisit(load, parents))
            if not (input_dfs := [df for df in candidate_dfs if df is not None]):
                return load.stored
            load.upsert(
                self.resolved(union_all(input_dfs), parents, is_first=not saved_cursor)
            )
            if check_keys:
                load.check_keys(parents)
            return load.commit(cursor)

    def resolved(
        self, df: DataFrame, parents: ParentSnapshots, is_first: bool = False
    ) -> DataFrame:
        """Join the parents' columns, and set ``waiting_for`` on valid but unmatched candidates.

        An incremental batch may need only a few rows of a large parent. In that case the parent is
        prefiltered by the batch's join keys, to avoid shuffling its other rows.
        """
        if not self.lookups:
            return df
        lookup_columns = [name for lookup in self.lookups for name in lookup.columns]
        df = df.drop("waiting_for", *lookup_columns)
        base_columns = df.columns
        when_clauses = ["WHEN reason IS NOT NULL THEN NULL"]
        direct_lookups = [
            lookup for lookup in self.lookups if lookup.on[0] in base_columns
        ]
        key_filters = (
            {}
            if is_first
            else dict.fromkeys(
                _find_sparsely_referenced_parents(df, direct_lookups, parents), df
            )
        )
        # Join large parents first, so that rows are shuffled while they are still narrow.
        for lookup in sorted(direct_lookups, key=lambda x: parents[x.parent].is_small):
            lookup_df = self._lent(lookup, parents, key_filters.get(lookup.parent))
            df = parents[lookup.parent].join(df, lookup_df, lookup.on[:1])
        for lookup in self.lookups:
            when_clauses.append(
                f"WHEN {next(iter(lookup.columns))} IS NULL THEN '{lookup.subject}'"
            )
        # Null the lookup columns of rejected and pending rows so they are identical on every retry.
        lookup_exprs = (
            f"if(coalesce(reason, waiting_for) IS NULL, {name}, NULL) AS {name}"
            for name in lookup_columns
        )
        df = df.selectExpr("*", f"CASE {' '.join(when_clauses)} END AS waiting_for")
        return df.selectExpr(*base_columns, "waiting_for", *lookup_exprs)

    def _lent(
        self, lookup: Lookup, parents: ParentSnapshots, key_filter_df: DataFrame | None
    ) -> DataFrame:
        """Select a parent's lookup columns and join any chained lookups, once per parent row."""
        lookup_df = parent_df = parents[lookup.parent].lend(
            lookup.on, lookup.selection, among=key_filter_df
        )
        chained_filter_df = None if key_filter_df is None else parent_df
        for chained_lookup in self.lookups:
            if chained_lookup.on[0] in lookup.columns:
                parent = parents[chained_lookup.parent]
                lookup_df = parent.attach(
                    lookup_df,
                    chained_lookup.on,
                    chained_lookup.selection,
                    among=chained_filter_df,
                )
        return lookup_df

    def _positions(self, parents: ParentSnapshots) -> Cursor:
        """Return each parent's load number, plus its last id if a new row can add a match."""
        positions = {table.name: parent.number for table, parent in parents.items()}
        for table in (lookup.parent for lookup in self.lookups if lookup.many):
            positions[f"{table.name}.id"] = parents[table].marker.last_id
        return positions


def _find_sparsely_referenced_parents(
    df: DataFrame, lookups: Iterable[Lookup], parents: ParentSnapshots
) -> list[Table]:
    """Return the large parents in which ``df`` looks up only a few distinct keys."""
    join_keys = {
        lookup.parent: lookup.on[0]
        for lookup in lookups
        if not parents[lookup.parent].is_small
    }
    key_counts = (
        df.agg(*map(approx_count_distinct, join_keys.values())).first()
        if join_keys
        else ()
    )
    return [
        table
        for table, count in zip(join_keys, key_counts, strict=True)
        if parents[table].are_few(count)
    ]


def _find_stale_sales(load: Load, parents: ParentSnapshots) -> DataFrame | None:
    """Return line candidates for stored sales with a new delivery link or product listing."""
    sales = load.stored
    saved_cursor = load.stored.cursor
    links = parents[tables.DELIVERY_LINKS]
    products = parents[tables.DM_PRODUCTS]
    last_links_load = saved_cursor.get(links.table.name, 0)
    last_listing_id = saved_cursor.get("dm_products.id", 0)
    stale_dfs = []
    if partitions := links.partitions(changed_since=last_links_load):
        relinked_df = links.changed_since(last_links_load).select("order_ref")
        can_broadcast = links.is_small or relinked_df.count() < joins.broadcast_rows(
            sales.spark
        )
        relinked_df = relinked_df.hint("broadcast" if can_broadcast else "merge")
        stale_dfs.append(
            joins.lookup(sales.rows(partitions), relinked_df, "order_ref", "left_semi")
        )
    if last_listing_id < products.marker.last_id:
        # Most new listings are for new products, which do not require a scan of the fact table.
        new_df, existing_df = (
            products.rows().where(f"id {op} {last_listing_id}") for op in (">", "<=")
        )
        relisted_df, metrics = materialize_and_measure(
            joins.lookup(existing_df, new_df, "product_id", "left_semi").selectExpr(
                "id AS product_ref"
            ),
            load.temporary_path(),
            count=F.count("*"),
        )
        if metrics["count"]:
            partitions = sales.partitions()
            stale_dfs.append(
                joins.lookup(sales.rows(), relisted_df, "product_ref", "left_semi")
            )
    if not stale_dfs:
        return None
    orders = parents[tables.DM_ORDERS]
    lines_df, metrics = load.measure(union_all(stale_dfs), count=F.count("*"))
    key_filter_df = lines_df if orders.are_few(metrics["count"]) else None
    lines_df = orders.attach(
        lines_df, ("order_ref", "id"), ["order_key"], partitions, key_filter_df
    )
    lines_df = products.attach(
        lines_df, ("product_ref", "id"), ["product_id"], among=key_filter_df
    )
    lines_df = lines_df.selectExpr(*LINE_COLUMNS, "CAST(NULL AS string) AS reason")
    return lines_df if orders.is_small else load.materialize(lines_df)


def _surrogate_key_lookup(
    subject: str, parent: Table, column: str, parent_key: str | None = None
) -> Lookup:
    return Lookup(
        subject, parent, (column, parent_key or column), {f"{subject}_ref": "id"}
    )


_USER_LOOKUP = _surrogate_key_lookup("user", tables.DM_USERS, "user_id")
_RESTAURANT_LOOKUP = _surrogate_key_lookup(
    "restaurant", tables.DM_RESTAURANTS, "restaurant_id"
)
_TIMESTAMP_LOOKUP = _surrogate_key_lookup(
    "timestamp", tables.DM_TIMESTAMPS, "order_ts", "ts"
)
_COURIER_LOOKUP = _surrogate_key_lookup("courier", tables.DM_COURIERS, "courier_id")
_DELIVERY_LOOKUP = _surrogate_key_lookup(
    "delivery", tables.DM_DELIVERIES, "delivery_id"
)
_ORDER_LOOKUP = _surrogate_key_lookup("order", tables.DM_ORDERS, "order_key")
# A payment line has no restaurant id, so it matches every listing of its product.
_PRODUCT_LOOKUP = replace(
    _surrogate_key_lookup("product", tables.DM_PRODUCTS, "product_id"), many=True
)
_DELIVERY_LINK_LOOKUP = Lookup(
    "delivery",
    tables.DELIVERY_LINKS,
    ("order_ref", "order_ref"),
    {"delivery_ref": "delivery_ref", "courier_ref": "courier_ref"},
)

# For a warehouse that has no delivery feed yet. ``migration`` backfills the deliveries later.
LEGACY_SALES_LOAD = DetailLoad(
    tables.LEGACY_PRODUCT_SALES,
    schemas.BONUS_OUTBOX,
    candidates.lines,
    (_ORDER_LOOKUP, _PRODUCT_LOOKUP),
)

# In dependency order: each load comes after those of its parents.
DETAIL_LOADS = (
    DetailLoad(tables.DM_USERS, schemas.USER_DOCS, candidates.users),
    DetailLoad(tables.DM_RESTAURANTS, schemas.RESTAURANT_DOCS, candidates.restaurants),
    DetailLoad(tables.DM_TIMESTAMPS, schemas.ORDER_DOCS, candidates.timestamps),
    DetailLoad(tables.DM_COURIERS, schemas.COURIER_PAGES, candidates.couriers),
    DetailLoad(tables.DM_DELIVERIES, schemas.DELIVERY_PAGES, candidates.deliveries),
    DetailLoad(
        tables.DM_PRODUCTS,
        schemas.RESTAURANT_DOCS,
        candidates.products,
        (_RESTAURANT_LOOKUP,),
    ),
    DetailLoad(
        tables.DM_ORDERS,
        schemas.ORDER_DOCS,
        candidates.orders,
        (_USER_LOOKUP, _RESTAURANT_LOOKUP, _TIMESTAMP_LOOKUP),
    ),
    DetailLoad(
        tables.DELIVERY_LINKS,
        schemas.DELIVERY_PAGES,
        candidates.links,
        (_ORDER_LOOKUP, _DELIVERY_LOOKUP, _COURIER_LOOKUP),
    ),
    DetailLoad(
        tables.FCT_PRODUCT_SALES,
        schemas.BONUS_OUTBOX,
        candidates.lines,
        (_ORDER_LOOKUP, _PRODUCT_LOOKUP, _DELIVERY_LINK_LOOKUP),
        _find_stale_sales,
    ),
)

DETAIL_SOURCES = tuple(dict.fromkeys(load.source for load in DETAIL_LOADS))


def load_tables(
    warehouse: Warehouse,
    source_input: Input,
    target_tables: Iterable[Table],
    check_keys: bool = False,
) -> None:
    """Load the given detail tables and their dependencies, each as soon as its parents finish.

    Null and range rules are always checked. Key uniqueness and referential integrity hold by
    construction; ``check_keys`` verifies them before each commit, at the cost of one more pass over
    the written rows.
    """
    required_tables = set(target_tables)
    for load in reversed(DETAIL_LOADS):
        if load.table in required_tables:
            required_tables.update(load.parents)
    futures: dict[str, Future[Snapshot]] = {}
    for load in DETAIL_LOADS:
        if load.table in required_tables:
            parent_futures = [futures[parent.name] for parent in load.parents]
            job = partial(load.run, warehouse, source_input, check_keys, parent_futures)
            futures[load.table.name] = start(warehouse.spark, job)
    wait_for_jobs(futures)


def load_detail(
    warehouse: Warehouse, source_input: Input, check_keys: bool = False
) -> None:
    """Load the whole detail layer: dimensions, links, sales and order totals."""
    load_tables(warehouse, source_input, tables.STAR_TABLES, check_keys)
    refresh_order_totals(warehouse)
