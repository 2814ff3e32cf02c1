"""Views of the detail layer by natural key, for use by marts and reports.

:class:`StoredDetailView` reads a loaded warehouse. :class:`DerivedDetailView` computes the same
rows directly from the sources, which is useful for ad hoc and point-in-time queries.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, struct, to_date

from tiffin.operators.joins import lookup
from tiffin.operators.merge import latest, union_all
from tiffin.operators.rules import filter_valid
from tiffin.plans.detail import candidates, tables
from tiffin.sources import records, schemas
from tiffin.sources.folder import SourceFolder
from tiffin.storage.partitioning import get_month_partitions
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

LINE_KEY = ("order_key", "product_id")

USER_COLUMNS = ("user_id", "user_name", "user_login")
RESTAURANT_COLUMNS = ("restaurant_id", "restaurant_name", "active_from", "active_to")
PRODUCT_COLUMNS = (
    "restaurant_id",
    "product_id",
    "product_name",
    "product_price",
    "active_from",
    "active_to",
)
COURIER_COLUMNS = ("courier_id", "courier_name")
ORDER_COLUMNS = ("order_key", "order_status", "user_id", "restaurant_id", "order_ts")
DELIVERY_COLUMNS = ("delivery_id", "delivery_ts", "rate", "sum", "tip_sum", "address")
_OUTCOME_COLUMNS = ("delivery_ts", "rate", "tip_sum")
DELIVERED_ORDER_COLUMNS = (
    *ORDER_COLUMNS,
    "courier_id",
    "delivery_id",
    *_OUTCOME_COLUMNS,
)
LINE_COLUMNS = ("event_id", "line_no", *LINE_KEY, *tables.LINE_MEASURES)
SALE_COLUMNS = (
    *LINE_KEY,
    "product_restaurant_id",
    *tables.LINE_MEASURES,
    "delivery_id",
    "courier_id",
)
_PARENT_TABLE_BY_FOREIGN_KEY = {
    foreign_key: parent_table
    for table in tables.DETAIL_TABLES
    for foreign_key, parent_table in table.references.items()
}


class DetailView(Protocol):
    """Read interface for the detail layer, using natural keys.

    Attributes:
        users, restaurants, couriers, deliveries: the latest valid version of each entity.
        products: one row per restaurant and product that has ever been on its menu.
        orders: the latest version of each order with a matching user, restaurant and timestamp.
        delivered_orders: orders that have a delivery, with its courier, time, rating and tip.
        current_lines: the latest payment line per order and product, including unmatched lines.
        sales: the current lines of delivered orders, one row per restaurant listing the product.
        order_totals: sales aggregated per order, with the number of sales rows in ``lines``.
    """

    users: DataFrame
    restaurants: DataFrame
    couriers: DataFrame
    deliveries: DataFrame
    products: DataFrame
    orders: DataFrame
    delivered_orders: DataFrame
    current_lines: DataFrame
    sales: DataFrame
    order_totals: DataFrame

    def totals_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return ``order_totals`` filtered to orders placed in the inclusive date range."""


def current_lines(lines_df: DataFrame) -> DataFrame:
    """Return the latest line per order and product. Duplicates are dropped, never summed."""
    return latest(lines_df, LINE_KEY, tables.FCT_PRODUCT_SALES.version)


def get_latest_valid_records(df: DataFrame, table: Table) -> DataFrame:
    """Return the latest valid candidate record for each key of ``table``."""
    return latest(filter_valid(df), table.key, table.version)


class DerivedDetailView:
    """Detail view computed directly from the sources, without a warehouse.

    If ``only_orders`` (a DataFrame of order keys) is given, other orders are filtered out on read.
    """

    def __init__(
        self, sources: SourceFolder, only_orders: DataFrame | None = None
    ) -> None:
        self.sources = sources
        self._only_orders = only_orders

    @classmethod
    def of_folder(cls, spark: SparkSession, source_dir: str) -> DerivedDetailView:
        """Create a view over all source exports in ``source_dir``."""
        return cls(SourceFolder(spark, source_dir))

    @cached_property
    def users(self) -> DataFrame:
        return get_latest_valid_records(self._user_versions, tables.DM_USERS).select(
            *USER_COLUMNS
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        return get_latest_valid_records(
            self._restaurant_versions, tables.DM_RESTAURANTS
        ).select(*RESTAURANT_COLUMNS)

    @cached_property
    def couriers(self) -> DataFrame:
        return get_latest_valid_records(self._courier_items, tables.DM_COURIERS).select(
            *COURIER_COLUMNS
        )

    @cached_property
    def products(self) -> DataFrame:
        menu_items_df = filter_valid(
            candidates.products(self.sources.read(schemas.RESTAURANT_DOCS))
        )
        latest_df = latest(
            menu_items_df, ["restaurant_id", "product_id"], tables.DM_PRODUCTS.version
        )
        restaurant_ids_df = (
            filter_valid(self._restaurant_versions).select("restaurant_id").distinct()
        )
        return latest_df.join(restaurant_ids_df, "restaurant_id").select(
            *PRODUCT_COLUMNS
        )

    @cached_property
    def orders(self) -> DataFrame:
        documents_df = self.sources.read(schemas.ORDER_DOCS)
        timestamps_df = candidates.build_timestamp_candidates(
            documents_df
        ).withColumnRenamed("ts", "order_ts")
        versions_df = filter_valid(
            candidates.orders(self._wanted(documents_df, "object_id"))
        )
        versions_df = _known(versions_df, self._restaurant_versions, "restaurant_id")
        versions_df = _known(versions_df, self._user_versions, "user_id")
        versions_df = _known(versions_df, timestamps_df, "order_ts")
        return latest(versions_df, ["order_key"], tables.DM_ORDERS.version).select(
            *ORDER_COLUMNS
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        return get_latest_valid_records(
            self._delivery_items, tables.DM_DELIVERIES
        ).select(*DELIVERY_COLUMNS)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        id_columns = ("delivery_id", "order_key", "courier_id")
        version_columns = tables.DM_DELIVERIES.version
        # Deliveries and links both derive from these items. This aggregate blocks predicate pushdown
        # and column pruning, so both branches reuse its shuffle and the feed is read and parsed once.
        item_struct = struct(*version_columns, *id_columns, *_OUTCOME_COLUMNS, "reason")
        latest_items_df = (
            self._delivery_items.groupBy(*id_columns, isnull("reason"))
            .agg(F.max(item_struct).alias("newest"))
            .select("newest.*")
        )
        outcomes_df = get_latest_valid_records(
            latest_items_df, tables.DM_DELIVERIES
        ).select("delivery_id", *_OUTCOME_COLUMNS)
        links_df = self._wanted(latest_items_df.select(*id_columns, *version_columns))
        links_df = _known(links_df, self._courier_items, "courier_id")
        links_df = lookup(links_df, outcomes_df, "delivery_id")
        links_df = latest(links_df, ["order_key"], tables.DELIVERY_LINKS.version)
        return links_df.join(self.orders, "order_key").select(*DELIVERED_ORDER_COLUMNS)

    @cached_property
    def current_lines(self) -> DataFrame:
        # Filter orders first: Spark does not push joins below an explode, so it would otherwise
        # cast and validate the lines of excluded orders too.
        payments_df = self._wanted(
            records.parse_payments(self.sources.read(schemas.BONUS_OUTBOX)), "order_id"
        )
        return current_lines(
            filter_valid(candidates.build_line_candidates(payments_df))
        ).select(*LINE_COLUMNS)

    @cached_property
    def sales(self) -> DataFrame:
        listings_df = self.products.selectExpr(
            "product_id", "restaurant_id AS product_restaurant_id"
        )
        links_df = self.delivered_orders.select(
            "order_key", "delivery_id", "courier_id"
        )
        delivered_lines_df = lookup(self.current_lines, links_df, "order_key")
        return lookup(delivered_lines_df, listings_df, "product_id").select(
            *SALE_COLUMNS
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        # A line counts as one sale per restaurant that lists its product. Weight it by the listing
        # count to avoid join fan-out.
        listing_counts_df = self.products.groupBy("product_id").agg(
            count("*").alias("listings")
        )
        totals_df = (
            lookup(self.current_lines, listing_counts_df, "product_id")
            .groupBy("order_key")
            .agg(
                F.sum("listings").alias("lines"),
                *(
                    expr(f"sum({name} * listings) AS {name}")
                    for name in tables.ORDER_SUMS
                ),
            )
        )
        return tables.FCT_ORDER_TOTALS.conform(
            totals_df.join(self.delivered_orders, "order_key")
        )

    def totals_between(self, start_date: date, end_date: date) -> DataFrame:
        # Prefiltering is safe: an order can be in the date range only if one of its versions is.
        in_range_df = self.sources.read(schemas.ORDER_DOCS).where(
            _is_in_date_range("order_date", start_date, end_date)
        )
        filtered_view = DerivedDetailView(
            self.sources, in_range_df.select("object_id").distinct()
        )
        return filtered_view.order_totals.where(
            _is_in_date_range("order_ts", start_date, end_date)
        )

    def _wanted(self, df: DataFrame, join_key: str = "order_key") -> DataFrame:
        if self._only_orders is None:
            return df
        return lookup(df, self._only_orders.toDF(join_key), join_key, "left_semi")

    @cached_property
    def _delivery_items(self) -> DataFrame:
        return candidates.deliveries(self.sources.read(schemas.DELIVERY_PAGES))

    @cached_property
    def _courier_items(self) -> DataFrame:
        return candidates.couriers(self.sources.read(schemas.COURIER_PAGES))

    @cached_property
    def _user_versions(self) -> DataFrame:
        return candidates.users(self.sources.read(schemas.USER_DOCS))

    @cached_property
    def _restaurant_versions(self) -> DataFrame:
        return candidates.restaurants(self.sources.read(schemas.RESTAURANT_DOCS))


class StoredDetailView:
    """Detail view backed by a loaded warehouse. Dimensions also expose their surrogate ``id``.

    Table snapshots are pinned when the view is created, child tables before their parents, so every
    foreign key resolves even during concurrent loads.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._tables = warehouse.read_together(tables.DETAIL_TABLES)

    @cached_property
    def users(self) -> DataFrame:
        return self._rows(tables.DM_USERS).select("id", *USER_COLUMNS)

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._rows(tables.DM_RESTAURANTS).select("id", *RESTAURANT_COLUMNS)

    @cached_property
    def timestamps(self) -> DataFrame:
        return self._rows(tables.DM_TIMESTAMPS).select(
            "id", *tables.DM_TIMESTAMPS.columns
        )

    @cached_property
    def couriers(self) -> DataFrame:
        return self._rows(tables.DM_COURIERS).select("id", *COURIER_COLUMNS)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._rows(tables.DM_DELIVERIES).select("id", *DELIVERY_COLUMNS)

    @cached_property
    def products(self) -> DataFrame:
        df = self._rows(tables.DM_PRODUCTS)
        df = self._follow(df, "restaurant_ref", self.restaurants, "restaurant_id")
        return df.select("id", *PRODUCT_COLUMNS)

    @cached_property
    def orders(self) -> DataFrame:
        df = self._rows(tables.DM_ORDERS)
        df = self._follow(df, "user_ref", self.users, "user_id")
        df = self._follow(df, "restaurant_ref", self.restaurants, "restaurant_id")
        df = self._follow(df, "timestamp_ref", self.timestamps, "ts AS order_ts")
        return df.select("id", *ORDER_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        df = self._with_delivery_and_order(self._rows(tables.DELIVERY_LINKS))
        df = self._follow(df, "courier_ref", self.couriers, "courier_id")
        return df.select("order_key", "delivery_id", "courier_id")

    @cached_property
    def delivered_orders(self) -> DataFrame:
        df = self._rows(tables.DELIVERY_LINKS)
        df = self._follow(df, "courier_ref", self.couriers, "courier_id")
        df = self._follow(df, "order_ref", self.orders, *ORDER_COLUMNS)
        delivery_columns = ("delivery_id", *_OUTCOME_COLUMNS)
        df = self._follow(df, "delivery_ref", self.deliveries, *delivery_columns)
        return df.select(*DELIVERED_ORDER_COLUMNS)

    @cached_property
    def line_states(self) -> DataFrame:
        """Current lines with their unresolved reference in ``waiting_for`` (null once loaded)."""
        loaded_df = self._rows(tables.FCT_PRODUCT_SALES)
        loaded_df = self._follow(
            loaded_df, "order_ref", self._rows(tables.DM_ORDERS), "order_key"
        )
        loaded_df = self._follow(
            loaded_df, "product_ref", self._rows(tables.DM_PRODUCTS), "product_id"
        )
        line_dfs = [
            loaded_df.selectExpr(*LINE_COLUMNS, "CAST(NULL AS string) AS waiting_for")
        ]
        if (waiting_df := self._tables[tables.FCT_PRODUCT_SALES].waiting()) is not None:
            line_dfs.append(waiting_df.select(*LINE_COLUMNS, "waiting_for"))
        return current_lines(union_all(line_dfs))

    @cached_property
    def current_lines(self) -> DataFrame:
        return self.line_states.drop("waiting_for")

    @cached_property
    def sales(self) -> DataFrame:
        df = self._with_delivery_and_order(self._rows(tables.FCT_PRODUCT_SALES))
        product_columns = ("product_id", "restaurant_id AS product_restaurant_id")
        df = self._follow(df, "product_ref", self.products, *product_columns)
        return self._follow(df, "courier_ref", self.couriers, "courier_id").select(
            *SALE_COLUMNS
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        return self._rows(tables.FCT_ORDER_TOTALS).select(
            *tables.FCT_ORDER_TOTALS.columns
        )

    def totals_between(self, start_date: date, end_date: date) -> DataFrame:
        df = self._tables[tables.FCT_ORDER_TOTALS].rows(
            get_month_partitions(start_date, end_date)
        )
        return tables.FCT_ORDER_TOTALS.conform(
            df.where(_is_in_date_range("order_ts", start_date, end_date))
        )

    def _with_delivery_and_order(self, df: DataFrame) -> DataFrame:
        df = self._follow(df, "delivery_ref", self.deliveries, "delivery_id")
        return self._follow(df, "order_ref", self._rows(tables.DM_ORDERS), "order_key")

    def _follow(
        self, df: DataFrame, foreign_key: str, parent_df: DataFrame, *columns: str
    ) -> DataFrame:
        """Join to the parent table on ``foreign_key`` and add the given parent columns."""
        lookup_df = parent_df.selectExpr(f"id AS {foreign_key}", *columns)
        return self._tables[_PARENT_TABLE_BY_FOREIGN_KEY[foreign_key]].join(
            df, lookup_df, [foreign_key]
        )

    def _rows(self, table: Table) -> DataFrame:
        return self._tables[table].rows()


def _is_in_date_range(column: str, start_date: date, end_date: date) -> Column:
    return to_date(column).between(start_date, end_date)


def _known(df: DataFrame, parent_candidates_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose ``join_key`` matches a valid candidate record of the parent dimension."""
    return lookup(
        df, filter_valid(parent_candidates_df).select(join_key).distinct(), join_key
    )
