"""Read sources as streams and load their micro-batches into the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.session import with_defaults
from tiffin.sources.schemas import Source
from tiffin.storage.load import Load
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# Streaming state never expires in these jobs, so it must be kept off the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory where source Parquet files arrive, under ``<path>/<source name>/``."""

    spark: SparkSession
    path: str
    files_per_batch: int = 1000

    def stream(self, source: Source) -> DataFrame:
        """Read the source as a streaming DataFrame with its declared schema."""
        return (
            self.spark.readStream.schema(source.schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(f"{self.path}/{source.name}")
        )


@dataclass(frozen=True)
class MicroBatch:
    """One trigger's rows. ``number`` is the batch ID within the checkpoint named by ``stream``."""

    rows: DataFrame
    stream: str
    number: int

    def load_once(
        self, warehouse: Warehouse, table: Table, write_fn: Callable[[Load], object]
    ) -> None:
        """Write the batch idempotently, skipping it if the table's cursor shows it was committed.

        Spark replays a batch if the job stopped between the table commit and the checkpoint commit.
        A replayed batch is still evaluated, because a stateful query needs that to save its state.
        """
        with warehouse.load(table) as load:
            if load.stored.cursor.get(self.stream) == self.number:
                self.rows.write.format("noop").mode("overwrite").save()
            else:
                write_fn(load)
                load.commit({**load.stored.cursor, self.stream: self.number})


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[MicroBatch], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes new and updated rows to ``batch_handler``.

    With a trigger interval such as ``"15 minutes"``, the query runs until it is stopped. Without
    one, it processes all available data and terminates. The checkpoint is stored in the warehouse
    under ``name``.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(MicroBatch(batch_df, f"stream {name} {query_id}", batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with with_defaults(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.trigger(**trigger).start()
