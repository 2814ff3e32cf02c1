"""Incremental JDBC reads from the loyalty database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Database:
    """A relational database read over JDBC.

    Attributes:
        options: Spark JDBC options, such as ``user``, ``password`` and ``driver``.
        connections: maximum number of concurrent database queries.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    timeout_seconds: int = 600
    fetch_rows: int = 10_000

    def rows_after(
        self, spark: SparkSession, table: str, schema: str, last_id: int
    ) -> DataFrame:
        """Read rows with an id above ``last_id`` in parallel, partitioned by id range.

        The maximum id is fixed before the read, so a retried or delayed partition cannot pick up
        newer rows and advance the cursor past rows that the other partitions missed.
        """
        properties = {
            "queryTimeout": str(self.timeout_seconds),
            "fetchsize": str(self.fetch_rows),
            "preferTimestampNTZ": "true",
            **self.options,
        }
        bounds_query = f"(SELECT min(id) AS low, max(id) AS high FROM {table} WHERE id > {last_id:d}) ids"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if min_id is None:
            return spark.createDataFrame([], schema)
        df = spark.read.jdbc(
            self.url,
            table,
            column="id",
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=self.connections,
            properties=properties,
        )
        target_schema = StructType.fromDDL(schema)
        return df.where(col("id").between(min_id, max_id)).select(
            *(
                col(column.name).cast(column.dataType).alias(column.name)
                for column in target_schema
            )
        )
