"""Helpers for setting up the test SparkSession and locating the sample exports."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tiffin.session import build_session


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession that retries a failed task once.

    The session time zone observes daylight saving time to expose time zone dependencies.
    """
    spark = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                f"-Dderby.stream.error.file={base_dir / 'derby.log'}"
            ),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set Spark config options for the duration of the context and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_sample_dir(scale: str) -> str:
    """Return the sample export directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"
