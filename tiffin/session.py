"""SparkSession setup for CLI jobs.

The library works in any session with adaptive query execution enabled (the default). The settings
here only reduce startup overhead for jobs with many small steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark retains query plans even when the UI is disabled, and plans for loads are large.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load uses several hundred distinct generated classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation on, each stream start gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for warehouse jobs. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
