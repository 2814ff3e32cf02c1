from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.environment import configured, create_local_session, get_sample_dir
from tests.support.exports import SourceExports
from tests.support.odd_rows import add_edge_case_rows
from tiffin.storage import partitioning
from tiffin.storage.warehouse import Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def messy_exports() -> SourceExports:
    """Return the smallest sample plus handwritten edge-case rows. Tests must not mutate it."""
    return add_edge_case_rows(SourceExports.read(get_sample_dir("sf0.001")))


@pytest.fixture(scope="session")
def messy_dir(
    messy_exports: SourceExports, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return messy_exports.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def narrow_ranges(monkeypatch: pytest.MonkeyPatch) -> None:
    """Shrink the ID ranges so that even a few IDs span multiple partitions."""
    monkeypatch.setattr(partitioning, "_IDS_IN_FIRST_DOUBLING", 2)
    monkeypatch.setattr(partitioning, "_RANGES_PER_DOUBLING", 2)


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast joins so small inputs stay distributed."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
