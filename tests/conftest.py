from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallygate.model.tables import TableSchema
from tallygate.session import build_session
from tallygate.sinks.parquet import ParquetTable, Partitioning


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # This zone has a half-hour UTC offset and a DST transition within the sample data. Results
        # must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return build_session("tallygate-tests", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to sample tables with a few thousand messages."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to sample tables large enough to evaluate models and sketches."""
    return _sample_data_dir("sf0.1")


@pytest.fixture
def new_table(spark: SparkSession, tmp_path: Path) -> Callable[..., ParquetTable]:
    def make_table(schema: TableSchema, name: str = "table") -> ParquetTable:
        return ParquetTable(spark, str(tmp_path / name), schema, Partitioning.DAILY)

    return make_table


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
