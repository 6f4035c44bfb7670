import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbside.session import build_session
from curbside.sources.warehouse import Warehouse
from tests.building import seed_warehouse
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # On tiny inputs, the optimizing JIT compiler and checksum files only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    with build_session("curbside tests", settings) as session:
        yield session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the smallest shared dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Seed small edge-case tables with nulls, duplicate rows, duplicate keys and boundary values."""
    return seed_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Seed every table with zero rows."""
    return seed_warehouse(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(seed=1), ())
    )


@pytest.fixture(params=["sample_folder", "odd_folder", "empty_folder"])
def any_folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that creates a warehouse seeded with the given rows."""
    return lambda **tables: Warehouse(
        spark, seed_warehouse(tmp_path / "warehouse", **tables)
    )


@pytest.fixture
def with_settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
