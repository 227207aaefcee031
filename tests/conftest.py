import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pollscope.session import build_session
from pollscope.sources import Warehouse
from tests.crowded import write_crowded_exports
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, to catch results that depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample exports sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session", params=["sample", "made up"])
def each_source(
    request: pytest.FixtureRequest,
    source_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Parametrise brute-force checks over the sample exports and synthetic exports with many edge cases."""
    if request.param == "sample":
        return source_dir
    return write_crowded_exports(tmp_path_factory.mktemp("made_up"), seed=2, size=6)


@pytest.fixture
def exports_of(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes the given rows to a temporary exports directory."""
    return partial(write_exports, tmp_path / "exports")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def wide_spark(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast joins and AQE partition coalescing disabled, to mimic large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session
