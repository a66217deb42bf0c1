import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from crm_lake.operators.skew import GROUP_LIMIT_SETTING
from crm_lake.session import build_session
from tests.awkward import EdgeCaseTableBuilder
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseTableBuilder(seed=1).build()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def tiny_groups(spark) -> Iterator[None]:
    """Lower the skew threshold so that any group of more than five rows is too large for one task."""
    with settings(spark, {GROUP_LIMIT_SETTING: "5"}):
        yield
