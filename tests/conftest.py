import os
from pathlib import Path

import pytest

from rosterlake.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_sources

# The tests run many short jobs, which the optimizing JIT compiler only slows down.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_dir(tmp_path):
    return str(tmp_path / "lake")
