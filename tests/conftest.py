import os
from pathlib import Path

import pytest

from shelftide.operators.ordered import SEGMENT_ROWS_SETTING
from shelftide.session import build_session
from shelftide.sources.buckets import BUCKETS_SETTING
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store
from shelftide.sources.tables import DataFolder
from tests.awkward import EdgeCaseDataGenerator
from tests.support import settings, write_data_folder

# The tests run thousands of tiny query plans, so compilation takes longer than execution.
FAST_STARTUP_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    BUCKETS_SETTING: "2",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session(
        "shelftide-tests", "local[*]", FAST_STARTUP_SETTINGS | warehouse_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_dir, data_root):
    """Return the data directory, parametrized over the edge-case dataset and a sample dataset."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def tiny_segments(spark):
    """Lower the segment size so that groups of more than a dozen rows are split like very large groups."""
    with settings(spark, {SEGMENT_ROWS_SETTING: "7"}):
        yield


@pytest.fixture
def written(monkeypatch):
    """Return a function that patches a module to record the DataFrames it subsequently materializes."""

    def spy_on_materialize(module):
        materialized_dfs = []
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
        return materialized_dfs

    return spy_on_materialize


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def awkward(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def awkward_store(store, awkward):
    return store.link(awkward)
