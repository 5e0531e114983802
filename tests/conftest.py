"""Shared fixtures for the Spark session, query plan checks and input directories."""

import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tastegrid.session import local_session
from tests import tables
from tests.support import assert_scales, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        settings={
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def patch_pre_write_hook(patcher, hook):
    original_write = DataFrame.write.fget

    def write_with_hook(df):
        hook(get_physical_plan(df))
        return original_write(df)

    patcher.setattr(DataFrame, "write", property(write_with_hook))


@pytest.fixture(scope="session", autouse=True)
def every_written_plan_scales():
    """Check each plan's scalability at write time, since final plans omit materialized steps."""
    with pytest.MonkeyPatch.context() as patcher:
        patch_pre_write_hook(patcher, assert_scales)
        yield


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    patch_pre_write_hook(monkeypatch, plans.append)
    return plans


@pytest.fixture
def run_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written or collected."""
    plans, original_collect = [], DataFrame.collect

    def collect_spy(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    patch_pre_write_hook(monkeypatch, plans.append)
    monkeypatch.setattr(DataFrame, "collect", collect_spy)
    return plans


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def village_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("village"), tables.village())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})
