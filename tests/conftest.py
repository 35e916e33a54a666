import os
from pathlib import Path

import pytest

from creaseline.schemas import RAW_TABLES
from creaseline.session import build_session
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark, samples):
    return RawTables(spark, str(samples / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark, samples):
    return RawTables(spark, str(samples / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark, samples):
    return RawTables(spark, str(samples / "sf0.1"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return RawTables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    tables = {table: [] for table in RAW_TABLES}
    return RawTables(spark, write_tables(tmp_path_factory.mktemp("empty"), **tables))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those of large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark)
