"""Shared pytest fixtures for Spark sessions and sample data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from hashmark.session import get_spark
from hashmark.sources.bucket_table import BucketTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a non-UTC session that shuffles even small inputs into multiple partitions."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def never_broadcasting(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-table joins, with auto-broadcast and AQE skew join off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of a sample dataset with enough games to train on."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of a sample dataset whose plays cover enough games to train on."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture
def files_read(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Record the input files of every `BucketTable.read` call during the test."""
    input_files = set()
    original_read = BucketTable.read

    def read_spy(table: BucketTable, *args: object) -> DataFrame:
        df = original_read(table, *args)
        input_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(BucketTable, "read", read_spy)
    return input_files
