import os

import pytest

from tickertone.runtime import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone and no shuffle partition coalescing, to expose hidden assumptions."""
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Infer naive datetimes in test tables as timestamp_ntz, matching how they are read from Parquet.
        "spark.sql.timestampType": "TIMESTAMP_NTZ",
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_data_dir():
    """Return the path to a sample dataset large enough for model evaluation."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
