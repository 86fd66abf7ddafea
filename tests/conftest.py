import os
import tempfile
import time

# Collected timestamps come back as naive local times; pin the local zone.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession

from farewatch.session import RECOMMENDED_CONF


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("farewatch-tests")
    conf = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false"}
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # It can't be set in a running session, so a new one starts with a folder of its own.
        session.stop()
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="farewatch-tests-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="farewatch-run-")
