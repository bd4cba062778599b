from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

TESTS = Path(__file__).resolve().parent
sys.path.insert(0, str(TESTS))
# Python workers import the library and test helpers shipped in closures.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(TESTS.parent), str(TESTS), os.environ.get("PYTHONPATH", "")) if p)


def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("edgetally-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        cp = tempfile.mkdtemp(prefix="edgetally-tests-")
        session.conf.set("spark.checkpoint.dir", cp)
        session.sparkContext.setCheckpointDir(cp)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")
