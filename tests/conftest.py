"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="deskflow-tests-")
    builder = (SparkSession.builder.master("local[8]").appName("deskflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_root(spark):
    """A local folder for files the tests write: the configured checkpoint
    folder, else a fresh temporary one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return root if root and "://" not in root else tempfile.mkdtemp(prefix="deskflow-files-")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """The small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
