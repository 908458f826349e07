"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from grossnet.session import build_session
from grossnet.sources.schemas import RAW_SCHEMAS, TABLE_NAMES


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="grossnet-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="grossnet-test-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="grossnet-case-")


def write_tables(spark, root: str, rows: dict[str, list[dict]]) -> str:
    """Write small input tables (missing columns null, absent tables empty)."""
    for name in TABLE_NAMES:
        schema = RAW_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(root, f"{name}.parquet"))
    return root
