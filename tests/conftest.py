from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from keyflow.sources.logs import LOG_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("keyflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def make_log(spark):
    """A log DataFrame from (seq, key, value) rows; ts follows seq."""

    def build(rows):
        import datetime

        base = datetime.datetime(2026, 3, 1)
        full = [(s, k, v, base + datetime.timedelta(minutes=s)) for s, k, v in rows]
        return spark.createDataFrame(full, LOG_SCHEMA)

    return build


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


COMMITS = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("committed_seq", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("generation", T.IntegerType()),
    ]
)
