"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("techtrends-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.techtrends.scanPartitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="techtrends-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def canonical(rows) -> list[tuple]:
    """Rows as tuples of comparable values, in a fixed order (None sorts first)."""
    tuples = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(tuples, key=lambda t: tuple((v is not None, str(type(v)), v if v is not None else 0)
                                              for v in t))


def duck_rows(data_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()
