import inspect
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; there is no default.
    return os.environ["TEST_DATA_DIR"]


#: The day and policy that the reference SQL and the sample tables share.
SAMPLE = {"as_of": "2024-07-01", "since": "20240615", "on_unmatched": "drop"}


def on_sample(job, spark, base: str, **given):
    """Run a job with those of the sample's parameters that it takes."""
    taken = {k: v for k, v in SAMPLE.items() if k in inspect.signature(job).parameters}
    return job(spark, base, **taken | given)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("tagweave-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tagweave-test-ckpt-"))
    yield session


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tagweave-test-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def rows_of(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got_rows, expected_rows):
    got, exp = rows_of(got_rows), rows_of(expected_rows)
    if got != exp:
        sg, se = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; only in result: "
            f"{[r for r in got if r not in se][:5]}; only expected: {[r for r in exp if r not in sg][:5]}")
