"""Shared fixtures: one local Spark session and helpers to compare results.

Test tables come from the folder named by the TEST_DATA_DIR environment
variable (it holds sf0.001, sf0.01 and sf0.1).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from faregrid.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="faregrid-test-")
    session = build_session(master="local[8]", app_name="faregrid-tests",
                            shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": scratch,
                                        "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="faregrid-run-")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalise_rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def duckdb_rows(location: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(location)):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{f}')")
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same_rows(df, location, sql):
    """The Spark result and the SQL result hold the same multiset of rows."""
    got = [r.asDict(recursive=True) for r in df.collect()]
    want, cols = duckdb_rows(location, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    g, w = normalise_rows(got, cols), normalise_rows(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(f"missing: {[r for r in w if r not in gs][:3]} "
                             f"extra: {[r for r in g if r not in ws][:3]}")
