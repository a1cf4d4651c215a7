"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tabwright.session import local_session

TABLES = ["respondents", "exams", "questionnaires", "forum_users", "posts", "countries", "weather_obs",
          "sensor_readings", "network_flows", "patients", "price_bars", "building_loads",
          "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
          "documents", "embeddings", "labels", "pages", "benchmark", "conversations"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="tabwright-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tw-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    return v


def rows_close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if not (x is None and y is None):
                    return False
                continue
            if isinstance(x, float) and math.isnan(x) and isinstance(y, float) and math.isnan(y):
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def assert_matches_sql(df, folder: str, sql: str, key: list[str] | None = None, rel=1e-6, abs_=1e-9):
    """The DataFrame and the DuckDB query return the same rows (order-free, doubles within tolerance)."""
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(r) for r in res.fetchall()]
    got_rows = df.collect()
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = [tuple(r) for r in got_rows]
    idx = [names.index(k) for k in key] if key else list(range(len(names)))

    def sort_key(r):
        return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in (r[i] for i in idx))

    expected.sort(key=sort_key)
    got.sort(key=sort_key)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        g = tuple(float(x) if hasattr(x, "as_integer_ratio") and not isinstance(x, (int, bool)) else x for x in g)
        e = tuple(float(x) if hasattr(x, "as_integer_ratio") and not isinstance(x, (int, bool)) else x for x in e)
        assert rows_close(g, e, rel, abs_), f"row differs:\n spark  {g}\n duckdb {e}"
