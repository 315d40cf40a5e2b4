"""Shared fixtures: one local Spark session and a DuckDB runner for reference SQL.

The folder that holds the sf0.001, sf0.01 and sf0.1 data folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tunestar.session import build_session

PROJECT_TABLES = ("listen_log", "log_json", "song_catalog", "song_files", "json_paths")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = list(rel.columns)
    return names, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def assert_same_rows(got: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp_n = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got_n) == len(exp_n), f"row counts differ: {len(got_n)} != {len(exp_n)}"
    for a, b in zip(got_n, exp_n):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def assert_matches_sql(df, sql: str, folder: str, rel_tol: float = 1e-9) -> None:
    names, expected = duck_rows(sql, folder)
    assert df.columns == names, f"columns differ: {df.columns} != {names}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel_tol)
