"""Shared fixtures: one local Spark session, the test-data folder, a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from namefold.session import local_session

TABLES = ["survey_responses", "register_extract", "dictionary_words", "personal_names",
          "area_neighbors", "abbreviations", "reviewed_pairs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="namefold-test-")
    session = local_session(cores=8, shuffle_partitions=8, app="namefold-tests", checkpoint_dir=checkpoints)
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, base_dir: str, sql: str):
    """The DataFrame and the SQL give the same bag of rows with the same column names."""
    cols, expected = duck_rows(base_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalize_rows([tuple(r) for r in df.collect()])
    exp = normalize_rows(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
