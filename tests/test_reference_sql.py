"""Every report plan against its DuckDB reference statement.

Runs on the smallest sample and on the sample with odd rows (nulls, repeated
rows, repeated keys). Results are compared as multisets of rows.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from chipledger.plans import jobs, reports, streams
from chipledger.plans.reference_sql import reference_queries

TABLES = ["ledger_rows", "legacy_rows", "booking_requests", "roster", "payee"]

# Report name -> plan; the input-reshaping checks live elsewhere.
PLANS = {
    name: getattr(module, name)
    for module in (reports, jobs, streams)
    for name in reference_queries()
    if hasattr(module, name) and callable(getattr(module, name))
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _samples(root):
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _samples(data_root):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference(spark, duck, name):
    sql = reference_queries()[name]
    for folder, con in duck.items():
        got = PLANS[name](spark, folder)
        result = con.execute(sql)
        assert [d[0] for d in result.description] == got.columns
        want = collections.Counter(tuple(_norm(x) for x in r) for r in result.fetchall())
        have = collections.Counter(tuple(_norm(x) for x in r) for r in got.collect())
        assert have == want, f"{name} differs on {folder}: {list((have - want).items())[:3]} vs {list((want - have).items())[:3]}"
