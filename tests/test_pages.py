"""Page reports agree with the reports they are assembled from."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chipledger.plans import pages, reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _section(df, name):
    return df.where(F.col("section") == name)


def test_overview_page(spark, folder):
    page = pages.overview_page(spark, folder)
    balance = _section(page, "balance").first().value
    assert balance == reports.bank_balance(spark, folder).first().balance
    feed = [(r.position, r.seq) for r in _section(page, "feed").orderBy("position").collect()]
    assert feed == [(r.position, r.seq) for r in reports.recent_entries(spark, folder).orderBy("position").collect()]
    top = [(r.position, r.account, r.value) for r in _section(page, "leaderboard").orderBy("position").collect()]
    assert top == [(r["rank"], r.account, r.profit) for r in reports.leaderboard(spark, folder).orderBy("rank").collect()]


@pytest.mark.parametrize("page", [pages.overview_page, pages.statistics_page])
def test_pages_accept_a_ledger(spark, folder, page):
    ledger = reports.load_ledger(spark, folder)
    assert sorted(map(str, page(spark, folder, ledger=ledger).collect())) == sorted(map(str, page(spark, folder).collect()))


def test_statistics_page(spark, folder):
    page = pages.statistics_page(spark, folder)
    ranking = {(r.position, r.account, r.value) for r in _section(page, "ranking").collect()}
    assert ranking == {
        (r["rank"], r.account, r.profit) for r in reports.ranking_current_session(spark, folder).collect()
    }
    series = {(r.position, r.seq, r.value) for r in _section(page, "timeline").collect()}
    assert series == {
        (r.position, r.seq, r.balance) for r in reports.balance_timeline_session(spark, folder).collect()
    }
    axis = {r.metric: r.value for r in _section(page, "axis").collect()}
    bounds = reports.balance_range(spark, folder).collect()
    if bounds:
        assert axis["low"] == bounds[0].low and axis["high"] == bounds[0].high
        assert float(axis["padded_low"]) == pytest.approx(bounds[0].padded_low)
    profiles = {(r.account, r.metric): (r.value, r.label) for r in _section(page, "profile").collect()}
    for p in reports.player_profiles(spark, folder).collect():
        assert profiles[(p.account, "lifetime")] == (Decimal(p.lifetime), p.badges)
        assert profiles[(p.account, "worst")][0] == p.worst
