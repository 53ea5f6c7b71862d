"""Golden tests on the hand-worked edge ledger (row order included where the
report defines one)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chipledger.functions.encoding import percent_encode
from chipledger.operators import aggregates, filters, normalize, ranking, rows, settlement, timeline

from . import edge


@pytest.fixture(scope="module")
def ledger(spark):
    return normalize.with_note(normalize.normalise(edge.export(spark)))


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def test_parsed_rows(ledger):
    got = {r.seq: r for r in ledger.collect()}
    assert len(got) == 15
    for seq, (ts, net, _, _) in edge.EXPECTED.items():
        assert got[seq].ts == _ts(ts), seq
        assert got[seq].net == Decimal(net), seq
    assert got[8].ts_ok is False and got[6].ts_ok is False and got[15].ts_ok is False
    assert got[7].ts_ok is True
    assert got[11].amount_ok is False and got[11].amount == Decimal("0.00")


def test_session_dates(ledger):
    got = {r.seq: r.session_date for r in rows.session_dates(ledger, edge.AS_OF).collect()}
    assert got == {s: dt.date.fromisoformat(e[2]) for s, e in edge.EXPECTED.items()}


def test_running_balance(ledger):
    got = {r.seq: r.balance for r in timeline.running_balance(ledger).collect()}
    assert got == {s: Decimal(e[3]) for s, e in edge.EXPECTED.items()}


def test_bank_balance(ledger):
    assert aggregates.bank_balance(ledger).first().balance == Decimal("212.26")


def test_recent_entries(ledger):
    feed = ranking.recent_entries(ledger, 5).orderBy("position").collect()
    assert [r.seq for r in feed] == [14, 13, 12, 11, 10]
    assert [r.position for r in feed] == [1, 2, 3, 4, 5]


def test_ranking_all_and_leaderboard(ledger):
    ranked = ranking.profit_ranking(ledger, "all", edge.AS_OF).orderBy("rank").collect()
    assert [(r.account, r.profit) for r in ranked] == [
        ("Ann", Decimal("95.25")),
        ("Dörte", Decimal("-0.01")),
        ("Guest", Decimal("-30.00")),
        ("Cy", Decimal("-50.00")),
        ("Eve", Decimal("-100.00")),
        ("Bob", Decimal("-125.50")),
    ]
    top = ranking.leaderboard(ledger, 3).orderBy("rank").collect()
    assert [(r.rank, r.account) for r in top] == [(1, "Ann"), (2, "Dörte"), (3, "Guest")]


def test_current_session(ledger):
    got = sorted(r.seq for r in filters.current_session(ledger, edge.AS_OF).collect())
    assert got == [7, 9, 10, 11, 12, 13, 14]
    ranked = ranking.profit_ranking(ledger, "session", edge.AS_OF).orderBy("rank").collect()
    assert [(r.account, r.profit) for r in ranked] == [
        ("Bob", Decimal("-5.00")),
        ("Ann", Decimal("-25.00")),
        ("Guest", Decimal("-30.00")),
    ]


def test_session_timeline_and_range(ledger):
    points = timeline.balance_timeline(ledger, "session", edge.AS_OF).orderBy("position").collect()
    assert [str(r.balance) for r in points] == [
        "45.26", "25.26", "55.26", "55.26", "100.26", "107.26", "112.26"
    ]
    bounds = timeline.balance_range(timeline.balance_timeline(ledger, "session", edge.AS_OF)).first()
    assert (bounds.low, bounds.high) == (Decimal("25.26"), Decimal("112.26"))
    assert bounds.padded_low == pytest.approx(16.56)
    assert bounds.padded_high == pytest.approx(120.96)


def test_current_month_and_single_date(ledger):
    month = sorted(r.seq for r in filters.current_month(ledger, edge.AS_OF).collect())
    assert month == [6, 7, 8, 9, 10, 11, 12, 13, 14]
    day = sorted(r.seq for r in filters.single_day(ledger, dt.date(2024, 2, 29)).collect())
    assert day == [3, 4, 5]


def test_session_after_cutoff_takes_undated_rows(ledger):
    later = dt.datetime(2024, 3, 2, 6, 0)
    assert [r.seq for r in filters.current_session(ledger, later).collect()] == [15]
    points = timeline.balance_timeline(ledger, "session", later).collect()
    assert [(r.seq, r.balance) for r in points] == [(15, Decimal("212.26"))]


def test_settlement(ledger, spark):
    totals = aggregates.settlement_totals(ledger, edge.roster(spark), edge.AS_OF)
    assert sorted((r.account, r.profit) for r in totals.collect()) == [
        ("Ann", Decimal("-25.00")),
        ("Bob", Decimal("-15.00")),
        ("Cy", Decimal("50.00")),
        ("Dörte", Decimal("-0.01")),
    ]
    owed = aggregates.debtors(totals)
    assert sorted((r.account, r.owed) for r in owed.collect()) == [
        ("Ann", Decimal("25.00")),
        ("Bob", Decimal("15.00")),
    ]
    summary = aggregates.debt_summary(owed).first()
    assert (summary.debtors, summary.total_owed) == (2, Decimal("40.00"))


def test_profiles(ledger, spark):
    got = {
        r.account: (r.lifetime, r.best, r.worst, r.badges)
        for r in aggregates.player_profiles(ledger, edge.roster(spark), edge.AS_OF).collect()
    }
    assert got == {
        "Ann": (Decimal("95.25"), Decimal("120.25"), Decimal("-25.00"), "Hai Moon"),
        "Bob": (Decimal("-135.50"), Decimal("-15.00"), Decimal("-120.50"), "Sponsor Tilt"),
        "Cy": (Decimal("-50.00"), Decimal("-50.00"), Decimal("-50.00"), ""),
        "Dörte": (Decimal("-0.01"), Decimal("-0.01"), Decimal("-0.01"), ""),
        "Eve": (Decimal("-100.00"), Decimal("-100.00"), Decimal("-100.00"), "Sponsor"),
    }
    counts = {r.badge: r.players for r in aggregates.badge_counts(
        aggregates.player_profiles(ledger, edge.roster(spark), edge.AS_OF)).collect()}
    assert counts == {"Hai": 1, "Sponsor": 2, "Moon": 1, "Tilt": 1}


def test_payment_request_encoding(ledger, spark):
    totals = aggregates.settlement_totals(ledger, edge.roster(spark), edge.AS_OF)
    # Invented payee and dummy IBAN, made up for the test.
    requests = settlement.payment_links(
        settlement.payment_requests(aggregates.debtors(totals), "Test Bank", "DE00 0000 0000 0000 0000 00")
    )
    ann = requests.where(F.col("account") == "Ann").first()
    encoded = ann.link.split("data=", 1)[1]
    assert encoded == (
        "BCD%0A002%0A1%0ASCT%0A%0ATest%20Bank%0ADE00000000000000000000%0AEUR25.00%0A%0A%0ABJ%20Ann"
    )
    assert ann.payload.count("\n") == 10 and not ann.payload.endswith("\n")


def test_percent_encoding_keeps_only_unreserved(spark):
    text = "a Z/09_.-~*+ö%\n"
    got = spark.createDataFrame([(text,)], "s string").select(percent_encode(F.col("s"))).first()[0]
    assert got == "a%20Z/09_.-~%2A%2B%C3%B6%25%0A"


def test_classify_and_flags(ledger):
    kinds = {r.seq: (r.kind, r.is_inflow) for r in rows.classify_entries(ledger).collect()}
    assert kinds[9] == ("bank", False)
    assert kinds[1] == ("deposit", True)
    assert kinds[3] == ("payout", False)
    assert kinds[14] == ("bank", True)
    assert kinds[11] == ("deposit", False)
    flagged = {r.seq: r.reason for r in rows.flagged_rows(ledger).collect()}
    assert flagged == {6: "time", 8: "time", 11: "amount", 15: "time"}


def test_lifetime_equals_sum_of_sessions(ledger):
    life = {r.account: r.lifetime for r in aggregates.lifetime_profit(ledger).collect()}
    sessions = aggregates.session_profit(ledger, edge.AS_OF).groupBy("account").agg(F.sum("profit").alias("s"))
    assert life == {r.account: r.s for r in sessions.collect()}


def test_settlement_by_day_matches_debtors_on_as_of_date(ledger, spark):
    by_day = settlement.settlement_by_day(ledger, edge.roster(spark))
    today = {(r.account, r.owed) for r in by_day.where(F.col("day") == edge.AS_OF.date()).collect()}
    assert today == {("Ann", Decimal("25.00")), ("Bob", Decimal("15.00"))}


@pytest.mark.parametrize("scope", ["session", "month", "range", "all"])
def test_scope_never_changes_a_balance(ledger, scope):
    everything = {r.seq: r.balance for r in timeline.running_balance(ledger).collect()}
    scoped = timeline.balance_timeline(ledger, scope, edge.AS_OF).collect()
    assert scoped
    assert all(everything[r.seq] == r.balance for r in scoped)
    assert [r.position for r in sorted(scoped, key=lambda r: r.position)] == list(range(1, len(scoped) + 1))


def test_player_activity(ledger):
    got = {(r.month, r.account): (r.bookings, r.sessions, r.deposited, r.paid_out)
           for r in aggregates.player_activity(ledger, edge.AS_OF).collect()}
    march = dt.date(2024, 3, 1)
    february = dt.date(2024, 2, 1)
    assert got[(february, "Ann")] == (2, 1, Decimal("50.00"), Decimal("170.25"))
    assert got[(march, "Ann")] == (2, 1, Decimal("45.00"), Decimal("20.00"))
    assert got[(march, "Bob")] == (2, 1, Decimal("5.00"), Decimal("0.00"))
    assert (march, "Snacks") not in got and (march, None) not in got
