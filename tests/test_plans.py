"""Plan shape: built-in expressions only, filters at the scan, no cross joins."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from chipledger.operators import normalize
from chipledger.plans import reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "name",
    ["bank_balance", "profit_by_account", "player_profiles", "settlement_totals", "session_profit", "flagged_rows"],
)
def test_reports_run_without_python(spark, folder, name):
    plan = _plan(getattr(reports, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_account_filter_reaches_the_scan(spark, folder):
    plan = _plan(reports.for_account(spark, folder))
    assert "EqualTo(Spieler,Kröso)" in plan and "EqualTo(Name,Kröso)" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(reports.bank_balance(spark, folder))
    assert "Notiz" not in plan and "Spieler" not in plan


def test_roster_is_a_semi_join(spark, folder):
    plan = _plan(reports.roster_entries(spark, folder))
    assert "LeftSemi" in plan


def test_leaderboard_is_a_distributed_top_k(spark, folder):
    plan = _plan(reports.leaderboard(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_scopes_prune_the_normalised_store(spark, scratch):
    import datetime as dt

    from chipledger.operators import filters, normalize
    from chipledger.sources.store import read_normalised, write_normalised

    from . import edge

    store = f"{scratch}/normalised"
    write_normalised(normalize.with_note(normalize.normalise(edge.export(spark))), store)
    stored = read_normalised(spark, store)
    scoped = filters.current_session(stored, edge.AS_OF)
    plan = _plan(scoped)
    assert "PartitionFilters: [isnotnull(book_month" in plan
    assert "2024-03-01" in plan.split("PartitionFilters:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert sorted(r.seq for r in scoped.collect()) == [7, 9, 10, 11, 12, 13, 14]
    month = filters.current_month(stored, dt.datetime(2024, 2, 10))
    assert sorted(r.seq for r in month.collect()) == [1, 2, 3, 4, 5]


def test_date_scopes_reach_the_scan_of_an_export_as_text(spark, folder):
    plan = _plan(reports.single_day(spark, folder, day="2025-03-01"))
    assert plan.count("In(Datum, [01.03.2025,01.3.2025,1.03.2025,1.3.2025])") == 2


def test_daytime_session_reads_its_month_and_the_undated_rows(spark, scratch):
    import datetime as dt

    from chipledger.operators import filters, normalize
    from chipledger.sources.store import read_normalised, write_normalised

    from . import edge

    ledger = normalize.with_note(normalize.normalise(edge.export(spark)))
    write_normalised(ledger, f"{scratch}/store")
    noon = dt.datetime(2024, 3, 1, 12)
    scoped = filters.current_session(read_normalised(spark, f"{scratch}/store"), noon)
    assert "isnull(book_month" in _plan(scoped).split("PartitionFilters:")[1].split("\n")[0]
    expected = [r.seq for r in filters.current_session(ledger, noon).collect()]
    assert sorted(r.seq for r in scoped.collect()) == sorted(expected) and expected


def test_stored_ledger_has_few_files(spark, scratch):
    import glob

    from chipledger.operators import normalize
    from chipledger.sources.store import write_normalised

    from . import edge

    rows = [(i, f"1.{i % 12 + 1}.2024", "20:00", "Ann", "Einzahlung", "5") for i in range(600)]
    write_normalised(normalize.normalise(edge.export(spark, rows).repartition(40)), f"{scratch}/store")
    assert len(glob.glob(f"{scratch}/store/*/*.parquet")) == 12


def test_reports_read_a_stored_ledger(spark, folder, scratch):
    from chipledger.plans import jobs
    from chipledger.sources.store import read_normalised

    stored = jobs.ingest_exports(spark, [f"{folder}/ledger_rows.parquet", f"{folder}/legacy_rows.parquet"], f"{scratch}/store")
    assert stored.count() == reports.load_ledger(spark, folder).count()
    store = read_normalised(spark, f"{scratch}/store")
    for name in ("ranking_current_session", "debtors", "balance_timeline_session", "player_profiles"):
        from_store = getattr(reports, name)(spark, folder, ledger=store)
        from_exports = getattr(reports, name)(spark, folder)
        assert sorted(map(tuple, from_store.collect())) == sorted(map(tuple, from_exports.collect())), name
    plan = _plan(reports.current_session(spark, folder, ledger=store))
    assert "PartitionFilters: [isnotnull(book_month" in plan


@pytest.mark.parametrize("name", ["player_activity", "settlement_by_day"])
def test_undated_bookings_are_dropped_without_parsing_dates_again(spark, folder, name):
    conditions = [line for line in _plan(getattr(reports, name)(spark, folder)).splitlines() if line.startswith("Condition")]
    assert conditions and not any("Datum" in line for line in conditions)


def test_running_balance_adds_offsets_without_dividing(spark, folder):
    final = reports.running_balance(spark, folder)._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "balance" in final and "/ 100" not in final


def test_texts_are_parsed_without_splitting(spark, folder):
    plan = _plan(reports.load_ledger(spark, folder))
    assert "split(" not in plan and "trim(" not in plan


def _code(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("codegen")
    return out.getvalue()


def test_dates_are_parsed_once_a_row(spark):
    export = spark.createDataFrame([("1.3.2024", "21:05", "5,00")], "Datum string, Zeit string, Betrag string")
    assert _code(normalize.normalise(export)).count("DateTimeUtils.stringToTimestampWithoutTimeZone(") == 1


def test_amounts_are_parsed_once_a_row(spark):
    export = spark.createDataFrame([("1.3.2024", "21:05", "5,00")], "Datum string, Zeit string, Betrag string")
    assert _code(normalize.normalise(export)).count("Decimal.fromString(") == 1
