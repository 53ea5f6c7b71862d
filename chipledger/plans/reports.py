"""Report plans over a source folder of sheet exports.

Each function takes ``(spark, source_dir)`` (plus optional overrides), builds
the normalised ledger from both sheet exports and returns the report as a
DataFrame. The ledger is never collected, and Catalyst prunes it to the columns
that a report needs. Most reports are one lazy plan; rankings, balances and
others that sort or sum in order run jobs and store results while it is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timescopes import as_date, as_datetime
from ..operators import (
    aggregates,
    bookings,
    debts,
    filters,
    form,
    normalize,
    quality,
    ranking,
    rows,
    seating,
    settlement,
    standings,
    timeline,
    transfers,
)
from ..schema import DEPOSIT
from ..sources import exports, tables
from . import params


def load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The normalised ledger ``L`` of both sheet exports in ``source_dir``."""
    return normalize.ledger_from_exports(spark, tables.export_paths(source_dir))


def _ledger(spark: SparkSession, source_dir: str, ledger: DataFrame | None) -> DataFrame:
    """The ledger a report reads: the one passed in (for example the stored
    normalised ledger, which prunes by month), else the exports parsed now."""
    return ledger if ledger is not None else load_ledger(spark, source_dir)


def _as_of(as_of) -> dt.datetime:
    return as_datetime(as_of if as_of is not None else params.AS_OF)


# --- scans and projections -------------------------------------------------


def read_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored booking of both exports as sheet text under the current headers
    (older exports' numeric amounts written as text); copies stay."""
    return exports.read_ledger(spark, tables.export_paths(source_dir))


def rename_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both exports under working names (amount still text), one after the other."""
    parts = [exports.working_text(exports.read_export(spark, p)) for p in tables.export_paths(source_dir)]
    return parts[0].unionByName(parts[1])


def parse_amounts(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Each booking's amount in exact cents and whether it parsed (0.00 and false
    when it fell back)."""
    return _ledger(spark, source_dir, ledger).select("seq", "amount", "amount_ok")


def parse_timestamps(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Each booking's minute timestamp and whether date and time both parsed
    (midnight for a bad time, null for a bad date)."""
    return _ledger(spark, source_dir, ledger).select("seq", "ts", "ts_ok")


def signed_net(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Each booking's amount signed from the bank's side: payouts and bank expenses
    negative, never negated twice."""
    return rows.signed_net(_ledger(spark, source_dir, ledger))


def session_dates(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """The game session of each booking: play before 06:00 belongs to the previous
    evening; undated rows take the reporting date."""
    return rows.session_dates(_ledger(spark, source_dir, ledger), _as_of(as_of))


def player_profit(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Each booking from the player's side: profit is the negated bank net."""
    return rows.player_profit(_ledger(spark, source_dir, ledger))


def classify_entries(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Feed label of each booking (deposit, payout or bank, case-sensitive) and
    whether money came in."""
    return rows.classify_entries(_ledger(spark, source_dir, ledger))


def flagged_rows(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings whose amount or time fell back to a default, with the reason, so
    the sheet rows can be fixed."""
    return rows.flagged_rows(_ledger(spark, source_dir, ledger))


def name_variants(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Account spellings that differ only by case, surrounding spaces or Unicode
    form, with bookings and profit each."""
    return quality.name_variants(_ledger(spark, source_dir, ledger))


def double_entries(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings typed twice under different booking numbers (same account, action,
    amount and minute)."""
    return quality.double_entries(_ledger(spark, source_dir, ledger))


def amount_slips(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings of at least ten times the player's median amount, which look like a
    slipped decimal point, for review before players settle."""
    return quality.amount_slips(_ledger(spark, source_dir, ledger))


# --- filters ---------------------------------------------------------------


def player_entries(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Player bookings only: rows whose action mentions the bank in any case are
    dropped; null actions stay."""
    return filters.player_entries(_ledger(spark, source_dir, ledger)).select("seq", "account", "action", "net")


def current_session(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings of the game session running at the reporting instant (06:00 to
    06:00)."""
    return rows.scoped_rows(filters.current_session(_ledger(spark, source_dir, ledger), _as_of(as_of)))


def current_month(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings of the calendar month of the reporting instant; undated rows out."""
    return rows.scoped_rows(filters.current_month(_ledger(spark, source_dir, ledger), _as_of(as_of)))


def date_range(spark: SparkSession, source_dir: str, as_of=None, start=None, end=None, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings on calendar dates from start to end inclusive; by default the eight
    dates up to the reporting date."""
    ledger = _ledger(spark, source_dir, ledger)
    first = as_date(start) if start is not None else None
    last = as_date(end) if end is not None else None
    return rows.scoped_rows(filters.date_range(ledger, _as_of(as_of), first, last))


def single_day(spark: SparkSession, source_dir: str, day=None, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings on one calendar date."""
    chosen = as_date(day) if day is not None else params.AUDIT_DAY
    return rows.scoped_rows(filters.single_day(_ledger(spark, source_dir, ledger), chosen))


def apply_scope(spark: SparkSession, source_dir: str, scope: str | None = "all", as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """The rows of the chosen time scope: session, all, month or range; no choice
    means all rows."""
    return rows.scoped_rows(filters.apply_scope(_ledger(spark, source_dir, ledger), scope, _as_of(as_of)))


def for_account(spark: SparkSession, source_dir: str, name: str | None = None, ledger: DataFrame | None = None) -> DataFrame:
    """One account's bookings, matched exactly (case, spaces and Unicode form
    count)."""
    chosen = name if name is not None else params.FEATURED_ACCOUNT
    return rows.scoped_rows(filters.for_account(_ledger(spark, source_dir, ledger), chosen))


def settlement_window(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Dated bookings from calendar yesterday and today, the rows a settlement
    counts."""
    return rows.scoped_rows(filters.settlement_window(_ledger(spark, source_dir, ledger), _as_of(as_of)))


def roster_entries(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Bookings whose account is a roster name, bank rows included; each row once."""
    ledger = _ledger(spark, source_dir, ledger)
    return rows.scoped_rows(filters.roster_entries(ledger, tables.read_roster(spark, source_dir)))


# --- aggregations ----------------------------------------------------------


def bank_balance(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """The bank's holdings: the sum of every signed booking; 0.00 for an empty
    ledger."""
    return aggregates.bank_balance(_ledger(spark, source_dir, ledger))


def profit_by_account(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """All-time player profit per account, bank bookings excluded."""
    return aggregates.profit_by_account(_ledger(spark, source_dir, ledger))


def gain_flags(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """All-time player profit per account with a gain flag (zero counts as a gain)."""
    return ranking.gain_flags(aggregates.profit_by_account(_ledger(spark, source_dir, ledger)))


def lifetime_profit(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Each account's total profit over all history, bank bookings included."""
    return aggregates.lifetime_profit(_ledger(spark, source_dir, ledger))


def session_profit(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Each account's profit per game session; sessions without bookings have no
    row."""
    return aggregates.session_profit(_ledger(spark, source_dir, ledger), _as_of(as_of))


def session_extremes(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Each account's best and worst session result."""
    return aggregates.session_extremes(aggregates.session_profit(_ledger(spark, source_dir, ledger), _as_of(as_of)))


def account_badges(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Badge words per account from lifetime profit and session extremes."""
    return aggregates.account_badges(_ledger(spark, source_dir, ledger), _as_of(as_of))


def player_profiles(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Profiles of roster players: lifetime, best and worst session and badges,
    over all history."""
    ledger = _ledger(spark, source_dir, ledger)
    return aggregates.player_profiles(ledger, tables.read_roster(spark, source_dir), _as_of(as_of))


def player_profile_one(spark: SparkSession, source_dir: str, name: str | None = None, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """The profile of one chosen account."""
    chosen = name if name is not None else params.FEATURED_ACCOUNT
    return aggregates.player_profile(_ledger(spark, source_dir, ledger), chosen, _as_of(as_of))


def player_activity(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Per player and month: bookings, sessions played, money brought in and taken
    out."""
    return aggregates.player_activity(_ledger(spark, source_dir, ledger), _as_of(as_of))


def badge_counts(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """How many roster players hold each badge; always one row per badge."""
    return aggregates.badge_counts(player_profiles(spark, source_dir, as_of, ledger=ledger))


def player_form(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Longest winning and losing streak, current run and deepest fall of each
    roster player over all sessions."""
    sessions = aggregates.session_profit(_ledger(spark, source_dir, ledger), _as_of(as_of))
    return form.player_form(filters.roster_entries(sessions, tables.read_roster(spark, source_dir)))


def leader_reigns(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Who led the all-time leaderboard from which session to which, and the profit
    they had in the end."""
    return standings.leader_reigns(_ledger(spark, source_dir, ledger), _as_of(as_of))


def table_load(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """The most players at the table at once and the most chips in play per session,
    to plan seats and chips."""
    return seating.table_load(_ledger(spark, source_dir, ledger), _as_of(as_of))


def session_bank_result(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """The bank's net result per game session, every booking counted."""
    return aggregates.session_bank_result(_ledger(spark, source_dir, ledger), _as_of(as_of))


def settlement_totals(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Net result per roster player over yesterday and today, bank bookings
    included."""
    ledger = _ledger(spark, source_dir, ledger)
    return aggregates.settlement_totals(ledger, tables.read_roster(spark, source_dir), _as_of(as_of))


def debtors(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Roster players owing the bank more than one cent for yesterday and today."""
    return aggregates.debtors(settlement_totals(spark, source_dir, as_of, ledger=ledger))


def debt_summary(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Number of debtors and the total owed for today's settlement."""
    return aggregates.debt_summary(debtors(spark, source_dir, as_of, ledger=ledger))


# --- rankings and feeds ----------------------------------------------------


def leaderboard(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """The top three players of all time with place numbers; losers can place."""
    return ranking.leaderboard(_ledger(spark, source_dir, ledger), params.LEADERBOARD_PLACES)


def profit_ranks(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Every account's all-time player profit numbered by position."""
    return ranking.rank_profits(aggregates.profit_by_account(_ledger(spark, source_dir, ledger)))


def ranking_all(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Profit ranking of all players over all time, highest first."""
    return ranking.profit_ranking(_ledger(spark, source_dir, ledger), "all", _as_of(None))


def ranking_current_session(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Profit ranking of players within the session running at the reporting
    instant."""
    return ranking.profit_ranking(_ledger(spark, source_dir, ledger), "session", _as_of(as_of))


def ranking_current_month(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Profit ranking of players within the calendar month of the reporting
    instant."""
    return ranking.profit_ranking(_ledger(spark, source_dir, ledger), "month", _as_of(as_of))


def ranking_date_range(spark: SparkSession, source_dir: str, as_of=None, start=None, end=None, ledger: DataFrame | None = None) -> DataFrame:
    """Profit ranking of players over a calendar date range (default: the last
    eight dates)."""
    first = as_date(start) if start is not None else None
    last = as_date(end) if end is not None else None
    return ranking.profit_ranking(_ledger(spark, source_dir, ledger), "range", _as_of(as_of), first, last)


def ranking_single_day(spark: SparkSession, source_dir: str, day=None, ledger: DataFrame | None = None) -> DataFrame:
    """Profit ranking of players on one calendar date."""
    chosen = as_date(day) if day is not None else params.AUDIT_DAY
    noon = dt.datetime(chosen.year, chosen.month, chosen.day, 12)
    return ranking.profit_ranking(_ledger(spark, source_dir, ledger), "range", noon, chosen, chosen)


def monthly_profit_by_account(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """The month ranking for every calendar month of history, ranks restarting per
    month."""
    return ranking.monthly_ranking(_ledger(spark, source_dir, ledger))


def newest_first(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """The whole ledger in feed order (newest first, undated last) with positions."""
    return ranking.newest_first(_ledger(spark, source_dir, ledger))


def recent_entries(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """The live feed: the five newest bookings with positions, bank bookings
    included."""
    return ranking.recent_entries(_ledger(spark, source_dir, ledger), params.FEED_LENGTH)


# --- running balance -------------------------------------------------------


def running_balance(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """The bank balance after every booking, in time order over the whole ledger."""
    return timeline.running_balance(_ledger(spark, source_dir, ledger))


def balance_timeline_all(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Balance chart points over all time with positions, undated bookings last."""
    return timeline.balance_timeline(_ledger(spark, source_dir, ledger), "all", _as_of(None))


def balance_timeline_session(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Balance chart points of the current session: the all-time balance at each
    booking in scope."""
    return timeline.balance_timeline(_ledger(spark, source_dir, ledger), "session", _as_of(as_of))


def balance_range(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Lowest and highest balance of the current session with chart padding; no row
    when it is empty."""
    return timeline.balance_range(balance_timeline_session(spark, source_dir, as_of, ledger=ledger))


def balance_range_all(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Lowest and highest all-time running balance with chart padding."""
    return timeline.balance_range_all(_ledger(spark, source_dir, ledger))


def session_closing_balance(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """The bank balance at the end of each session and its number of bookings."""
    return timeline.session_closing_balance(_ledger(spark, source_dir, ledger), _as_of(as_of))


# --- settlement ------------------------------------------------------------


def payment_requests(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """One EPC (SEPA) transfer payload per debtor for the payee."""
    owner, iban = tables.read_payee(spark, source_dir)
    return settlement.payment_requests(debtors(spark, source_dir, as_of, ledger=ledger), owner, iban)


def payment_links(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Each payment payload with its percent-encoded QR-service link."""
    return settlement.payment_links(payment_requests(spark, source_dir, as_of, ledger=ledger)).select("account", "payload", "link")


def settlement_by_day(spark: SparkSession, source_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Debtors as the settlement would have listed them on each calendar date, for
    audits."""
    ledger = _ledger(spark, source_dir, ledger)
    return settlement.settlement_by_day(ledger, tables.read_roster(spark, source_dir))


def session_transfers(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Who pays whom how much after each session, so that money passes directly
    between players and only the difference through the bank (null)."""
    dated = _ledger(spark, source_dir, ledger).where(F.col("ts").isNotNull())
    sessions = aggregates.session_profit(dated, _as_of(as_of))
    return transfers.session_transfers(filters.roster_entries(sessions, tables.read_roster(spark, source_dir)))


def open_debts(spark: SparkSession, source_dir: str, as_of=None, ledger: DataFrame | None = None) -> DataFrame:
    """Every session debt of roster players with what has been paid of it, oldest
    first. Deposits among the booking requests stand for the payments received."""
    roster = tables.read_roster(spark, source_dir)
    dated = _ledger(spark, source_dir, ledger).where(F.col("ts").isNotNull())
    sessions = filters.roster_entries(aggregates.session_profit(dated, _as_of(as_of)), roster)
    requests = tables.read_requests(spark, source_dir).dropDuplicates(["seq"]).where((F.col("action") == DEPOSIT) & (F.col("amount") > 0))
    payments = filters.roster_entries(requests, roster).select("account", "amount", F.col("requested_at").alias("paid_at"))
    return debts.open_debts(sessions, payments)


# --- booking requests (no side effects) ------------------------------------


def build_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted booking requests stamped with Berlin wall-clock text in the stored
    sheet layout."""
    validated = bookings.validate_bookings(tables.read_requests(spark, source_dir))
    return bookings.build_bookings(bookings.accepted(validated))


def union_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current export plus the stamped bookings, by column name, duplicates
    kept."""
    stored = tables.read_table(spark, source_dir, tables.CURRENT_EXPORT)
    return bookings.union_bookings(stored, build_bookings(spark, source_dir))
