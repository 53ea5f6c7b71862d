"""Reference SQL (DuckDB dialect) stating what each report returns.

These are independent, single-machine statements of the same results, used
to test the Spark plans: the tables are registered as views under their
names (``ledger_rows``, ``legacy_rows``, ``booking_requests``, ``roster``,
``payee``). They are written for clarity, not for scale — global windows and
plain joins are fine here.

``NORMALISED_LEDGER`` turns stored rows into the typed ledger; the report
statements build on the views it defines (``ledger`` over both exports,
``current_ledger`` over the current export alone).
"""

from __future__ import annotations

# Standard report parameters, as SQL literals.
AS_OF_DATE = "DATE '2025-06-28'"
SESSION_START = "TIMESTAMP '2025-06-27 06:00:00'"
SESSION_END = "TIMESTAMP '2025-06-28 06:00:00'"

# Stored rows of both exports under working names, amount still as stored.
STORED_ROWS = """
stored AS (
    SELECT 'current' AS src, seq, Datum AS date_text, Zeit AS time_text, Spieler AS account,
           Typ AS action, Betrag AS amount_text, Notiz,
           CASE WHEN regexp_full_match(
                    regexp_replace(replace(Betrag, ',', '.'), '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g'),
                    '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(replace(Betrag, ',', '.'), '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g') AS DECIMAL(18,2))
           END AS parsed
    FROM ledger_rows
    UNION ALL
    SELECT 'legacy', seq, Datum, Zeitstempel, Name, Aktion, CAST(Betrag AS VARCHAR), NULL,
           TRY_CAST(Betrag AS DECIMAL(18,2))
    FROM legacy_rows
)"""

# Typed ledger: parsed amount (0 when it fails), minute timestamp (midnight
# when the time fails, null when the date fails), signed net, flags.
NORMALISED_LEDGER = (
    "WITH "
    + STORED_ROWS
    + """,
shaped AS (
    SELECT *,
           regexp_full_match(coalesce(date_text, ''), '([0-9]{1,2})\\.([0-9]{1,2})\\.([0-9]{4})') AS date_shape,
           regexp_full_match(coalesce(time_text, ''), '([0-9]{1,2}):([0-9]{1,2})') AS time_shape
    FROM stored
),
parts AS (
    SELECT *,
           CASE WHEN date_shape AND CAST(regexp_extract(date_text, '([0-9]{4})$', 1) AS INTEGER) >= 1 THEN
               TRY_CAST(regexp_extract(date_text, '([0-9]{4})$', 1) || '-'
                        || lpad(regexp_extract(date_text, '^[0-9]{1,2}\\.([0-9]{1,2})', 1), 2, '0') || '-'
                        || lpad(regexp_extract(date_text, '^([0-9]{1,2})', 1), 2, '0') AS DATE)
           END AS day,
           CASE WHEN time_shape THEN CAST(regexp_extract(time_text, '^([0-9]{1,2})', 1) AS INTEGER) END AS hh,
           CASE WHEN time_shape THEN CAST(regexp_extract(time_text, ':([0-9]{1,2})$', 1) AS INTEGER) END AS mi
    FROM shaped
),
typed AS (
    SELECT src, seq, date_text, time_text, account, action,
           coalesce(parsed, CAST(0 AS DECIMAL(18,2))) AS amount,
           parsed IS NOT NULL AS amount_ok,
           CASE WHEN day IS NULL THEN NULL
                WHEN hh <= 23 AND mi <= 59 THEN CAST(day AS TIMESTAMP) + to_hours(hh) + to_minutes(mi)
                ELSE CAST(day AS TIMESTAMP) END AS ts,
           day IS NOT NULL AND coalesce(hh <= 23 AND mi <= 59, false) AS ts_ok,
           Notiz
    FROM parts
),
all_ledger AS (
    SELECT src, seq, date_text, time_text, account, action, amount,
           CASE WHEN (lower(action) LIKE '%ausgabe%' OR lower(action) LIKE '%auszahlung%') AND amount > 0
                THEN -amount ELSE amount END AS net,
           ts, amount_ok, ts_ok, Notiz
    FROM typed
),
ledger AS (
    SELECT seq, date_text, time_text, account, action, amount, net, ts, amount_ok, ts_ok, Notiz
    FROM all_ledger
),
current_ledger AS (
    SELECT seq, date_text, time_text, account, action, amount, net, ts, amount_ok, ts_ok, Notiz
    FROM all_ledger WHERE src = 'current'
),
players AS (
    SELECT * FROM ledger WHERE NOT coalesce(lower(action) LIKE '%bank%', false)
),
sessions AS (
    SELECT *, CASE WHEN ts IS NULL THEN """
    + AS_OF_DATE
    + """
                   WHEN hour(ts) < 6 THEN CAST(ts AS DATE) - 1
                   ELSE CAST(ts AS DATE) END AS session_date
    FROM ledger
),
session_profit AS (
    SELECT account, session_date, CAST(-sum(net) AS DECIMAL(28,2)) AS profit
    FROM sessions WHERE account IS NOT NULL GROUP BY account, session_date
),
profiles AS (
    SELECT account, CAST(sum(profit) AS DECIMAL(28,2)) AS lifetime,
           max(profit) AS best, min(profit) AS worst
    FROM session_profit GROUP BY account
),
badged AS (
    SELECT account, lifetime, best, worst,
           concat_ws(' ',
               CASE WHEN lifetime > 50 THEN 'Hai' END,
               CASE WHEN lifetime < -50 THEN 'Sponsor' END,
               CASE WHEN best > 100 THEN 'Moon' END,
               CASE WHEN worst < -100 THEN 'Tilt' END) AS badges
    FROM profiles
),
settlement AS (
    SELECT account, CAST(-sum(net) AS DECIMAL(28,2)) AS profit
    FROM ledger
    WHERE ts >= TIMESTAMP '2025-06-27 00:00:00' AND ts < TIMESTAMP '2025-06-29 00:00:00'
      AND account IN (SELECT account FROM roster)
    GROUP BY account
),
debtor_rows AS (
    SELECT account, CAST(-profit AS DECIMAL(28,2)) AS owed FROM settlement WHERE profit < -0.01
),
requests AS (
    SELECT seq, account, action, amount, requested_at,
           CASE WHEN account IS NULL OR account = '' THEN 'missing_name'
                WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
                WHEN action IS NULL OR action NOT IN ('Einzahlung', 'Auszahlung', 'Bank Einnahme', 'Bank Ausgabe')
                    THEN 'unknown_action'
           END AS reject_reason,
           timezone('Europe/Berlin', timezone('UTC', requested_at)) AS local_time
    FROM booking_requests
),
stamped AS (
    SELECT seq, strftime(local_time, '%d.%m.%Y') AS Datum, strftime(local_time, '%H:%M') AS Zeit,
           account AS Spieler, action AS Typ, CAST(amount AS VARCHAR) AS Betrag
    FROM requests WHERE reject_reason IS NULL
),
running AS (
    SELECT seq, ts, net,
           CAST(sum(net) OVER (ORDER BY ts ASC NULLS LAST, seq ASC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance,
           row_number() OVER (ORDER BY ts ASC NULLS LAST, seq ASC) AS position
    FROM ledger
)
"""
)

SCOPED_COLUMNS = "SELECT seq, ts, account, action, net FROM ledger"


def _ranking(where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY profit DESC, account ASC) AS INTEGER) AS rank, account, profit
FROM (SELECT account, CAST(-sum(net) AS DECIMAL(28,2)) AS profit
      FROM players WHERE account IS NOT NULL AND {where} GROUP BY account)"""


def _padded(source: str) -> str:
    return f"""
SELECT low, high, CAST(low - pad AS DOUBLE) AS padded_low, CAST(high + pad AS DOUBLE) AS padded_high
FROM (SELECT low, high, CASE WHEN high = low THEN 10 ELSE (high - low) * 0.1 END AS pad
      FROM (SELECT CAST(min(balance) AS DECIMAL(28,2)) AS low, CAST(max(balance) AS DECIMAL(28,2)) AS high
            FROM {source}) WHERE low IS NOT NULL)"""


SESSION_SCOPE = f"ts >= {SESSION_START} AND ts < {SESSION_END}"

PAYLOAD = """concat_ws(chr(10), 'BCD', '002', '1', 'SCT', '', (SELECT owner FROM payee),
                   replace((SELECT iban FROM payee), ' ', ''), 'EUR' || CAST(owed AS VARCHAR), '', '',
                   'BJ ' || account)"""

LINK_BASE = "'https://qr.example/create?size=300x300&data='"

NORMALISED_COLUMNS = "seq, date_text, time_text, account, action, amount, net, ts, amount_ok, ts_ok, Notiz"

BANK_ALERTS = """
SELECT seq, action AS title,
       account || ': ' || regexp_replace(CAST(amount AS VARCHAR), '0$', '') || '€' AS message,
       CASE WHEN action = 'Bank Ausgabe' THEN 'chart_with_downwards_trend' ELSE 'moneybag' END AS tag
FROM requests WHERE reject_reason IS NULL AND contains(action, 'Bank')"""

STORED_PLUS_BOOKINGS = """
SELECT seq, Datum, Zeit, Spieler, Typ, Betrag, Notiz FROM ledger_rows
UNION ALL
SELECT seq, Datum, Zeit, Spieler, Typ, Betrag, NULL FROM stamped"""

# Report statements, appended to NORMALISED_LEDGER.
REPORTS = {
    "read_ledger": """
SELECT seq, Datum, Zeit, Spieler, Typ, Betrag, Notiz FROM ledger_rows
UNION ALL
SELECT seq, Datum, Zeitstempel, Name, Aktion, CAST(Betrag AS VARCHAR), NULL FROM legacy_rows""",
    "rename_headers": "SELECT seq, date_text, time_text, account, action, amount_text FROM stored",
    "ledger_ingest": f"SELECT {NORMALISED_COLUMNS} FROM ledger",
    "ledger_ingest_stream": f"SELECT {NORMALISED_COLUMNS} FROM current_ledger",
    "parse_amounts": "SELECT seq, amount, amount_ok FROM ledger",
    "parse_timestamps": "SELECT seq, ts, ts_ok FROM ledger",
    "signed_net": "SELECT seq, action, amount, net FROM ledger",
    "session_dates": "SELECT seq, ts, session_date FROM sessions",
    "player_profit": "SELECT seq, account, net, -net AS profit FROM ledger",
    "classify_entries": """
SELECT seq, action,
       CASE WHEN contains(action, 'Einzahlung') THEN 'deposit'
            WHEN contains(action, 'Auszahlung') THEN 'payout' ELSE 'bank' END AS kind,
       net > 0 AS is_inflow
FROM ledger""",
    "flagged_rows": """
SELECT seq, date_text, time_text, account, action,
       CASE WHEN NOT amount_ok AND NOT ts_ok THEN 'both' WHEN NOT amount_ok THEN 'amount' ELSE 'time' END AS reason
FROM ledger WHERE NOT amount_ok OR NOT ts_ok""",
    "player_entries": "SELECT seq, account, action, net FROM players",
    "name_variants": """
SELECT name_key, account, bookings, profit, spellings
FROM (SELECT *, count(*) OVER (PARTITION BY name_key) AS spellings
      FROM (SELECT account, lower(trim(nfc_normalize(account), ' ')) AS name_key, count(*) AS bookings,
                   CAST(-sum(net) AS DECIMAL(28,2)) AS profit
            FROM ledger WHERE account IS NOT NULL GROUP BY account))
WHERE spellings > 1""",
    "double_entries": """
SELECT b.seq, b.ts, b.account, b.action, b.amount, g.entries
FROM (SELECT DISTINCT seq, account, action, amount, ts FROM ledger WHERE ts_ok AND amount_ok AND account IS NOT NULL) b
JOIN (SELECT account, action, amount, ts, count(*) AS entries
      FROM (SELECT DISTINCT seq, account, action, amount, ts FROM ledger WHERE ts_ok AND amount_ok AND account IS NOT NULL)
      GROUP BY account, action, amount, ts HAVING count(*) > 1) g
  ON b.account = g.account AND b.action IS NOT DISTINCT FROM g.action AND b.amount = g.amount AND b.ts = g.ts""",
    "current_session": f"{SCOPED_COLUMNS} WHERE {SESSION_SCOPE}",
    "current_month": f"{SCOPED_COLUMNS} WHERE ts >= TIMESTAMP '2025-06-01 00:00:00' AND ts < TIMESTAMP '2025-07-01 00:00:00'",
    "date_range": f"{SCOPED_COLUMNS} WHERE ts >= TIMESTAMP '2025-06-21 00:00:00' AND ts < TIMESTAMP '2025-06-29 00:00:00'",
    "single_day": f"{SCOPED_COLUMNS} WHERE ts >= TIMESTAMP '2025-06-20 00:00:00' AND ts < TIMESTAMP '2025-06-21 00:00:00'",
    "apply_scope": SCOPED_COLUMNS,
    "for_account": f"{SCOPED_COLUMNS} WHERE account = 'Kröso'",
    "settlement_window": f"{SCOPED_COLUMNS} WHERE ts >= TIMESTAMP '2025-06-27 00:00:00' AND ts < TIMESTAMP '2025-06-29 00:00:00'",
    "roster_entries": f"{SCOPED_COLUMNS} WHERE account IN (SELECT account FROM roster)",
    "bank_balance": "SELECT CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS balance FROM ledger",
    "bank_balance_stream": "SELECT CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS balance FROM current_ledger",
    "profit_by_account": """
SELECT account, CAST(-sum(net) AS DECIMAL(28,2)) AS profit FROM players WHERE account IS NOT NULL GROUP BY account""",
    "gain_flags": """
SELECT account, profit, profit >= 0 AS is_gain
FROM (SELECT account, CAST(-sum(net) AS DECIMAL(28,2)) AS profit
      FROM players WHERE account IS NOT NULL GROUP BY account)""",
    "lifetime_profit": """
SELECT account, CAST(-sum(net) AS DECIMAL(28,2)) AS lifetime FROM ledger WHERE account IS NOT NULL GROUP BY account""",
    "session_profit": "SELECT account, session_date, profit FROM session_profit",
    "session_profit_stream": f"""
SELECT account, session_date, CAST(-sum(net) AS DECIMAL(28,2)) AS profit
FROM (SELECT account, net, CASE WHEN ts IS NULL THEN {AS_OF_DATE} WHEN hour(ts) < 6 THEN CAST(ts AS DATE) - 1
                                ELSE CAST(ts AS DATE) END AS session_date
      FROM current_ledger WHERE account IS NOT NULL)
GROUP BY account, session_date""",
    "session_extremes": "SELECT account, best, worst FROM profiles",
    "account_badges": "SELECT account, badges FROM badged",
    "player_profiles": """
SELECT account, lifetime, best, worst, badges FROM badged WHERE account IN (SELECT account FROM roster)""",
    "player_profile_one": "SELECT account, lifetime, best, worst, badges FROM badged WHERE account = 'Kröso'",
    "badge_counts": """
SELECT b.badge, count(p.account) AS players
FROM (VALUES ('Hai'), ('Sponsor'), ('Moon'), ('Tilt')) AS b(badge)
LEFT JOIN (SELECT * FROM badged WHERE account IN (SELECT account FROM roster)) p
  ON list_contains(string_split(p.badges, ' '), b.badge)
GROUP BY b.badge""",
    "player_activity": """
SELECT CAST(date_trunc('month', session_date) AS DATE) AS month, account, count(*) AS bookings,
       count(DISTINCT session_date) AS sessions,
       CAST(coalesce(sum(CASE WHEN net > 0 THEN net END), 0) AS DECIMAL(28,2)) AS deposited,
       CAST(coalesce(-sum(CASE WHEN net < 0 THEN net END), 0) AS DECIMAL(28,2)) AS paid_out
FROM sessions
WHERE ts IS NOT NULL AND account IS NOT NULL AND NOT coalesce(lower(action) LIKE '%bank%', false)
GROUP BY 1, 2""",
    "session_bank_result": """
SELECT session_date, CAST(sum(net) AS DECIMAL(28,2)) AS net FROM sessions GROUP BY session_date""",
    "settlement_totals": "SELECT account, profit FROM settlement",
    "debtors": "SELECT account, owed FROM debtor_rows",
    "debt_summary": """
SELECT count(*) AS debtors, CAST(coalesce(sum(owed), 0) AS DECIMAL(28,2)) AS total_owed FROM debtor_rows""",
    "leaderboard": f"SELECT * FROM ({_ranking('true')}) WHERE rank <= 3",
    "profit_ranks": _ranking("true"),
    "ranking_all": _ranking("true"),
    "ranking_current_session": _ranking(SESSION_SCOPE),
    "ranking_current_month": _ranking(
        "ts >= TIMESTAMP '2025-06-01 00:00:00' AND ts < TIMESTAMP '2025-07-01 00:00:00'"
    ),
    "ranking_date_range": _ranking("ts >= TIMESTAMP '2025-06-21 00:00:00' AND ts < TIMESTAMP '2025-06-29 00:00:00'"),
    "ranking_single_day": _ranking("ts >= TIMESTAMP '2025-06-20 00:00:00' AND ts < TIMESTAMP '2025-06-21 00:00:00'"),
    "monthly_profit_by_account": """
SELECT month, account, profit,
       CAST(row_number() OVER (PARTITION BY month ORDER BY profit DESC, account ASC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, account, CAST(-sum(net) AS DECIMAL(28,2)) AS profit
      FROM players WHERE ts IS NOT NULL AND account IS NOT NULL GROUP BY 1, 2)""",
    "newest_first": """
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, seq DESC) AS position, seq, ts, account, action, net
FROM ledger""",
    "recent_entries": """
SELECT * FROM (SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, seq DESC) AS position,
                      seq, ts, account, action, net FROM ledger)
WHERE position <= 5""",
    "running_balance": "SELECT seq, ts, net, balance FROM running",
    "balance_timeline_all": "SELECT position, seq, ts, balance FROM running",
    "balance_timeline_session": f"""
SELECT row_number() OVER (ORDER BY ts ASC, seq ASC) AS position, seq, ts, balance
FROM running WHERE {SESSION_SCOPE}""",
    "balance_range": _padded(f"running WHERE {SESSION_SCOPE}"),
    "balance_range_all": _padded("running"),
    "session_closing_balance": """
SELECT session_date,
       CAST(sum(sum(net)) OVER (ORDER BY session_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(28,2)) AS closing_balance,
       count(*) AS bookings
FROM sessions WHERE ts IS NOT NULL GROUP BY session_date""",
    "payment_requests": f"SELECT account, owed, {PAYLOAD} AS payload FROM debtor_rows",
    "payment_links": f"""
SELECT account, payload, {LINK_BASE} || replace(url_encode(payload), '%2F', '/') AS link
FROM (SELECT account, {PAYLOAD} AS payload FROM debtor_rows)""",
    "settlement_run": f"""
SELECT account, owed, payload, {LINK_BASE} || replace(url_encode(payload), '%2F', '/') AS link
FROM (SELECT account, owed, {PAYLOAD} AS payload FROM debtor_rows)""",
    "settlement_by_day": """
SELECT d.day, x.account, CAST(sum(x.net) AS DECIMAL(28,2)) AS owed
FROM (SELECT DISTINCT day FROM (SELECT CAST(ts AS DATE) AS day FROM ledger
                                WHERE ts IS NOT NULL AND account IN (SELECT account FROM roster))) d
JOIN (SELECT account, CAST(ts AS DATE) AS day, sum(net) AS net FROM ledger
      WHERE ts IS NOT NULL AND account IN (SELECT account FROM roster) GROUP BY 1, 2) x
  ON x.day = d.day OR x.day = d.day - 1
GROUP BY d.day, x.account
HAVING sum(x.net) > 0.01""",
    "validate_bookings": "SELECT seq, account, action, amount, reject_reason FROM requests",
    "build_bookings": "SELECT seq, Datum, Zeit, Spieler, Typ, Betrag FROM stamped",
    "bank_alerts": BANK_ALERTS,
    "bank_alert_stream": BANK_ALERTS,
    "union_bookings": STORED_PLUS_BOOKINGS,
    "append_bookings": STORED_PLUS_BOOKINGS,
    "booking_intake": """
SELECT seq, reject_reason,
       CASE WHEN reject_reason IS NULL THEN strftime(local_time, '%d.%m.%Y') END AS Datum,
       CASE WHEN reject_reason IS NULL THEN strftime(local_time, '%H:%M') END AS Zeit,
       CASE WHEN reject_reason IS NULL THEN account END AS Spieler,
       CASE WHEN reject_reason IS NULL THEN action END AS Typ,
       CASE WHEN reject_reason IS NULL THEN CAST(amount AS VARCHAR) END AS Betrag
FROM requests""",
}
REPORTS["booking_intake_stream"] = REPORTS["booking_intake"]

REPORTS["mixed_export_stream"] = REPORTS["ledger_ingest"]

FORGOTTEN = r"(^|[^\p{L}\p{N}_])kröso($|[^\p{L}\p{N}_])"
REPORTS["forgotten_player"] = f"""
SELECT * REPLACE (
    CASE WHEN regexp_matches(lower(nfc_normalize(account)), '{FORGOTTEN}') THEN 'Anonym' ELSE account END AS account,
    CASE WHEN regexp_matches(lower(nfc_normalize(Notiz)), '{FORGOTTEN}') THEN NULL ELSE Notiz END AS Notiz
) FROM (SELECT {NORMALISED_COLUMNS} FROM ledger)"""

# Debts and profits of a session as intervals; every overlap is a payment.
REPORTS["session_transfers"] = """
SELECT * FROM (
    WITH results AS (
        SELECT session_date, account, -sum(net) AS profit FROM sessions
        WHERE ts IS NOT NULL AND account IN (SELECT account FROM roster) GROUP BY ALL
    ),
    amounts AS (
        SELECT session_date, account, profit < 0 AS pays, abs(profit) AS amount FROM results WHERE profit < -0.01 OR profit > 0
    ),
    sums AS (
        SELECT session_date, coalesce(sum(amount) FILTER (pays), 0) AS paid, coalesce(sum(amount) FILTER (NOT pays), 0) AS won
        FROM amounts GROUP BY session_date
    ),
    spans AS (
        SELECT session_date, account, pays, amount,
               sum(amount) OVER (PARTITION BY session_date, pays ORDER BY amount DESC, account ROWS UNBOUNDED PRECEDING) AS upto
        FROM amounts
        UNION ALL
        SELECT session_date, NULL, paid < won, abs(paid - won), greatest(paid, won) FROM sums WHERE paid <> won
    )
    SELECT d.session_date, d.account AS payer, w.account AS payee,
           CAST(least(d.upto, w.upto) - greatest(d.upto - d.amount, w.upto - w.amount) AS DECIMAL(28,2)) AS amount
    FROM spans d JOIN spans w ON d.session_date = w.session_date AND d.pays AND NOT w.pays
         AND d.upto - d.amount < w.upto AND w.upto - w.amount < d.upto
)"""

REPORTS["missed_settlements"] = """
SELECT account, count(*) AS bookings, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       CAST(-sum(net) AS DECIMAL(28,2)) AS profit
FROM (SELECT *, max(CAST(ts AS DATE)) OVER (ORDER BY seq RANGE UNBOUNDED PRECEDING) AS entry_day FROM ledger)
WHERE CAST(ts AS DATE) <= entry_day - 2 AND account IN (SELECT account FROM roster)
GROUP BY account"""

REPORTS["amount_slips"] = """
SELECT seq, account, action, amount, CAST(typical AS DECIMAL(20,3)) AS typical
FROM (SELECT * FROM ledger WHERE account IS NOT NULL AND amount_ok AND amount > 0)
JOIN (SELECT account, CAST(sum(amount) FILTER (place = (n + 1) // 2) + sum(amount) FILTER (place = n // 2 + 1) AS DECIMAL(20,2)) * 0.5 AS typical
      FROM (SELECT account, amount, row_number() OVER (PARTITION BY account ORDER BY amount) AS place,
                   count(*) OVER (PARTITION BY account) AS n
            FROM ledger WHERE account IS NOT NULL AND amount_ok AND amount > 0)
      GROUP BY account) USING (account)
WHERE amount >= 10 * typical"""

# Runs by counting the changes before each session.
REPORTS["player_form"] = """
SELECT * FROM (
    WITH ordered AS (
        SELECT account, session_date, profit, profit >= 0 AS gain,
               row_number() OVER w AS place, sum(profit) OVER w AS total,
               coalesce(lag(profit >= 0) OVER w <> (profit >= 0), false) AS turned
        FROM session_profit WHERE account IN (SELECT account FROM roster)
        WINDOW w AS (PARTITION BY account ORDER BY session_date)
    ),
    numbered AS (
        SELECT *, sum(turned::INT) OVER (PARTITION BY account ORDER BY place) AS run FROM ordered
    ),
    runs AS (SELECT account, run, gain, count(*) AS length FROM numbered GROUP BY ALL),
    falls AS (
        SELECT b.account, max(greatest(0, coalesce(a.total, 0)) - b.total) AS fall
        FROM ordered b LEFT JOIN ordered a ON a.account = b.account AND a.place < b.place GROUP BY b.account
    )
    SELECT account, CAST(sum(length) AS BIGINT) AS sessions,
           coalesce(max(length) FILTER (gain), 0) AS longest_gain, coalesce(max(length) FILTER (NOT gain), 0) AS longest_loss,
           max_by(CASE WHEN gain THEN length ELSE -length END, run) AS current_run,
           CAST(greatest(0, max(fall)) AS DECIMAL(28,2)) AS deepest_fall
    FROM runs JOIN falls USING (account) GROUP BY account
)"""

PLAYER_SESSIONS = """dated AS (
        SELECT account, session_date, ts, net FROM sessions
        WHERE ts IS NOT NULL AND account IS NOT NULL AND NOT coalesce(lower(action) LIKE '%bank%', false)
    )"""

REPORTS["leader_reigns"] = f"""
SELECT * FROM (
    WITH {PLAYER_SESSIONS},
    sums AS (SELECT account, session_date, -sum(net) AS profit FROM dated GROUP BY ALL),
    standing AS (
        SELECT d.session_date, account, sum(profit) AS profit
        FROM (SELECT DISTINCT session_date FROM sums) d JOIN sums s ON s.session_date <= d.session_date GROUP BY ALL
    ),
    leader AS (
        SELECT *, row_number() OVER (ORDER BY session_date) AS place FROM standing
        QUALIFY row_number() OVER (PARTITION BY session_date ORDER BY profit DESC, account) = 1
    ),
    turned AS (SELECT *, coalesce(lag(account) OVER (ORDER BY session_date) <> account, false)::INT AS turn FROM leader),
    reigns AS (SELECT *, sum(turn) OVER (ORDER BY session_date) AS reign FROM turned)
    SELECT min(session_date) AS started, max(session_date) AS ended, any_value(account) AS account, count(*) AS sessions,
           CAST(max_by(profit, session_date) AS DECIMAL(28,2)) AS profit
    FROM reigns GROUP BY reign
)"""

REPORTS["table_load"] = f"""
SELECT * FROM (
    WITH {PLAYER_SESSIONS},
    stays AS (SELECT session_date, account, min(ts) AS came, max(ts) AS gone FROM dated GROUP BY ALL),
    load AS (
        SELECT a.session_date, a.came, count(*) AS players
        FROM (SELECT DISTINCT session_date, came FROM stays) a
        JOIN stays b ON a.session_date = b.session_date AND a.came BETWEEN b.came AND b.gone GROUP BY ALL
    ),
    chips AS (
        SELECT session_date, max(chips) AS chips
        FROM (SELECT session_date, sum(sum(net)) OVER (PARTITION BY session_date ORDER BY ts) AS chips FROM dated GROUP BY session_date, ts)
        GROUP BY session_date
    )
    SELECT session_date, max(players) AS peak_players, arg_min(came, (-players, came)) AS peak_at,
           CAST(greatest(0, any_value(chips)) AS DECIMAL(28,2)) AS peak_chips
    FROM load JOIN chips USING (session_date) GROUP BY session_date
)"""

REPORTS["open_debts"] = """
SELECT * FROM (
    WITH debts AS (
        SELECT account, session_date, -sum(net) AS profit FROM sessions
        WHERE ts IS NOT NULL AND account IN (SELECT account FROM roster) GROUP BY ALL HAVING -sum(net) < -0.01
    ),
    owing AS (SELECT account, session_date, -profit AS owed, sum(-profit) OVER (PARTITION BY account ORDER BY session_date) AS upto FROM debts),
    received AS (
        SELECT account, requested_at, sum(amount) OVER (PARTITION BY account ORDER BY requested_at) AS money
        FROM (SELECT DISTINCT * FROM booking_requests)
        WHERE action = 'Einzahlung' AND amount > 0 AND account IN (SELECT account FROM roster)
    ),
    covered AS (
        SELECT o.account, session_date, owed, greatest(0, least(owed, coalesce(max(money), 0) - upto + owed)) AS paid,
               min(requested_at) FILTER (money >= upto) AS settled_at
        FROM owing o LEFT JOIN received r ON r.account = o.account GROUP BY o.account, session_date, owed, upto
    )
    SELECT account, session_date, CAST(owed AS DECIMAL(28,2)) AS owed, CAST(paid AS DECIMAL(28,2)) AS paid,
           CAST(owed - paid AS DECIMAL(28,2)) AS still_open, settled_at
    FROM covered
)"""

# Round trip: accepted bookings appended to the current export, normalised.
APPEND_ROUNDTRIP = """
SELECT seq, date_text, time_text, account, action, amount, net, ts, amount_ok, ts_ok, Notiz FROM current_ledger
UNION ALL
SELECT seq, strftime(local_time, '%d.%m.%Y'), strftime(local_time, '%H:%M'), account, action, amount,
       CASE WHEN action IN ('Auszahlung', 'Bank Ausgabe') THEN -amount ELSE amount END,
       date_trunc('minute', local_time), true, true, NULL
FROM requests WHERE reject_reason IS NULL"""


# The exports with every cell rewritten as it was meant, under the exports' own
# names, so that the ledger above can be built on them.
NAME_KEY = "lower(nfc_normalize(trim({}, ' ')))"


def _meant_account(name: str) -> str:
    return f"""CASE WHEN {name} IN (SELECT account FROM roster) THEN {name}
         ELSE coalesce((SELECT only_name FROM single_keys WHERE key = {NAME_KEY.format(name)}), {name}) END AS {name}"""


def _meant_time(date: str, time: str) -> str:
    return f"""regexp_replace({date}, '^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})$', '\\3.\\2.\\1') AS {date},
       regexp_replace({time}, '^([0-9]{{1,2}}:[0-9]{{1,2}}):[0-5][0-9]$', '\\1') AS {time}"""


REPAIRED_EXPORTS = f"""WITH single_keys AS (
    SELECT {NAME_KEY.format("account")} AS key, max(account) AS only_name FROM roster GROUP BY 1 HAVING count(*) = 1
),
ledger_rows AS (
    SELECT seq, {_meant_time("Datum", "Zeit")}, {_meant_account("Spieler")}, Typ, Notiz,
           CASE WHEN regexp_full_match(trim(Betrag, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[+-]?[0-9]{{1,3}}(\\.[0-9]{{3}})+,[0-9]{{1,2}}')
                THEN replace(Betrag, '.', '') ELSE Betrag END AS Betrag
    FROM main.ledger_rows QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
legacy_rows AS (
    SELECT seq, {_meant_time("Datum", "Zeitstempel")}, {_meant_account("Name")}, Aktion, Betrag FROM main.legacy_rows
),
"""

REPAIRED_LEDGER = f"""
SELECT seq, r.account, r.action, r.amount, r.net, r.ts, r.account IS DISTINCT FROM o.account AS account_fixed,
       r.amount IS DISTINCT FROM o.amount AS amount_fixed, r.ts IS DISTINCT FROM o.ts AS ts_fixed
FROM ({REPAIRED_EXPORTS}{NORMALISED_LEDGER.removeprefix("WITH ")} SELECT * FROM ledger) r
JOIN ({NORMALISED_LEDGER} SELECT DISTINCT seq, account, amount, ts FROM ledger) o USING (seq)"""


def reference_queries() -> dict[str, str]:
    """Complete DuckDB statements, one per report with a fixed result."""
    statements = {name: NORMALISED_LEDGER + body for name, body in REPORTS.items()}
    statements["append_roundtrip"] = NORMALISED_LEDGER + APPEND_ROUNDTRIP
    statements["repaired_ledger"] = REPAIRED_LEDGER
    return statements
