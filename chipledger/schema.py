"""Column names, types and fixed vocabularies of the cash ledger.

The stored sheet keeps German headers and text values; the library works on
English column names with typed values. Everything here is a plain constant so
that operators, tests and the reference SQL agree on one spelling.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money: every booking amount is exact cents; sums widen to 28 digits.
MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

# Stored sheet layout (current header spelling), in sheet order.
STORED_COLUMNS = ["seq", "Datum", "Zeit", "Spieler", "Typ", "Betrag", "Notiz"]

# Older exports name three columns differently; both spellings load.
LEGACY_HEADERS = {"Name": "Spieler", "Aktion": "Typ", "Zeitstempel": "Zeit"}

# Stored header -> working column name.
WORKING_NAMES = {
    "Datum": "date_text",
    "Zeit": "time_text",
    "Zeitstempel": "time_text",
    "Spieler": "account",
    "Name": "account",
    "Typ": "action",
    "Aktion": "action",
    "Betrag": "amount_text",
}

# The five columns every export must provide after renaming.
EXPECTED_WORKING = ["date_text", "time_text", "account", "action", "amount_text"]

# The four booking actions the booking form can write.
DEPOSIT = "Einzahlung"
PAYOUT = "Auszahlung"
BANK_INCOME = "Bank Einnahme"
BANK_EXPENSE = "Bank Ausgabe"
BOOKING_ACTIONS = [DEPOSIT, PAYOUT, BANK_INCOME, BANK_EXPENSE]

# Push-alert tags per bank action.
ALERT_TAG_INCOME = "moneybag"
ALERT_TAG_EXPENSE = "chart_with_downwards_trend"

# Badge words with their strict thresholds, in display order.
BADGES = ["Hai", "Sponsor", "Moon", "Tilt"]

# Reasons a booking request is rejected, in test order.
REJECT_MISSING_NAME = "missing_name"
REJECT_BAD_AMOUNT = "bad_amount"
REJECT_UNKNOWN_ACTION = "unknown_action"

# Normalised ledger: the typed table every report reads.
LEDGER_COLUMNS = [
    "seq",
    "date_text",
    "time_text",
    "account",
    "action",
    "amount",
    "net",
    "ts",
    "amount_ok",
    "ts_ok",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("net", MONEY),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("amount_ok", T.BooleanType()),
        T.StructField("ts_ok", T.BooleanType()),
        T.StructField("Notiz", T.StringType()),
    ]
)

# Stored layout of appended bookings (all text except seq).
STORED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STORED_COLUMNS[1:]]
)

# Submitted booking requests; requested_at holds UTC wall-clock time.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Time zone of the ledger's wall clock.
LEDGER_TZ = "Europe/Berlin"

# A game session runs from this hour until the same hour next day.
SESSION_CUTOFF_HOUR = 6
