"""Column-level building blocks: parsing, money, time scopes, labels, encoding.

Each function returns a ``pyspark.sql.Column`` built from native Spark
expressions; none of them runs Python per row.
"""

from .encoding import epc_payload, payment_link, percent_encode
from .labels import badge_words, entry_kind, is_gain
from .money import cents_text, is_bank_action, is_outflow, short_amount_text, signed_net, total
from .parsing import amount_text_value, amount_value, number_text, timestamp_and_flag
from .timescopes import (
    as_date,
    as_datetime,
    default_range,
    in_current_session,
    in_dates,
    in_month,
    session_date,
    session_of,
)

__all__ = [
    "amount_text_value",
    "amount_value",
    "as_date",
    "as_datetime",
    "badge_words",
    "cents_text",
    "default_range",
    "entry_kind",
    "epc_payload",
    "in_current_session",
    "in_dates",
    "in_month",
    "is_bank_action",
    "is_gain",
    "is_outflow",
    "number_text",
    "payment_link",
    "percent_encode",
    "session_date",
    "session_of",
    "short_amount_text",
    "signed_net",
    "timestamp_and_flag",
    "total",
]
