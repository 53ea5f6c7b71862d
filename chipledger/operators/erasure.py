"""Taking a player's name out of the ledger while all sums stay as they are."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Account of the bookings whose player was forgotten.
ANONYMOUS = "Anonym"


def _comparable(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


def holds_name(text: Column, name: str) -> Column:
    """Whether ``text`` holds ``name`` as a whole word, in any case and Unicode
    form: no letter, digit or underscore stands directly before or after it.
    False for null."""
    word = re.compile(rf"(?<!\w){re.escape(_comparable(name))}(?!\w)")

    @F.pandas_udf(T.BooleanType())
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: value is not None and word.search(_comparable(value)) is not None).astype(bool)

    return F.coalesce(text.isNotNull() & found(text), F.lit(False))


def without_name(ledger: DataFrame, name: str) -> DataFrame:
    """The ledger without a player's name: accounts that hold it become
    ``Anonym``, and notes that hold it become null.

    Everything else stays, so the bank's balance and the results of all other
    accounts do too. Doing it again changes nothing.
    """
    if not name.strip() or re.search(rf"(?<!\w){re.escape(_comparable(name))}(?!\w)", ANONYMOUS.lower()):
        raise ValueError(f"cannot forget the name {name!r}")
    account, note = F.col("account"), F.col("Notiz")
    return ledger.withColumns(
        {
            "account": F.when(holds_name(account, name), ANONYMOUS).otherwise(account),
            "Notiz": F.when(~holds_name(note, name), note),
        }
    )
