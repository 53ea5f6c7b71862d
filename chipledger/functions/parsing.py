"""Column expressions that turn sheet text into typed values.

All parsing is done with built-in Spark expressions (regular expressions,
``try_cast``), so it stays inside whole-stage
code generation and never fails a task on dirty input: a value that does not
parse becomes null and the caller decides on the fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import MONEY

# White space ignored around an amount.
_EDGE_SPACE = " \t\n\r\f"

# A plain decimal number: optional sign, digits with at most one dot or comma,
# optional exponent, white space around it. Thousands separators, currency signs,
# "nan" and "inf" do not match.
NUMBER_PATTERN = r"^[ \t\n\r\f]*[+-]?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\n\r\f]*\z"

# Day.month.year with one- or two-digit day and month and a four-digit year
# from 0001 on.
DATE_PATTERN = r"^[0-9][0-9]?\.[0-9][0-9]?\.(?!0000)[0-9][0-9][0-9][0-9]\z"

# Hour:minute with one or two digits each, 0-23 and 0-59. Patterns end in \z
# (Java's absolute end): "$" would also accept a trailing line break.
TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def amount_text_value(text: Column) -> Column:
    """Exact cents parsed from amount text, or null when it does not parse.

    Every comma becomes a dot (so ``1.234,56`` fails as two dots), surrounding
    white space is ignored, and the number is rounded half up to cents. Values
    of 1e16 or more overflow ``DECIMAL(18,2)`` and give null.

    Other text is nulled before the replacement: Spark would move the cast and a
    null test of the amount into a ``CASE`` around it, and parse once for each.
    """
    number = F.when(text.rlike(NUMBER_PATTERN), text)
    return F.replace(number, F.lit(","), F.lit(".")).try_cast(MONEY)


def amount_number_value(number: Column) -> Column:
    """Exact cents of a numeric sheet cell, rounded half up; null for NaN, inf
    or overflow."""
    return number.try_cast(MONEY)


def amount_value(column: Column, data_type: T.DataType) -> Column:
    """Cents of a stored amount cell, whether the export holds text or numbers."""
    if isinstance(data_type, T.StringType):
        return amount_text_value(column)
    if isinstance(data_type, T.NullType):
        return F.lit(None).cast(MONEY)
    return amount_number_value(column)


def number_text(column: Column, data_type: T.DataType) -> Column:
    """Sheet text of an amount cell.

    Text stays unchanged. A floating-point number is written as its shortest
    round-trip decimal text: plain with at least one fractional digit
    (``50.0``, ``0.00015``, ``10000000.0``) for decimal exponents from -4 to
    15, else in scientific form (``1e-05``, ``1.5e+16``); ``nan``, ``inf``.
    Spark's cast gives the same digits but switches to its ``1.0E7`` form
    outside 1e-3 to 1e7, so that form is rewritten.
    """
    if isinstance(data_type, T.StringType):
        return column
    if not isinstance(data_type, (T.DoubleType, T.FloatType)):
        return column.cast("string")
    java = column.cast("double").cast("string")
    mantissa = F.substring_index(java, "E", 1)
    exponent = F.substring_index(java, "E", -1).try_cast("int")
    plain = F.regexp_replace(
        F.regexp_replace(column.cast("double").try_cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    scientific = F.concat(
        F.regexp_replace(mantissa, r"\.0$", ""), F.lit("e"), F.format_string("%+03d", exponent)
    )
    return (
        F.when(java == "NaN", F.lit("nan"))
        .when(java == "Infinity", F.lit("inf"))
        .when(java == "-Infinity", F.lit("-inf"))
        .when(~java.contains("E"), java)
        .when((exponent >= -4) & (exponent < 16), plain)
        .otherwise(scientific)
    )


def meant_amount(text: Column) -> Column:
    """Amount text without its thousands dots: ``1.234,56`` becomes ``1234,56``.
    Other text stays as it is."""
    trimmed = F.btrim(text, F.lit(_EDGE_SPACE))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]{1,3}(\.[0-9]{3})+,[0-9]{1,2}\z"), F.translate(trimmed, ".", "")).otherwise(text)


def meant_date(text: Column) -> Column:
    """Date text in the sheet's order: ``2024-03-01`` becomes ``01.03.2024``."""
    return F.regexp_replace(text, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3.$2.$1")


def meant_time(text: Column) -> Column:
    """Time text without seconds: ``21:05:30`` becomes ``21:05``."""
    return F.regexp_replace(text, r"^([0-9]{1,2}:[0-9]{1,2}):[0-5][0-9]\z", "$1")


def timestamp_and_flag(date_text: Column, time_text: Column) -> tuple[Column, Column]:
    """Minute timestamp (no zone) and whether both parts parsed.

    A valid date with a missing or bad time falls back to midnight; a bad date
    gives a null timestamp. The patterns check the shape only. Valid texts are put
    in ISO order for one cast, which yields null for impossible dates.

    A bad date nulls one part of the ISO text, not the whole. Spark would move the
    cast and the null test into a ``CASE`` around it, and parse once for each.
    """
    time_ok = F.coalesce(time_text.rlike(TIME_PATTERN), F.lit(False))
    month_year = F.substring_index(date_text, ".", -2)
    iso = F.concat(
        F.substring_index(month_year, ".", -1),
        F.lit("-"),
        F.substring_index(month_year, ".", 1),
        F.lit("-"),
        F.when(date_text.rlike(DATE_PATTERN), F.substring_index(date_text, ".", 1)),
        F.lit(" "),
        F.when(time_ok, time_text).otherwise("0:0"),
    )
    ts = iso.try_cast("timestamp_ntz")
    return ts, ts.isNotNull() & time_ok
