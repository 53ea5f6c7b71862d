"""Named input tables of a ledger deployment.

A source folder holds one Parquet table per name: the current sheet export
``ledger_rows``, the older export ``legacy_rows``, submitted
``booking_requests``, the ``roster`` of regular players and the one-row
``payee`` of settlement payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CURRENT_EXPORT = "ledger_rows"
LEGACY_EXPORT = "legacy_rows"
REQUESTS = "booking_requests"
ROSTER = "roster"
PAYEE = "payee"

EXPORTS = [CURRENT_EXPORT, LEGACY_EXPORT]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def export_paths(source_dir: str, names: list[str] | None = None) -> list[str]:
    return [table_path(source_dir, n) for n in (names or EXPORTS)]


def read_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ROSTER).select("account")


def read_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REQUESTS)


def read_payee(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """The payee's (owner, iban). The table must hold exactly one row; it is a
    job parameter stored as data, so reading it to the Spark driver is bounded."""
    rows = read_table(spark, source_dir, PAYEE).select("owner", "iban").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"payee table must hold exactly one row, found {len(rows)}")
    return rows[0]["owner"], rows[0]["iban"]
