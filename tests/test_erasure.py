"""Forgetting a player. All names and notes are made up."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from chipledger.operators import erasure, normalize
from chipledger.plans.jobs import forget_player
from chipledger.sources import fs
from chipledger.sources.store import LedgerVersions

HOLD = ["Jörg", " jÖRG ", "Jörg (Gast)", "für JÖRG.", unicodedata.normalize("NFD", "Jörg"), "a-jörg-b", "jörg\n"]
OTHERS = ["Jörge", "xJörg", "jörg_2", "Jörg2", "Jorg", "", None, "Anonym", "Ann"]


def ledger(spark):
    rows = [(i, "01.03.2024", "20:00", name, "Einzahlung", str(i), name) for i, name in enumerate(HOLD + OTHERS)]
    columns = "seq long, Datum string, Zeit string, Spieler string, Typ string, Betrag string, Notiz string"
    return normalize.with_note(normalize.normalise(spark.createDataFrame(rows, columns)))


def test_whole_words_in_any_case_and_form(spark):
    before = ledger(spark)
    after = erasure.without_name(before, unicodedata.normalize("NFD", "JÖRG"))
    found = [(row["account"], row["Notiz"]) for row in after.orderBy("seq").collect()]
    assert found == [("Anonym", None)] * len(HOLD) + [(name, name) for name in OTHERS]
    rest = [c for c in before.columns if c not in ("account", "Notiz")]
    assert after.select(rest).exceptAll(before.select(rest)).count() == 0
    assert erasure.without_name(after, "Jörg").exceptAll(after).count() == 0


@pytest.mark.parametrize("name", ["", " ", "anonym"])
def test_names_that_cannot_go(spark, name):
    with pytest.raises(ValueError):
        erasure.without_name(ledger(spark), name)


def test_older_versions_go(spark, scratch):
    """Those of another run are listed and stay."""
    LedgerVersions(scratch).replace(ledger(spark))
    store = LedgerVersions(scratch)
    store.replace(ledger(spark).where("seq > 0"))
    assert store.read(spark).count() == len(HOLD + OTHERS) - 1
    left = forget_player(spark, store, "Jörg")
    assert len(left) == 1 and fs.exists(spark, left[0])
    assert len(fs.matching(spark, f"{scratch}/version-*")) == 2
    assert store.read(spark).where(F.col("account") == "Anonym").count() == len(HOLD)


def test_an_unfinished_version_is_not_read(spark, scratch):
    store = LedgerVersions(scratch)
    with pytest.raises(FileNotFoundError):
        store.read(spark)
    store.replace(ledger(spark))
    fs.write_text(spark, f"{scratch}/version-00000002-stopped/part", "")
    assert store.read(spark).count() == len(HOLD + OTHERS)
    store.replace(ledger(spark).limit(1))
    assert store.read(spark).count() == 1
