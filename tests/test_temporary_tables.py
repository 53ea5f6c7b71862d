"""Tables between the steps of a computation go when it is done."""

from __future__ import annotations

import pytest

from chipledger.sources import fs


def stored(spark, table) -> bool:
    return fs.exists(spark, table.inputFiles()[0])


def test_only_kept_results_stay(spark):
    rows = spark.range(5)
    before = fs.materialise(rows, "before")
    with fs.temporary_tables(spark) as keep:
        outer = fs.materialise(rows, "outer")
        with fs.temporary_tables(spark) as keep_inner:
            inner = fs.materialise(rows, "inner")
            handed_on = keep_inner(inner.where("id > 1"), "handed-on")
        assert [stored(spark, t) for t in (outer, handed_on)] == [True, True]
        files = [t.inputFiles()[0] for t in (outer, handed_on)]
        with pytest.raises(Exception, match="(?i)not.*exist|not found"):
            inner.collect()
        result = keep(handed_on.where("id > 2"), "result")
    assert not any(fs.exists(spark, file) for file in files)
    assert stored(spark, before) and sorted(row["id"] for row in result.collect()) == [3, 4]


def test_tables_go_after_an_error(spark):
    with pytest.raises(ValueError), fs.temporary_tables(spark):
        file = fs.materialise(spark.range(2), "lost").inputFiles()[0]
        raise ValueError
    assert not fs.exists(spark, file)
