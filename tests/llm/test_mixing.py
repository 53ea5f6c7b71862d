import random

import pytest

from chipledger.llm import mixing


def test_targets_reshare_what_full_sources_leave():
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}, [3, 1, 2], 1.0, 2) == pytest.approx({"a": 20.0, "b": 190 / 3, None: 380 / 3})
    assert mixing.source_targets({"a": 0}, [1], 1.5, 2) == {"a": 0.0}
    assert mixing.source_targets({}, [1], 1.5, 2) == {}


def test_flow_reroutes_before_it_repeats():
    # Only the shared documents can serve b, so a has to use its own.
    patterns = {("a", "b"): 10, ("a",): 10}
    assert mixing.route(patterns, {"a": 10, "b": 10}, 2) == {("a", "b"): 10, ("a",): 10}
    assert mixing.route(patterns, {"a": 10, "b": 20}, 2) == {("a", "b"): 20, ("a",): 10}
    assert mixing.route({("a",): 5}, {"a": 100}, 2) == {("a",): 10}


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([0, 3, 50, 900]), [draw.choice(["a", "a", "a", "b", None])]) for i in range(400)]
    rows += [(i, 10, ["a", "b"]) for i in range(400, 450)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    taken, sources = mixing.mix(docs, share=1.2)
    found = taken.collect()
    assert sorted(row["doc_id"] for row in found) == list(range(450))
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in found)
    assert sum(row["taken"] for row in found) == pytest.approx(sum(row["target"] for row in sources.collect()), abs=3)
    again = mixing.mix(docs.repartition(5), share=1.2)[0].collect()
    assert sorted(map(tuple, [(r["doc_id"], r["taken"]) for r in again])) == sorted((r["doc_id"], r["taken"]) for r in found)


def test_sizes_of_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "a b\u00a0c\x0bd"]
    docs = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, size long")
    assert [row["size"] for row in mixing.sized(docs).orderBy("doc_id").collect()] == [0, 0, 0, 1, 3]
    assert mixing.mix(mixing.sized(docs.limit(0)))[0].count() == 0


def test_sources_need_no_python_worker(spark, capsys):
    docs = spark.createDataFrame([(1, 10, ["a"]), (2, 30, [None])], "doc_id long, size long, sources array<string>")
    _, sources = mixing.mix(docs)
    assert sorted(map(tuple, sources.collect()), key=str) == [("a", 10, 20.0), (None, 30, 40.0)]
    assert sources.dtypes == [("source", "string"), ("source_size", "bigint"), ("target", "double")]
    sources.explain()
    assert "LocalTableScan" in capsys.readouterr().out
