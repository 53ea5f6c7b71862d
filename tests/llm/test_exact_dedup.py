import hashlib
from collections import defaultdict

from chipledger.llm import exact_dedup
from chipledger.sources.fs import workspace
from chipledger.streaming.jobs import Changelog, await_completion


def test_groups_equal_texts(spark):
    texts = ["Same", "same", "SAME ", None, "", "É", "é", "x" * 300_000, "X" * 300_000, "one", *["hot"] * 50]
    docs = spark.createDataFrame([(i * 3, t, "f") for i, t in enumerate(texts)], "doc_id long, text string, keep_id string")
    groups = defaultdict(list)
    lower = lambda t: (t or "").encode().lower()
    for i, text in enumerate(texts):
        groups[lower(text)].append(i * 3)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = lower(texts[row["doc_id"] // 3])
        keep = max(groups[text])
        assert row["text_sha256"] == hashlib.sha256(text).hexdigest()
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(groups[text]), row["doc_id"] == keep)


def test_ids_repeated_or_missing(spark):
    rows = [(7, "Same"), (7, "same"), (7, "other"), (5, "same"), (None, "same"), (None, "alone"), (None, "both"), (None, "both")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes = sorted((row["group_size"], row["doc_id"] or 0, row["keep_id"] or 0, row["kept"]) for row in found)
    assert sizes == [(1, 0, 0, True), (1, 7, 7, True), *[(2, 0, 0, True)] * 2, (4, 0, 7, False), (4, 5, 7, False), *[(4, 7, 7, True)] * 2]


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_state_outlives_a_restart(spark):
    home = workspace(spark, "dedup-test")
    entries = Changelog(f"{home}/entries")
    for doc_id in (5, 9, 7):
        docs = spark.createDataFrame([(doc_id, "again"), (doc_id * 100, f"only {doc_id}")], "doc_id long, text string")
        exact_dedup.arrivals(docs).coalesce(1).write.mode("append").parquet(f"{home}/arrivals")
        await_completion(exact_dedup.start_digest_state(spark, f"{home}/arrivals", entries, f"{home}/checkpoint"))
    state = entries.current(spark, ["text_sha256"], ["newest", "group_size"]).collect()
    assert sorted((row["newest"]["doc_id"], row["group_size"]) for row in state) == [(9, 3), (500, 1), (700, 1), (900, 1)]


def test_clashes_take_one_python_worker(spark, capsys):
    texts = spark.createDataFrame([("Same",), ("same",), ("other",), (None,), ("",)], "text string")
    digests = [(hashlib.sha256(text).hexdigest(),) for text in (b"same", b"")]
    found = exact_dedup.clashes(texts, spark.createDataFrame(digests, "text_sha256 string"))
    assert found.count() == 0
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
