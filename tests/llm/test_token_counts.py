from collections import Counter

from chipledger.llm import queries
from chipledger.llm.token_counts import TokenTotals, signed_changes
from chipledger.sources.fs import workspace

SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long"


def test_inserts_deletes_and_revisions(spark):
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", None), (4, "b", "de", "v1", 7)], SCHEMA)
    second = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, None, None, "v1", 2), (4, "b", "en", "v1", 7), (5, "a", "en", "v2", 9)], SCHEMA)
    totals = TokenTotals(workspace(spark, "totals-test"))
    assert totals.read(spark).count() == 0
    assert totals.commit(signed_changes(first.limit(0), first), "one")
    assert totals.commit(signed_changes(first, second), "two")
    assert not totals.commit(signed_changes(first, second), "two")
    found = {tuple(row) for row in totals.read(spark).collect()}
    assert found == {("a", "en", "v1", 1, 12), ("a", "en", "v2", 1, 9), (None, None, "v1", 1, 2), ("b", "en", "v1", 1, 7)}


def test_totals_follow_every_change(spark):
    """Totals of made-up documents after inserts, deletes, moves to another group
    and revised counts equal those counted anew."""
    state = lambda step: [(i, f"s{i % 3}", (None, "en", "de")[(i * step) % 3], "v1", (i * 7 + step) % 50) for i in range(200) if (i + step) % 5]
    before, after = state(1), state(2)
    found = queries.updated_totals(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)).collect()
    documents, tokens = Counter(), Counter()
    for _, *group, count in after:
        documents[tuple(group)] += 1
        tokens[tuple(group)] += count
    assert {tuple(row) for row in found} == {(*group, documents[group], tokens[group]) for group in documents}
