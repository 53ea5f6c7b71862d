import numpy as np
import pytest

from chipledger.llm import vector_search

ODD = [None, [None] + [1.0] * 7, [float("nan")] + [0.0] * 7, [float("-inf")] * 8]
SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force(rows, queries, k, scale):
    whole = {i: [int(np.floor(scale * x)) for x in v] for i, v in rows}
    expected = []
    for q in sorted(queries):
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return expected


@pytest.mark.parametrize("longest", [1.0, 1e3, 1e6])
def test_matches_brute_force(spark, longest):
    """Copies, ties, negative scores, one very long vector and odd lengths."""
    draw = np.random.default_rng(5)
    vectors = [draw.standard_normal(8).tolist() for _ in range(300)] + [[0.5] * 8] * 40 + [[-longest, *[0.1] * 7], [1.0, 2.0], [3.0, -1.0], [5.0], [], []]
    rows = [(3 * i, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*row, "x") for row in rows] + [(10_000 + i, v, "x") for i, v in enumerate(ODD)] + [(None, [1.0] * 8, "x")], SCHEMA)
    found = vector_search.top_k(frame.where("vec_id % 2 = 0"), frame, k=4, scale=64).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, [i for i, _ in rows if i % 2 == 0], 4, 64)


def test_small_blocks_and_repeated_rows(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows = [(i, draw.standard_normal(6).tolist()) for i in range(200)]
    frame = spark.createDataFrame([(*row, None) for row in rows + rows[:50]], SCHEMA)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    monkeypatch.setattr(vector_search, "TILE", 30)
    found = vector_search.top_k(frame.where("vec_id < 30"), frame, k=7).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, range(30), 7, 256)


def test_fewer_candidates_than_places_and_none(spark):
    frame = spark.createDataFrame([(1, [1.0], None), (2, [2.0], None)], SCHEMA)
    assert sorted(map(tuple, vector_search.top_k(frame, frame, scale=1).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert vector_search.top_k(frame.limit(0), frame.limit(0)).count() == 0
