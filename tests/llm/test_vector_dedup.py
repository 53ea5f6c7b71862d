import numpy as np

from chipledger.llm import vector_dedup


def test_matches_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((20, 16))
    vectors = [centres[i % 20] + draw.standard_normal(16) * draw.choice([0.02, 0.05, 0.2]) for i in range(500)]
    vectors += [centres[0] * (1 + i % 3) for i in range(900)]  # one large group of copies
    rows = [(i * 2, v.tolist(), "ab"[i % 3 == 0]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(10_001 + i, v, "a") for i, v in enumerate(odd)] + [(20_001, centres[0].tolist(), None)]
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    assert len(found) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([row[2] for row in rows[: len(vectors)]])
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    root = np.arange(len(vectors))
    while (lower := np.minimum(root, np.where(link, root, len(root)).min(axis=1))).tolist() != root.tolist():
        root = lower
    for i in range(len(vectors)):
        row = found[i * 2]
        assert (row["n_links"], row["component_id"], row["kept"]) == (link[i].sum(), root[i] * 2, root[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i > 10_000)


def test_repeated_rows_and_missing_ids(spark):
    """A vector delivered three times has no link to itself."""
    rows = [(1, [1.0, 2.0, 3.0], 5)] * 3 + [(2, [1.0, 2.0, 3.0], 5), (3, [1.0, 2.0, 3.0], 6), (None, [1.0, 2.0, 3.0], 5), (None, None, 5)]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 1, 1, True)] * 3 + [(2, 1, 1, False), (3, 0, 3, True)] + [(None, 0, None, True)] * 2, key=str)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicates(empty).count() == 0


def test_longer_bands_keep_their_recall():
    for rows in (10, 10_000, 10**9):
        bits, count = vector_dedup.band_plan(rows, 0.98)
        assert 1 - (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** count >= vector_dedup.RECALL
