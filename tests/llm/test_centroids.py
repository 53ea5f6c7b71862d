import hashlib

import numpy as np

from chipledger.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_hand(rows, count, rounds, scale, seed):
    points = {i: [int(np.floor(scale * float(np.float32(x)))) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    places = [points[i] for i in order[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p: min((far(p, place), number) for number, place in enumerate(places))
    for _ in range(rounds):
        own = [[p for p in points.values() if nearest(p)[1] == number] for number in range(len(places))]
        places = [[sum(x) // len(group) for x in zip(*group, strict=True)] if group else place for group, place in zip(own, places, strict=True)]
    found = {i: nearest(p) for i, p in points.items()}
    total = lambda chosen: sum(d for d, number in found.values() if chosen in (None, number))
    digest = lambda number: hashlib.sha256(",".join(map(str, places[number])).encode()).hexdigest()
    return sorted((i, number, d, total(number), total(None), digest(number)) for i, (d, number) in found.items())


def test_matches_clusters_by_hand(spark):
    """With copies, many ties and odd vectors."""
    draw = np.random.default_rng(2)
    rows = [(i, (draw.integers(-3, 4, 4) / 2).tolist()) for i in range(250)] + [(300 + i, [0.5] * 4) for i in range(60)]
    odd = [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [3e38] * 4]
    frame = spark.createDataFrame([(*row, "x") for row in rows] + [(1000 + i, v, None) for i, v in enumerate(odd)], SCHEMA)
    for count, rounds in ((5, 4), (40, 2), (1, 1)):
        found = centroids.cluster(frame, count, rounds, size=4, scale=8, seed=3).collect()
        assert sorted(map(tuple, found)) == by_hand(rows, count, rounds, 8, 3)


def test_fewer_vectors_than_centroids(spark):
    frame = spark.createDataFrame([(1, [1.0], None), (2, [1.0], None), (3, [4.0], None)], SCHEMA)
    assert sorted(map(tuple, centroids.cluster(frame, size=1).collect())) == by_hand([(1, [1.0]), (2, [1.0]), (3, [4.0])], 8, 10, 1024, 3)
    assert centroids.cluster(frame.limit(0)).count() == 0


class Counting(np.ndarray):
    """Counts the places that the search takes out to compute a distance."""

    computed = 0

    def __getitem__(self, key):
        if self.ndim == 2:
            Counting.computed += np.size(key)
        return super().__getitem__(key)


def test_search_skips_far_centroids():
    places = np.arange(0, 1000, 10).reshape(-1, 1)
    search = centroids.Centroids(places)
    search.places = places.view(Counting)
    number, distance = search.nearest(np.array([[3], [14], [15]]))
    assert number.tolist() == [0, 1, 1] and distance.tolist() == [9, 16, 25]
    assert Counting.computed < 15  # of 300 pairs
