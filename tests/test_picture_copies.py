"""Groups of similar pictures, and a split that keeps each of them together."""

import numpy as np
from vireo.operators import neighbors as nb


def joined(ids, pairs):
    """The smallest id that each one is linked to, directly or through others."""
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_of_similar_vectors(spark):
    draw = np.random.default_rng(3)
    angles = [0.1 * k for k in range(12)]  # neighbours are similar (cosine 0.995), the ends aren't
    chain = [[np.cos(a), np.sin(a), 0, 0, 0, 0] for a in angles]
    vectors = [v for k in draw.permutation(12) for v in [chain[k]] * (1 + k % 3)] + [[0.0] * 6] * 3 + [[0, 0, 1, 0, 0, 0], [0, 0, 2, 0, 0, 0]]
    vectors += [[0, 0, 0, *draw.normal(size=3)] for _ in range(30)]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(draw.permutation(len(vectors)) + 5, vectors)]
    x = {i: np.array(v) / (np.linalg.norm(v) or 1) for i, v in rows}
    pairs = [(a, b) for a in x for b in x if a < b and x[a] @ x[b] >= 0.98]
    table = spark.createDataFrame(rows, "image_id long, features array<float>")
    found = nb.near_duplicate_groups(table).collect()
    assert len(found) == len(rows) and {r["image_id"]: r["group"] for r in found} == joined(x, pairs)
    assert nb.near_duplicate_groups(table.where("false")).count() == 0
