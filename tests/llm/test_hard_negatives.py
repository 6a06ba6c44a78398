import numpy as np
import pytest

from tessera.llm.hard_negatives import CoverTree, hard_negatives

SCHEMA = "id long, label int, v array<long>, anchor_id long, rank int"


def brute_force(rows, anchors):
    out = []
    for a, label, v in rows:
        if a % anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), b, other) for b, other, w in rows if b != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(b, -s) for s, b, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(a, positive, i + 1, b, -p, s) for i, (b, s) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 2 ** 22])
def test_hard_negatives_equal_brute_force(spark, scale):
    rng = np.random.default_rng(2)
    centres = rng.integers(-90, 90, (12, 8))
    x = (centres[rng.integers(0, 12, 1500)] + rng.integers(-20, 20, (1500, 8))) * scale
    x[100:400] = x[7]  # many equal vectors
    x[5] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(3000, None, rows[0][2]), (3100, 1, None), (3200, 1, [None] * 8), (3300, 1, [5]), rows[50]]
    vectors = spark.createDataFrame([(*r, -1, -1) for r in rows + odd], SCHEMA)
    got = hard_negatives(vectors, "id % 50 = 0", least_blocks=3, chunk_anchors=12)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 50)


def test_cover_tree_covers_its_rows():
    x = np.random.default_rng(1).integers(-50, 50, (3000, 6))
    tree, seen = CoverTree(x), []

    def rows_of(node):
        below = tree.below[node]
        return np.concatenate([rows_of(c) for c in below]) if isinstance(below, list) else tree.order[below]

    q = x[:40].astype(float)
    low, high = tree.bounds(q)
    for node in range(len(tree.radii)):
        scores = q @ x[rows_of(node)].T
        assert (scores.min(axis=1) >= low[:, node]).all() and (scores.max(axis=1) <= high[:, node]).all()
    assert sorted(rows_of(0)) == list(range(3000))


def test_few_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, "id = 0").count() == 0
    lonely = spark.createDataFrame([(0, 1, [1, 2], 0, 0), (1, 2, [1, 2], 0, 0)], SCHEMA)
    assert hard_negatives(lonely, "id = 0").count() == 0
