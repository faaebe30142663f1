"""Hard negatives and the exact matrix product under them, against plain versions."""

import math

import numpy as np
import pytest

from shoplake.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("m,k,n", [(1, 1, 1), (3, 64, 5), (70, 64, 333), (129, 130, 131), (200, 7, 40), (0, 5, 3)])
def test_product_is_exact(m, k, n):
    draw = np.random.default_rng(m + k + n)
    for top in (200, 2**29):
        a, b = draw.integers(-top, top, (m, k)), draw.integers(-top, top, (k, n))
        assert (hard.product(a, b) == a @ b).all()


def plainly(rows, anchors):
    """All results, by scoring every pair of usable rows."""
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for a in anchors & usable.keys():
        others = sorted((-score(a, b), b) for b in usable if b != a)
        for p, positive in [x for x in others if usable[x[1]][0] == usable[a][0]][:5]:
            inside = [(n, b) for n, b in others if usable[b][0] != usable[a][0] and -30 * p <= -100 * n <= -90 * p]
            found |= {(a, positive, rank, b, -p, -n) for rank, (n, b) in enumerate(inside[:10], 1)}
    return found


@pytest.mark.parametrize("block", [16384, 50])
def test_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard, "ANCHOR_BLOCK", block // 5)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 8))
    rows = [(i, int(l), (centres[l] + draw.normal(size=8)).round(1).tolist()) for i, l in enumerate(draw.choice(4, 400, p=[0.6, 0.2, 0.1, 0.1]))]
    rows += [(400 + i, 1, rows[3][2]) for i in range(30)]  # copies: ties
    rows += [(500, None, [1.0] * 8), (510, 1, None), (520, 1, [float("nan")] * 8), (530, 1, [None] * 8), (540, 1, [0.0] * 8),
             (550, 2, [-1.0] * 8), (560, 9, [1.0] * 8), (570, 1, [1.0, 2.0]), (580, 1, []), (None, 1, [1.0] * 8), (590, 1, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard.hard_negatives(table.where("vec_id % 10 = 0"), table).collect()
    assert len(found) == len(set(map(tuple, found))) > 500
    assert set(map(tuple, found)) == plainly(rows, set(range(0, 600, 10)))


def test_huge_components_and_empty_tables(spark):
    table = spark.createDataFrame([(0, 1, [3e38]), (1, 1, [2.0]), (2, 1, [2.0]), (3, 2, [1.0])], SCHEMA)
    assert [tuple(r) for r in hard.hard_negatives(table.where("vec_id = 1"), table).collect()] == [(1, 2, 1, 3, 512 * 512, 512 * 256)]
    assert hard.hard_negatives(table.where("false"), table).count() == hard.hard_negatives(table, table.where("false")).count() == 0
