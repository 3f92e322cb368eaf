import math

import numpy as np
from pyspark.sql import functions as F

from newsflow.llm.negatives import mine_negatives

ROWS = "vec_id long, label int, embedding array<float>"


def compared(rows, asks):
    """Negatives by comparing every anchor with every sound row."""
    rows = [(i, label, [math.floor(x * 256) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, query in rows:
        if not asks(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, label, v in rows)
        for score, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            fits = [(i, -s) for s, i, label in scored if label != own and -50 * score <= -100 * s <= -95 * score]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    return sorted(found)


def test_equals_a_full_comparison(spark):
    """Made-up vectors in loose groups, a third of them equal, some unusable."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 12))
    rows = [(i, int(random.integers(4)), (centres[random.integers(6)] + 0.6 * random.normal(size=12)).astype(np.float32).tolist())
            for i in range(1500)]
    rows = [(i, label, rows[0][2] if i % 3 == 0 else v) for i, label, v in rows]
    rows += [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [None] * 12), (2030, 2, [float("nan")] * 12), (2040, 2, [float("inf")] * 12)]
    found = mine_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    expected = compared(rows, lambda i: i % 10 == 0)
    assert expected and sorted(map(tuple, found)) == expected


def test_odd_tables(spark):
    rows = [(1, 0, [1.0, 0.0]), (1, 0, [1.0, 0.0]), (2, 0, [0.9, 0.1]), (3, 1, [0.7, 0.0]), (4, 1, [0.7]), (None, 1, [0.7, 0.0])]
    table = spark.createDataFrame([(*r, r[0]) for r in rows], f"{ROWS}, id long")
    assert sorted(map(tuple, mine_negatives(table, F.lit(True)).collect())) == [(1, 2, 1, 3, 230 * 256, 179 * 256), (2, 1, 1, 3, 230 * 256, 179 * 230)]
    assert mine_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_negatives(table, F.lit(False)).count() == 0
