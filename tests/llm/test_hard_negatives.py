"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from skysift.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for, remainders

VECTORS = "vec_id long, embedding array<double>, label string, rank int, picks string"


def plain(rows, every, positives, negatives):
    """The same by comparing every anchor with every row."""
    q = {n: (i, label, [math.floor(256 * c) for c in v]) for n, (i, v, label, *_) in enumerate(rows)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out, seen = [], set()
    for i, label, v in q.values():
        if i % every or i in seen:
            continue
        seen.add(i)
        near = sorted((-score(v, w), j) for j, other, w in q.values() if j != i and other == label)[:positives]
        for s, p in near:
            held = sorted((-score(v, w), j) for j, other, w in q.values() if other != label and -30 * s <= 100 * score(v, w) <= -90 * s)
            out += [(i, p, k + 1, j, -s, -t) for k, (t, j) in enumerate(held[:negatives])]
    return sorted(out)


def test_negatives_match_all_pairs(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(900, 6)).round(1)
    x[100:400] = x[7]  # many copies, so many equal scores
    rows = [(i, v.tolist(), "ab c"[k], 1, "x") for i, (v, k) in enumerate(zip(x, r.integers(0, 4, len(x)), strict=True))]
    rows += [(2000, [9.0, 9.0], "a", 1, "x"), (2020, [-5000.5] * 6, "b", 1, "x"), (2040, [], "c", 1, "x"), rows[40]]
    left_out = [(3000, None, "a"), (3020, [1.0, None], "a"), (3040, [float("nan")], "b"), (3060, [float("inf")], "b"), (3080, [1e300], "b"), (3100, [1.0], None), (None, [1.0], "a")]
    table = spark.createDataFrame(rows + [(*o, 1, "x") for o in left_out], VECTORS)
    for size in (32768, 250):  # one block, and many
        got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0, positives=3, negatives=4, rows_per_task=size)
        assert sorted(map(tuple, got.collect())) == plain(rows, 20, 3, 4)


def test_tables_without_partners(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).isEmpty()
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], "a", 1, "x")], VECTORS), F.lit(True)).isEmpty()


def test_scores_are_exact_beyond_float_precision():
    r = np.random.default_rng(6)
    for components, largest in ((3, 2 ** 28), (64, 300), (3000, 2 ** 20)):
        a, b = (r.integers(-largest, largest + 1, (5, components)) for _ in range(2))
        bound = max(int((m.astype(object) ** 2).sum(1).max()) for m in (a, b))
        primes = primes_for(components, bound)
        got = exact_scores(remainders(a, primes), remainders(b, primes), primes, bound)
        assert (got.astype(object) == a.astype(object) @ b.astype(object).T).all()
