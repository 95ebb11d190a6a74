"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Scores are exact integer inner products of quantised vectors.  Matrix products in float32 are
exact only up to 2^24, so the products are taken modulo several small primes, where every sum
stays below that, and the signed scores are put together again from their remainders.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.arrow import map_groups
from skysift.session import saved, shared_dir

EXACT = 1 << 24  # float32 holds all integers up to here
DEPTH = 1024  # components multiplied at once
LARGEST = 2.0 ** 59  # squared length up to which scores fit into a long
SCORES = 1 << 22  # scores held at once


def primes_for(components: int, bound: int) -> list[int]:
    """Primes that keep sums of that many products exact and together exceed twice ``bound``."""
    half = math.isqrt(EXACT // max(1, min(components, DEPTH)))
    found, p = [], min(2 * half + 1, 4093)
    while math.prod(found) <= 2 * bound + 1:
        if all(p % d for d in range(2, math.isqrt(p) + 1)):
            found.append(p)
        p -= 1
    return found


def remainders(x: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """``x`` modulo each prime as float32 numbers between -p/2 and p/2."""
    return [((x + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int], bound: int) -> np.ndarray:
    """All inner products of the rows behind two lists of remainders, as exact 64-bit integers.

    No product may exceed ``bound`` in size.  Adding the bound makes them positive, so that their
    digits in the mixed base of the primes can be summed without overflow.
    """
    total, base = np.int64(0), 1
    for a, b, p in zip(left, right, primes, strict=True):
        part = np.int64(bound % p)
        for s in range(0, a.shape[1], DEPTH):
            part = part + (a[:, s:s + DEPTH] @ b[:, s:s + DEPTH].T).astype(np.int64)
        total = total + (part - total) % p * pow(base, -1, p) % p * base
        base *= p
    return total - bound


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` largest allowed scores of each row; ties go to the left."""
    held = np.where(allowed, scores, np.iinfo(np.int64).min)
    if held.shape[1] > most:
        allowed = allowed & (held >= np.partition(held, -most, axis=1)[:, -most, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < most
    return rows[first], columns[first]


def _matrix(vectors) -> np.ndarray:
    """Arrow lists of integers as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def quantised(vectors: DataFrame, anchors: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(item, kind, vector, anchor) of the rows that take part, components as floor(scale * x).

    Left out are rows without an id or label, with a NULL vector or a component that is NULL or
    not finite, and those whose scores would not fit into a long.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    length = F.aggregate(v, F.lit(0.0), lambda s, c: s + F.floor(c * scale).cast("double") ** 2)
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound & (length < LARGEST)).select(
        F.col(id_col).cast("long").alias("item"), F.xxhash64(label_col).alias("kind"),
        F.transform(v, lambda c: F.floor(c * scale).cast("int")).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        scale: int = 256, rows_per_task: int = 32768) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its positives.

    Anchors are the rows that meet the condition; the positives of an anchor are the
    ``positives`` rows of its label with the highest scores.  Negatives score between ``least`` and
    ``most`` per cent of the positive.  Higher scores come first, ties by smaller id.

    All rows are scored: anchors and rows are dealt into blocks of ``rows_per_task``, and every pair of
    blocks is one task's work, which passes on only its best rows.  An id that repeats among
    the anchors counts once, other repeated rows count each.  For rows left out see
    ``quantised``; a shorter vector counts as if zeros followed it.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    items = quantised(vectors, anchors, id_col, vector_col, label_col, scale).transform(saved)
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda s, c: s + c.cast("long") * c)
    size = items.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max(squares), F.lit(0)).alias("bound"),
                     F.coalesce(F.max(F.size("vector")), F.lit(1)).alias("components")).first()
    bound, primes = size["bound"], primes_for(size["components"], size["bound"])
    even = max(1024, size["rows"] // spark.sparkContext.defaultParallelism)  # small tables still use all cores
    lanes = max(1, -(-size["rows"] // min(rows_per_task, even)))
    blocks = max(1, -(-size["anchors"] // rows_per_task))

    picks = "array<struct<place:int,item:long,score:long>>"
    rows = items.withColumn("lane", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(lanes)))  # one lane for all copies of a row
    rows = rows.select("lane", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "item", "kind", "vector",
                       F.lit(None).cast(picks).alias("picks"))
    one = items.where("anchor").groupBy("item").agg(F.min(F.struct("kind", "vector")).alias("row")).select("item", "row.*")

    def scored(own: DataFrame, choose, schema: str) -> DataFrame:
        """What ``choose`` takes from the scores of each block of anchors with each block of rows."""
        dealt = own.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"),
                           F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("block"), "item", "kind", "vector", "picks")

        def run(lane, block, item, kind, vector, picks):
            mine = picks.is_valid().to_numpy(zero_copy_only=False)
            if mine.all() or not mine.any():
                return []
            item, kind, x = item.to_numpy(), kind.to_numpy(), _matrix(vector)
            others = np.flatnonzero(~mine)
            others = others[np.argsort(item[others], kind="stable")]
            right, out = remainders(x[others], primes), []
            own_rows = np.flatnonzero(mine)
            for s in range(0, len(own_rows), step := max(1, SCORES // len(others))):
                at = own_rows[s:s + step]
                scores = exact_scores(remainders(x[at], primes), right, primes, bound)
                same = kind[at, None] == kind[others]
                out += choose(scores, same, item[at], item[others], [picks[int(i)].as_py() for i in at])
            return out

        return map_groups(rows.union(dealt.select(rows.columns)), ["lane", "block"], run, schema)

    def choose_positives(scores, same, own, other, _):
        r, c = best_of_rows(scores, same & (own[:, None] != other), positives)
        return list(zip(own[r].tolist(), other[c].tolist(), scores[r, c].tolist(), strict=True))

    def choose_negatives(scores, same, own, other, picks):
        out = []
        for k in range(max(map(len, picks))):
            at = np.array([i for i, p in enumerate(picks) if len(p) > k])
            pick = [picks[i][k] for i in at]
            high = np.array([p["score"] * most // 100 for p in pick])[:, None]
            low = np.array([-(-p["score"] * least // 100) for p in pick])[:, None]
            near = scores[at]
            r, c = best_of_rows(near, ~same[at] & (near >= low) & (near <= high), negatives)
            out += [(int(own[at[i]]), pick[i]["place"], pick[i]["item"], pick[i]["score"], int(other[j]), int(near[i, j]))
                    for i, j in zip(r, c, strict=True)]
        return out

    found = scored(one.withColumn("picks", F.array().cast(picks)), choose_positives, "anchor long, item long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "item")
    chosen = (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
              .groupBy(F.col("anchor").alias("item")).agg(F.collect_list(F.struct("place", "item", "score")).alias("picks")))
    found = scored(one.join(chosen.transform(saved), "item"), choose_negatives,
                   "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
