"""Near-duplicate texts: a chosen-path join on word shingles, then exact Jaccard links.

Texts are split again and again on shingles that a random order picks from each set, until
the texts on one path are few enough to compare.  Similar sets pick the same shingle with the
chance of their Jaccard similarity, so independent runs find them to a target recall.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.llm.arrow import map_groups, map_slices
from skysift.llm.classes import connected_components, deal_blocks, links_within, local_roots
from skysift.llm.filters import key_filter
from skysift.llm.words import shingles, word_codes
from skysift.session import saved, shared_dir

ORDERS = 128  # random orders of all shingles; each names one shingle of a set
SMALL = 512  # texts on one path that are compared at once
BLOCK = 256  # whole shingle sets that meet in one task, twice over
STEPS = (1, 2, 2)  # picks along a path before its texts are counted, then counted again
_RANDOM = np.random.default_rng(2024)
_FACTORS = _RANDOM.integers(1, 2 ** 63, ORDERS, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2 ** 63, ORDERS, dtype=np.uint64)


def first_shingles(sets: np.ndarray, orders: int = ORDERS) -> np.ndarray:
    """For each random order, the first shingle of the set, as 32 bits."""
    least = np.full(orders, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(sets), 512):
        np.minimum(least, (sets[at:at + 512, None] * _FACTORS[:orders] + _OFFSETS[:orders]).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _survival(similarity: float, branch: float, depth: int) -> float:
    """Chance that two sets share a path of full depth in one run, at ``branch`` picks a step."""
    alive = 1.0
    for _ in range(depth):
        one = 1 - similarity * alive
        alive = 1 - one * (2 - branch + (branch - 1) * one)
    return alive


def _children(nodes: Column, orders: str) -> Column:
    """One pick for every path, a second for a quarter of them: 1.25 on average."""
    def pick(n, turn):
        order = F.pmod(F.xxhash64(n, F.lit(turn)), F.lit(ORDERS)).cast("int")
        return F.xxhash64(n, F.lit(turn), F.element_at(orders, order + 1))

    return F.flatten(F.transform(nodes, lambda n: F.when(
        F.pmod(F.xxhash64(n, F.lit("twice")), F.lit(4)) == 0, F.array(pick(n, 0), pick(n, 1))).otherwise(F.array(pick(n, 0)))))


def _candidate_classes(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(item, root) of texts that may be linked, from chosen-path runs over ``item, orders, brief``.

    ``brief`` holds the last byte of each order, which is enough to compare two texts.  After
    the steps in ``STEPS``, the texts on one path are counted; where they are few, or at the
    end, they are compared, otherwise the path goes on.
    """
    runs = ceil(log(1 - recall) / log(1 - _survival(similarity, 1.25, sum(STEPS))))
    slack = similarity - 3.5 * (similarity * (1 - similarity) / ORDERS) ** 0.5
    roots = None
    for first, last in ((0, 2), (2, runs)):  # two runs join the crowded classes, so that the others can skip them
        known = texts.withColumn("root", F.col("item")) if roots is None else \
            texts.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))
        live = known.select("item", "root", "orders", F.array(*[F.lit(r).cast("long") for r in range(first, last)]).alias("nodes"))
        ends = None
        for turn, steps in enumerate(STEPS):
            here = F.col("nodes")
            for _ in range(steps):
                here = _children(here, "orders")
            paths = live.select("item", "root", F.explode(here).alias("node")).transform(saved)
            nodes = paths.groupBy("node").agg(F.count("*").alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi"),
                                              F.sum(F.xxhash64("item") % 2 ** 40).alias("members")).where("lo < hi").transform(saved)
            small = (F.col("n") <= SMALL) | F.lit(turn == len(STEPS) - 1)
            once = nodes.where(small).groupBy("n", "lo", "members").agg(F.min("node").alias("node")).select("node", "n")
            end = paths.join(once, "node").select("node", "item", "n")
            ends = end if ends is None else ends.union(end)
            crowded = nodes.where(~small).select("node")
            if crowded.isEmpty():
                break
            more = paths.join(crowded, "node").groupBy("item", "root").agg(F.collect_set("node").alias("nodes"))
            live = more.join(texts.select("item", "orders"), "item")
        crowd = deal_blocks(ends, "node", "item", "n", SMALL)
        alike = _alike(crowd.join(texts.select("item", "brief"), "item"), slack)
        roots = connected_components(alike if roots is None else alike.union(roots), "item", "root").transform(saved)
    return roots


def _alike(crowd: DataFrame, slack: float) -> DataFrame:
    """Spanning (item, root) edges among the texts of each path that agree on enough orders."""
    def judge(_, left, right, own, item, brief):
        if len(item) < 2:
            return []
        items, side = item.to_numpy(), own.to_numpy()
        table = np.frombuffer(b"".join(brief.to_pylist()), np.uint8).reshape(len(items), ORDERS)
        same = np.stack([(table == row).mean(1) for row in table]) >= slack
        if left[0].as_py() != right[0].as_py():
            same &= side[:, None] != side[None, :]
        root = local_roots(same, items)
        return [(i, r) for i, r in zip(items.tolist(), root.tolist(), strict=True) if i != r]

    return map_groups(crowd.select("node", "left", "right", "own", "item", "brief"), ["node", "left", "right"], judge, "item long, root long")


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard similarity between all given sets of numbers; empty sets match nothing."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    step = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, [at, at + step])
        held = np.zeros((len(sets), step), np.float32)
        held[rows[lo:hi], column[lo:hi] - at] = 1
        common += held @ held.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                           recall: float = 0.999) -> DataFrame:
    """One row per document: its class of near copies and how many documents it is linked to.

    Two texts are linked when their sets of five-word shingles (lower case, split at white
    space) have a Jaccard similarity of at least ``similarity``; equal texts always are, also
    empty ones, and NULL counts as empty.  ``class_id`` is the smallest id reachable by links,
    ``copy_id`` the smallest id with the same text, ``n_links`` the number of other documents
    linked directly.  Texts shorter than a shingle are one shingle.  Ids are integers; rows
    without one are left out.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.md5(text).alias("key"), text.alias("text"))

    def sign(ids, keys, texts):
        out = []
        for i, k, t in zip(ids, keys, texts, strict=True):
            sets = shingles(word_codes(t.lower()))
            orders = first_shingles(sets) if len(sets) else None
            out.append((i, k, *((None, None) if orders is None else (orders.tolist(), orders.astype(np.uint8).tobytes()))))
        return out

    signed = map_slices(slim, sign, "doc long, key string, orders array<int>, brief binary").transform(saved)
    distinct = signed.groupBy("key").agg(F.min("doc").alias("item"), F.count_distinct("doc").alias("copies"), F.first("orders").alias("orders"),
                                          F.first("brief").alias("brief"))
    distinct = distinct.transform(saved)
    maybe = _candidate_classes(distinct.where("orders is not null").select("item", "orders", "brief"), similarity, recall)
    members = maybe.join(distinct.select("item", "copies", "key"), "item").transform(saved)
    texts = slim.where(key_filter(members, "item", "key")("doc", "key")).select(F.col("doc").alias("item"), "key", "text")

    def spell(roots, items, copies, texts):
        return [(r, i, c, np.unique(shingles(word_codes(t.lower()))).view(np.int64).tolist())
                for r, i, c, t in zip(roots, items, copies, texts, strict=True)]

    sets = map_slices(members.join(texts.dropDuplicates(["item", "key"]), ["item", "key"])
                      .select("root", "item", "copies", "text"), spell, "root long, item long, copies long, sets array<long>", rows=64)

    def similar(values):
        flat, ends = values.flatten().to_numpy(), values.offsets.to_numpy()
        return jaccard_matrix(np.split(flat, (ends[1:-1] - ends[0]).tolist())) >= similarity - 1e-6

    links = links_within(sets, "root", "sets", similar, BLOCK).transform(saved)
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "item", "root")
    classes = distinct.select("key", "item", "copies").join(counts, "item", "left").join(roots, "item", "left")
    return signed.select("doc", "key").join(classes, "key").select(
        F.col("doc").alias(id_col), F.coalesce("root", "item").alias("class_id"), F.col("item").alias("copy_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
