"""Classes of linked items: connected components, and exact links within candidate classes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.arrow import map_groups
from skysift.session import saved, shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(item, root) for every item of ``edges``; root is the smallest item it can reach.

    Alternates two star steps (each item points its larger, then its smaller neighbours at
    the smallest one) until the edges stand still, which takes O(log^2 n) rounds.  All work
    is joins and map-side combined minima; a hub's edges never meet in one task.
    """
    shared_dir(edges.sparkSession)

    def star(pairs: DataFrame) -> DataFrame:
        return pairs.where("u <> v").distinct().transform(saved)

    now = star(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")))
    while True:
        ends = now.select(F.col("u").alias("item"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            now.select("v", F.lit(0), F.lit(1))).groupBy("item").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up + down > 1").isEmpty():  # every item points at one root, and no root points on
            return now.select(F.col("u").alias("item"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct())
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        turned = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = star(turned.union(least.select("u", F.col("m").alias("v"))))


def pair_blocks(members: DataFrame, group: str, item: str, block: int) -> DataFrame:
    """Deal each group out so that any two of its members meet in exactly one task.

    A group of up to ``block`` members stays whole.  A larger one is cut into k blocks by a
    hash of the item, and each member goes to its k block pairs (columns ``left``,
    ``right``; ``own`` is the member's block), so a task holds two blocks at most.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n"))
    return deal_blocks(members.join(sizes, group), group, item, "_n", block)


def deal_blocks(members: DataFrame, group: str, item: str, size: str, block: int) -> DataFrame:
    """``pair_blocks`` where column ``size`` already tells the number of members in the group."""
    members = members.withColumn("_k", F.ceil(F.col(size) / F.lit(block)).cast("int")).drop(size)
    dealt = members.withColumn("own", F.pmod(F.xxhash64(item), F.col("_k")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    return dealt.select(group, F.least("own", "_other").alias("left"), F.greatest("own", "_other").alias("right"), "own",
                        *[c for c in members.columns if c not in (group, "_k")])


def local_roots(linked: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The smallest item that each one reaches over a boolean link matrix."""
    root = np.full(len(items), -1, np.int64)
    for start in np.argsort(items):
        if root[start] >= 0:
            continue
        seen = np.zeros(len(items), bool)
        seen[start] = True
        front = np.array([start])
        while len(front):
            fresh = linked[front].any(0) & ~seen
            seen |= fresh
            front = np.flatnonzero(fresh)
        root[seen] = items[start]
    return root


def links_within(members: DataFrame, group: str, payload: str, similar: Callable, block: int = 128) -> DataFrame:
    """(item, links, root) rows over all pairs that share a group, each pair judged once.

    ``members`` has columns ``group``, ``item``, ``copies`` and ``payload``; ``similar``
    turns the payloads of one task into a boolean matrix.  ``links`` adds up the copies of
    the linked items; ``root`` is the smallest item reached within the task.  Only these
    rows leave a task, never the pairs.
    """
    dealt = pair_blocks(members.select(group, "item", "copies", payload), group, "item", block)

    def judge(_, left, right, own, item, copies, values):
        if len(item) < 2:
            return []
        items, side = item.to_numpy(), own.to_numpy()
        linked = similar(values)
        np.fill_diagonal(linked, False)
        if left[0].as_py() != right[0].as_py():
            linked &= side[:, None] != side[None, :]
        busy = np.flatnonzero(linked.any(1))
        if not len(busy):
            return []
        inner = linked[np.ix_(busy, busy)]
        counts = inner @ copies.to_numpy()[busy]
        return list(zip(items[busy].tolist(), counts.tolist(), local_roots(inner, items[busy]).tolist(), strict=True))

    return map_groups(dealt, [group, "left", "right"], judge, "item long, links long, root long")
