"""Near-duplicate embeddings: pruned neighbour graphs on overlapping shards, searched by range.

Vectors go to the shards of their nearest centres.  Each shard builds a robustly pruned
neighbour graph; the adjacency lists of a vector from all its shards are united; then every
vector walks greedily from the shard's medoid to its own neighbourhood and expands there while
vectors stay in range.  The classes found are then verified: all their pairs are compared in
double precision.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.columns import seeded_uniform
from skysift.llm.arrow import map_groups, map_slices
from skysift.llm.classes import connected_components, links_within, local_roots, pair_blocks
from skysift.session import saved, shared_dir

OVERLAP = 3
DEGREE = 24
BLOCK = 768


def unit_rows(vectors) -> np.ndarray:
    """Arrow list column to rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray, degree: int = DEGREE, slack: float = 1.0) -> np.ndarray:
    """Up to ``degree`` neighbours a row (-1 fills up), by robust pruning.

    The nearest candidate becomes a neighbour and rules out all candidates that are nearer to
    it than to the row itself, so the lists keep long links as well as short ones.
    """
    far = np.maximum(2 - 2 * (x @ x.T), 0)
    left = far.copy()
    np.fill_diagonal(left, np.inf)
    lists = np.full((len(x), degree), -1)
    each = np.arange(len(x))
    for k in range(min(degree, len(x) - 1)):
        best = left.argmin(1)
        open_rows = np.isfinite(left[each, best])
        if not open_rows.any():
            break
        lists[open_rows, k] = best[open_rows]
        left[slack * far[best] <= far] = np.inf
        left[each, best] = np.inf
    return lists


def range_search(x: np.ndarray, lists: np.ndarray, least: float) -> np.ndarray:
    """Boolean matrix of the pairs with cosine >= ``least`` that the graph search reaches."""
    n = len(x)
    each = np.arange(n)
    edges = np.zeros((n, n), bool)
    rows, cols = np.nonzero(lists >= 0)
    edges[rows, lists[rows, cols]] = True
    edges |= edges.T
    at = np.full(n, int((x @ x.mean(0)).argmax()))
    near = np.einsum("ij,ij->i", x, x[at])
    while True:  # greedy walk of all rows at once
        around = np.where(lists[at] >= 0, lists[at], at[:, None])
        close = np.einsum("ij,ikj->ik", x, x[around])
        best = close.argmax(1)
        better = close[each, best] > near + 1e-12
        if not better.any():
            break
        at = np.where(better, around[each, best], at)
        near = np.where(better, close[each, best], near)
    found = np.zeros((n, n), bool)
    front = np.eye(n, dtype=bool)
    front[each, at] |= near >= least
    while front.any():
        found |= front
        i, j = np.nonzero((front.astype(np.float32) @ edges.astype(np.float32) > 0) & ~found)
        front = np.zeros((n, n), bool)
        for s in range(0, len(i), 65536):
            a, b = i[s:s + 65536], j[s:s + 65536]
            hit = np.einsum("ij,ij->i", x[a], x[b]) >= least
            front[a[hit], b[hit]] = True
    np.fill_diagonal(found, False)
    return found | found.T


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(item, copies, kind, vector): one row per distinct vector that can be compared.

    ``kind`` numbers label and length together.  NULL labels, NULL or zero vectors and vectors
    with NULL, NaN or infinite components are left out.
    """
    v = F.col(vector_col)
    sound = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
            .groupBy(F.xxhash64(F.col(label_col), F.size(v)).alias("kind"), v.cast("array<double>").alias("vector"))
            .agg(F.min(F.col(id_col).cast("long")).alias("item"), F.count_distinct(id_col).alias("copies")))


def _shards(items: DataFrame, rows_per_centre: int, max_centres: int, seed: int) -> DataFrame:
    """(shard, item, vector), each vector in the shards of its ``OVERLAP`` nearest centres.

    Centres are vectors drawn by a seeded hash of the id, about ``max_centres`` at most.  A
    kind without a centre is one shard.
    """
    rate = min(1 / rows_per_centre, max_centres / max(1, items.count()))
    centres = defaultdict(list)
    for r in items.where(seeded_uniform("centres", seed, "item") < rate).select("kind", "vector").collect():
        centres[r["kind"]].append(np.array(r["vector"]) / np.linalg.norm(r["vector"]))
    centres = {kind: np.array(c) for kind, c in centres.items()}

    def assign(kinds, numbers, vectors):
        out = []
        for kind, item, vector in zip(kinds, numbers, vectors, strict=True):
            own = centres.get(kind)
            nearest = [0] if own is None else np.argsort(-(own @ np.array(vector)), kind="stable")[:OVERLAP].tolist()
            out += [((kind ^ (c * 0x9E3779B97F4A7C15)) % 2 ** 63, item, vector) for c in nearest]
        return out

    return map_slices(items.select("kind", "item", "vector"), assign, "shard long, item long, vector array<double>")


def embedding_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                      least: float = 0.98, rows_per_centre: int = 170, max_centres: int = 8192, seed: int = 3) -> DataFrame:
    """One row per vector: direct links with cosine >= ``least`` and the class they form.

    Only vectors with equal labels are compared.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest id reachable by links.  Vectors that cannot be
    compared (see ``usable_vectors``) have no links and are their own class.
    """
    shared_dir(vectors.sparkSession)
    items = usable_vectors(vectors, id_col, vector_col, label_col).transform(saved)
    shards = pair_blocks(_shards(items, rows_per_centre, max_centres, seed), "shard", "item", BLOCK).transform(saved)
    keys = ["shard", "left", "right"]

    def build(_, left, right, own, item, vector):
        numbers = item.to_numpy()
        lists = pruned_neighbours(unit_rows(vector))
        return [(i, numbers[row[row >= 0]].tolist()) for i, row in zip(numbers.tolist(), lists, strict=True)]

    graph = map_groups(shards, keys, build, "item long, near array<long>")
    graph = graph.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def search(_, left, right, own, item, vector, near):
        numbers = item.to_numpy()
        order = np.argsort(numbers)
        lists = near.to_pylist()
        table = np.full((len(numbers), max(1, max(map(len, lists)))), -1)
        for row, ids in enumerate(lists):
            at = order[np.minimum(np.searchsorted(numbers, ids, sorter=order), len(numbers) - 1)] if ids else np.zeros(0, int)
            here = at[numbers[at] == np.array(ids, dtype=np.int64)]
            table[row, :len(here)] = here
        root = local_roots(range_search(unit_rows(vector), table, least), numbers)
        return [(i, r) for i, r in zip(numbers.tolist(), root.tolist(), strict=True) if i != r]

    found = map_groups(shards.join(graph, "item").select(*shards.columns, "near"), keys, search, "item long, root long")
    classes = connected_components(found, "item", "root")

    def similar(values):
        x = unit_rows(values)
        return x @ x.T >= least

    links = links_within(classes.join(items, "item"), "root", "vector", similar, 256).transform(saved)
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "item", "root")
    known = items.select("item", "copies", "kind", "vector").join(counts, "item", "left").join(roots, "item", "left")
    v = F.col(vector_col)
    mine = vectors.select(F.col(id_col).alias("_id"), F.xxhash64(F.col(label_col), F.size(v)).alias("kind"),
                          F.when(F.col(label_col).isNotNull(), v.cast("array<double>")).alias("vector"))
    out = mine.join(known, ["kind", "vector"], "left")
    root = F.coalesce("root", "item", F.col("_id").cast("long"))
    return out.select(F.col("_id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                      root.alias("component_id"), (F.col("_id") == root).alias("kept"))


def audit_recall(vectors: DataFrame, classes: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", least: float = 0.98, every: int = 100, block: int = 1024) -> float:
    """Share of true links that ``classes`` counts, over queries whose id is divisible by ``every``.

    Queries are compared with all vectors, in blocks of bounded size.
    """
    items = usable_vectors(vectors, id_col, vector_col, label_col)
    wanted = items.where(F.col("item") % every == 0).select("kind", "item", "copies", "vector")
    true, blocks = defaultdict(int), max(1, -(-wanted.count() // block))
    for b in range(blocks):
        queries = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).collect()
        kinds = np.array([q["kind"] for q in queries])
        table = np.array([np.array(q["vector"]) / np.linalg.norm(q["vector"]) for q in queries])

        def compare(own_kinds, copies, rows, kinds=kinds, table=table):
            out = []
            for kind, n, row in zip(own_kinds, copies, rows, strict=True):
                at = np.flatnonzero(kinds == kind)
                hit = at[table[at] @ (np.array(row) / np.linalg.norm(row)) >= least] if len(at) else at
                out += [(int(q), n) for q in hit]
            return out

        seen = map_slices(items.select("kind", "copies", "vector"), compare, "q int, n long")
        for r in seen.groupBy("q").agg(F.sum("n").alias("n")).collect():
            true[queries[r["q"]]["item"]] = r["n"] - 1
    total = sum(true.values())
    counted = classes.join(F.broadcast(classes.sparkSession.createDataFrame([(int(i), int(n)) for i, n in true.items()], f"{id_col} long, _true long")),
                           id_col).agg(F.sum(F.least("n_links", "_true"))).first()[0]
    return 1.0 if not total else (counted or 0) / total
