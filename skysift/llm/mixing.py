"""Mixing sources to target weights: min-cost flow over membership patterns.

Documents that belong to the same set of sources form one pattern.  Word capacity flows from
patterns to source quotas; each further pass over a pattern costs more than the one before,
so repetition is spread before it piles up.  Within a pattern, whole passes go to every
document and the rest to documents in a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKETS = 4096


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> dict[str | None, float]:
    """Words per source: shares of the total by weight, at most ``most`` times the source's size.

    Sources take the weights in turn by code point order, NULL last.  What a full source
    cannot take is shared among the others by weight, until none is above its limit.
    """
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), dict.fromkeys(names, 0.0)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else weight[s] * unit
            left -= target[s]
        free -= full or free
    return target


def route_words(patterns: dict[tuple, int], quotas: dict, passes: int = 3) -> dict[tuple, dict]:
    """Words that each pattern gives each source, at least repetition cost.

    Successive shortest paths: quota still open is served by the pattern whose next pass is
    cheapest, re-routing earlier words between sources where patterns overlap.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    used = dict.fromkeys(patterns, 0)
    holders: dict = {}
    for p in patterns:
        for s in p:
            holders.setdefault(s, []).append(p)
    for done in range(1, passes + 1):  # all words of one pass cost the same, so passes open one by one
        for s in sorted(quotas, key=lambda x: (x is None, x or "")):
            open_words = quotas[s] - sum(flow[p][s] for p in holders.get(s, ()))
            while open_words > 0:
                came: dict = {s: None}
                queue, end = deque([s]), None
                while queue and end is None:
                    at = queue.popleft()
                    for p in holders.get(at, ()):
                        if used[p] < done * patterns[p]:
                            end = (p, at)
                            break
                        for other in p:
                            if other not in came and flow[p][other] > 0:
                                came[other] = (p, at)
                                queue.append(other)
                if end is None:
                    break
                pattern, at = end
                step, walk = min(open_words, done * patterns[pattern] - used[pattern]), at
                while came[walk]:
                    p, before = came[walk]
                    step, walk = min(step, flow[p][walk]), before
                used[pattern] += step
                flow[pattern][at] += step
                while came[at]:
                    p, before = came[at]
                    flow[p][at] -= step
                    flow[p][before] += step
                    at = before
                open_words -= step
    return flow


def mix_sources(docs: DataFrame, id_col: str = "doc_id", size_col: str = "size", sources_col: str = "sources",
                weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 5) -> DataFrame:
    """``docs`` with ``taken``: the words the mix takes of each document, repeats counted.

    ``sources_col`` is an array of source names (a NULL name is a source of its own).  Adds
    ``source_size`` and ``target``, summed over the document's sources.  Every source gets its
    target to the word while its documents, taken at most ``most`` times, allow it; the last
    document in a pattern's order may give part of a pass.  Only totals per pattern reach the
    driver.  Empty documents take nothing; an empty table stays empty.
    """
    pattern = F.array_sort(F.array_distinct(F.coalesce(sources_col, F.array(F.lit(None).cast("string")))))
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.withColumns({"_pattern": pattern, "_place": place, "_bucket": F.pmod(place, F.lit(BUCKETS)).cast("int")})
    buckets = rows.groupBy("_pattern", "_bucket").agg(F.sum(size_col).alias("_words"))
    totals = {tuple(r[0]): r[1] for r in buckets.groupBy("_pattern").agg(F.sum("_words")).collect()}
    sizes: dict = {}
    for p, words in totals.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, most)
    flow = route_words(totals, {s: round(t) for s, t in targets.items()}, most)
    plan = []
    for p, given in flow.items():
        passes, rest = divmod(sum(given.values()), totals[p]) if totals[p] else (0, 0)
        plan.append((list(p), int(passes), int(rest), sum(sizes[s] for s in p), float(sum(targets[s] for s in p))))
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "_pattern array<string>, _passes long, _rest long, source_size long, target double")
    before = F.coalesce(F.sum("_words").over(
        Window.partitionBy("_pattern").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    split = buckets.withColumn("_before", before).join(plan, "_pattern").where("_before <= _rest and _rest < _before + _words")
    split = split.select("_pattern", F.col("_bucket").alias("_split"), "_before")
    plan = plan.join(split, "_pattern", "left")
    rows = rows.join(F.broadcast(plan), "_pattern")  # a row per pattern, made of the totals on the driver
    whole = rows.where("_bucket <> _split or _split is null")
    whole = whole.withColumn("_extra", F.when(F.col("_bucket") < F.col("_split"), F.col(size_col)).otherwise(0))
    running = F.sum(size_col).over(Window.partitionBy("_pattern", "_bucket").orderBy("_place", id_col)
                                   .rowsBetween(Window.unboundedPreceding, 0))
    edge = rows.where("_bucket = _split").withColumn("_to", F.col("_before") + running)
    edge = edge.withColumn("_extra", F.greatest(F.lit(0), F.least(F.col(size_col), F.col("_rest") - F.col("_to") + F.col(size_col))))
    taken = (F.col("_passes") * F.col(size_col) + F.col("_extra")).cast("long").alias("taken")
    columns = [*docs.columns, "source_size", "target", taken]
    return whole.select(columns).union(edge.select(columns))
