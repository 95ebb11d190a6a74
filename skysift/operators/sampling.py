"""Seeded sampling, class balancing and train/test splits.

Randomness never comes from ``rand()``, ``sample`` or ``randomSplit``: those
depend on partitioning and task order.  Instead each row occurrence gets a
uniform number from a 64-bit hash of an operator-specific purpose string, the
seed, the row's content and its occurrence number among identical rows
(``with_occurrence``).  The same input therefore gives the same sample on any
cluster, in any order, after any executor loss and recomputation.

Exact-size operators (fixed sample sizes, exact splits, ranks) need a position
of each row in the order of its uniform number.  A global or per-class window
would run in one task, so ``rank_by_uniform`` cuts the uniform range into many
equal buckets: uniform keys fill the buckets evenly whatever the data, so the
window per (group, bucket) is small, and the bucket offsets come from a
prefix sum over a table of at most groups x buckets rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysift.functions.columns import poisson_count, seeded_uniform
from skysift.schema import CLASSES

OCC = "_occ"
U = "_u"

# Rows a single exploded row may yield inside its own task; larger counts are
# cut into chunks that are spread over the cluster first.
EXPLODE_CHUNK = 50_000


def explode_counts(df: DataFrame, count_col: str, index_col: str,
                   chunk: int = EXPLODE_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies 1..count in ``index_col``.

    Counts up to ``chunk`` are exploded where the row is.  Larger counts (a hot
    duplicate, a tiny class oversampled many times) are first split into
    chunk descriptors, which are hash-repartitioned so that no single task has
    to emit a huge group, and then exploded.
    """
    cnt = F.col(count_col)
    small = df.filter(cnt <= chunk).withColumn(
        index_col, F.explode(F.sequence(F.lit(1).cast("long"), cnt.cast("long"))))
    big = (
        df.filter(cnt > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((cnt - 1) / chunk).cast("long"))))
        .repartition("_chunk", *[c for c in df.columns if c != count_col][:4])
        .withColumn(index_col, F.explode(F.sequence(
            F.col("_chunk") * chunk + 1, F.least(cnt.cast("long"), (F.col("_chunk") + 1) * chunk))))
        .drop("_chunk")
    )
    return small.unionByName(big).drop(count_col)


def with_occurrence(df: DataFrame, name: str = OCC) -> DataFrame:
    """Number identical rows 1..c, so repeated rows can be told apart.

    Identical rows are indistinguishable, so any numbering of them gives the
    same multiset of (row, number) pairs: the result is stable under
    re-reading and repartitioning.  Counting identical rows is an aggregate
    with map-side combine, and hot duplicates are re-expanded in chunks, so a
    row repeated a billion times never lands on one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return explode_counts(counted, "_n", name).select(*cols, name)


def row_uniform(df: DataFrame, purpose: str, seed: int, name: str = U,
                occ: str = OCC) -> DataFrame:
    """Add a seeded uniform number in [0, 1) per row occurrence.

    ``df`` must already carry the occurrence column (see ``with_occurrence``).
    """
    content = [c for c in df.columns if c != occ]
    return df.withColumn(name, seeded_uniform(purpose, seed, *content, occ))


def rank_by_uniform(df: DataFrame, u: str = U, by: Sequence[str] = (),
                    buckets: int = 1 << 14, position: str = "_pos",
                    group_size: str | None = None) -> DataFrame:
    """0-based position of each row in ascending ``u`` within its ``by`` group.

    ``u`` must be uniform on [0, 1) (a seeded hash).  Ties on ``u`` are broken
    by every other column, which is a total order once occurrences are
    numbered.  ``group_size`` optionally names a column for the group's row
    count.  The bucket table holds at most groups x ``buckets`` rows, a size
    fixed in advance, so it is broadcast to the join.
    """
    by = list(by)
    tie = [c for c in df.columns if c not in by and c != u]
    bucket = F.least(F.floor(F.col(u) * buckets).cast("int"), F.lit(buckets - 1))
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    prior = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = counts.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(whole).alias("_gn"),
    )
    local = Window.partitionBy(*by, "_bucket").orderBy(u, *tie)
    ranked = b.withColumn("_local", F.row_number().over(local) - 1)
    out = ranked.join(F.broadcast(offsets), by + ["_bucket"], "inner")
    out = out.withColumn(position, (F.col("_offset") + F.col("_local")).cast("long"))
    if group_size:
        out = out.withColumn(group_size, F.col("_gn"))
    return out.drop("_bucket", "_local", "_offset", "_gn")


def sample_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) row occurrences drawn uniformly without replacement.

    A top-n by the seeded uniform: every task keeps its n best rows and only
    those are merged, so the cost is one scan plus the occurrence count.
    """
    cols = df.columns
    x = row_uniform(with_occurrence(df), "sample_n", seed)
    return x.orderBy(U, *cols, OCC).limit(n).select(*cols)


def shuffle_rows(df: DataFrame, seed: int = 42, position: str = "position") -> DataFrame:
    """Every row once, with ``position`` 0..rows-1 in a seeded random order."""
    cols = df.columns
    x = row_uniform(with_occurrence(df), "shuffle", seed)
    return rank_by_uniform(x, position=position).select(*cols, position)


def stable_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique long id per row occurrence that depends only on row content.

    Ids are the dense positions 0..rows-1 in the order of a content hash, so
    they are exactly unique (not merely unlikely to collide) and the same
    input read again in any order or partitioning gets the same ids.
    """
    cols = df.columns
    x = row_uniform(with_occurrence(df), "row_id", 0)
    return rank_by_uniform(x, position=name).select(*cols, name)


def undersample_fractions(df: DataFrame, fractions: dict[str, float], seed: int = 42,
                          label: str = "class", keep_unlisted: bool = False) -> DataFrame:
    """Keep each row occurrence with its class's probability; sizes are approximate.

    Classes missing from ``fractions`` are dropped unless ``keep_unlisted``.
    """
    cols = df.columns
    x = row_uniform(with_occurrence(df), "undersample", seed)
    frac = F.lit(1.0 if keep_unlisted else 0.0)
    expr = None
    for value, p in fractions.items():
        cond = F.col(label) == F.lit(value)
        expr = F.when(cond, F.lit(float(p))) if expr is None else expr.when(cond, F.lit(float(p)))
    expr = expr.otherwise(frac) if expr is not None else frac
    return x.filter(F.col(U) < expr).select(*cols)


def class_sizes(df: DataFrame, label: str = "class") -> DataFrame:
    """Rows per class plus the largest (``max_n``) and smallest (``min_n``) class size.

    The result has one row per class, so it is safe to broadcast.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.select(label, "n", F.max("n").over(w).alias("max_n"), F.min("n").over(w).alias("min_n"))


def downsample_to_minority(df: DataFrame, label: str = "class", seed: int = 42) -> DataFrame:
    """Exactly min-class-size rows of every class, drawn without replacement."""
    cols = df.columns
    x = row_uniform(with_occurrence(df), "downsample", seed)
    ranked = rank_by_uniform(x, by=[label])
    sizes = class_sizes(df, label).select(label, "min_n")
    return ranked.join(F.broadcast(sizes), label).filter(F.col("_pos") < F.col("min_n")).select(*cols)


def _replicate(x: DataFrame, copies: Column, cols: Sequence[str]) -> DataFrame:
    y = x.withColumn("_copies", copies).filter(F.col("_copies") > 0)
    return explode_counts(y, "_copies", "_copy").select(*cols)


def oversample_bootstrap(df: DataFrame, label: str = "class", seed: int = 42) -> DataFrame:
    """Resample every class with replacement at rate largest/own size (Poisson copies).

    The largest class is resampled too, as a bootstrap does.
    """
    cols = df.columns
    x = row_uniform(with_occurrence(df), "bootstrap", seed)
    sizes = class_sizes(df, label).select(label, (F.col("max_n") / F.col("n")).alias("_rate"))
    x = x.join(F.broadcast(sizes), label)
    return _replicate(x, poisson_count(F.col(U), F.col("_rate")), cols)


def oversample_replicate(df: DataFrame, label: str = "class", seed: int = 42) -> DataFrame:
    """floor(M / n) whole copies of each class plus a Poisson((M mod n) / n) top-up per row.

    Every original row survives, and the largest class is returned unchanged.
    """
    cols = df.columns
    x = row_uniform(with_occurrence(df), "replicate", seed)
    sizes = class_sizes(df, label).select(
        label,
        F.floor(F.col("max_n") / F.col("n")).alias("_whole"),
        ((F.col("max_n") % F.col("n")) / F.col("n")).alias("_rate"),
    )
    x = x.join(F.broadcast(sizes), label)
    return _replicate(x, F.col("_whole") + poisson_count(F.col(U), F.col("_rate")), cols)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 names: Sequence[str] = ("train", "test"), part: str = "part") -> DataFrame:
    """Assign every row occurrence independently to a part with the given weights."""
    cols = df.columns
    x = row_uniform(with_occurrence(df), "random_split", seed)
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        cond = F.col(U) < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return x.select(*cols, expr.alias(part))


def exact_split(df: DataFrame, test_size: float = 0.33, seed: int = 42, part: str = "part") -> DataFrame:
    """Exactly ceil(test_size * n) rows in test, chosen uniformly without regard to class."""
    cols = df.columns
    x = row_uniform(with_occurrence(df), "exact_split", seed)
    ranked = rank_by_uniform(x, group_size="_n")
    quota = F.ceil(F.lit(float(test_size)) * F.col("_n"))
    return ranked.select(*cols, F.when(F.col("_pos") < quota, "test").otherwise("train").alias(part))


def stratified_quotas(df: DataFrame, label: str, test_size: float) -> DataFrame:
    """Test rows per class: floor(test_size * n_c), plus one for the classes with the
    largest remainders until the total is exactly ceil(test_size * n); ties by label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_cn"))
    share = F.lit(float(test_size)) * F.col("_cn")
    w_all = Window.partitionBy()
    w_rem = Window.partitionBy().orderBy(F.desc("_frac"), F.col(label).asc_nulls_first())
    q = counts.select(
        label, "_cn",
        F.floor(share).cast("long").alias("_floor"),
        (share - F.floor(share)).alias("_frac"),
        F.ceil(F.lit(float(test_size)) * F.sum("_cn").over(w_all)).alias("_total"),
    )
    q = q.withColumn("_short", F.col("_total") - F.sum("_floor").over(w_all))
    q = q.withColumn("_order", F.row_number().over(w_rem))
    return q.select(label, (F.col("_floor") + (F.col("_order") <= F.col("_short")).cast("long")).alias("_quota"))


def stratified_split(df: DataFrame, label: str = "class", test_size: float = 0.2, seed: int = 42,
                     part: str = "part") -> DataFrame:
    """Exactly ceil(test_size * n) test rows, each class contributing floor or ceil of its share."""
    cols = df.columns
    x = row_uniform(with_occurrence(df), "stratified_split", seed)
    ranked = rank_by_uniform(x, by=[label])
    quotas = stratified_quotas(df, label, test_size)
    out = ranked.join(F.broadcast(quotas), label, "left")
    return out.select(*cols, F.when(F.col("_pos") < F.col("_quota"), "test").otherwise("train").alias(part))


def balanced_holdout(df: DataFrame, label: str = "class", per_class: int = 3500, seed: int = 42,
                     part: str = "part", most: float | None = None) -> DataFrame:
    """Each row of a class of n rows goes to test with probability min(1, per_class / n).

    With ``most`` no more than that share of the smallest class is held out per class, so that every
    class keeps rows to train on.
    """
    cols = df.columns
    x = row_uniform(with_occurrence(df), "balanced_holdout", seed)
    target = F.lit(float(per_class)) if most is None else F.least(F.lit(float(per_class)), F.col("min_n") * most)
    sizes = class_sizes(df, label).select(label, F.least(F.lit(1.0), target / F.col("n")).alias("_p"))
    x = x.join(F.broadcast(sizes), label)
    return x.select(*cols, F.when(F.col(U) < F.col("_p"), "test").otherwise("train").alias(part))


def balance_plan(df: DataFrame, label: str = "class", classes: Sequence[str] = CLASSES) -> DataFrame:
    """Per (mode, class): size, target (largest or smallest class), ratio, whole copies, remainder."""
    sizes = class_sizes(df.filter(F.col(label).isin(list(classes))), label)
    modes = []
    for mode, target in (("max", "max_n"), ("min", "min_n")):
        modes.append(sizes.select(
            F.lit(mode).alias("mode"), F.col(label).alias("class"), F.col("n").cast("long").alias("n"),
            F.col(target).cast("long").alias("target"),
            (F.col(target) / F.col("n")).alias("ratio"),
            F.floor(F.col(target) / F.col("n")).cast("long").alias("copies"),
        ).withColumn("remainder", F.col("target") - F.col("copies") * F.col("n")))
    return modes[0].unionByName(modes[1])


def split_parts(df: DataFrame, part: str = "part") -> tuple[DataFrame, DataFrame]:
    """The train and test rows of a split, without the part column."""
    return (df.filter(F.col(part) == "train").drop(part), df.filter(F.col(part) == "test").drop(part))
