"""Seeded samplers: exact sizes, disjoint complete splits, determinism and independence from
partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from skysift.functions.columns import poisson_count, seeded_uniform
from skysift.operators import sampling as S
from skysift.plans import samples


def _obs(spark, d):
    return spark.read.parquet(f"{d}/observations.parquet")


def _labelled(spark, d):
    return _obs(spark, d).where(F.col("class").isin("GALAXY", "STAR", "QSO"))


def _multiset(df):
    rows = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def test_sample_n_exact_and_stable(spark, sf_mid):
    a = samples.sample_rows_exact(spark, sf_mid)
    assert a.count() == 3000
    shuffled = _obs(spark, sf_mid).repartition(13)
    b = S.sample_n(shuffled, 3000, 42)
    assert _multiset(a) == _multiset(b)


def test_sample_never_uses_an_occurrence_twice(spark, sf_odd):
    obs = _obs(spark, sf_odd)
    n = obs.count()
    got = S.sample_n(obs, n, 7)
    assert _multiset(got) == _multiset(obs)


def test_shuffle_positions_dense_and_partition_free(spark, sf_mid):
    a = samples.shuffle_rows(spark, sf_mid)
    n = _obs(spark, sf_mid).count()
    stats = a.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(stats) == (n, n, 0, n - 1)
    b = S.shuffle_rows(_obs(spark, sf_mid).repartition(5), 42)
    assert _multiset(a) == _multiset(b)


def test_stable_row_ids_unique_with_repeats(spark, sf_odd):
    ids = S.stable_row_ids(_obs(spark, sf_odd))
    assert ids.count() == ids.select("row_id").distinct().count() == _obs(spark, sf_odd).count()
    again = S.stable_row_ids(_obs(spark, sf_odd).repartition(3))
    assert _multiset(ids) == _multiset(again)


def test_exact_split_size(spark, sf_mid):
    lab = _labelled(spark, sf_mid)
    n = lab.count()
    parts = samples.exact_split(spark, sf_mid)
    assert parts.where("part = 'test'").count() == math.ceil(0.33 * n)
    assert parts.count() == n


def test_stratified_split_quotas(spark, sf_mid):
    lab = _labelled(spark, sf_mid)
    sizes = {r["class"]: r["count"] for r in lab.groupBy("class").count().collect()}
    parts = samples.stratified_split(spark, sf_mid)
    test = {r["class"]: r["count"] for r in parts.where("part = 'test'").groupBy("class").count().collect()}
    assert sum(test.values()) == math.ceil(0.2 * sum(sizes.values()))
    for c, n in sizes.items():
        assert test[c] in (math.floor(0.2 * n), math.ceil(0.2 * n))


def test_random_split_is_a_partition(spark, sf_mid):
    lab = _labelled(spark, sf_mid)
    parts = samples.random_split(spark, sf_mid)
    assert _multiset(parts.drop("part")) == _multiset(lab)
    n, t = lab.count(), parts.where("part = 'test'").count()
    assert abs(t - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1


def test_downsample_to_minority(spark, sf_mid):
    got = {r["class"]: r["count"] for r in samples.downsample_to_minority(spark, sf_mid).groupBy("class").count().collect()}
    sizes = {r["class"]: r["count"] for r in _labelled(spark, sf_mid).groupBy("class").count().collect()}
    assert set(got.values()) == {min(sizes.values())}


@pytest.mark.parametrize("name", ["oversample_bootstrap", "oversample_replicate"])
def test_oversamplers_balance(spark, sf_mid, name):
    got = {r["class"]: r["count"] for r in getattr(samples, name)(spark, sf_mid).groupBy("class").count().collect()}
    m = max(r["count"] for r in _labelled(spark, sf_mid).groupBy("class").count().collect())
    for c in got.values():
        assert abs(c - m) <= 5 * math.sqrt(m) + 1


def test_replicate_keeps_every_original(spark, sf_mid):
    lab = _labelled(spark, sf_mid)
    out = samples.oversample_replicate(spark, sf_mid)
    missing = lab.exceptAll(out)
    assert missing.count() == 0


def test_undersample_bounds(spark, sf_mid):
    sizes = {r["class"]: r["count"] for r in _labelled(spark, sf_mid).groupBy("class").count().collect()}
    got = {r["class"]: r["count"] for r in samples.undersample_fractions(spark, sf_mid).groupBy("class").count().collect()}
    assert got["QSO"] == sizes["QSO"]
    for c, p in (("STAR", 0.9), ("GALAXY", 0.31)):
        n = sizes[c]
        assert abs(got[c] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_poisson_count_mean_and_large_rates(spark):
    df = spark.range(20000).select(seeded_uniform("t", 1, "id").alias("u"))
    for rate in (0.3, 4.0, 250.0):
        mean = df.select(poisson_count(F.col("u"), rate).alias("k")).agg(F.avg("k")).first()[0]
        assert abs(mean - rate) < 5 * math.sqrt(rate / 20000) + 1e-9
