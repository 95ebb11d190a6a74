"""Reports without a single SQL statement, against plain restatements in pandas or Python."""

import json
from collections import defaultdict

import numpy as np
import pytest
from skysift.plans import profile, samples
from skysift.plans.objects import exact_medians
from skysift.schema import BANDS_REDSHIFT6, CLASSES


def test_column_profile(spark, sf_odd):
    table = spark.read.parquet(f"{sf_odd}/observations.parquet")
    rows = table.collect()
    got = {r["column_name"]: tuple(r)[1:] for r in profile.column_profile(spark, sf_odd).collect()}
    types = {"bigint": "long"}
    for place, (name, kind) in enumerate(table.dtypes, 1):
        cells = [r[name] for r in rows if r[name] is not None]
        nan = sum(c != c for c in cells)
        assert got.pop(name) == (place, types.get(kind, kind), len(cells), nan, len(rows) - len(cells))
    assert not got


def test_pair_sample_holds_whole_rows(spark, sf_mid):
    sampled = defaultdict(dict)
    for r in profile.feature_pair_sample(spark, sf_mid).collect():
        own = sampled[r["sample_row"]]
        assert BANDS_REDSHIFT6.index(r["x_feature"]) < BANDS_REDSHIFT6.index(r["y_feature"])
        for side in "xy":
            assert own.setdefault(r[f"{side}_feature"], r[side]) == r[side] and own.setdefault("class", r["class"]) == r["class"]
    known = {tuple(r) for r in spark.read.parquet(f"{sf_mid}/observations.parquet").select(*BANDS_REDSHIFT6, "class").collect()}
    assert sorted(sampled) == list(range(3000))
    assert all(tuple(own[c] for c in [*BANDS_REDSHIFT6, "class"]) in known for own in sampled.values())


def test_holdout_is_about_even(spark, sf_mid):
    split = samples.balanced_holdout(spark, sf_mid)
    counts = {(r["class"], r["part"]): r["count"] for r in split.groupBy("class", "part").count().collect()}
    for name in CLASSES:
        test, rest = counts.get((name, "test"), 0), counts.get((name, "train"), 0)
        assert abs(test - min(test + rest, 3500)) <= 5 * 3500 ** 0.5 + 1
    assert samples.balanced_holdout(spark, sf_mid).exceptAll(split).isEmpty()


def test_medians_of_large_keys(spark):
    r = np.random.default_rng(9)
    rows = [(int(k), float(v), float(w)) for k, v, w in zip(r.integers(0, 6, 900), r.normal(size=900).round(1), r.normal(size=900), strict=True)]
    table = spark.createDataFrame(rows + [(9, 1.0, 2.0)], "key long, a double, b double")
    for large in (0, 150, 10_000):
        got = {m["key"]: (m["rows"], m["a"], m["b"]) for m in exact_medians(table, "key", ["a", "b"], large).collect()}
        for key in {k for k, *_ in rows}:
            own = np.array([r[1:] for r in rows if r[0] == key])
            assert got[key] == pytest.approx((len(own), *np.median(own, axis=0)))
        assert got[9] == (1, 1.0, 2.0)
