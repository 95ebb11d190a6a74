"""Known answers on tiny hand-built tables: ties, missing values, zero denominators."""

import math
from pathlib import Path

import numpy as np

from skysift.operators import cleaning as C
from skysift.operators import evaluation as E
from skysift.operators import features as X
from skysift.operators import sampling as S

NAN = float("nan")


def test_dedup_keeps_lowest_order_with_null_first_and_nan_last(spark):
    df = spark.createDataFrame(
        [(1, 10, 5.0), (1, 10, None), (1, 10, NAN), (1, 11, 0.0), (2, 7, NAN), (2, 7, 3.0)],
        "obj long, spec long, u double")
    got = {r["obj"]: (r["spec"], r["u"]) for r in C.dedup_by_key(df, ["obj"], ["spec", "u"]).collect()}
    assert got[1] == (10, None)
    assert got[2] == (7, 3.0)


def test_filter_sentinel_drops_null_keeps_nan(spark):
    df = spark.createDataFrame([(1, -9999.0), (2, None), (3, NAN), (4, 20.0)], "id int, u double")
    assert sorted(r["id"] for r in C.filter_sentinel(df, ["u"]).collect()) == [3, 4]


def test_color_example(spark):
    df = spark.createDataFrame([(22.0, 20.5, 19.5, 19.0, 18.75)], "u double, g double, r double, i double, z double")
    r = C.add_color_indices(df).first()
    assert (r["u_g"], r["g_r"], r["r_i"], r["i_z"]) == (1.5, 1.0, 0.5, 0.25)


def test_roc_with_tied_scores(spark):
    # Made-up scores: one positive and one negative tie at 0.5.
    pairs = spark.createDataFrame(
        [("m", "A", 0.9, 1), ("m", "A", 0.5, 1), ("m", "A", 0.5, 0), ("m", "A", 0.1, 0)],
        "model_tag string, class_name string, score double, is_true int")
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in E.roc_curve(pairs).collect())
    assert pts == [(0, 0.0, 0.0), (1, 0.0, 0.5), (2, 0.5, 1.0), (3, 1.0, 1.0)]
    auc = E.roc_auc(pairs).first()["auc"]
    assert math.isclose(auc, 0.875)


def test_per_class_zero_denominators(spark):
    names = spark.createDataFrame([("m", "A"), ("m", "B")], "model_tag string, class_name string")
    decoded = spark.createDataFrame([("m", "A", "A"), ("m", "A", "A")], "model_tag string, true_class string, predicted_class string")
    pc = {r["class_name"]: r for r in E.per_class_metrics(E.confusion_matrix(decoded, names)).collect()}
    assert pc["B"]["precision"] == 0.0 and pc["B"]["recall"] == 0.0 and pc["B"]["f1"] == 0.0
    assert pc["A"]["f1"] == 1.0


def test_balance_plan(spark):
    df = spark.createDataFrame([("GALAXY",)] * 5 + [("STAR",)] * 2 + [("QSO",)] * 3, "class string")
    plan = {(r["mode"], r["class"]): (r["target"], r["copies"], r["remainder"]) for r in S.balance_plan(df).collect()}
    assert plan[("max", "STAR")] == (5, 2, 1)
    assert plan[("min", "GALAXY")] == (2, 0, 2)
    assert plan[("max", "GALAXY")] == (5, 1, 0)


def test_stratified_quotas_total(spark):
    df = spark.createDataFrame([("a",)] * 3 + [("b",)] * 3 + [("c",)] * 4, "class string")
    q = {r["class"]: r["_quota"] for r in S.stratified_quotas(df, "class", 0.25).collect()}
    assert sum(q.values()) == math.ceil(0.25 * 10)
    assert all(v in (0, 1) for k, v in q.items() if k != "c")


def test_sentinel_presence(spark):
    df = spark.createDataFrame([(1, -9999.0), (2, None), (3, NAN), (4, 1.0)], "id int, u double")
    assert [r["id"] for r in C.keep_present(df, ["u"]).collect()] == [4]


def test_a_constant_feature_scales_to_zero(spark):
    fit, rows = spark.createDataFrame([(5.0,), (5.0,)], "x double"), spark.createDataFrame([(8.0,), (5.0,)], "x double")
    for scale in (X.standardize_population, X.standardize_sample):
        assert [r["x"] for r in scale(fit, rows, ["x"]).collect()] == [0.0, 0.0]
