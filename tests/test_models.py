"""Model jobs on the smallest tables: quality bounds, reload identity and probability sanity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysift.operators import models as M
from skysift.plans import models
from skysift.schema import CLASSES


def _metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_train_save_forest_metrics(spark, sf_small):
    m = _metrics(models.train_save_forest(spark, sf_small))
    assert set(m) == {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1"}
    assert all(0.0 <= v <= 1.0 for v in m.values())
    assert math.isclose(m["accuracy"], m["weighted_recall"])
    assert m["accuracy"] > 0.6


def test_reload_scores_identically(spark, sf_small, capsys):
    out = models.model_save_reload(spark, sf_small)
    out.explain()
    assert "Exchange" not in capsys.readouterr().out  # both models score a row where it is
    assert out.count() > 0 and out.where("NOT same").count() == 0


def test_batch_scores_are_distributions(spark, sf_small):
    out = models.batch_score_catalog(spark, sf_small)
    assert out.count() == spark.read.parquet(f"{sf_small}/observations.parquet").count()
    bad = out.where(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9)
    assert bad.count() == 0
    top = out.where(F.col("label_index") != F.array_position(
        "probability", F.array_max("probability")).cast("double") - 1)
    assert top.count() == 0


def test_logistic_and_network_beat_majority(spark, sf_mid):
    for job in (models.train_logistic_regression, models.train_mlp):
        pred = job(spark, sf_mid)
        n = pred.count()
        acc = pred.where("class = predicted").count() / n
        major = pred.groupBy("class").count().agg(F.max("count")).first()[0] / n
        assert acc > major


def _beats_majority(pred):
    """Held-out (class, predicted) rows, more often right than the largest class is common."""
    n = pred.count()
    return pred.where("class = predicted").count() / n > pred.groupBy("class").count().agg(F.max("count")).first()[0] / n


def test_photometric_study_reports_four_metrics(spark, sf_mid):
    m = _metrics(models.photometric_study(spark, sf_mid))
    assert math.isclose(m["accuracy"], m["weighted_recall"]) and 0.5 < m["accuracy"] <= 1


def test_forest_and_boosted_trees_beat_majority(spark, sf_small):
    forest = models.train_random_forest(spark, sf_small).cache()
    assert _beats_majority(forest) and forest.where("abs(aggregate(probability, 0D, (a, x) -> a + x) - 1) > 1e-9").isEmpty()
    boosted = models.train_gbt_ovr(spark, sf_small).cache()
    assert _beats_majority(boosted)
    best = F.get(F.array(*map(F.lit, CLASSES)), F.array_position("raw_score", F.array_max("raw_score")).cast("int") - 1)
    assert boosted.where(best != F.col("predicted")).isEmpty()


def test_oversampled_forest_reports_cells_and_areas(spark, sf_small):
    cells = models.oversample_forest_roc(spark, sf_small).collect()
    assert {(c["true_class"], c["predicted_class"]) for c in cells} == {(a, b) for a in CLASSES for b in CLASSES}
    assert all(0.5 < c["roc_auc"] <= 1 for c in cells)


def test_every_class_trains_beside_a_balanced_holdout(spark, sf_small):
    cells = {(c["true_class"], c["predicted_class"]): c for c in models.balanced_holdout_confusion(spark, sf_small).collect()}
    right = sum(cells[c, c]["count"] for c in CLASSES)
    assert len(cells) == 9 and right / sum(c["count"] for c in cells.values()) > 1 / 3
    for name in CLASSES:
        own, told = sum(cells[name, c]["count"] for c in CLASSES), sum(cells[c, name]["count"] for c in CLASSES)
        assert cells[name, name]["recall"] == pytest.approx(cells[name, name]["count"] / own)
        assert cells[name, name]["precision"] == pytest.approx(cells[name, name]["count"] / told)


def test_network_layouts_are_compared(spark, sf_small):
    rows = models.tune_mlp_grid(spark, sf_small, layouts=[[4], [5, 3]], max_iter=8).collect()
    best = [r for r in rows if r["best"]]
    assert len(rows) == 2 and len(best) == 1 and best[0]["mean_f1"] == max(r["mean_f1"] for r in rows)
    assert [r["test_f1"] is not None for r in rows] == [r["best"] for r in rows]


def test_fits_read_even_rows_in_one_task_a_core(spark):
    rows = spark.range(4000).selectExpr("id % 7 AS a", "id AS b").repartition(90, "a")
    with M.training_rows(rows) as even:
        sizes = even.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
        assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)
        assert sorted(even.collect()) == sorted(rows.collect())
    assert not even.is_cached


def test_only_features_that_matter_lose_accuracy(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(600, 3))
    rows = [(CLASSES[int(a > 0) + int(a > 1)], float(a), float(b), 7.0) for a, b, _ in x] + [("STAR", 0.5, 0.0, 7.0)] * 3
    table = spark.createDataFrame(rows, "class string, used double, noise double, constant double")
    model = M.fit_pipeline(table, ["used", "noise", "constant"], "class", M.random_forest(1, 2))
    got = {i["feature"]: i for i in M.permutation_importance(model, table, ["used", "noise", "constant"]).collect()}
    right = M.predict(model, table).where("class = predicted").count() / len(rows)
    assert all(i["accuracy"] == pytest.approx(right) for i in got.values())
    assert got["used"]["rank"] == 1 and got["used"]["importance"] > 0.3 and got["constant"]["importance"] == 0
    again = M.permutation_importance(model, table.repartition(5), ["used", "noise", "constant"]).collect()
    assert {i["feature"]: i for i in again} == got


def test_the_better_forest_serves(spark, sf_small):
    rows = {r["model"]: r for r in models.model_promotion(spark, sf_small, trees=30, depth=8).collect()}
    better = rows["candidate"]["weighted_f1"] > rows["current"]["weighted_f1"]
    assert rows["candidate"]["in_service"] == better and rows["current"]["in_service"] != better


def test_redshift_from_brightness_beats_the_mean(spark, sf_mid):
    rows = {r["class"]: r for r in models.photo_redshift_study(spark, sf_mid).collect()}
    assert set(rows) == {*CLASSES, "ALL"} and rows["ALL"]["rmse"] < rows["ALL"]["baseline_rmse"]
    assert rows["ALL"]["objects"] == sum(rows[c]["objects"] for c in CLASSES) and all(r["rmse"] >= abs(r["bias"]) for r in rows.values())
