"""Classifier evaluation from (model, true code, predicted code, scores) tables.

All count-based metrics derive from one confusion aggregate per model,
whose size is models x classes x classes whatever the number of scored rows.
ROC curves aggregate tied scores first and then use bucketed running sums
(``skysift.operators.ordered``), so a model or class never sits in one task.
Ratios with a zero denominator are 0, as in the usual classification report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.operators.features import decode_labels
from skysift.operators.ordered import previous_in_unit_order, running_sums
from skysift.session import shared_dir

KEY = "model_tag"


def decode_predictions(scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add true_class and predicted_class from each model's own dictionary, and ``correct``."""
    d = decode_labels(scores, dictionary, "label", "true_class")
    d = decode_labels(d, dictionary, "prediction", "predicted_class")
    same = F.coalesce(F.col("true_class") == F.col("predicted_class"), F.lit(False))
    return d.withColumn("correct", same)


def confusion_matrix(decoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(model, true_class, predicted_class, count) over every pair of the model's classes."""
    counts = decoded.groupBy(KEY, "true_class", "predicted_class").agg(F.count(F.lit(1)).alias("count"))
    names = dictionary.select(KEY, "class_name").distinct()
    grid = names.withColumnRenamed("class_name", "true_class").join(
        names.withColumnRenamed("class_name", "predicted_class"), KEY)
    out = grid.join(counts, [KEY, "true_class", "predicted_class"], "left")
    return out.select(KEY, "true_class", "predicted_class", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per model and class (0 for a zero denominator)."""
    by_true = confusion.groupBy(KEY, F.col("true_class").alias("class_name")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("count")).otherwise(0)).alias("tp"))
    by_pred = confusion.groupBy(KEY, F.col("predicted_class").alias("class_name")).agg(F.sum("count").alias("predicted"))
    m = by_true.join(by_pred, [KEY, "class_name"])
    p, r = _ratio(F.col("tp"), F.col("predicted")), _ratio(F.col("tp"), F.col("support"))
    m = m.select(KEY, "class_name", p.alias("precision"), r.alias("recall"), F.col("support").cast("long").alias("support"))
    f1 = _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return m.select(KEY, "class_name", "precision", "recall", f1.alias("f1"), "support")


def overall_metrics(per_class: DataFrame, confusion: DataFrame) -> DataFrame:
    """Row count, accuracy and support-weighted precision, recall and F1 per model."""
    acc = confusion.groupBy(KEY).agg(
        F.sum("count").alias("n"),
        F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("count")).otherwise(0)).alias("_tp"))
    w = per_class.groupBy(KEY).agg(
        *[F.sum(F.col(m) * F.col("support")).alias(f"_w_{m}") for m in ("precision", "recall", "f1")])
    out = acc.join(w, KEY)
    return out.select(
        KEY, F.col("n").cast("long").alias("n"), _ratio(F.col("_tp"), F.col("n")).alias("accuracy"),
        *[_ratio(F.col(f"_w_{m}"), F.col("n")).alias(f"weighted_{m}") for m in ("precision", "recall", "f1")])


def classification_report(per_class: DataFrame, overall: DataFrame) -> DataFrame:
    """Per class rows plus accuracy, macro avg and weighted avg rows, per model."""
    classes = per_class.select(KEY, F.col("class_name").alias("entry"), "precision", "recall", "f1", "support")
    macro = per_class.groupBy(KEY).agg(
        F.lit("macro avg").alias("entry"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"))
    acc = overall.select(KEY, F.lit("accuracy").alias("entry"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"), F.col("n").alias("support"))
    weighted = overall.select(KEY, F.lit("weighted avg").alias("entry"), F.col("weighted_precision").alias("precision"),
                              F.col("weighted_recall").alias("recall"), F.col("weighted_f1").alias("f1"),
                              F.col("n").alias("support"))
    return classes.unionByName(acc).unionByName(macro).unionByName(weighted)


def prediction_crosstab(scores: DataFrame, codes=(0, 1, 2)) -> DataFrame:
    """Wide counts of true code (as text, e.g. "0.0") by predicted code, per model."""
    x = scores.select(KEY, F.col("label").cast("double").cast("string").alias("label_text"),
                      F.col("prediction").cast("double").alias("_p"))
    wide = x.groupBy(KEY, "label_text").agg(
        *[F.count_if(F.col("_p") == F.lit(float(c))).alias(f"pred_{c}") for c in codes])
    return wide.orderBy(KEY, "label_text")


def class_prediction_error(confusion: DataFrame) -> DataFrame:
    """Confusion counts with each cell's share of its true class."""
    total = F.sum("count").over(Window.partitionBy(KEY, "true_class"))
    return confusion.select(KEY, "true_class", "predicted_class", "count",
                            F.try_divide(F.col("count").cast("double"), total.cast("double")).alias("share"))


def one_vs_rest_scores(scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per scored row and class of its model: the class's score and a truth flag.

    The score is the class probability, or the raw score when a model has no
    probabilities.  Array position p belongs to label index p.
    """
    vec = F.coalesce(F.col("probability"), F.col("raw_prediction"))
    x = scores.select("score_id", KEY, "label", F.posexplode(vec).alias("_pos", "score"))
    d = dictionary.select(F.col(KEY).alias("_k"), F.col("label_index").alias("_pos_d"), "class_name")
    x = x.join(F.broadcast(d), (x[KEY] == d["_k"]) & (x["_pos"] == d["_pos_d"])).drop("_k", "_pos_d")
    is_true = (F.col("label").cast("double") == F.col("_pos").cast("double")).cast("int")
    return x.select("score_id", KEY, "class_name", F.col("score").cast("double").alias("score"), is_true.alias("is_true"))


def score_steps(pairs: DataFrame, group=(KEY, "class_name")) -> DataFrame:
    """Tied scores merged: (group, score, pos, neg).  ROC functions take these or single pairs."""
    if "pos" in pairs.columns:
        return pairs.groupBy(*group, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return pairs.groupBy(*group, "score").agg(F.sum("is_true").cast("long").alias("pos"), F.sum(1 - F.col("is_true")).cast("long").alias("neg"))


def _running_steps(pairs: DataFrame, group: list[str]) -> DataFrame:
    """Score steps with running totals and class sizes."""
    steps = score_steps(pairs, group).withColumn("one", F.lit(1).cast("long"))
    sizes = steps.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    sized = steps.join(F.broadcast(sizes), group)
    return running_sums(sized, group, "score", ["pos", "neg", "one"], descending=True)


def roc_curve(pairs: DataFrame, group=(KEY, "class_name")) -> DataFrame:
    """ROC points per group: point 0 is (0, 0), then one point per distinct score, descending."""
    group = list(group)
    steps = _running_steps(pairs, group)
    pts = steps.select(*group, F.col("cum_one").cast("int").alias("point"), F.col("score").alias("threshold"),
                       F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
                       F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"))
    sizes = score_steps(pairs, group).groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    origin = sizes.select(
        *group, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(pts)


def roc_auc(pairs: DataFrame, group=(KEY, "class_name")) -> DataFrame:
    """Trapezoid area under each group's ROC curve; tied scores count half.  NULL when the
    group has no positives or no negatives."""
    group = list(group)
    steps = _running_steps(pairs, group)
    part = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    area = steps.groupBy(*group).agg(F.sum(part).alias("_a"), F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(*group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                      F.col("_a") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"))


def macro_roc_auc(curve: DataFrame, key=KEY, cls: str = "class_name") -> DataFrame:
    """Area under the mean of the class curves, interpolated on the union of their fpr values.

    Between two of its own points a class curve is the line from the highest
    tpr at the lower fpr to the lowest tpr at the higher fpr; at one of its
    own fpr values it takes the highest tpr.  The trapezoid area of the mean
    curve on the union grid is the mean of the classes' areas on that grid,
    and a class's area is its own piecewise-linear area plus, for each
    vertical step at fpr f, the triangle (f - g) (top - bottom) / 2, g being the
    largest union fpr below f.
    """
    pts = curve.where(F.col("fpr").isNotNull() & F.col("tpr").isNotNull())
    verts = pts.groupBy(key, cls, "fpr").agg(F.min("tpr").alias("a"), F.max("tpr").alias("b"))
    verts = previous_in_unit_order(verts, [key, cls], "fpr", ["b"])
    grid = pts.select(key, "fpr").distinct()
    grid = previous_in_unit_order(grid, [key], "fpr", [], prefix="grid_")
    v = verts.join(grid.select(key, "fpr", "grid_fpr"), [key, "fpr"])
    seg = (F.col("fpr") - F.col("prev_fpr")) * (F.col("prev_b") + F.col("a")) / 2.0
    tri = (F.col("fpr") - F.col("grid_fpr")) * (F.col("b") - F.col("a")) / 2.0
    v = v.select(key, cls, F.coalesce(seg, F.lit(0.0)).alias("_seg"), F.coalesce(tri, F.lit(0.0)).alias("_tri"))
    per_class = v.groupBy(key, cls).agg((F.sum("_seg") + F.sum("_tri")).alias("_area"))
    return per_class.groupBy(key).agg(F.avg("_area").alias("auc"))


def macro_average(pairs: DataFrame) -> DataFrame:
    """Macro ROC area of each model.  The curve is stored once, as the area reads it several times."""
    shared_dir(pairs.sparkSession)
    return macro_roc_auc(roc_curve(pairs).checkpoint())


def roc_averages(pairs: DataFrame) -> DataFrame:
    """Micro average (all row/class pairs pooled) and macro average of each model.

    The scores are read once; both averages start from the stored steps.
    """
    shared_dir(pairs.sparkSession)
    steps = score_steps(pairs).checkpoint()
    micro = roc_auc(steps, [KEY]).select(KEY, F.lit("micro").alias("average"), "auc")
    macro = macro_average(steps).select(KEY, F.lit("macro").alias("average"), "auc")
    return micro.unionByName(macro)


def leaderboard(overall: DataFrame, macro: DataFrame) -> DataFrame:
    """Models ranked by weighted F1 (ties share a rank), with accuracy and macro ROC area."""
    x = overall.join(macro.withColumnRenamed("auc", "macro_auc"), KEY, "left")
    rank = F.rank().over(Window.orderBy(F.desc("weighted_f1"))).cast("int")
    return x.select(KEY, "accuracy", "weighted_f1", "macro_auc", rank.alias("rank")).orderBy("rank", KEY)
