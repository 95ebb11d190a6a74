"""Evaluation of scored hold-out sets: every model in ``model_scores`` is judged
on its own rows with its own label dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.operators import evaluation as E
from skysift.plans.catalog import CATALOG_INGEST_SQL, catalog_ingest
from skysift.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    return tables.model_scores(spark, data_dir), tables.label_dicts(spark, data_dir)


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dicts = _inputs(spark, data_dir)
    return E.confusion_matrix(E.decode_predictions(scores, dicts), dicts)


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted class names of every scored row, and whether they agree."""
    scores, dicts = _inputs(spark, data_dir)
    return E.decode_predictions(scores, dicts).select("score_id", "model_tag", "true_class", "predicted_class", "correct")


DECODED_SQL = """
SELECT s.score_id, s.model_tag, t.class_name AS true_class, p.class_name AS predicted_class,
       coalesce(t.class_name = p.class_name, false) AS correct
FROM model_scores s
LEFT JOIN label_dicts t ON t.model_tag = s.model_tag AND CAST(t.label_index AS DOUBLE) = s.label
LEFT JOIN label_dicts p ON p.model_tag = s.model_tag AND CAST(p.label_index AS DOUBLE) = s.prediction
"""
DECODE_PREDICTIONS_SQL = DECODED_SQL

CONFUSION_SQL = f"""
WITH d AS ({DECODED_SQL}),
names AS (SELECT DISTINCT model_tag, class_name FROM label_dicts),
c AS (SELECT model_tag, true_class, predicted_class, count(*) AS count FROM d GROUP BY ALL)
SELECT a.model_tag, a.class_name AS true_class, b.class_name AS predicted_class, coalesce(c.count, 0) AS count
FROM names a JOIN names b ON a.model_tag = b.model_tag
LEFT JOIN c ON c.model_tag = a.model_tag AND c.true_class = a.class_name AND c.predicted_class = b.class_name
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model with class names, zero cells included."""
    return _confusion(spark, data_dir)


CONFUSION_MATRIX_SQL = CONFUSION_SQL

PER_CLASS_SQL = f"""
WITH c AS ({CONFUSION_SQL}),
t AS (SELECT model_tag, true_class AS class_name, sum(count) AS support,
             sum(CASE WHEN true_class = predicted_class THEN count ELSE 0 END) AS tp FROM c GROUP BY ALL),
p AS (SELECT model_tag, predicted_class AS class_name, sum(count) AS predicted FROM c GROUP BY ALL),
m AS (SELECT t.model_tag, t.class_name,
             CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, CAST(support AS BIGINT) AS support
      FROM t JOIN p USING (model_tag, class_name))
SELECT model_tag, class_name, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support
FROM m
"""


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each class of each model."""
    return E.per_class_metrics(_confusion(spark, data_dir))


PER_CLASS_METRICS_SQL = PER_CLASS_SQL

OVERALL_SQL = f"""
WITH pc AS ({PER_CLASS_SQL}),
c AS ({CONFUSION_SQL}),
a AS (SELECT model_tag, sum(count) AS n, sum(CASE WHEN true_class = predicted_class THEN count ELSE 0 END) AS tp
      FROM c GROUP BY model_tag),
w AS (SELECT model_tag, sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf
      FROM pc GROUP BY model_tag)
SELECT model_tag, CAST(n AS BIGINT) AS n, tp / n AS accuracy, wp / n AS weighted_precision,
       wr / n AS weighted_recall, wf / n AS weighted_f1
FROM a JOIN w USING (model_tag)
"""


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of each model."""
    conf = _confusion(spark, data_dir)
    return E.overall_metrics(E.per_class_metrics(conf), conf)


OVERALL_METRICS_SQL = OVERALL_SQL


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class rows plus accuracy, macro-average and weighted-average rows per model."""
    conf = _confusion(spark, data_dir)
    pc = E.per_class_metrics(conf)
    return E.classification_report(pc, E.overall_metrics(pc, conf))


CLASSIFICATION_REPORT_SQL = f"""
WITH pc AS ({PER_CLASS_SQL}), o AS ({OVERALL_SQL})
SELECT model_tag, class_name AS entry, precision, recall, f1, support FROM pc
UNION ALL SELECT model_tag, 'accuracy', NULL, NULL, accuracy, n FROM o
UNION ALL SELECT model_tag, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM pc GROUP BY model_tag
UNION ALL SELECT model_tag, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, n FROM o
"""


def prediction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """True code (as text) by predicted code counts per model, in each model's own codes."""
    return E.prediction_crosstab(tables.model_scores(spark, data_dir))


PREDICTION_CROSSTAB_SQL = """
SELECT model_tag, CAST(label AS VARCHAR) AS label_text,
       count_if(prediction = 0) AS pred_0, count_if(prediction = 1) AS pred_1, count_if(prediction = 2) AS pred_2
FROM model_scores GROUP BY ALL ORDER BY model_tag, label_text
"""


def class_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each true class's rows spread over the predicted classes, as counts and shares."""
    return E.class_prediction_error(_confusion(spark, data_dir))


CLASS_PREDICTION_ERROR_SQL = f"""
WITH c AS ({CONFUSION_SQL})
SELECT *, count / sum(count) OVER (PARTITION BY model_tag, true_class) AS share FROM c
"""


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, dicts = _inputs(spark, data_dir)
    return E.one_vs_rest_scores(scores, dicts)


def one_vs_rest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored row and class: that class's score and a truth flag."""
    return _pairs(spark, data_dir)


OVR_SQL = """
WITH x AS (
  SELECT score_id, model_tag, label, unnest(coalesce(probability, raw_prediction)) AS score,
         unnest(range(len(coalesce(probability, raw_prediction)))) AS pos
  FROM model_scores)
SELECT x.score_id, x.model_tag, d.class_name, CAST(x.score AS DOUBLE) AS score,
       CAST(CASE WHEN x.label = x.pos THEN 1 ELSE 0 END AS INTEGER) AS is_true
FROM x JOIN label_dicts d ON d.model_tag = x.model_tag AND d.label_index = x.pos
"""
ONE_VS_REST_SCORES_SQL = OVR_SQL


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-against-rest ROC points of each class of each model."""
    return E.roc_curve(_pairs(spark, data_dir))


def _curve_sql(group: str) -> str:
    return f"""
WITH p AS ({OVR_SQL}),
s AS (SELECT {group}, score, sum(is_true) AS pos, sum(1 - is_true) AS neg FROM p GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY {group} ORDER BY score DESC) AS cp,
                sum(neg) OVER (PARTITION BY {group} ORDER BY score DESC) AS cn,
                row_number() OVER (PARTITION BY {group} ORDER BY score DESC) AS point,
                sum(pos) OVER (PARTITION BY {group}) AS P, sum(neg) OVER (PARTITION BY {group}) AS N
      FROM s)
"""


ROC_CURVE_SQL = _curve_sql("model_tag, class_name") + """
SELECT model_tag, class_name, CAST(point AS INTEGER) AS point, score AS threshold,
       CASE WHEN N > 0 THEN cn / N END AS fpr, CASE WHEN P > 0 THEN cp / P END AS tpr FROM c
UNION ALL
SELECT DISTINCT model_tag, class_name, 0, NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM c
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each class's one-against-rest ROC curve for each model."""
    return E.roc_auc(_pairs(spark, data_dir))


ROC_AUC_SQL = _curve_sql("model_tag, class_name") + """,
pts AS (SELECT model_tag, class_name, cn / N AS fpr, cp / P AS tpr, point, P, N FROM c
        UNION ALL SELECT DISTINCT model_tag, class_name, 0.0, 0.0, 0, P, N FROM c),
l AS (SELECT *, lag(fpr) OVER (PARTITION BY model_tag, class_name ORDER BY point) AS f0,
                lag(tpr) OVER (PARTITION BY model_tag, class_name ORDER BY point) AS t0 FROM pts)
SELECT model_tag, class_name,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(coalesce((fpr - f0) * (tpr + t0) / 2, 0)) END AS auc
FROM l GROUP BY model_tag, class_name
"""


def roc_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro- and macro-averaged ROC area of each model."""
    return E.roc_averages(_pairs(spark, data_dir))


MACRO_SQL = _curve_sql("model_tag, class_name") + """,
pts AS (SELECT model_tag, class_name, cn / N AS fpr, cp / P AS tpr FROM c
        UNION ALL SELECT DISTINCT model_tag, class_name, 0.0, 0.0 FROM c),
grid AS (SELECT DISTINCT model_tag, fpr FROM pts),
cls AS (SELECT DISTINCT model_tag, class_name FROM pts),
q AS (
  SELECT g.model_tag, g.fpr, k.class_name,
    (SELECT max(tpr) FROM pts WHERE pts.model_tag = g.model_tag AND pts.class_name = k.class_name AND pts.fpr = g.fpr) AS at_t,
    (SELECT max(fpr) FROM pts WHERE pts.model_tag = g.model_tag AND pts.class_name = k.class_name AND pts.fpr < g.fpr) AS lf,
    (SELECT min(fpr) FROM pts WHERE pts.model_tag = g.model_tag AND pts.class_name = k.class_name AND pts.fpr > g.fpr) AS hf
  FROM grid g JOIN cls k ON g.model_tag = k.model_tag),
q2 AS (
  SELECT q.*,
    (SELECT max(tpr) FROM pts WHERE pts.model_tag = q.model_tag AND pts.class_name = q.class_name AND pts.fpr = q.lf) AS lt,
    (SELECT min(tpr) FROM pts WHERE pts.model_tag = q.model_tag AND pts.class_name = q.class_name AND pts.fpr = q.hf) AS ht
  FROM q),
m AS (SELECT model_tag, fpr, avg(coalesce(at_t, lt + (ht - lt) * (fpr - lf) / (hf - lf))) AS tpr FROM q2 GROUP BY ALL),
l AS (SELECT *, lag(fpr) OVER (PARTITION BY model_tag ORDER BY fpr) AS f0,
                lag(tpr) OVER (PARTITION BY model_tag ORDER BY fpr) AS t0 FROM m)
SELECT model_tag, sum(coalesce((fpr - f0) * (tpr + t0) / 2, 0)) AS auc FROM l GROUP BY model_tag
"""

MICRO_SQL = _curve_sql("model_tag") + """,
pts AS (SELECT model_tag, cn / N AS fpr, cp / P AS tpr, point FROM c
        UNION ALL SELECT DISTINCT model_tag, 0.0, 0.0, 0 FROM c),
l AS (SELECT *, lag(fpr) OVER (PARTITION BY model_tag ORDER BY point) AS f0,
                lag(tpr) OVER (PARTITION BY model_tag ORDER BY point) AS t0 FROM pts)
SELECT model_tag, sum(coalesce((fpr - f0) * (tpr + t0) / 2, 0)) AS auc FROM l GROUP BY model_tag
"""

ROC_AVERAGES_SQL = f"""
SELECT model_tag, 'micro' AS average, auc FROM ({MICRO_SQL})
UNION ALL SELECT model_tag, 'macro' AS average, auc FROM ({MACRO_SQL})
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by weighted F1 with accuracy and macro ROC area."""
    conf = _confusion(spark, data_dir)
    overall = E.overall_metrics(E.per_class_metrics(conf), conf)
    macro = E.macro_average(_pairs(spark, data_dir))
    return E.leaderboard(overall, macro)


MODEL_LEADERBOARD_SQL = f"""
WITH o AS ({OVERALL_SQL}), m AS ({MACRO_SQL})
SELECT o.model_tag, accuracy, weighted_f1, m.auc AS macro_auc,
       CAST(rank() OVER (ORDER BY weighted_f1 DESC) AS INTEGER) AS rank
FROM o LEFT JOIN m USING (model_tag)
ORDER BY rank, model_tag
"""


def label_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out spectra that more than half of the models place in one same class other than the recorded one."""
    scores, dicts = _inputs(spark, data_dir)
    known = E.decode_predictions(scores, dicts).where("true_class is not null and predicted_class is not null")
    votes = known.groupBy("spec_obj_ID", "true_class", "predicted_class").agg(F.count("*").alias("votes"))
    most = votes.groupBy("spec_obj_ID", "true_class").agg(F.max(F.struct("votes", "predicted_class")).alias("top"), F.sum("votes").alias("models"))
    return most.where("top.predicted_class <> true_class and 2 * top.votes > models").select(
        "spec_obj_ID", "true_class", F.col("top.predicted_class").alias("suggested_class"), "top.votes", "models")


LABEL_SUSPECTS_SQL = f"""
WITH d AS (SELECT s.spec_obj_ID, x.true_class, x.predicted_class FROM ({DECODED_SQL}) x JOIN model_scores s USING (score_id)
           WHERE x.true_class IS NOT NULL AND x.predicted_class IS NOT NULL),
m AS (SELECT spec_obj_ID, true_class, count(*) AS models FROM d GROUP BY ALL),
v AS (SELECT spec_obj_ID, true_class, predicted_class AS suggested_class, count(*) AS votes FROM d GROUP BY ALL)
SELECT spec_obj_ID, true_class, suggested_class, votes, models FROM v JOIN m USING (spec_obj_ID, true_class)
WHERE 2 * votes > models AND suggested_class <> true_class
"""


def quality_by_brightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each model and class per whole magnitude in r, to see where answers can be trusted."""
    scores, dicts = _inputs(spark, data_dir)
    bright = catalog_ingest(spark, data_dir).select("spec_obj_ID", F.floor("r").cast("int").alias("r_from"))
    known = E.decode_predictions(scores, dicts).where("true_class is not null and predicted_class is not null").join(bright, "spec_obj_ID")
    cells = known.groupBy("model_tag", "r_from", "true_class", "predicted_class").agg(F.count("*").alias("n"))
    names = dicts.select("model_tag", "class_name").distinct()
    grid = cells.join(F.broadcast(names), "model_tag")
    true, told = F.col("true_class") == F.col("class_name"), F.col("predicted_class") == F.col("class_name")

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    out = grid.groupBy("model_tag", "r_from", "class_name").agg(total(true).alias("support"), total(told).alias("predicted"), total(true & told).alias("right"))
    return out.select("model_tag", "r_from", "class_name", "support", "predicted",
                      F.coalesce(F.try_divide("right", "predicted"), F.lit(0.0)).alias("precision"),
                      F.coalesce(F.try_divide("right", "support"), F.lit(0.0)).alias("recall"))


QUALITY_BY_BRIGHTNESS_SQL = f"""
WITH c AS ({CATALOG_INGEST_SQL}),
d AS (SELECT x.model_tag, CAST(floor(c.r) AS INTEGER) AS r_from, x.true_class, x.predicted_class
      FROM ({DECODED_SQL}) x JOIN model_scores s USING (score_id) JOIN c ON c.spec_obj_ID = s.spec_obj_ID
      WHERE x.true_class IS NOT NULL AND x.predicted_class IS NOT NULL),
g AS (SELECT d.*, n.class_name FROM d JOIN (SELECT DISTINCT model_tag, class_name FROM label_dicts) n USING (model_tag))
SELECT model_tag, r_from, class_name, count(*) FILTER (true_class = class_name) AS support, count(*) FILTER (predicted_class = class_name) AS predicted,
       coalesce(count(*) FILTER (true_class = class_name AND predicted_class = class_name) / nullif(count(*) FILTER (predicted_class = class_name), 0), 0) AS precision,
       coalesce(count(*) FILTER (true_class = class_name AND predicted_class = class_name) / nullif(count(*) FILTER (true_class = class_name), 0), 0) AS recall
FROM g GROUP BY model_tag, r_from, class_name
"""
