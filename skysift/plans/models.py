"""Model jobs: training, tuning, comparison, persistence and batch scoring.

Every job splits before it resamples, fits on training rows only and reports
held-out quality as rows of a DataFrame.  Splits and resampling use the
seeded, partition-independent samplers, so the same seed gives the same
rows on any cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.columns import all_of, is_finite_number
from skysift.operators import cleaning as C
from skysift.operators import evaluation as E
from skysift.operators import features as X
from skysift.operators import models as M
from skysift.operators import neighbors as N
from skysift.operators import sampling as S
from skysift.plans.catalog import clean_photometric, dedup_by_object
from skysift.plans.neighbors import export_rows
from skysift.schema import BANDS_COLORS9, BANDS_REDSHIFT6, COLORS, FEATURE_SETS, SPECTRO8, TIE_BREAK
from skysift.session import job_dir, shared_dir
from skysift.sources import tables

SEED = 42
# Independent model fits submitted to the cluster at once by the comparison job.
CONCURRENT_FITS = 4


def model_rows(obs: DataFrame, features) -> DataFrame:
    """Labelled rows whose named base features are real readings, with colour indices added."""
    base = [c for c in features if c not in COLORS]
    rows = C.keep_present(C.labelled_rows(obs), base)
    return C.add_color_indices(rows) if any(c in COLORS for c in features) else rows


def _split(rows: DataFrame, weights=(0.8, 0.2), seed: int = SEED):
    return S.split_parts(S.random_split(rows, weights, seed))


def _held_out(model, test: DataFrame, features) -> DataFrame:
    pred = M.predict(model, test)
    labels = M.model_labels(model)
    out = pred.select("spec_obj_ID", "class", F.col(M.PREDICTED).alias("predicted"),
                      M.in_class_order(F.col("probability"), labels).alias("probability"))
    return out


def train_random_forest(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Tuned forest (200 trees, depth 20, 64 bins) on the eight spectro features; held-out
    predictions with probabilities in GALAXY, STAR, QSO order."""
    rows = model_rows(tables.observations(spark, data_dir), SPECTRO8)
    train, test = _split(rows, seed=seed)
    model = M.fit_pipeline(train, SPECTRO8, "class", M.random_forest(200, 20, 64, seed))
    return _held_out(model, test, SPECTRO8)


def train_logistic_regression(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Multinomial logistic regression (L2, C = 1) on population-standardised bands and redshift,
    on a stratified 80/20 split; held-out predictions with probabilities."""
    rows = model_rows(tables.observations(spark, data_dir), BANDS_REDSHIFT6)
    train, test = S.split_parts(S.stratified_split(rows, "class", 0.2, seed))
    stats = X.fit_scaler(train, BANDS_REDSHIFT6, sample=False)
    train_s = X.apply_scaler(train, stats, BANDS_REDSHIFT6, zero_for_constant=False)
    test_s = X.apply_scaler(test, stats, BANDS_REDSHIFT6, zero_for_constant=False)
    n_train = train.count()
    model = M.fit_pipeline(train_s, BANDS_REDSHIFT6, "class", M.logistic(n_train), scale=False)
    return _held_out(model, test_s, BANDS_REDSHIFT6)


def train_mlp(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Network with layers 9, 20, 3 on standardised bands and colours; held-out predictions."""
    rows = model_rows(tables.observations(spark, data_dir), BANDS_COLORS9)
    train, test = _split(rows, seed=seed)
    model = M.fit_pipeline(train, BANDS_COLORS9, "class", M.mlp(9, [20], 3, 100, seed))
    return _held_out(model, test, BANDS_COLORS9)


def train_gbt_ovr(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One boosted-tree model per class on bands and colours; held-out predictions by the
    largest margin, with the margins in GALAXY, STAR, QSO order."""
    rows = model_rows(tables.observations(spark, data_dir), BANDS_COLORS9)
    train, test = _split(rows, seed=seed)
    shared_dir(spark)  # boosting cuts its long lineage there
    model = M.fit_pipeline(train, BANDS_COLORS9, "class", M.gbt_one_vs_rest(seed=seed), scale=False)
    pred = M.predict(model, test)
    labels = M.model_labels(model)
    return pred.select("spec_obj_ID", "class", F.col(M.PREDICTED).alias("predicted"),
                       M.in_class_order(F.col("rawPrediction"), labels).alias("raw_score"))


def photometric_study(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Clean (dedup, then sentinels), add colours, undersample, split 80/20, fit the default
    forest on nine features, save it with its indexer and report held-out accuracy and
    weighted metrics."""
    clean = C.labelled_rows(clean_photometric(tables.observations(spark, data_dir)))
    # NaN and infinite readings survive the sentinel filter but cannot be fitted on.
    rows = C.add_color_indices(clean).where(all_of(map(is_finite_number, BANDS_COLORS9)))
    thinned = S.undersample_fractions(rows, {"GALAXY": 0.31, "STAR": 0.9, "QSO": 1.0}, seed)
    train, test = _split(thinned, seed=seed)
    model = M.fit_pipeline(train, BANDS_COLORS9, "class", M.random_forest(20, 5, 32, seed))
    M.save_model(model, job_dir(spark, "models/forest9-" + tables.input_tag(spark, data_dir, "observations")))
    return M.metric_rows(M.predict(model, test))


def fit_balanced_forest(observations: DataFrame, seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """The eight-feature forest fitted on class-balanced training rows, and the untouched test rows."""
    rows = model_rows(observations, SPECTRO8)
    train, test = _split(rows, seed=seed)
    balanced = S.oversample_bootstrap(train, "class", seed)
    model = M.fit_pipeline(balanced, SPECTRO8, "class", M.random_forest(20, 5, 32, seed))
    return model, test


def forest_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "models/forest8-" + tables.input_tag(spark, data_dir, "observations"))


def train_save_forest(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split, bootstrap-balance the training rows, fit the eight-feature forest, save it with
    its indexer (replacing any earlier one) and report held-out quality."""
    model, test = fit_balanced_forest(tables.observations(spark, data_dir), seed)
    M.save_model(model, forest_path(spark, data_dir))
    return M.metric_rows(M.predict(model, test))


def feature_importance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """How much held-out accuracy the eight-feature forest loses when one feature is shuffled."""
    model, test = fit_balanced_forest(tables.observations(spark, data_dir), seed)
    return M.permutation_importance(model, test, SPECTRO8, seed=seed)


def saved_forest(spark: SparkSession, data_dir: str):
    if tables.file_status(spark, forest_path(spark, data_dir))[1] is None:
        train_save_forest(spark, data_dir)
    return M.load_model(forest_path(spark, data_dir))


def fit_boosted_nine(observations: DataFrame) -> PipelineModel:
    """The boosted one-against-rest model on bands and colour indices."""
    shared_dir(observations.sparkSession)  # boosting cuts its long lineage there
    return M.fit_pipeline(model_rows(observations, BANDS_COLORS9), BANDS_COLORS9, "class", M.gbt_one_vs_rest(), scale=False)


def saved_boosted_nine(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = job_dir(spark, "models/gbt_ovr9-" + tables.input_tag(spark, data_dir, "observations"))
    if tables.file_status(spark, path)[1] is None:
        M.save_model(fit_boosted_nine(tables.observations(spark, data_dir)), path)
    return M.load_model(path)


def batch_score_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observation with the saved forest: code, class name and probabilities."""
    model = saved_forest(spark, data_dir)
    rows = C.coerce_features(tables.observations(spark, data_dir), SPECTRO8, keep=["spec_obj_ID"])
    pred = M.predict(model, rows, keep_invalid=True)
    return pred.select("spec_obj_ID", F.col("prediction").alias("label_index"),
                       F.col(M.PREDICTED).alias("class_name"), "probability")


def model_save_reload(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Save a fitted forest, load it back and compare its predictions with the in-memory ones."""
    model, _ = fit_balanced_forest(tables.observations(spark, data_dir), seed)
    path = job_dir(spark, "models/forest8_reload-" + tables.input_tag(spark, data_dir, "observations"))
    M.save_model(model, path)
    loaded = M.load_model(path)
    if M.model_labels(loaded) != M.model_labels(model):
        raise ValueError("reloaded model has a different label order")
    rows = C.drop_missing(tables.observations(spark, data_dir), SPECTRO8).select("spec_obj_ID", *SPECTRO8)
    before = M.predict(model, rows).select(*rows.columns, F.col(M.PREDICTED).alias("before"))
    both = M.predict(loaded, before).select("spec_obj_ID", "before", F.col(M.PREDICTED).alias("after"))
    return both.select("spec_obj_ID", "before", "after", (F.col("before") == F.col("after")).alias("same"))


def oversample_forest_roc(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """67/33 split, bootstrap-balanced training rows, default forest on eight features:
    the nine confusion cells with each true class's one-against-rest ROC area."""
    rows = model_rows(tables.observations(spark, data_dir), SPECTRO8)
    train, test = _split(rows, (0.67, 0.33), seed)
    balanced = S.oversample_bootstrap(train, "class", seed)
    model = M.fit_pipeline(balanced, SPECTRO8, "class", M.random_forest(20, 5, 32, seed))
    shared_dir(spark)
    pred = M.predict(model, test).select("class", M.PREDICTED, "probability").checkpoint()
    conf = M.confusion(pred)
    auc = E.roc_auc(M.class_scores(pred, M.model_labels(model)))
    out = conf.join(auc.select(F.col("class_name").alias("true_class"), "auc"), "true_class", "left")
    return out.select("true_class", "predicted_class", "count", F.col("auc").alias("roc_auc"))


def _holdout_rows(spark: SparkSession, data_dir: str, seed: int = SEED):
    obs = tables.observations(spark, data_dir)
    rows = C.keep_present(C.labelled_rows(obs), BANDS_REDSHIFT6)
    rows = C.add_color_indices(C.dedup_by_key(rows, ["obj_ID"], ["spec_obj_ID", *TIE_BREAK]))
    train, test = S.split_parts(S.balanced_holdout(rows, "class", 3500, seed, most=0.5))
    return S.oversample_replicate(train, "class", seed), test


HOLDOUT_FEATURES = BANDS_REDSHIFT6 + COLORS


def balanced_holdout_study(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Balanced hold-out of 3,500 per class or half the smallest class, replication-balanced training rows; default forest
    against one-against-rest boosted trees (saved), compared on held-out metrics."""
    train, test = _holdout_rows(spark, data_dir, seed)
    shared_dir(spark)  # boosting cuts its long lineage there
    with M.training_rows(train.select("class", *HOLDOUT_FEATURES)) as rows:
        forest = M.fit_pipeline(rows, HOLDOUT_FEATURES, "class", M.random_forest(20, 5, 32, seed))
        boosted = M.fit_pipeline(rows, HOLDOUT_FEATURES, "class", M.gbt_one_vs_rest(seed=seed))
    M.save_model(boosted, job_dir(spark, "models/gbt_ovr10-" + tables.input_tag(spark, data_dir, "observations")))
    a = M.metric_rows(M.predict(forest, test)).withColumn("model", F.lit("random_forest"))
    b = M.metric_rows(M.predict(boosted, test)).withColumn("model", F.lit("gbt_ovr"))
    return a.unionByName(b).select("model", "metric", "value")


def balanced_holdout_confusion(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Default forest on the balanced hold-out: confusion cells, with per-class precision,
    recall and F1 on the diagonal."""
    train, test = _holdout_rows(spark, data_dir, seed)
    forest = M.fit_pipeline(train, HOLDOUT_FEATURES, "class", M.random_forest(20, 5, 32, seed))
    conf = M.confusion(M.predict(forest, test))
    pc = E.per_class_metrics(conf).select(F.col("class_name").alias("true_class"), "precision", "recall", "f1")
    out = conf.join(pc, "true_class", "left")
    diag = F.col("true_class") == F.col("predicted_class")
    return out.select("true_class", "predicted_class", "count",
                      *[F.when(diag, F.col(m)).alias(m) for m in ("precision", "recall", "f1")])


def model_comparison(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Forest (200 trees, depth 10, unscaled) and logistic regression (standardised) over four
    feature sets, with and without downsampling the training classes, on one stratified split."""
    rows = model_rows(tables.observations(spark, data_dir), SPECTRO8 + COLORS)
    train, test = S.split_parts(S.stratified_split(rows, "class", 0.2, seed))
    train = train.select("class", *SPECTRO8, *COLORS)
    with M.training_rows(train) as every, M.training_rows(S.downsample_to_minority(train, "class", seed)) as balanced:
        experiments = []
        for balancing, fit_rows in (("none", every), ("downsample", balanced)):
            n_train = fit_rows.count()
            for name, feats in FEATURE_SETS.items():
                experiments.append((name, "random_forest", balancing, fit_rows, feats,
                                    M.random_forest(200, 10, 32, seed), False))
                experiments.append((name, "logistic_regression", balancing, fit_rows, feats,
                                    M.logistic(n_train), True))

        def fit(exp):
            _, _, _, fit_rows, feats, clf, scale = exp
            return M.fit_pipeline(fit_rows, feats, "class", clf, scale=scale)

        # The sixteen fits are independent small jobs over cached rows; submitting
        # them together lets the scheduler fill the cluster instead of idling
        # between the many short stages of each fit.
        with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
            models = list(pool.map(fit, experiments))
    results = []
    for (name, clf, balancing, *_), model in zip(experiments, models):
        m = M.metric_rows(M.predict(model, test))
        results.append(m.select(F.lit(name).alias("feature_set"), F.lit(clf).alias("classifier"),
                                F.lit(balancing).alias("balancing"), "metric", "value"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


MLP_LAYOUTS = [[20], [50, 20], [30, 30], [30, 20, 10]]


def tune_mlp_grid(spark: SparkSession, data_dir: str, seed: int = SEED, layouts: list[list[int]] = MLP_LAYOUTS, max_iter: int = 100) -> DataFrame:
    """3-fold cross-validation of hidden-layer layouts by weighted F1; the best is
    refitted on all training rows and scored on the test rows."""
    rows = model_rows(tables.observations(spark, data_dir), BANDS_COLORS9)
    train, test = _split(rows, seed=seed)
    clf = M.mlp(9, [20], 3, max_iter, seed)
    pipeline = M.build_pipeline(train, BANDS_COLORS9, "class", clf)
    grid = M.hidden_layer_grid(clf, 9, layouts)
    cv = M.cross_validate(train.select("class", *BANDS_COLORS9), pipeline, grid, 3, seed)
    scores = list(cv.avgMetrics)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    test_f1 = M.metric_rows(M.predict(cv.bestModel, test)).where(F.col("metric") == "weighted_f1")
    cands = spark.createDataFrame(
        [(",".join(str(h) for h in lay), float(s), i == best) for i, (lay, s) in enumerate(zip(layouts, scores))],
        "hidden_layers string, mean_f1 double, best boolean")
    out = cands.join(test_f1.select(F.lit(True).alias("best"), F.col("value").alias("test_f1")), "best", "left")
    return out.select("hidden_layers", "mean_f1", "best", "test_f1")


def smote_forest_study(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Outlier-free coded rows, exact 33 % test split, SMOTE on training rows, deep forest;
    per-class and averaged precision, recall, F1, support and ROC area on test rows."""
    shared_dir(spark)
    # Lineage is cut after the outlier pass and after oversampling: both are
    # multi-stage neighbour jobs that the forest would otherwise recompute.
    rows = export_rows(tables.observations(spark, data_dir)).withColumn("class", F.col("class").cast("string"))
    parts = S.exact_split(rows, 0.33, seed).checkpoint()
    train, test = S.split_parts(parts)
    train = S.stable_row_ids(train.select("class", *[F.col(c).cast("double").alias(c) for c in SPECTRO8]), "row_id")
    train = train.checkpoint()
    syn = N.smote(train, SPECTRO8, "class", 5, seed, "row_id").drop("parent_id")
    grown = train.drop("row_id").unionByName(syn).checkpoint()
    model = M.fit_pipeline(grown, SPECTRO8, "class", M.random_forest(100, 30, 32, seed), scale=False)
    pred = M.predict(model, test).select("class", M.PREDICTED, "probability").checkpoint()
    codes = sorted(M.model_labels(model))
    conf = M.confusion(pred, classes=codes)
    pc = E.per_class_metrics(conf)
    auc = E.roc_auc(M.class_scores(pred, M.model_labels(model)))
    per = pc.join(auc, [E.KEY, "class_name"], "left")
    overall = E.overall_metrics(pc, conf)
    rows_out = per.select(F.col("class_name").alias("row"), "precision", "recall", "f1", "support",
                          F.col("auc").alias("roc_auc"))
    acc = overall.select(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"),
                         F.col("n").alias("support"), F.lit(None).cast("double").alias("roc_auc"))
    macro = per.groupBy(E.KEY).agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                                   F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"),
                                   F.avg("auc").alias("roc_auc")).select(F.lit("macro_avg").alias("row"), "precision",
                                                                         "recall", "f1", "support", "roc_auc")
    weighted = per.groupBy(E.KEY).agg(
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("support").cast("long").alias("support"),
        (F.sum(F.col("auc") * F.col("support")) / F.sum("support")).alias("roc_auc"),
    ).select(F.lit("weighted_avg").alias("row"), "precision", "recall", "f1", "support", "roc_auc")
    return rows_out.unionByName(acc).unionByName(macro).unionByName(weighted)


def _object_rows(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """One labelled row per object whose features are real, finite readings."""
    rows = C.keep_present(C.labelled_rows(dedup_by_object(spark, data_dir)), features)
    return rows.where(all_of(map(is_finite_number, features)))


def model_promotion(spark: SparkSession, data_dir: str, seed: int = SEED, trees: int = 200, depth: int = 20, bins: int = 64) -> DataFrame:
    """Fit the service's forest anew with tuned settings and put it into service only if its weighted F1 is better.

    Both are fitted on the same balanced training rows and judged on the same untouched test rows.
    """
    train, test = _split(_object_rows(spark, data_dir, SPECTRO8), seed=seed)
    balanced = S.oversample_bootstrap(train, "class", seed).select("class", *SPECTRO8)
    path = job_dir(spark, "models/service_forest-" + tables.input_tag(spark, data_dir, "observations"))
    scores = {}
    with M.training_rows(balanced) as rows:
        for name, forest in (("current", M.random_forest(20, 5, 32, seed)), ("candidate", M.random_forest(trees, depth, bins, seed))):
            model = M.fit_pipeline(rows, SPECTRO8, "class", forest)
            metrics = {r["metric"]: r["value"] for r in M.metric_rows(M.predict(model, test)).collect()}
            if not scores or metrics["weighted_f1"] > scores["current"]["weighted_f1"]:
                M.save_model(model, path)
                serving = name
            scores[name] = metrics
    rows = [(name, m["accuracy"], m["weighted_f1"], name == serving) for name, m in scores.items()]
    return spark.createDataFrame(rows, "model string, accuracy double, weighted_f1 double, in_service boolean")


def photo_redshift_study(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Redshift learnt from bands and colours alone, with the errors per class on held-out objects.

    The fitted model is saved, for objects that have no spectrum.
    """
    train, test = _split(C.add_color_indices(_object_rows(spark, data_dir, BANDS_REDSHIFT6)), seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=BANDS_COLORS9, outputCol=M.FEATURES),
                             RandomForestRegressor(featuresCol=M.FEATURES, labelCol="redshift", numTrees=50, maxDepth=10, seed=seed)]).fit(train)
    M.save_model(model, job_dir(spark, "models/photo_redshift-" + tables.input_tag(spark, data_dir, "observations")))
    mean = train.agg(F.avg("redshift").alias("mean"))
    off, plain = F.col("prediction") - F.col("redshift"), F.col("mean") - F.col("redshift")
    scored = model.transform(test).join(F.broadcast(mean)).select(F.explode(F.array("class", F.lit("ALL"))).alias("class"), off.alias("off"), plain.alias("plain"))
    return scored.groupBy("class").agg(F.count("*").alias("objects"), F.avg("off").alias("bias"), F.sqrt(F.avg(F.col("off") ** 2)).alias("rmse"),
                                       F.sqrt(F.avg(F.col("plain") ** 2)).alias("baseline_rmse"))
