"""Multiclass model pipelines on MLlib: fit, score, decode, save, load and tune.

A fitted model is one ``PipelineModel`` holding, in order: the label indexer
(codes by training frequency), the feature assembler, an optional scaler,
the classifier and the decoder back to class names.  Keeping the indexer
inside the model means a reloaded model always decodes with the labels it
was trained with.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysift.operators import evaluation as E
from skysift.operators.sampling import shuffle_rows
from skysift.schema import CLASSES
from skysift.session import shared_dir

LABEL_INDEX = "label_index"
FEATURES = "features"
RAW_FEATURES = "raw_features"
PREDICTED = "predicted"
# Training rows that one task reads in each pass, at most.
ROWS_PER_TASK = 1 << 19


def random_forest(trees: int = 20, depth: int = 5, bins: int = 32, seed: int = 42) -> RandomForestClassifier:
    """Random forest; the defaults are Spark's (20 trees, depth 5, 32 bins, Gini)."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL_INDEX, numTrees=trees, maxDepth=depth,
                                  maxBins=bins, impurity="gini", seed=seed)


def logistic(n_train: int, max_iter: int = 1000) -> LogisticRegression:
    """Multinomial logistic regression with an L2 penalty of C = 1, i.e. weight 1 / n_train."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_INDEX, family="multinomial",
                              regParam=1.0 / max(1, n_train), elasticNetParam=0.0, maxIter=max_iter,
                              standardization=False, tol=1e-8)


def mlp(n_features: int, hidden: Sequence[int], n_classes: int = 3, max_iter: int = 100,
        seed: int = 42) -> MultilayerPerceptronClassifier:
    """Feed-forward network: sigmoid hidden layers, softmax output."""
    return MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol=LABEL_INDEX,
                                          layers=[n_features, *hidden, n_classes], maxIter=max_iter, seed=seed)


def gbt_one_vs_rest(rounds: int = 100, depth: int = 5, step: float = 0.1, subsample: float = 0.8,
                    seed: int = 42, parallelism: int = 3) -> OneVsRest:
    """One binary boosted-tree model per class; the highest margin wins (no probabilities).

    Boosting checkpoints its intermediate datasets every 10 rounds to the
    session's checkpoint folder, which keeps lineage short on long runs.
    """
    gbt = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=step, subsamplingRate=subsample,
                        lossType="logistic", seed=seed, checkpointInterval=10)
    return OneVsRest(classifier=gbt, featuresCol=FEATURES, labelCol=LABEL_INDEX, parallelism=parallelism)


def build_pipeline(train: DataFrame, features: Sequence[str], label: str, classifier,
                   scale: bool = True) -> Pipeline:
    """Indexer (fitted now, by training frequency), assembler, optional scaler, classifier, decoder."""
    indexer = StringIndexer(inputCol=label, outputCol=LABEL_INDEX, stringOrderType="frequencyDesc",
                            handleInvalid="error").fit(train)
    stages = [indexer]
    if scale:
        stages += [VectorAssembler(inputCols=list(features), outputCol=RAW_FEATURES, handleInvalid="error"),
                   StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=True, withStd=True)]
    else:
        stages.append(VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error"))
    stages += [classifier, IndexToString(inputCol="prediction", outputCol=PREDICTED, labels=indexer.labels)]
    return Pipeline(stages=stages)


@contextmanager
def training_rows(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows cached for the many passes of one or more fits, dealt evenly over one task a core.

    A fit runs hundreds of short passes, and in each every task sends its statistics of all open
    tree nodes.  So the time grows with the tasks, and a shuffle's many small partitions cost more than
    the rows in them.  More tasks than cores are used only where a task would hold over
    ``ROWS_PER_TASK`` rows.  The rows of a partition are sorted, as bagging draws by position.
    """
    given = rows.persist()
    try:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rounds = max(1, -(-given.count() // (cores * ROWS_PER_TASK)))
        even = given.repartition(cores * rounds).sortWithinPartitions(*rows.columns).persist()
        even.count()
    finally:
        given.unpersist()
    try:
        yield even
    finally:
        even.unpersist()


def fit_pipeline(train: DataFrame, features: Sequence[str], label: str, classifier,
                 scale: bool = True) -> PipelineModel:
    """Fit the whole pipeline on the rows as ``training_rows`` holds them.

    Rows the caller has already cached are used as they are: the caller may fit several
    models on them and owns their release.
    """
    if train.storageLevel != StorageLevel.NONE:
        return build_pipeline(train, features, label, classifier, scale).fit(train)
    with training_rows(train.select(label, *features)) as rows:
        return build_pipeline(rows, features, label, classifier, scale).fit(rows)


def model_labels(model: PipelineModel) -> list[str]:
    """Class names in code order, from the indexer saved inside the model."""
    return list(model.stages[0].labels)


def label_dictionary(spark: SparkSession, models: dict[str, PipelineModel]) -> DataFrame:
    """(route, label_index, class_name): the class behind each code of each named model, as it replies with it."""
    rows = [(name, i, label) for name, model in models.items() for i, label in enumerate(model_labels(model))]
    return spark.createDataFrame(rows, "route string, label_index int, class_name string")


def predict(model: PipelineModel, df: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Score rows: ``predicted`` class name, ``prediction`` code and, when the model has them,
    ``probability`` as ``array<double>`` in code order.  The label column is not needed.

    With ``keep_invalid`` NaN features are passed to the model as they are
    (trees send them down one side) instead of failing the job.
    """
    stages = list(model.stages[1:])
    if keep_invalid:
        stages = [s.copy().setHandleInvalid("keep") if isinstance(s, VectorAssembler) else s for s in stages]
    rest = PipelineModel(stages=stages)
    out = rest.transform(df)
    if "probability" in out.columns:
        out = out.withColumn("probability", vector_to_array("probability"))
    if "rawPrediction" in out.columns:
        out = out.withColumn("rawPrediction", vector_to_array("rawPrediction"))
    return out


def permutation_importance(model: PipelineModel, test: DataFrame, features: Sequence[str], label: str = "class", seed: int = 42) -> DataFrame:
    """Held-out accuracy lost when one feature's values trade places among all rows.

    Rows stand in a seeded random order, and a feature's values move along it by a seeded distance
    of its own.  All versions of the rows are scored in one pass, so the cost is
    one shuffle of the rows and one scoring, not one of each per feature.
    """
    features = list(features)
    shared_dir(test.sparkSession)
    rows = shuffle_rows(test.select(F.col(label).alias("_label"), *[F.col(f).cast("double").alias(f) for f in features]), seed, "_at").checkpoint()
    size = rows.count()
    moved = [F.struct(F.pmod(F.col("_at") + 1 + F.pmod(F.xxhash64(F.lit(f), F.lit(seed)), F.lit(max(1, size - 1))), F.lit(max(1, size))).alias("_at"),
                      F.lit(f).alias("_name"), F.col(f).alias("_value")) for f in features]
    given = rows.select(F.inline(F.array(*moved))).groupBy("_at").agg(*[F.max(F.when(F.col("_name") == f, F.col("_value"))).alias(f"_new_{f}") for f in features])
    versions = [F.struct(F.lit(name).alias("feature"), *[F.col(f"_new_{f}" if f == name else f).alias(f) for f in features]) for name in [None, *features]]
    scored = predict(model, rows.join(given, "_at").select("_label", F.inline(F.array(*versions))))
    right = scored.groupBy("feature").agg(F.avg((F.col("_label") == F.col(PREDICTED)).cast("double")).alias("shuffled_accuracy"))
    base = right.where("feature is null").select(F.col("shuffled_accuracy").alias("accuracy"))
    out = right.where("feature is not null").join(F.broadcast(base)).withColumn("importance", F.col("accuracy") - F.col("shuffled_accuracy"))
    return out.select("feature", "accuracy", "shuffled_accuracy", "importance",
                      F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).alias("rank"))


def in_class_order(vec: Column, labels: Sequence[str], classes: Sequence[str] = CLASSES) -> Column:
    """Reorder a per-code array into a fixed class order (missing classes give NULL)."""
    pos = {name: i for i, name in enumerate(labels)}
    return F.array(*[vec[pos[c]] if c in pos else F.lit(None).cast("double") for c in classes])


def metric_rows(pred: DataFrame, label: str = "class", predicted: str = PREDICTED) -> DataFrame:
    """accuracy and support-weighted precision, recall and F1 as (metric, value) rows."""
    conf = confusion(pred, label, predicted)
    overall = E.overall_metrics(E.per_class_metrics(conf), conf)
    return overall.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")])))


def confusion(pred: DataFrame, label: str = "class", predicted: str = PREDICTED,
              classes: Sequence[str] = CLASSES) -> DataFrame:
    """Full confusion counts over the known classes, in the evaluation layout (one model)."""
    decoded = pred.select(F.lit("model").alias(E.KEY), F.col(label).alias("true_class"),
                          F.col(predicted).alias("predicted_class"))
    names = pred.sparkSession.createDataFrame([("model", c) for c in classes], [E.KEY, "class_name"])
    return E.confusion_matrix(decoded, names)


def class_scores(pred: DataFrame, labels: Sequence[str], label: str = "class",
                 score_col: str = "probability") -> DataFrame:
    """One row per scored row and class: that class's score and a truth flag, for ROC."""
    x = pred.select(F.col(label).alias("_truth"), F.posexplode(score_col).alias("_pos", "score"))
    names = F.array(*[F.lit(n) for n in labels])
    return x.select(F.lit("model").alias(E.KEY), names[F.col("_pos")].alias("class_name"), "score",
                    (F.col("_truth") == names[F.col("_pos")]).cast("int").alias("is_true"))


def cross_validate(train: DataFrame, pipeline: Pipeline, grid, folds: int = 3, seed: int = 42,
                   parallelism: int = 4):
    """k-fold cross-validation by weighted F1 with folds fixed by a row hash; the best candidate
    is refitted on all training rows.  Returns the fitted ``CrossValidatorModel``."""
    fold = F.pmod(F.xxhash64(*[F.col(c) for c in train.columns], F.lit(seed)), F.lit(folds)).cast("int")
    evaluator = MulticlassClassificationEvaluator(labelCol=LABEL_INDEX, predictionCol="prediction", metricName="f1")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        foldCol="_fold", parallelism=parallelism, seed=seed)
    with training_rows(train.withColumn("_fold", fold)) as rows:
        return cv.fit(rows)


def hidden_layer_grid(classifier: MultilayerPerceptronClassifier, n_features: int, layouts, n_classes: int = 3):
    """Parameter maps for the given hidden-layer layouts."""
    return ParamGridBuilder().addGrid(
        classifier.layers, [[n_features, *h, n_classes] for h in layouts]).build()


def save_model(model: PipelineModel, path: str) -> None:
    """Write a fitted pipeline, replacing any earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Read a saved pipeline."""
    return PipelineModel.load(path)
