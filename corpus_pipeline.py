"""Cleans a corpus and mixes it: five stages, each written as Parquet and read by the next.

Run it with ``run(spark, folder)``; the folder holds ``documents``, ``labels`` and
``benchmark`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.llm.decontamination import find_benchmark_text
from skysift.llm.mixing import mix_sources
from skysift.llm.near_duplicates import near_duplicate_classes
from skysift.llm.passages import drop_repeated_passages
from skysift.llm.toxicity import fit_toxicity, toxicity_grade
from skysift.session import job_dir
from skysift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; NULL and empty texts stay."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_grade(model)["p_toxic"] < 0.5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; passages that an earlier document holds are cut out.

    Copies of whole documents are left for the next stage, which removes them as such.
    """
    return drop_repeated_passages(docs, spare_copies=True)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, the one with the smallest id.

    Rows are told apart by id and text: those that repeat both are one document, those that
    repeat an id only are compared like any others.  Rows without an id stay.
    """
    version = "version"
    while version in docs.columns:
        version += "_"
    rows = docs.where("doc_id is not null").withColumn(version, F.xxhash64("text"))
    classes = near_duplicate_classes(rows, id_col=version).select(version, "class_id").distinct()
    ids = rows.groupBy(version).agg(F.min("doc_id").alias("doc_id"))
    first = ids.join(classes, version).groupBy("class_id").agg(F.min(F.struct("doc_id", version)).alias("first"))
    kept = rows.join(first.select("first.*"), ["doc_id", version], "left_semi").dropDuplicates(["doc_id", version])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; rows are told apart by their text, not their id."""
    texts = docs.select(F.md5("text").alias("key"), "text")
    leaks = find_benchmark_text(texts, read_table(spark, sf_dir, "benchmark"), id_col="key").select("key").distinct()
    return docs.join(leaks, F.md5(docs["text"]) == leaks["key"], "left_anti")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``, the words it takes of each.

    An earlier column of that name is replaced.
    """
    docs = docs.drop("taken")
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", words.alias("size"), F.array("source").alias("sources"))
    return mix_sources(sized).where("taken > 0").select("row.*", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made of the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
