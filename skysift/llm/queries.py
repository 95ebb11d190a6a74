"""Jobs over the text, embedding and benchmark tables of a data folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.llm.credentials import BASE_KINDS, find_credentials, span_list
from skysift.llm.decontamination import find_benchmark_text
from skysift.llm.embeddings import embedding_classes
from skysift.llm.filter_audit import audit_filters
from skysift.llm.licences import scan_licences
from skysift.llm.mixing import mix_sources
from skysift.llm.near_duplicates import near_duplicate_classes
from skysift.llm.packing import place_pieces, token_pieces
from skysift.llm.passages import drop_repeated_passages
from skysift.llm.quality import document_statistics, fit_quality, score_quality
from skysift.llm.toxicity import fit_toxicity, toxicity_grade
from skysift.session import job_dir
from skysift.sources.tables import read_table

HOLD_OUT = 5  # one id in five takes no part in fitting
GOOD = 0.3  # quality scores from here on count as good


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts of the strong kinds, a digest of their places, all spans."""
    found = find_credentials(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(kinds=BASE_KINDS), 256).alias("base_sha256"),
                        span_list().alias("spans"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with passages cut out that an earlier document holds too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("chars"))
    return drop_repeated_passages(docs).select("doc_id", "text", (F.col("chars") - F.length("text")).alias("removed_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the place and the score."""
    return find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links at cosine 0.98 within its label, and the class they form."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; ids held out by their checksum take no part in fitting."""
    def held_out(id_col: str) -> Column:
        return F.coalesce(F.crc32(F.col(id_col).cast("string")) % HOLD_OUT == 0, F.lit(False))

    stats = document_statistics(read_table(spark, data_dir, "documents"))
    model = fit_quality(stats, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_quality(stats, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document so that every source meets its target."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = read_table(spark, data_dir, "documents").select("doc_id", size.alias("size"), F.array("source").alias("sources"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, chance of being toxic and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    graded = docs.select("doc_id", toxicity_grade(model).alias("grade"))
    return graded.select("doc_id", "grade.severity", "grade.p_toxic", (F.col("grade.p_toxic") >= 0.5).alias("toxic"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or whose notice it holds."""
    found = scan_licences(read_table(spark, data_dir, "documents"))
    starts = F.transform("places", lambda p: p["word"])
    named = F.transform("places", lambda p: p["label"])
    covered = F.transform("spans", lambda s: s["template"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"),
                        joined(F.concat(named, covered)).alias("labels"), score.alias("score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids.

    The vocabulary is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = token_pieces(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sized = pieces.select("doc", "piece", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"), F.crc32("tokens").alias("ids_crc32"))
    return place_pieces(sized).withColumnRenamed("doc", "doc_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per language."""
    return audit_filters(spark, data_dir, job_dir(spark, "filter-audit", fresh=True))
