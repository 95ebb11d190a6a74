"""Parquet tables of a catalogue folder, read under declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from skysift.schema import OBSERVATION_SCHEMA

MODEL_SCORES_SCHEMA = StructType([
    StructField("score_id", LongType()),
    StructField("spec_obj_ID", LongType()),
    StructField("model_tag", StringType()),
    StructField("label", DoubleType()),
    StructField("prediction", DoubleType()),
    StructField("probability", ArrayType(DoubleType())),
    StructField("raw_prediction", ArrayType(DoubleType())),
])

LABEL_DICTS_SCHEMA = StructType([
    StructField("model_tag", StringType()),
    StructField("label_index", IntegerType()),
    StructField("class_name", StringType()),
])

ROUTE_FIELDS_SCHEMA = StructType([
    StructField("route", StringType()),
    StructField("position", IntegerType()),
    StructField("field", StringType()),
])

# Broker record layout shared by the request and reply topics.
BROKER_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("timestampType", IntegerType()),
])

SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "label_dicts": LABEL_DICTS_SCHEMA,
    "route_fields": ROUTE_FIELDS_SCHEMA,
    "score_requests": BROKER_SCHEMA,
    "reply_log": BROKER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a catalogue folder, under its declared schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def label_dicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_dicts")


def route_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_fields")


def file_status(spark: SparkSession, path: str):
    """The full path and its file status, None where nothing is there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString(), fs.getFileStatus(hpath) if fs.exists(hpath) else None


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """The rows of one table as a stream over its files; ``options`` are those of the file source."""
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**options)
    status = file_status(spark, path)[1]
    if status is not None and status.isDirectory():
        return reader.parquet(path)
    # A single file: stream the folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def input_tag(spark: SparkSession, data_dir: str, table: str) -> str:
    """A short name for a table, so that outputs and checkpoints of different inputs keep apart.

    A table that is one file counts as new when the file is replaced; a folder keeps its
    name while files are added.
    """
    path, status = file_status(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    version = "" if status is None or status.isDirectory() else f"{status.getLen()}:{status.getModificationTime()}"
    return hashlib.sha1(f"{path}:{version}".encode()).hexdigest()[:12]
