"""What each document filter removes, in every order of the filters, kept up to date as files arrive.

Files are read as a stream.  For every document the filters it fails are noted as a bit mask, and
masks are counted per part of the corpus.  Whether a text repeats one with a smaller id can
change later: the state of each text remembers its smallest id so far, and when a smaller one arrives, the
counts of the earlier holder are taken back and entered again as those of a repeat.
"""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupStateTimeout

from skysift.sources.tables import read_table, stream_table

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, repeated text; bit 0 to 4 of a mask
REPEATED, GOOD, TOXIC = 16, 32, 64
WORD = r"[^\x20\x09-\x0D]+"
FIRST, LATER, NO_ID = 0, 1, 2
COMBINED = pa.schema({"text_key": pa.string(), "id": pa.int64(), "standing": pa.int32(), "part": pa.string(), "mask": pa.int32(), "n": pa.int64()})
STATE = "texts array<string>, ids array<long>, parts array<string>, masks array<int>, counts array<long>"
TEXTS_PER_GROUP = 32
COMBINED = pa.schema({"text_key": pa.string(), "id": pa.int64(), "standing": pa.int32(), "part": pa.string(), "mask": pa.int32(), "n": pa.int64()})
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 3 % of the characters
    are capitals A-Z; D: holds one of ``#$%&*|``.
    """
    words = F.regexp_count(text, F.lit(WORD))
    distinct = F.size(F.array_remove(F.array_distinct(F.split(text, r"[\x20\x09-\x0D]+")), ""))
    fails = [words < 200, distinct * 100 < words * 50, F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3, text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0)).cast("int")


def combined_copies(batches):
    """Copies of a text within a batch as few rows: how many hold its smallest id there, and how many a larger one."""
    for batch in batches:
        rows = batch.to_pandas()
        named = rows["known"]
        least = rows[named].groupby("text_key")["id"].transform("min")
        rows["standing"] = NO_ID
        rows.loc[named, "standing"] = (rows["id"][named] != least).astype("int64")
        rows.loc[named, "id"] = least
        counted = rows.groupby(["text_key", "id", "standing", "part", "mask"], sort=False, as_index=False).size()
        yield from pa.Table.from_pandas(counted.rename(columns={"size": "n"}), COMBINED, preserve_index=False).to_batches()


def update_texts(key, frames, state):
    """Changes to the counts of masks when documents with texts of one group arrive.

    The state lists, for each text of the group, the documents that hold its smallest id so far.
    """
    holders = {}
    if state.exists:
        for text, number, part, mask, n in zip(*state.get, strict=True):
            holders.setdefault(text, (number, []))[1].append((part, mask, n))
    changes = Counter()
    for rows in frames:
        for text, number, standing, part, mask, n in zip(*(rows[c].tolist() for c in COMBINED.names), strict=True):
            least, held = holders.get(text, (None, []))
            repeated = standing == LATER or (standing == FIRST and least is not None and number > least)
            changes[part, mask | (REPEATED if repeated else 0)] += n
            if standing == FIRST and not repeated:
                if number != least:
                    for old_part, old_mask, old in held:  # they repeat an earlier document now
                        changes[old_part, old_mask] -= old
                        changes[old_part, old_mask | REPEATED] += old
                    held = []
                holders[text] = number, [*held, (part, mask, n)]
    if holders:
        state.update(tuple(map(list, zip(*((t, i, *h) for t, (i, held) in holders.items() for h in held), strict=True))))
    yield pd.DataFrame([(p, m, n) for (p, m), n in changes.items() if n], columns=["part", "mask", "n"])


def count_masks(docs: DataFrame, labels: DataFrame, folder: str, groups: int, id_col: str = "doc_id", text_col: str = "text",
                part_col: str = "lang") -> DataFrame:
    """(part, mask, n): how many documents of the stream ``docs`` fail which filters.

    Reads all files there are, in micro-batches, and keeps its progress, the state of the texts and the
    counts in ``folder``; called again with the same folder it reads only new files.  A NULL
    text or part counts as empty; documents without an id are neither repeats nor repeated.  Texts are
    compared by their SHA-256.  Copies are combined before they are sent to the task that
    holds the text's state, so a text that fills much of the corpus costs that task little.

    The states of texts are kept in ``groups`` by their hash, a few dozen together, since each
    group costs a call; their number must stay the same for a folder.  They are held by the state store
    that the session names (``spark.sql.streaming.stateStore.providerClass``); RocksDB keeps them on disk.
    """
    spark = docs.sparkSession
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("flags"))
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.sha2(text, 256).alias("text_key"), F.coalesce(part_col, F.lit("")).alias("part"),
                       failed_filters(text).alias("mask")).join(known, "id", "left")
    rows = rows.select("text_key", F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNotNull().alias("known"), "part",
                       (F.col("mask") + F.coalesce("flags", F.lit(0))).alias("mask"))
    changes = (rows.mapInArrow(combined_copies, from_arrow_schema(COMBINED))
               .withColumn("text_group", F.pmod(F.xxhash64("text_key"), F.lit(groups))).groupBy("text_group")
               .applyInPandasWithState(update_texts, "part string, mask int, n long", STATE, "update", GroupStateTimeout.NoTimeout))

    def enter(batch: DataFrame, number: int) -> None:
        """Writing a batch again replaces it, so a restart counts nothing twice."""
        batch.groupBy("part", "mask").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counts/batch={number}")

    (changes.writeStream.foreachBatch(enter).outputMode("update").option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    counts = spark.read.schema("part string, mask int, n long").parquet(f"{folder}/counts")
    return counts.groupBy("part", "mask").agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(masks: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per part, zeros included.

    ``removed`` documents fail this filter and no earlier one, ``redundant`` ones an earlier one too,
    ``unique_fails`` this filter only.  ``shapley`` sums what the filter removes over all orders.
    """
    steps = [(order, step, 1 << FILTERS.index(order[step - 1]), sum(1 << FILTERS.index(f) for f in order[:step - 1]))
             for order in map("".join, permutations(FILTERS)) for step in range(1, len(order) + 1)]
    table = F.from_json(F.lit("[%s]" % ",".join('{"filter_order":"%s","step":%d,"own":%d,"earlier":%d}' % s for s in steps)),
                        "array<struct<filter_order:string,step:int,own:int,earlier:int>>")
    fails = F.col("mask").bitwiseAND(31)
    rows = masks.select("part", "mask", "n", F.inline(table))
    hit, before = fails.bitwiseAND(F.col("own")) != 0, fails.bitwiseAND(F.col("earlier")) != 0
    removed = hit & ~before
    orders = len(steps) // len(FILTERS)

    def total(condition: Column, weight: Column | None = None) -> Column:
        return F.sum(F.when(condition, F.col("n") if weight is None else F.col("n") * weight).otherwise(0)).cast("long")

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~hit & ~before).alias("kept"), total(removed).alias("removed"), total(hit & before).alias("redundant"),
        total(fails == F.col("own")).alias("unique_fails"),
        total(removed & (F.col("mask").bitwiseAND(GOOD) != 0)).alias("good_lost"),
        total(removed & (F.col("mask").bitwiseAND(TOXIC) != 0)).alias("toxic_lost"),
        total(hit, F.lit(orders) / F.bit_count(fails)).alias("shapley"))


def audit_filters(spark: SparkSession, data_dir: str, folder: str, batch_bytes: int = 1 << 38) -> DataFrame:
    """The filters' interaction over the ``documents`` of a data folder, read at most ``batch_bytes`` at a time."""
    docs = stream_table(spark, data_dir, "documents", maxBytesPerTrigger=batch_bytes)
    groups = 1 + read_table(spark, data_dir, "documents").count() // TEXTS_PER_GROUP
    return filter_orders(count_masks(docs, read_table(spark, data_dir, "labels"), folder, groups))
