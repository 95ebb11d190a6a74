"""Repeated passages: content-defined chunk starts, verified and extended on the texts.

A rolling hash over word hashes picks chunk starts by content, so the same passage gets the
same starts wherever it stands, also in the middle of a line.  Chunks found in several
documents are compared word by word with their first document and grown to the full
passage; what later documents share beyond the first one's words is found by its own runs.
Every copy but the first one is cut out.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.arrow import map_slices
from skysift.llm.filters import key_filter
from skysift.llm.near_duplicates import first_shingles
from skysift.llm.words import shingles, text_codes, word_codes, word_starts
from skysift.session import saved, shared_dir

CHUNK_WORDS = 24
WINDOW = 26
REACH = CHUNK_WORDS + WINDOW
SIMILAR = 0.8  # Jaccard similarity from which documents are near copies
COPY_ORDERS = 64
COPY_SHARE = 0.7  # of these orders in which near copies agree, less two standard deviations
RANGE = ("first", "last", "place")


def _sliding(x: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``size`` neighbours."""
    held = 1
    while held * 2 <= size:
        x = best(x[:-held], x[held:])
        held *= 2
    return best(x[:len(x) - size + held], x[size - held:]) if held < size else x


def chunk_starts(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, position, hash) of the smallest rolling hash in every window of ``WINDOW`` positions.

    ``bounds`` tells where each text begins and ends among ``codes``.  Any run of
    CHUNK_WORDS + WINDOW - 1 words holds a start that depends on the run alone; a text with
    fewer positions has one start.  Where words repeat on and on, one of the equal starts in a
    window is enough.
    """
    if len(codes) < CHUNK_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolling = shingles(codes, CHUNK_WORDS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = [bounds[t] + rolling[bounds[t]:bounds[t] + n].argmin()[None]
          for t, n in enumerate(np.diff(bounds) - CHUNK_WORDS + 1) if 0 < n < WINDOW]
    if len(rolling) >= WINDOW:
        least = _sliding(rolling, WINDOW, np.minimum)
        last = np.arange(len(least)) + WINDOW + CHUNK_WORDS - 2
        least[text[:len(least)] != text[last]] = 0
        edge = np.zeros(WINDOW - 1, np.uint64)
        at.append(np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), WINDOW, np.maximum) == rolling))
    at = np.sort(np.concatenate(at)) if at else np.zeros(0, np.int64)
    fresh = np.ones(len(at), bool)
    fresh[1:] = (rolling[at[1:]] != rolling[at[:-1]]) | (at[1:] - at[:-1] >= WINDOW) | (text[at[1:]] != text[at[:-1]])
    run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
    step = (at - at[run]) // WINDOW
    fresh[1:] |= step[1:] != step[:-1]
    at = at[fresh]
    return text[at], at - bounds[text[at]], rolling[at]


def _chunks(docs: DataFrame) -> DataFrame:
    """(hash, doc, version, pos) of every chunk start."""
    names = ["hash", "doc", "version", "pos"]

    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                text, pos, hashes = chunk_starts(*text_codes(part.column(2).to_pylist()))
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part.column(0).take(rows),
                                                  part.column(1).take(rows), pa.array(pos.astype(np.int32))], names)

    return docs.mapInArrow(scan, "hash long, doc long, version long, pos int")


def _agreeing(a: bytes, b: bytes) -> int:
    """Number of words, parted by single spaces, in which two texts agree from the start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        low = high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    whole = low > 0 and a[low:low + 1] in (b"", b" ") and b[low:low + 1] in (b"", b" ")
    return a.count(b" ", 0, low) + whole


def _likeness(text: str) -> bytes:
    return first_shingles(shingles(word_codes(text.lower())), COPY_ORDERS).tobytes()


def _near_copies(a: bytes, b: bytes) -> bool:
    return (np.frombuffer(a, np.int32) == np.frombuffer(b, np.int32)).mean() >= COPY_SHARE


def _ranges_to_cut(texts: DataFrame, found: DataFrame, least_words: int) -> DataFrame:
    """The ranges of ``found`` without those that near copies share with their originals.

    A document is a near copy if, with all other cuts made, its similarity to a likely original
    is at least ``SIMILAR``.  A document that is none is cut, which can part others from it;
    those are compared again, until no more are cut.
    """
    row, original = ["doc", "version"], ["holder", "holder_version"]
    ranges = found.where("holder is null").select(*row, *RANGE)
    shared = found.where("holder is not null")
    pairs = shared.select(*row, *original).distinct().transform(saved)
    compared = pairs
    cut = None
    while not compared.isEmpty():
        rows = compared.select(*row).union(compared.select(*original)).distinct().transform(saved)
        held = texts.where(key_filter(rows, *row)(*row)).join(rows, row, "left_semi").dropDuplicates(row)
        places = ranges.join(rows, row, "left_semi").groupBy(*row).agg(F.collect_set(F.struct(*RANGE)).alias("ranges"))

        def spell(docs, versions, texts, ranges):
            return [(d, v, np.unique((shingles(word_codes(_cut(t, r, least_words).lower())) >> np.uint64(32)).astype(np.uint32)).tobytes())
                    for d, v, t, r in zip(docs, versions, texts, ranges, strict=True)]

        sets = map_slices(held.join(places, row, "left").select(*row, "text", "ranges"), spell,
                          "doc long, version long, words binary", rows=64).transform(saved)

        def judge(docs, versions, words, words_0):
            out = []
            for d, v, a, b in zip(docs, versions, words, words_0, strict=True):
                a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
                common = len(np.intersect1d(a, b, assume_unique=True))
                out.append((d, v, common >= SIMILAR * (len(a) + len(b) - common)))
            return out

        both = compared.join(sets.toDF(*original, "words_0"), original).join(sets, row)
        judged = map_slices(both.select(*row, "words", "words_0"), judge, "doc long, version long, similar boolean", rows=64)
        fresh = judged.groupBy(*row).agg(F.max("similar").alias("similar")).where("not similar").select(*row).transform(saved)
        cut = fresh if cut is None else cut.union(fresh)
        ranges = ranges.union(shared.join(fresh, row, "left_semi").select(*row, *RANGE))
        parted = pairs.join(fresh.toDF(*original), original, "left_semi").select(*row).distinct().join(cut, row, "left_anti")
        compared = pairs.join(parted, row, "left_semi").transform(saved)
    return ranges


def _shared_beyond_first(texts: DataFrame, marks: DataFrame, found: DataFrame, least_words: int) -> DataFrame:
    """Further ranges like those of ``found``: runs around a chunk that its first holder lacks in part.

    Where ``found`` leaves a chunk in several documents, each run of ``least_words`` words
    that holds the chunk is looked up among them.  Runs are equal if the digests of their
    words are.  A likely near copy is never the one that keeps a run, as it may be removed.
    """
    row, original = ["doc", "version"], ["holder", "holder_version"]
    ranges = found.groupBy(*row).agg(F.collect_set(F.struct(*RANGE)).alias("ranges"),
                                     F.max(F.when(F.col("holder").isNotNull(), F.struct(*original))).alias("original"))

    def left(docs, versions, all_marks, all_ranges, originals):
        out = []
        for doc, version, marks_here, ranges_here, kept in zip(docs, versions, all_marks, all_ranges, originals, strict=True):
            cut = [] if ranges_here is None else long_ranges(ranges_here, least_words)
            holder = (kept["holder"], kept["holder_version"]) if kept else (None, None)
            out.extend((m["hash"], doc, version, m["pos"], *holder) for m in marks_here
                       if not any(first <= m["pos"] < last for first, last in cut))
        return out

    still = map_slices(marks.join(ranges, row, "left").select(*row, "marks", "ranges", "original"), left,
                       "hash long, doc long, version long, pos int, holder long, holder_version long", rows=1024).transform(saved)
    several = still.groupBy("hash").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("hash")
    places = still.join(several, "hash").groupBy(*row, *original).agg(F.collect_set("pos").alias("places")).transform(saved)

    def runs(docs, versions, holders, holder_versions, all_places, texts):
        out = []
        for doc, version, holder, holder_version, places_here, text in zip(docs, versions, holders, holder_versions, all_places, texts, strict=True):
            words = text.encode("utf-8", "surrogatepass").split()
            starts = {at for pos in places_here
                      for at in range(max(0, pos + CHUNK_WORDS - least_words), min(pos, len(words) - least_words) + 1)}
            out.extend((md5(b" ".join(words[at:at + least_words])).digest(), doc, version, at, holder, holder_version) for at in starts)
        return out

    held = texts.where(key_filter(places, *row)(*row)).dropDuplicates(row).join(places, row)
    spelt = map_slices(held.select(*row, *original, "places", "text"), runs,
                       "run binary, doc long, version long, first int, holder long, holder_version long", rows=64).transform(saved)
    owners = spelt.groupBy("run").agg(F.min(F.when(F.col("holder").isNull(), F.col("doc"))).alias("owner"),
                                      F.max("doc").alias("last_doc")).where("owner < last_doc")
    later = spelt.join(owners, "run").where("doc > owner")
    return later.select(*row, "first", (F.col("first") + least_words).alias("last"), F.lit(0).cast("long").alias("place"), *original)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spare_copies: bool = False,
                      least_words: int = 50) -> DataFrame:
    """(doc, version, first, last, place) word ranges that also stand in a document with a smaller id.

    ``version`` is the hash of the text, so that repeated ids keep apart.  Ranges may overlap;
    those of one ``place`` that do are pieces of one run.
    With ``spare_copies``, what a near copy shares with its original does not count; near copies
    are told by what is left of both once ranges of ``least_words`` words or more are cut.
    """
    shared_dir(docs.sparkSession)
    slim = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    chunks = _chunks(slim).persist()  # read twice
    owners = chunks.groupBy("hash").agg(F.min("doc").alias("owner"), F.max("doc").alias("last_doc")).where("owner < last_doc")
    marks = chunks.join(owners.select("hash", "owner"), "hash").groupBy("doc", "version").agg(
        F.sort_array(F.collect_list(F.struct("pos", "hash", "owner"))).alias("marks")).transform(saved)
    chunks.unpersist()
    concerned = slim.where(key_filter(marks, "doc", "version")("doc", "version"))

    def pieces(owned: bool) -> DataFrame:
        """The text around each repeated chunk that its document owns, or does not own.

        Copied chunks in a row from one owner share theirs.
        """
        def cut(ids, versions, texts, all_marks):
            out = []
            for doc, version, text, marks_here in zip(ids, versions, texts, all_marks, strict=True):
                words = text.encode("utf-8", "surrogatepass").split()
                likeness = _likeness(text) if spare_copies else b""
                copied = [] if owned else [(m["pos"], m["owner"]) for m in marks_here]
                near = {b: a for (a, x), (b, y) in zip(copied, copied[1:]) if x == y and b - a <= WINDOW}
                following = {a: b for b, a in near.items()}
                for m in marks_here:
                    pos = m["pos"]
                    before = b"" if pos in near else b" ".join(words[max(0, pos - REACH):pos])
                    after = b" ".join(words[pos:following[pos] + 1 if pos in following else pos + CHUNK_WORDS + REACH])
                    out.append((m["hash"], doc, version, pos, likeness, before, after))
            return out

        wanted = F.filter("marks", lambda m: (m["owner"] == F.col("doc")) == F.lit(owned))
        here = marks.select("doc", "version", wanted.alias("marks")).where(F.size("marks") > 0)
        return map_slices(concerned.join(here, ["doc", "version"]).select("doc", "version", "text", "marks"), cut,
                          "hash long, doc long, version long, pos int, likeness binary, before binary, after binary", rows=64)

    held = ("likeness", "before", "after", "pos", "doc", "version")
    first = pieces(True).groupBy("hash").agg(F.min(F.struct(*held)).alias("first"))
    first = first.select("hash", *[F.col("first")[c].alias("first_" + c) for c in held])
    pairs = pieces(False).join(first, "hash").drop("hash")

    def compare(*columns):
        out = []
        for doc, version, pos, likeness, before, after, likeness_0, before_0, after_0, pos_0, *holder in zip(*columns, strict=True):
            place = hash((*holder, pos - pos_0))  # equal for pieces of one run
            if not (spare_copies and _near_copies(likeness, likeness_0)):
                holder = None, None
            behind = _agreeing(after, after_0)
            ahead = _agreeing(before[::-1], before_0[::-1])
            if behind:
                out.append((doc, version, pos - ahead, pos + behind, place, *holder))
        return out

    found = map_slices(pairs, compare, "doc long, version long, first int, last int, place long, holder long, holder_version long", rows=1024)
    found = found.distinct().transform(saved)
    found = found.union(_shared_beyond_first(slim, marks, found, least_words))
    if spare_copies:
        return _ranges_to_cut(slim, found.transform(saved), least_words)
    return found.drop("holder", "holder_version")


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, with those that overlap made one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if merged and first < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def long_ranges(ranges: Iterable, least: int) -> list[tuple[int, int]]:
    """The merged ranges of all runs of ``least`` words or more.

    Pieces are put together by their place first, so short runs of several documents that
    lie side by side never count as a long one.
    """
    places: dict[int, list[tuple[int, int]]] = {}
    for r in ranges:
        places.setdefault(r["place"], []).append((r["first"], r["last"]))
    return merge_ranges(run for pieces in places.values() for run in merge_ranges(pieces) if run[1] - run[0] >= least)


def _cut(text: str, ranges: Iterable | None, least: int) -> str:
    """``text`` without the runs of ``least`` words or more among ``ranges``."""
    merged = [] if ranges is None else long_ranges(ranges, least)
    if not merged:
        return text
    starts = word_starts(text)
    kept, at = [], 0
    for first, last in merged:
        kept.append(text[at:starts[first]])
        at = starts[last] if last < len(starts) else len(text)
    return "".join([*kept, text[at:]]).strip()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                           spare_copies: bool = False) -> DataFrame:
    """All rows of ``docs`` with later copies of shared passages cut out of ``text_col``.

    A passage of ``least_words`` words or more stays in the document with the smallest id
    only.  NULL texts and rows without an id stay as they are; a text that is wholly a copy
    becomes empty.  Passages that repeat within one document only are left alone.  With
    ``spare_copies``, a document that copies another as a whole keeps what they share, for a
    later step that removes near copies as documents instead of leaving shreds of them.
    """
    ranges = repeated_passages(docs, id_col, text_col, spare_copies, least_words).groupBy("doc", "version").agg(
        F.collect_set(F.struct(*RANGE)).alias("_ranges")).transform(saved)
    doc, version = F.col(id_col).cast("long"), F.xxhash64(text_col)
    concerned = F.coalesce(key_filter(ranges, "doc", "version")(doc, version), F.lit(False))
    ranges = ranges.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "_ranges")
    joined = docs.where(concerned).join(ranges, (doc == F.col("_doc")) & (version == F.col("_version")), "left")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, *all_ranges: pd.Series) -> pd.Series:
        out = []
        for text, *columns in zip(texts, *all_ranges, strict=True):
            ranges = None if columns[0] is None else [dict(zip(RANGE, r)) for r in zip(*(c.tolist() for c in columns), strict=True)]
            out.append(_cut(text, ranges, least_words))
        return pd.Series(out, dtype=object)

    # Lists of numbers reach Python much faster than a list of rows.
    done = joined.withColumn(text_col, cut(text_col, *[F.col("_ranges")[c] for c in RANGE]))
    return docs.where(~concerned).union(done.select(docs.columns))
