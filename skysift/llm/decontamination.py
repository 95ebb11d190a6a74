"""Benchmark items inside training texts: shared word seeds, then local alignment.

A text becomes a candidate when it shares any run of four words with an item.  Smith-Waterman
alignment around the shared runs then scores how much of the item the text holds, edits and
paraphrases included.
"""

from __future__ import annotations

from itertools import repeat
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.llm.arrow import map_slices
from skysift.llm.licences import split_words
from skysift.llm.words import shingles, word_codes

SEED_WORDS = 4
MATCH, MISS, GAP = 2.0, -1.0, 1.0


def fold(text: str | None) -> list[bytes]:
    return split_words((text or "").lower())


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word-code arrays: its score and where it ends in ``text``."""
    fall = GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    best, end = 0.0, 0
    for word in item:
        fresh = np.maximum(row - GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(text == word, MATCH, MISS))
        row = np.maximum.accumulate(fresh + fall) - fall
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def place_item(item: np.ndarray, text: np.ndarray, starts: list[int], least: float) -> tuple[float, int, int]:
    """(score, first word, last word) of the item's best copy near any of the expected starts.

    The text around a start reaches as far as a copy that scores ``least`` can be stretched by
    added words.  Where it holds too few of the item's words for that score, it is not aligned.
    """
    pad = ceil(MATCH * len(item) * (1 - least) / GAP)
    best = (0.0, 0, 0)
    at = 0
    while at < len(starts):
        low = starts[at]
        while at + 1 < len(starts) and starts[at + 1] - low <= pad:
            at += 1
        lo, hi = max(0, low - pad), min(len(text), starts[at] + len(item) + pad)
        at += 1
        if np.isin(item, text[lo:hi]).sum() < least * len(item):
            continue
        score, end = align(item, text[lo:hi])
        if score > best[0]:
            back = align(item[::-1], text[lo:lo + end][::-1])[1]
            best = (score, lo + end - back, lo + end - 1)
    return best[0] / (MATCH * len(item)), best[1], best[2]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text: str = "text", least: float = 0.5, block_words: int = 200_000) -> DataFrame:
    """(id, item, score, first_word, last_word): texts that hold at least ``least`` of an item.

    ``score`` is the alignment score over that of a full copy; words are counted from 0 in lower
    case without punctuation.  Items of fewer than four words are too short to tell and
    match nothing, as do NULL and empty texts.  The benchmark is taken in blocks of about
    ``block_words`` words, each against all texts, so task memory is bounded whatever its size.
    """
    words = benchmark.agg(F.sum(F.size(F.split(F.coalesce(item_text, F.lit("")), " ")))).first()[0] or 0
    blocks = max(1, ceil(words / block_words))
    found = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64(item_col, item_text), F.lit(blocks)) == block)
        items = [(r[0], fold(r[1])) for r in part.select(item_col, item_text).distinct().collect()]
        hits = _hits_of_block(docs.select(id_col, text_col), [i for i in items if len(i[1]) >= SEED_WORDS],
                              benchmark.schema[item_col].dataType.simpleString(), least)
        found = hits if found is None else found.union(hits)
    return found


def _hits_of_block(docs: DataFrame, items: list[tuple], item_type: str, least: float) -> DataFrame:
    id_col = docs.columns[0]
    id_type = docs.schema[id_col].dataType.simpleString()
    coded = [(item, word_codes(b" ".join(words))) for item, words in items]
    vocabulary = {word: int(code) for (_, words), (_, codes) in zip(items, coded, strict=True) for word, code in zip(words, codes, strict=True)}
    own = [shingles(codes, SEED_WORDS).view(np.int64) for _, codes in coded]
    every = np.concatenate([np.zeros(0, np.int64), *own])
    order = np.argsort(every, kind="stable")
    seeds, first, times = np.unique(every[order], return_index=True, return_counts=True)
    item_at = np.repeat(np.arange(len(own)), [len(o) for o in own])[order]  # of each seed's places: the item
    inside = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(o)) for o in own)])[order]  # and the position in it

    def expected_starts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item number, where the item would start), sorted, for every seed that the text shares."""
        none = np.zeros(0, np.int64)
        if len(codes) < SEED_WORDS or not len(seeds):
            return none, none
        known_word = codes != 0
        full = known_word[SEED_WORDS - 1:].copy()
        for j in range(SEED_WORDS - 1):
            full &= known_word[j:len(codes) - SEED_WORDS + 1 + j]
        at = np.flatnonzero(full)
        if not len(at):
            return none, none
        values = shingles(codes, SEED_WORDS).view(np.int64)[at]
        seed = np.minimum(np.searchsorted(seeds, values), len(seeds) - 1)
        hit = seeds[seed] == values
        seed, at = seed[hit], at[hit]
        n = times[seed]
        place = np.arange(n.sum()) + np.repeat(first[seed] - np.cumsum(n) + n, n)
        pairs = np.unique(np.stack([item_at[place], np.repeat(at, n) - inside[place]]), axis=1)
        return pairs[0], pairs[1]

    def score(ids, texts):
        out = []
        for i, text in zip(ids, texts, strict=True):
            words = fold(text)
            codes = np.fromiter(map(vocabulary.get, words, repeat(0)), np.uint64, len(words))
            numbers, starts = expected_starts(codes)
            shared, begins = np.unique(numbers, return_index=True)
            for n, expected in zip(shared.tolist(), np.split(starts, begins[1:]), strict=False):
                share, first_word, last_word = place_item(coded[n][1], codes, expected.tolist(), least)
                if share >= least:
                    out.append((i, coded[n][0], share, first_word, last_word))
        return out

    return map_slices(docs, score, f"`{id_col}` {id_type}, item_id {item_type}, score double, first_word int, last_word int")
