"""Packing documents into training sequences of a fixed size, with as few sequences as possible.

Documents become pieces of token ids.  How pieces share sequences depends on their lengths
alone, so the plan is made from the number of pieces of each length, a table whose size is
bounded by the capacity: pieces above a third of it are matched in pairs, the longest
first and each with the longest that still fits; shorter ones then go where the least room is
left.  Every piece finds its place in the plan by its number among those of its length.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysift.llm.arrow import map_slices
from skysift.session import saved, shared_dir

CAPACITY = 2048
LANES = 64  # parts in which pieces of one length are numbered
REMEMBERED = 1 << 23  # characters of the words whose ids a worker keeps at hand
MARKS = string.digits + string.punctuation


class Remembered(dict):
    """Works out what it lacks, once."""

    def __init__(self, work: Callable[[str], object]):
        self.work = work

    def __missing__(self, key: str):
        value = self[key] = self.work(key)
        return value


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Token ids of texts, put together from those of their words, each encoded once.

    Right for tokenizers that drop white space, never join text across it, change letters one by one, keep
    those of a word together and cut them from the ASCII digits and marks that end it.  So a word of letters goes straight
    to the tokenizer's model, which takes a fraction of the time of a whole encoding.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters, self.known, self.held = Remembered(self.letter), Remembered(self.encode), 0

    def letter(self, letter: str) -> str:
        """The letter as the model gets it, or nothing if it does not stay in one piece."""
        normalizer = self.tokenizer.normalizer
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter) if normalizer else letter)
        return pieces[0][0] if len(pieces) == 1 else ""

    def encode(self, word: str) -> bytes:
        self.held += len(word)
        if word.isalpha():
            letters = [self.letters[c] for c in word]
            if all(letters) and unicodedata.is_normalized("NFC", word):
                return _packed([t.id for t in self.model.tokenize("".join(letters))])
        elif (stem := word.rstrip(MARKS)) != word and stem.isalpha() and self.letters[stem[-1]]:
            return self.known[stem] + self.known[word[len(stem):]]
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def of(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers."""
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        return [b"".join(map(self.known.__getitem__, (t or "").replace("\n", " ").split(" "))) for t in texts]


_loaded: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                 end: int = 0) -> DataFrame:
    """(doc, piece, start, tokens): each document's ids and an ``end`` id, cut only if longer than ``capacity``.

    ``tokens`` holds unsigned 32-bit little-endian ids.  A NULL text counts as empty, so every document
    has at least one piece.  Other columns are ignored.  ``tokenizer`` is a file that all
    machines can read, see ``WordIds``.
    """
    def cut(ids, texts):
        words = _loaded.get(tokenizer) or _loaded.setdefault(tokenizer, WordIds(tokenizer))
        out = []
        for doc, tokens in zip(ids, words.of(texts), strict=True):
            tokens += end.to_bytes(4, "little")
            out += [(doc, i, s, tokens[4 * s:4 * (s + capacity)]) for i, s in enumerate(range(0, len(tokens) // 4, capacity))]
        return out

    return map_slices(docs.select(F.col(id_col).cast("long"), text_col), cut, "doc long, piece int, start long, tokens binary", 64)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces go, longest first: rows (number of first piece, length, per sequence, first sequence, offset).

    A row places consecutive pieces of one length: ``per sequence`` of them in a row in each
    sequence, from ``offset`` on.  Sequences that look alike are handled together, so the work
    grows with the capacity, not with the pieces.
    """
    open_at: dict[int, list[tuple[int, int]]] = {}  # room left: [(first sequence, how many)]
    plan, placed, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        most = 2 if 3 * length > capacity else capacity  # long pieces are matched in pairs
        rooms = iter(sorted(r for r in open_at if r >= length))
        while left:
            room = next(rooms, capacity)
            if room == capacity:  # no gap fits: new sequences
                groups = [(sequences, -(-left // min(most, capacity // length)))]
                sequences += groups[0][1]
            else:
                groups = open_at.pop(room)
            each = min(most, room // length)
            while groups and left:
                first, many = groups.pop()
                full = min(many, left // each)
                for start, number, per in ((first, full, each), (first + full, int(full < many and left > full * each), left - full * each)):
                    if number:
                        plan.append((placed, length, per, start, capacity - room))
                        placed, left = placed + number * per, left - number * per
                        open_at.setdefault(room - per * length, []).append((start, number))
                        many, first = many - number, start + number
                if many:
                    groups.append((first, many))
            if groups and room < capacity:
                open_at.setdefault(room, []).extend(groups)
    return np.array(plan, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc", "piece"), capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into as few sequences as the plan finds.

    Lengths lie between 1 and ``capacity``.  Pieces of one length are numbered in the given order within ``LANES``
    hashed parts, so a length that most of them share is spread over many tasks.
    """
    shared_dir(pieces.sparkSession)
    keys = [F.col(c) for c in order]
    held = pieces.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(LANES)).cast("int")).transform(saved)
    table = np.zeros((capacity + 1, LANES), np.int64)
    for r in held.groupBy(F.col(length).alias("length"), "_lane").count().collect():  # at most capacity x LANES rows
        table[r["length"], r["_lane"]] = r["count"]
    plan = plan_sequences({i: int(n) for i, n in enumerate(table.sum(1)) if n}, capacity)
    down = table[::-1].ravel()
    before = (np.cumsum(down) - down).reshape(table.shape)[::-1]  # pieces that come first, longest lengths leading

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, lane: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = before[length, lane] + number - 1
        first, size, per, sequence, offset = plan[np.searchsorted(plan[:, 0], at, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (at - first) // per, "offset": offset + (at - first) % per * size})

    number = F.row_number().over(Window.partitionBy(length, "_lane").orderBy(*keys))
    return held.withColumn("_number", number).withColumn("_place", place(length, "_lane", "_number")).select(*pieces.columns, "_place.*")


def packed_sequences(placed: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(sequence_id, tokens): the ids of each sequence in one run, as training reads them."""
    parts = F.array_sort(F.collect_list(F.struct("offset", tokens)))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_of, p: F.concat(all_of, p[tokens])).alias("tokens"))
