"""Packed documents: exact round trips and the number of sequences, on small made-up texts."""

import os
import random
from bisect import bisect_left, insort
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skysift.llm.packing import WordIds, packed_sequences, place_pieces, plan_sequences, token_pieces

DOCS = "doc_id long, text string, length int, sequence_id string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(counts, capacity):
    """Sequences that best fit needs when it places one piece after the other, longest first."""
    rooms, used = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect_left(rooms, length)
            used += at == len(rooms)
            insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return used


@pytest.mark.parametrize("seed", range(40))
def test_plan_fills_sequences_without_gaps(seed):
    r = random.Random(seed)
    capacity = r.choice([1, 10, 50, 2048])
    counts = {}
    for _ in range(r.randint(1, 300)):
        length = min(capacity, 1 + int(r.expovariate(1 / (capacity * r.choice([0.05, 0.2, 0.6])))))
        counts[length] = counts.get(length, 0) + r.randint(1, 4)
    plan = plan_sequences(counts, capacity)
    ends, held = [*plan[1:, 0].tolist(), sum(counts.values())], {}
    for (first, length, per, sequence, offset), end in zip(plan.tolist(), ends, strict=True):
        for k in range(end - first):
            held.setdefault(sequence + k // per, []).append((offset + k % per * length, length))
    for parts in held.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    assert abs(len(held) - best_fit(counts, capacity)) <= 1


def test_sequences_hold_every_document_once(spark, vocabulary):
    r = random.Random(3)
    texts = [" ".join(r.choices(["sky", "Galaxy's", "über", "naïve\tstar", "12.5", "<|endoftext|>", "é\n", "漢字🙂", "A\x1cB c"], k=r.randint(0, 90))) for _ in range(60)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(100, None, 1, "x"), (101, "", 1, "x"), (101, "", 1, "x"), (None, " \n", 1, "x"), (102, "star " * 5000, 1, "x")]
    pieces = token_pieces(spark.createDataFrame(rows, DOCS), vocabulary, capacity=64)
    placed = place_pieces(pieces.withColumn("length", (F.octet_length("tokens") / 4).cast("int")), capacity=64).cache()
    encode = Tokenizer.from_file(vocabulary).encode
    want = sorted([*encode(t or "", add_special_tokens=False).ids, 0] for _, t, *_ in rows)
    docs, sequences = {}, {}
    for p in placed.collect():
        ids = np.frombuffer(p["tokens"], "<u4").tolist()
        assert len(ids) == p["length"] == 64 or len(ids) < 64
        docs.setdefault(p["doc"], []).append((p["piece"], ids))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], ids))
    assert sorted(docs.pop(101)) == [(0, [0]), (0, [0])]
    want.remove([0]), want.remove([0])
    assert sorted(sum((ids for _, ids in sorted(p)), []) for p in docs.values()) == want
    joined = {r["sequence_id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in packed_sequences(placed).collect()}
    assert joined == {s: sum((ids for _, ids in sorted(p)), []) for s, p in sequences.items()}
    assert all(len(ids) <= 64 for ids in joined.values())


def test_no_documents(spark, vocabulary):
    pieces = token_pieces(spark.createDataFrame([], DOCS), vocabulary)
    assert place_pieces(pieces.withColumn("length", F.octet_length("tokens"))).isEmpty()


def test_words_of_letters_skip_the_whole_encoding(vocabulary):
    words = WordIds(vocabulary)
    given, calls = words.tokenizer, []
    words.tokenizer = SimpleNamespace(normalizer=given.normalizer, pre_tokenizer=given.pre_tokenizer,
                                      encode=lambda text, **options: calls.append(text) or given.encode(text, **options))
    texts = ["Galaxy, galaxy. \u00dcber, nai\u0308ve \u0130. \u0130 x\u00b2. a\u226e a\u0338. \ud55c\uad6d\uc5b4, \u1112\u1161\u11ab.", "<|endoftext|>. don't. it's' 'tis! 12ab12 \u03a3\u0391\u03a3,"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.of(texts)] == [given.encode(t, add_special_tokens=False).ids for t in texts]
    assert not {"Galaxy,", "galaxy.", "\u00dcber,", "\u00dcber"} & set(calls)
