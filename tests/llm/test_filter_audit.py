"""The filter audit against a plain restatement, with files that arrive one after the other."""

import re
import tempfile
from collections import Counter
from itertools import permutations

from skysift.llm.filter_audit import GOOD, REPEATED, TOXIC, count_masks, filter_orders

DOCS = "doc_id long, text string, lang string, mask int, n string"
LABELS = "doc_id long, quality int, toxic int"
# Made-up texts: short, repetitive, shouting, with symbols, none of these, empty.
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = ["few words", "go " * 300, LONG + " SHOUTING" * 9, LONG + " #tag", LONG, None, ""]


def plain_masks(docs, labels):
    texts = [(i, t or "", lang or "") for i, t, lang, *_ in docs]
    marks = {}
    for i, quality, toxic in labels:
        if i is None:
            continue
        marks[i] = marks.get(i, 0) | (GOOD if quality == 1 else 0) | (TOXIC if toxic == 1 else 0)
    out = Counter()
    for i, text, part in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 i is not None and any(t == text and j is not None and j < i for j, t, _ in texts)]
        out[part, sum(f << k for k, f in enumerate(fails)) + marks.get(i, 0)] += 1
    return out


def test_smaller_ids_that_arrive_later_take_counts_back(spark):
    folder = tempfile.mkdtemp(prefix="audit-")
    labels = [(1, 1, 0), (5, 1, 1), (9, 0, 1), (9, None, None), (12, 1, None), (None, 1, 1)]
    table, docs = spark.createDataFrame(labels, LABELS), []
    ids = [[12, 9, 14, 30, 9, 2 ** 60 + 1], [5, 20, None, 21, 2 ** 60], [1, 2, 33, None]]
    for number, part in enumerate(ids):
        rows = [(i, TEXTS[(k + shift) % len(TEXTS)], ("en", "de", None)[k % 3], 0, "x") for k, i in enumerate(part) for shift in (0, 1, 4)]
        docs += rows
        spark.createDataFrame(rows, DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/docs")
        if number == 1:
            continue  # two files at once
        stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/docs")
        masks = count_masks(stream, table, f"{folder}/state", 3)
        assert {(r["part"], r["mask"]): r["n"] for r in masks.collect()} == plain_masks(docs, labels)
    assert any(mask & REPEATED for _, mask in plain_masks(docs, labels))


def test_orders_match_filters_applied_one_by_one(spark):
    masks = [("en", m, m % 7 + 1) for m in range(128)] + [("", 0, 3)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_orders(spark.createDataFrame(masks, "part string, mask int, n long")).collect()}
    want, all_orders = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in ("en", ""):
            left = [(m, n) for p, m, n in masks if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                own = 1 << "ABCDE".index(name)
                out = [(m, n) for m, n in left if m & own]
                left = [(m, n) for m, n in left if not m & own]
                total = lambda rows, bits=127: sum(n for m, n in rows if m & bits or bits == 127)
                alone = total([(m, n) for p, m, n in masks if p == part and m % 32 == own])
                want[part, order, step] = (total(left), total(out), total([(m, n) for m, n in gone if m & own]), alone, total(out, GOOD), total(out, TOXIC))
                all_orders[part, name] += total(out)
                gone += out
    assert got == {k: (*v, all_orders[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="audit-")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/docs")
    masks = count_masks(spark.readStream.schema(DOCS).parquet(f"{folder}/docs"), spark.createDataFrame([], LABELS), f"{folder}/state", 3)
    assert filter_orders(masks).isEmpty()
