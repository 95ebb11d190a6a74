"""Embedding classes against all pairs, and tool calls on a small made-up conversation."""

import json

import numpy as np

from skysift.llm.embeddings import audit_recall, embedding_classes
from skysift.llm.tool_calls import link_tool_calls

VECTORS = "vec_id long, embedding array<float>, label int, root long, kind string"


def test_embedding_links_match_all_pairs(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 16))
    x = np.concatenate([c + r.normal(size=(n, 16)) * 0.13 for c, n in zip(centres, r.integers(1, 60, 40), strict=True)]).astype(np.float32)
    x[5] = x[6]
    labels = r.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k), 1, "x") for i, (v, k) in enumerate(zip(x, labels, strict=True))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0]]
    rows += [(10_000 + i, v, 0, 1, "x") for i, v in enumerate(odd)] + [(10_100, x[5].tolist(), None, 1, "x")]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        new = np.minimum(root, np.where(linked, root[None, :], len(x)).min(1))
        if (new == root).all():
            break
        root = new
    classes = embedding_classes(spark.createDataFrame(rows, VECTORS)).cache()
    got = {c["vec_id"]: (c["n_links"], c["component_id"], c["kept"]) for c in classes.collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (linked[i].sum(), root[i], root[i] == i) for i in range(len(x)))
    assert all(got[i] == (0, i, True) for i in got if i >= 10_000)
    assert audit_recall(spark.createDataFrame(rows, VECTORS), classes, every=7) == 1.0
    assert embedding_classes(spark.createDataFrame([], VECTORS)).isEmpty()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = spark.createDataFrame([("add", "a", "integer", True), ("add", "b", "number", False)],
                                    "tool string, parameter string, type string, required boolean")
    calls = [
        (1, "x", 0, "add", '{"b": 1.5, "a": 1}', []),
        (1, "y", 2, "add", '{"a": 2}', ["x", "gone"]),
        (1, "z", 4, "add", '{"a": "2", "c": 1}', ["y", "x"]),
        (1, "p", 5, "add", "not json", None),
        (1, "q", 6, "add", '{"a": 1}', ["r"]),
        (1, "r", 7, "add", '{"a": 1}', ["q"]),
        (1, "u", 8, "nope", "{}", []),
        (1, "x", 9, "add", '{"a": 9}', []),
        (1, "v", 10, "add", '{"a": 1, "it\'s": 2, "]\\"$.": null}', []),
        (2, None, 0, "add", '{"a": 1}', []),
        (2, "w", 0, None, None, []),
    ]
    results = [(1, i, 1, "done " + i) for i in "xyzqru"] + [(3, "x", 1, "lost"), (1, "x", 3, "again")]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), schemas).collect()
    got = {(r["conv_id"], r["call_id"]): r for r in linked}
    assert {k: (r["step"], r["status"]) for k, r in got.items()} == {
        (1, "x"): (0, "ok"), (1, "y"): (1, "ok"), (1, "z"): (2, "invalid"), (1, "p"): (0, "invalid"), (1, "q"): (None, "cyclic"),
        (1, "r"): (None, "cyclic"), (1, "v"): (0, "invalid"), (1, "u"): (0, "invalid"), (2, "w"): (0, "invalid"), (3, "x"): (None, "orphan")}
    assert got[1, "z"]["errors"] == ["a is string, not integer", "unknown parameter c"]
    assert got[1, "v"]["errors"] == ["unknown parameter ]\"$.", "unknown parameter it's"]
    assert got[1, "p"]["errors"] == ["arguments are no JSON object"] and got[1, "u"]["errors"] == ["unknown tool"]
    assert got[1, "x"]["json"] == '{"arguments":{"a":1,"b":1.5},"id":"x","result":"done x","tool":"add"}'
    assert json.loads(got[1, "p"]["json"])["arguments"] == {"text": "not json"}
