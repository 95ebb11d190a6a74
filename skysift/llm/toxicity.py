"""Toxicity grades from sparse word evidence, by cumulative-link ordinal regression.

Evidence is a word or a word beginning that flagged documents hold far more often than others;
beginnings catch inflected and compound forms.  One weight per piece of evidence is shared by
all grades; ordered thresholds cut the summed evidence into grades.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.columns import seeded_uniform
from skysift.llm.arrow import map_slices
from skysift.llm.words import shingles, word_codes
from skysift.session import saved, shared_dir

PREFIXES = (4, 5, 6)
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¡¿"


def word_evidence(token: str) -> list[str]:
    """The word in lower case without punctuation around it, and its beginnings, marked by ^."""
    word = token.lower().strip(_EDGES)
    return [word, *("^" + word[:n] for n in PREFIXES if len(word) >= n)] if word else []


class EvidenceOf(dict):
    """Token to numbers of known evidence, remembering a bounded number of tokens."""

    def __init__(self, number: dict[str, int]):
        self.number = number

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = tuple(self.number[e] for e in word_evidence(token) if e in self.number)
        if len(self) < 500_000:
            self[token] = found
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted({n for found in map(self.__getitem__, set((text or "").split())) if found for n in found})


@dataclass(frozen=True)
class ToxicityModel:
    evidence: dict[str, int]
    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, total: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... as columns."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - total[:, None], -30, 30)))


def fit_cumulative_link(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, width: int, l2: float = 0.1,
                        steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts that maximise the penalised likelihood (full-batch Adam).

    ``rows`` and ``cols`` list the non-zero cells of the 0/1 evidence matrix.
    """
    top, n = int(grades.max()), len(grades)
    theta = np.concatenate([np.zeros(width), np.arange(top) + 2.0])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, cuts = theta[:width], theta[width:]
        total = np.bincount(rows, w[cols], n)
        below = 1 / (1 + np.exp(np.clip(total[:, None] - cuts[None, :], -30, 30)))
        padded = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        low, high = padded[np.arange(n), grades], padded[np.arange(n), grades + 1]
        p = np.maximum(high - low, 1e-12)
        grad = np.zeros_like(theta)
        grad[:width] = np.bincount(cols, (1 - high - low)[rows], width) + l2 * w
        for k in range(top):
            slope = below[:, k] * (1 - below[:, k]) / p
            grad[width + k] = slope[grades == k + 1].sum() - slope[grades == k].sum()
        first = 0.9 * first + 0.1 * grad / n
        second = 0.999 * second + 0.001 * (grad / n) ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
        theta[width:] = np.maximum.accumulate(theta[width:] + np.arange(top) * 1e-3)
    return theta[:width], theta[width:]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "toxic",
                 max_docs: int = 12_000, max_evidence: int = 4096, levels: int = 3, seed: int = 11) -> ToxicityModel | None:
    """Fit on at most about ``max_docs`` labelled documents, drawn by a seeded hash of the id.

    Labels are grades 0, 1, 2, ...; where they only flag (0 and 1), the flagged documents are
    graded 1 to ``levels`` by how much distinct evidence they hold.  Evidence must appear in
    five texts that are no near copies of each other.  Returns None when nothing is flagged.
    """
    known = labels.where(F.col(grade_col).isNotNull()).select(id_col, F.col(grade_col).cast("int").alias("_grade"))
    rate = min(1.0, max_docs / max(1, known.count()))
    sample = known.where(seeded_uniform("toxicity sample", seed, id_col) < rate)
    shared_dir(docs.sparkSession)
    sample = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select("_grade", text_col)
    sample = sample.repartition(16).transform(saved)

    def spell(grades, texts):
        out = []
        for grade, text in zip(grades, texts, strict=True):
            tokens = (text or "").split()
            copy_key = int(min(shingles(word_codes(text)), default=0)) >> 1
            found = {e for token in set(tokens) for e in word_evidence(token)}
            out.append((copy_key, grade > 0, sorted(found)))
        return out

    spelled = map_slices(sample, spell, "copy_key long, flagged boolean, found array<string>")
    one_each = spelled.groupBy("copy_key", "flagged").agg(F.first("found").alias("found"))
    one_each = one_each.transform(saved)
    sizes = {r["flagged"]: r["n"] for r in one_each.groupBy("flagged").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True):
        return None
    counts = one_each.select("flagged", F.explode("found").alias("e")).groupBy("e").agg(
        F.count_if("flagged").alias("bad"), F.count_if(~F.col("flagged")).alias("good"))
    odds = (F.col("bad") / sizes[True]) / ((F.col("good") + 0.5) / (sizes.get(False, 0) + 1))
    chosen = counts.where((F.col("bad") >= 5) & (odds >= 8)).orderBy(F.desc(F.col("bad") * F.log(odds)), "e").limit(max_evidence)
    evidence = {r["e"]: n for n, r in enumerate(chosen.select("e").collect())}
    if not evidence:
        return None

    def number(grades, texts):
        known_evidence = EvidenceOf(evidence)
        return [(grade, known_evidence.of(text)) for grade, text in zip(grades, texts, strict=True)]

    seen = map_slices(sample, number, "grade int, found array<int>").collect()
    grades = np.array([r["grade"] for r in seen])
    held = np.array([len(r["found"]) for r in seen])
    if grades.max() == 1:
        steps = np.quantile(held[grades == 1], np.arange(1, levels) / levels)
        grades = np.where(grades == 1, 1 + np.searchsorted(steps, held, side="left"), 0)
    rows = np.repeat(np.arange(len(seen)), held)
    cols = np.array([n for r in seen for n in r["found"]], dtype=np.int64)
    weights, cuts = fit_cumulative_link(rows, cols, grades, len(evidence))
    return ToxicityModel(evidence, weights, cuts)


def toxicity_grade(model: ToxicityModel | None, text_col: str = "text") -> Column:
    """A struct (severity, p_toxic) for the text of each row.

    ``severity`` is the expected grade, ``p_toxic`` the chance of grade 1 or more.  NULL and
    empty texts hold no evidence; without a model everything is zero.
    """
    if model is None:
        return F.struct(F.lit(0.0).alias("severity"), F.lit(0.0).alias("p_toxic"))
    evidence = EvidenceOf(model.evidence)

    @F.pandas_udf("struct<severity:double,p_toxic:double>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chance = model.at_least(np.array([model.weights[evidence.of(text)].sum() for text in texts]))
        return pd.DataFrame({"severity": chance.sum(1), "p_toxic": chance[:, 0]})

    return grade(F.col(text_col).cast("string"))
