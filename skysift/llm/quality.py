"""Text quality from document statistics: kernel ridge by random features, then calibration.

Random Fourier features turn a Gaussian kernel over a dozen statistics of a text into a
linear model, so fitting needs only sums: every partition adds up its own normal equations.
Isotonic regression on rows kept out of the fit turns the ridge output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.columns import seeded_uniform
from skysift.llm.arrow import map_slices
from skysift.session import saved, shared_dir

STATISTICS = ("log_chars", "log_words", "word_length", "repeated_words", "distinct_words", "upper", "digits", "symbols",
              "sentence_marks", "non_ascii", "repeated_lines", "longest_word")
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS)
_HIGH = bytes(range(128, 256))


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text; all zero for NULL, empty and blank texts."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, chars = len(words), len(raw)

    def share(of: bytes) -> float:
        return (chars - len(raw.translate(None, of))) / chars

    lines = raw.split(b"\n")
    return [log1p(chars), log1p(n), log1p(chars / n), sum(map(eq, words, words[1:])) / n, log1p(len(set(words))) / log1p(n),
            share(_UPPER), share(_DIGITS), share(_SYMBOLS), share(_MARKS), share(_HIGH), 1 - len(set(lines)) / len(lines),
            log1p(max(map(len, words)))]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, stats) for every document, one scan without a shuffle."""
    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, text_col), lambda ids, texts: list(zip(ids, map(statistics, texts), strict=True)),
                      f"`{id_col}` {kind}, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.knots, self.levels)


def isotonic_levels(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means that fit ``sums / counts`` best (pooling adjacent violators)."""
    pools: list[list[float]] = []
    for s, c in zip(sums, counts, strict=True):
        pools.append([s, c, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            s2, c2, n2 = pools.pop()
            pools[-1] = [pools[-1][0] + s2, pools[-1][1] + c2, pools[-1][2] + n2]
    return np.concatenate([np.full(n, s / c) for s, c, n in pools])


def fit_quality(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                max_rows: int = 200_000, features: int = 256, width: float = 3.0, ridge: float = 1e-3,
                bins: int = 500, parts: int = 16, seed: int = 7) -> QualityModel | None:
    """Fit on at most about ``max_rows`` labelled rows, drawn by a seeded hash of the id.

    Four fifths of them fit the ridge, one fifth the calibration.  Rows without a label are
    left out; with no labelled row there is no model (None).
    """
    wanted = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("_y"))
    rate = min(1.0, max_rows / max(1, wanted.count()))
    wanted = wanted.where(seeded_uniform("quality sample", seed, id_col) < rate)
    rows = stats.join(wanted, id_col).select("stats", "_y", (seeded_uniform("quality fold", seed, id_col) < 0.2).alias("_cal"))
    shared_dir(stats.sparkSession)
    rows = rows.repartition(parts).transform(saved)
    k = len(STATISTICS)
    about = rows.agg(*[f(F.col("stats")[i]) for i in range(k) for f in (F.avg, F.stddev_pop)], F.count("*")).first()
    if not about[-1]:
        return None
    mean, scale = np.array(about[0:2 * k:2]), np.array(about[1:2 * k:2])
    random = np.random.default_rng(seed)
    blank = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / width, (k, features)),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def add_up(batches):
        import pyarrow as pa

        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                z = blank.features(np.array(batch.column(0).to_pylist()))
                total += z.T @ np.hstack([z, batch.column(1).to_numpy(zero_copy_only=False)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    total = np.zeros((features + 1, features + 2))
    for row in rows.where("not _cal").select("stats", "_y").mapInArrow(add_up, "sums binary").collect():
        total += np.frombuffer(row["sums"]).reshape(total.shape)
    penalty = np.eye(features + 1) * ridge * max(1.0, total[-1, -2])
    penalty[-1, -1] = 1e-9
    fitted = QualityModel(**{**blank.__dict__, "weights": np.linalg.solve(total[:, :-1] + penalty, total[:, -1])})

    def place(values, ys):
        at = np.clip(np.round((fitted.raw(np.array(values)) + 0.5) / 2 * bins), 0, bins)
        return list(zip(at.astype(int).tolist(), ys, strict=True))

    seen = map_slices(rows.where("_cal").select("stats", "_y"), place, "bin int, y double", rows=4096)
    seen = sorted(seen.groupBy("bin").agg(F.sum("y"), F.count("*").cast("double")).collect()) or [(bins, 1.0, 2.0)]
    at, sums, counts = np.array(seen, dtype=float).T
    return QualityModel(**{**fitted.__dict__, "knots": at / bins * 2 - 0.5, "levels": isotonic_levels(sums, counts)})


def score_quality(stats: DataFrame, model: QualityModel | None, id_col: str = "doc_id") -> DataFrame:
    """(id, score) with score in 0..1, higher for better texts; 0.5 throughout without a model."""
    if model is None:
        return stats.select(id_col, F.lit(0.5).alias("score"))
    kind = stats.schema[id_col].dataType.simpleString()
    return map_slices(stats.select(id_col, "stats"),
                      lambda ids, values: list(zip(ids, model.score(np.array(values)).tolist(), strict=True)),
                      f"`{id_col}` {kind}, score double", rows=4096)
