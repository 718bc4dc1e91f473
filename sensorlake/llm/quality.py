"""A text quality classifier: Naive Bayes support vectors over character n-grams.

Which n-grams a text holds is one indicator each.  The indicators are scaled
by how much more often good texts hold the n-gram than bad ones (the log ratio
of counts), and a linear model with hinge loss is fitted on them by dual
coordinate descent.  The counts cover every labelled text; the linear model
sees a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features: single bytes, pairs, and triples hashed to a fixed number of places.
TRIPLES = 1 << 17
FEATURES = 256 + (1 << 16) + TRIPLES
# Labelled texts that the linear model is fitted on, about half of them from each class.
FITTED_TEXTS = 6000


def features(text: bytes | None) -> np.ndarray:
    """Sorted numbers of the n-grams that the text holds.

    A word that repeats the one before it is read as a mark of its own, so
    that stuttering shows in the n-grams.
    """
    words = (text or b"").split(b" ")
    words = [w if w != before else b"\x01" for w, before in zip(words, [None, *words])]
    codes = np.frombuffer(b"\x02" + b" ".join(words) + b"\x03", np.uint8).astype(np.uint32)
    held = np.zeros(FEATURES, bool)
    held[codes] = True
    pairs = (codes[:-1] << 8) | codes[1:]
    held[256 + pairs] = True
    held[256 + (1 << 16) + ((((pairs[:-1] << 8) | codes[2:]) * np.uint32(2654435761)) >> np.uint32(15))] = True
    return np.flatnonzero(held).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature, and the line that turns a margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, held: np.ndarray) -> float:
        """How likely a text with these features is a good one, from 0 to 1."""
        margin = self.weights[held].sum(dtype=np.float64) / np.sqrt(max(len(held), 1))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Per feature, the log ratio of its share among good texts to its share among bad ones, over all rows (text binary, label int)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                counts[label][features(text.as_py())] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["feature", "bad", "good"])

    sums = labelled.mapInArrow(run, "feature long, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()  # at most FEATURES rows
    bad, good = np.ones(FEATURES), np.ones(FEATURES)
    at = sums["feature"].to_numpy()
    bad[at] += sums["bad"].to_numpy()
    good[at] += sums["good"].to_numpy()
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, penalty: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights per feature (ratios included) of a linear model with hinge loss, by dual coordinate descent."""
    scaled = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    squared = np.array([x @ x for x in scaled]) + 1e-12
    limits = np.where(signs > 0, penalty * len(signs) / max(1, 2 * (signs > 0).sum()), penalty * len(signs) / max(1, 2 * (signs < 0).sum()))
    weights, duals, rng = np.zeros(len(ratios)), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ scaled[i]) - 1
            new = min(max(duals[i] - slack / squared[i], 0.0), limits[i])
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * signs[i] * scaled[i]
                duals[i] = new
    return weights * ratios


def fit_probability(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton's method with a little damping."""
    line, points = np.array([1.0, 0.0]), np.column_stack([margins, np.ones(len(margins))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(points @ line, -30, 30)))
        slope = points.T @ (p - good) + 1e-2 * (line - [1.0, 0.0])
        line = line - np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + 1e-2 * np.eye(2), slope)
    return float(max(line[0], 1e-3)), float(line[1])


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", fitted_texts: int = FITTED_TEXTS) -> QualityModel:
    """Fit a model on ``labelled`` (text, label 1 for good and 0 for bad); rows with another or no label are left out.

    ``fitted_texts`` bounds the texts that the linear model is fitted on; a
    fifth of them only sets the probabilities.  Without texts of both classes
    every text scores the share of good ones (a half if there are none).
    """
    labelled = labelled.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label")
                               ).where("label in (0, 1)")
    sizes = dict(labelled.groupBy("label").count().collect())
    if len(sizes) < 2:
        return QualityModel(np.zeros(FEATURES), 1.0, 30.0 if sizes.get(1) else -30.0 if sizes.get(0) else 0.0)
    ratios = log_count_ratios(labelled)
    part = {k: min(1.0, fitted_texts / 2 / n) for k, n in sizes.items()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), batch["label"]], ["held", "label"])

    chosen = labelled.where(draw < F.when(F.col("label") == 1, part[1]).otherwise(part[0])).mapInArrow(run, "held binary, label int").toArrow()
    rows = [np.frombuffer(h.as_py(), np.uint32) for h in chosen["held"]]
    good = chosen["label"].to_numpy()
    order = np.random.default_rng(0).permutation(np.lexsort((good, [r.sum() for r in rows])))
    apart, fitted = order[: len(order) // 5], order[len(order) // 5:]
    weights = fit_hinge([rows[i] for i in fitted], np.where(good[fitted] == 1, 1, -1), ratios)
    model = QualityModel(weights, 1.0, 0.0)
    held_back = apart if len(apart) >= 20 else order
    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in held_back])
    return QualityModel(model.weights, *fit_probability(margins, good[held_back]))


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the model's score (double) of every whole text in ``score_col``.

    NULL texts score as empty ones; repeated rows stay; an input column named
    ``score_col`` is replaced; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.slope, model.offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = QualityModel(*sent.value)
        for batch in batches:
            scores = [own.score(features(t.as_py())) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(scores, pa.float64())], ["others", "score"])

    names = [c for c in docs.columns if c != score_col]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *names).alias("others"), F.col(text_col).cast("binary").alias("text"))
    scored = rows.mapInArrow(run, rows.select("others").schema.add("score", "double"))
    return scored.select(*(F.col("others")[c].alias(c) for c in names), F.col("score").alias(score_col))
