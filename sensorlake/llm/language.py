"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows, forwards and backwards at once, and gives
every byte position a probability for each language.  A document's language is
the one with the highest mean probability over all its positions.  Training is
backpropagation through time, in numpy, on a bounded number of passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 8
# Bytes that the network reads from a fresh state; a window's two directions see all of it.
WINDOW = 96
WINDOWS_AT_ONCE = 2048
# Texts per language, and passages per text, that the network is trained on.
TEXTS = 500
PASSAGES = 3
UNKNOWN = "und"

# Letters keep their bytes; everything else in ASCII reads as a space.
_READ = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

Weights = dict[str, np.ndarray]


def readable(text: str | None) -> bytes:
    """The bytes the network reads: lower-cased UTF-8 with all ASCII but letters as spaces."""
    return (text or "").lower().encode().translate(_READ)


def new_weights(languages: int, hidden: int = HIDDEN, seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    made = {"out": rng.normal(0, 0.2, (2 * hidden, languages)), "bias": np.zeros(languages)}
    for way in "fb":
        made[f"in_{way}"] = rng.normal(0, 0.3, (256, 3 * hidden))
        made[f"rec_{way}"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
    return {k: v.astype(np.float32) for k, v in made.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _states(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (steps, windows, hidden) of one direction; ``keep`` collects what backpropagation needs."""
    steps, rows = codes.shape
    hidden = recurrent.shape[0]
    # The candidate is a tanh, computed as a stretched sigmoid: its inputs count double.
    state, states = np.zeros((rows, hidden), np.float32), np.empty((steps, rows, hidden), np.float32)
    for t in range(steps):
        taken = inputs[codes[t]]
        back = state @ recurrent
        gates = _sigmoid(taken[:, : 2 * hidden] + back[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        candidate = _sigmoid(2 * (taken[:, 2 * hidden:] + reset * back[:, 2 * hidden:]))
        candidate *= 2
        candidate -= 1
        new = candidate + update * (state - candidate)
        if keep is not None:
            keep.append((state, update, reset, candidate, back[:, 2 * hidden:]))
        state = states[t] = new
    return states


def position_probabilities(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Probabilities (steps, windows, languages) of every byte of the windows ``codes`` (steps, windows)."""
    ahead = _states(codes, weights["in_f"], weights["rec_f"])
    behind = _states(codes[::-1], weights["in_b"], weights["rec_b"])[::-1]
    hidden = ahead.shape[2]
    out = ahead @ weights["out"][:hidden] + behind @ weights["out"][hidden:] + weights["bias"]
    np.exp(np.clip(out, -30, 30, out=out), out=out)
    out /= out.sum(axis=2, keepdims=True)
    return out


def gradients(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean loss per position and its gradients, by backpropagation through time."""
    hidden, kept = weights["rec_f"].shape[0], {"f": [], "b": []}
    ahead = _states(codes, weights["in_f"], weights["rec_f"], kept["f"])
    behind = _states(codes[::-1], weights["in_b"], weights["rec_b"], kept["b"])[::-1]
    both = np.concatenate([ahead, behind], axis=2)
    out = both @ weights["out"] + weights["bias"]
    out = np.exp(out - out.max(axis=2, keepdims=True))
    out /= out.sum(axis=2, keepdims=True)
    steps, rows = codes.shape
    loss = -np.log(out[:, np.arange(rows), labels] + 1e-9).mean()
    out[:, np.arange(rows), labels] -= 1
    out /= steps * rows
    found = {"out": np.einsum("trh,trk->hk", both, out), "bias": out.sum(axis=(0, 1))}
    into = out @ weights["out"].T
    for way, part, order in (("f", into[:, :, :hidden], codes), ("b", into[::-1, :, hidden:], codes[::-1])):
        recurrent = weights[f"rec_{way}"]
        inputs, rec, later = np.zeros_like(weights[f"in_{way}"]), np.zeros_like(recurrent), np.zeros((rows, hidden), np.float32)
        for t in range(steps - 1, -1, -1):
            state, update, reset, candidate, back = kept[way][t]
            later = later + part[t]
            d_candidate = later * (1 - update) * (1 - candidate ** 2)
            d_update = later * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * back * reset * (1 - reset)
            taken = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            through = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            np.add.at(inputs, order[t], taken)
            rec += state.T @ through
            later = later * update + through @ recurrent.T
        found[f"in_{way}"], found[f"rec_{way}"] = inputs, rec
    return float(loss), found


def fit(codes: np.ndarray, labels: np.ndarray, languages: int, steps: int = 400, batch: int = 128, rate: float = 0.02) -> Weights:
    """Weights trained on windows ``codes`` (steps, windows) with one language number each, by Adam."""
    weights, rng = new_weights(languages), np.random.default_rng(1)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(labels), batch)
        _, slopes = gradients(weights, codes[:, chosen], labels[chosen])
        for k, g in slopes.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            now = rate * (1 - step / (steps + 1))
            weights[k] -= (now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return weights


def train_language(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TEXTS) -> tuple[list[str], Weights]:
    """Learned languages and weights from ``labelled`` (text, lang); rows without a language or letters are left out.

    About ``texts`` texts of each language, and up to ``PASSAGES`` passages of
    each, reach the training.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], {}
    part = F.coalesce(*(F.when(F.col("lang") == n, F.lit(texts / sizes[n])) for n in names))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    starts = F.array(*(F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.char_length("text") - WINDOW, F.lit(1))).cast("int") + 1
                       for i in range(PASSAGES)))
    passages = labelled.where(draw < part).select("lang", F.explode(starts).alias("start"), "text").select(
        "lang", F.substring("text", F.col("start"), F.lit(WINDOW)).alias("text")).toArrow()
    rows = [(readable(t)[:WINDOW].ljust(WINDOW), names.index(n)) for t, n in zip(passages["text"].to_pylist(), passages["lang"].to_pylist())]
    rows = sorted(r for r in rows if r[0].strip())
    codes = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(-1, WINDOW).T
    return names, fit(codes, np.array([r[1] for r in rows]), len(names))


def text_probabilities(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all positions of each text."""
    per_text = np.array([-(-len(t) // WINDOW) for t in texts])
    codes = np.frombuffer(b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, per_text)), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), per_text)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    length = np.array([len(t) for t in texts])[owner] - place * WINDOW
    total = np.zeros((len(texts), len(weights["bias"])))
    for at in range(0, len(codes), WINDOWS_AT_ONCE):
        part = slice(at, at + WINDOWS_AT_ONCE)
        found = position_probabilities(weights, np.ascontiguousarray(codes[part].T))
        found[np.arange(WINDOW)[:, None] >= length[part]] = 0
        np.add.at(total, owner[part], found.sum(axis=0))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def languages(docs: DataFrame, names: list[str], weights: Weights, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (string) and ``score`` (double, its mean probability) for every whole text.

    A NULL text or one without letters is ``und`` with score 0, and so is
    every text if nothing was learned.  Repeated rows stay; input columns
    named ``lang_pred`` or ``score`` are replaced; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast((names, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = sent.value
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            lettered = [i for i, t in enumerate(texts) if names and any(map(str.isalpha, t))]
            found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if lettered:
                shares = text_probabilities(weights, [readable(texts[i]) for i in lettered])
                for i, best, share in zip(lettered, shares.argmax(axis=1).tolist(), shares.max(axis=1).tolist()):
                    found[i], scores[i] = names[best], min(share, 1.0)
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["others", "lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("others"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(run, rows.select("others").schema.add("lang_pred", "string").add("score", "double"))
    return out.select(*(F.col("others")[c].alias(c) for c in kept), "lang_pred", "score")
