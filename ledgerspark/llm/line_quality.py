"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line's evidence is its own
features and those of its neighbours; the chain ties neighbouring labels
together. Forward-backward gives each line's probability of being good, and
the mean over lines, weighted by their length, becomes the document's score
through a calibration curve. Features describe form only (repetition, case,
symbols, word lengths), never the language, source or id of a text.

The field is trained here, on a bounded sample of labelled documents; scoring
reads every line of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that training holds on the driver, and how many of their bytes.
TRAINING_DOCS = 6000
TRAINING_BYTES = 60_000_000
CHUNK_BYTES = 4_000_000  # texts scored together
GOOD = 0.7

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]~^_=\\+@", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | (np.arange(256) >= 97) & (np.arange(256) <= 122) | (np.arange(256) >= 128)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
_LOUD = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
_MIX = np.random.default_rng(7).integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes, and the lines of each text.

    An empty text is one empty line.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == 10)
    starts = np.append(0, ends[:-1] + 1)
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    lines = np.diff(np.append(0, np.searchsorted(ends, text_ends) + 1))

    def share(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[joined], starts, dtype=np.int64).astype(float)

    size = (ends - starts).astype(float)
    space = _SPACE[joined]
    letters = np.maximum(share(_LETTER), 1)
    first = ~space & np.append(True, space[:-1])
    begin = np.flatnonzero(first)
    line_of = np.searchsorted(ends, begin)
    words = np.bincount(line_of, minlength=len(ends)).astype(float)
    # A word's hash: its bytes times random numbers by position, summed.
    length = np.flatnonzero(~space & np.append(space[1:], True)) + 1 - begin
    at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    body = joined[~space].astype(np.uint64) + np.uint64(1)
    value = (np.add.reduceat(body * _MIX[at % 64], np.cumsum(length) - length)
             if len(begin) else np.zeros(0, np.uint64))
    same = np.zeros(len(begin), bool)
    same[1:] = (value[1:] == value[:-1]) & (line_of[1:] == line_of[:-1])
    # Words seen before in the line, and lines seen before in the text.
    seen = np.zeros(len(begin), bool)
    order = np.lexsort((value, line_of))
    seen[order[1:]] = ((value[order[1:]] == value[order[:-1]])
                       & (line_of[order[1:]] == line_of[order[:-1]]))
    text_of = np.repeat(np.arange(len(texts)), lines)
    whole = np.zeros(len(ends), np.uint64)
    np.add.at(whole, line_of, value * (np.arange(len(value)) - np.searchsorted(line_of, line_of)
                                       + 1).astype(np.uint64))
    order = np.lexsort((whole, text_of))
    again = np.zeros(len(ends), bool)
    again[order[1:]] = ((whole[order[1:]] == whole[order[:-1]])
                        & (text_of[order[1:]] == text_of[order[:-1]]) & (words[order[1:]] > 0))
    per_word = np.maximum(words, 1)
    total = np.maximum(size, 1)
    features = np.column_stack([
        np.ones(len(ends)), words == 0, words < 5, np.log1p(size) / 8,
        share(_UPPER) / letters, share(_UPPER) / letters > 0.5,
        np.minimum(share(_SYMBOLS) / per_word, 3), share(_SYMBOLS) / per_word > 0.2,
        np.minimum(share(_LOUD) / per_word, 3), share(_LOUD) / per_word > 0.3,
        share(_DIGIT) / total, np.minimum(letters / per_word, 30) / 10,
        np.bincount(line_of, same, len(ends)) / per_word,
        np.bincount(line_of, same, len(ends)) / per_word > 0.3,
        np.bincount(line_of, seen, len(ends)) / per_word, again,
    ]).astype(float)
    return features, total, lines


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after (zeros beyond the text)."""
    first = np.zeros(len(features), bool)
    first[np.cumsum(lines) - lines] = True
    last = np.zeros(len(features), bool)
    last[np.cumsum(lines) - 1] = True
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([features, before, after])


def forward_backward(scores: np.ndarray, tie: np.ndarray, lines: np.ndarray):
    """Marginals of two labels per line, each text's log partition, and pair expectations.

    ``scores`` are the labels' potentials by line, ``tie`` those of a pair of
    neighbouring labels. All texts advance one line at a time, together.
    """
    start = np.cumsum(lines) - lines
    order = np.argsort(-lines, kind="stable")
    start, sizes = start[order], lines[order]
    longest = int(sizes[0])
    alive = np.searchsorted(-sizes, -np.arange(longest), side="left")
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, longest):
        i = start[:alive[t]] + t
        forward[i] += np.logaddexp(forward[i - 1, :1] + tie[0], forward[i - 1, 1:] + tie[1])
    for t in range(longest - 1, 0, -1):
        i = start[:alive[t]] + t
        ahead = backward[i] + scores[i]
        backward[i - 1] = np.logaddexp(ahead[:, :1] + tie[:, 0], ahead[:, 1:] + tie[:, 1])
    ends = np.cumsum(lines) - 1
    total = np.logaddexp(forward[ends, 0], forward[ends, 1])
    by_line = np.repeat(total, lines)
    marginal = np.exp(forward + backward - by_line[:, None])
    later = np.ones(len(scores), bool)
    later[np.cumsum(lines) - lines] = False
    j = np.flatnonzero(later)
    pairs = np.exp(forward[j - 1][:, :, None] + tie[None] + (scores[j] + backward[j])[:, None, :]
                   - by_line[j][:, None, None])
    return marginal, total, pairs.sum(0)


@dataclass
class LineField:
    """Weights of a trained field and of its calibration curve."""

    weights: np.ndarray  # 2 x features
    tie: np.ndarray  # 2 x 2
    scale: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def raw(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean probability of a good line, as log odds."""
        features, size, lines = line_features(texts)
        x = with_neighbours(features, lines) / self.scale
        marginal, _, _ = forward_backward(x @ self.weights.T, self.tie, lines)
        starts = np.cumsum(lines) - lines
        good = np.add.reduceat(marginal[:, 1] * size, starts) / np.add.reduceat(size, starts)
        good = np.clip(good, 1e-6, 1 - 1e-6)
        return np.log(good / (1 - good))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] * self.raw(texts) + self.curve[1])))


def train(texts: list[bytes], good: np.ndarray, steps: int = 300,
          penalty: float = 3e-4) -> LineField:
    """Fit a field in which every line carries its document's label, then its curve.

    Each document counts once, however many lines it has. A fifth of the
    documents is set aside for the calibration curve.
    """
    good = np.asarray(good, dtype=np.int64)
    aside = np.arange(len(texts)) % 5 == 4
    used = [t for t, a in zip(texts, aside) if not a]
    features, _, lines = line_features(used)
    x = with_neighbours(features, lines)
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    x /= scale
    label = np.repeat(good[~aside], lines)
    weight = np.repeat(1 / lines, lines)[:, None] / len(lines)
    truth = np.eye(2)[label]
    params = np.zeros((2, x.shape[1] + 2))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    later = np.repeat(lines, lines) > 1
    for step in range(1, steps + 1):
        w, tie = params[:, :-2], params[:, -2:]
        marginal, _, pairs = forward_backward(x @ w.T, tie, lines)
        gradient = np.zeros_like(params)
        gradient[:, :-2] = ((marginal - truth) * weight).T @ x
        kept = np.bincount(good[~aside], np.maximum(lines - 1, 0), 2)
        gradient[:, -2:] = (pairs - np.diag(kept)) / max(later.sum(), 1)
        gradient += penalty * params
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    field = LineField(params[:, :-2].copy(), params[:, -2:].copy(), scale)
    held = [t for t, a in zip(texts, aside) if a] or texts
    field.curve = calibrate(field.raw(held), good[aside] if aside.any() else good)
    return field


def calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method; the slope is never negative."""
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30)))
        g = np.array([((p - good) * raw).sum() + 1e-2 * (a - 1), (p - good).sum() + 1e-2 * b])
        q = p * (1 - p)
        h = np.array([[(q * raw * raw).sum() + 1e-2, (q * raw).sum()],
                      [(q * raw).sum(), q.sum() + 1e-2]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(h, g), -1, 1)
        a = max(a, 0.05)
    return float(a), float(b)


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> DataFrame:
    """``text, good`` of at most ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
              .withColumn("place", F.xxhash64("doc_id"))
              .orderBy("place", "doc_id", "quality").limit(most))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("place", "doc_id", "quality", "text").limit(most)
            .select(F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"),
                    F.col("quality").alias("good")))


def learn(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS,
          most_bytes: int = TRAINING_BYTES) -> LineField:
    """Train on a bounded sample: a text that would take it past ``most_bytes`` is left out.

    Without labels of both kinds, every text scores one half.
    """
    texts, good, held = [], [], 0
    for row in training_sample(docs, labels, most).toLocalIterator():
        if held + len(row["text"]) > most_bytes:
            continue
        held += len(row["text"])
        texts.append(bytes(row["text"]))
        good.append(int(row["good"]))
    if len(set(good)) < 2:
        width = 3 * line_features([b""])[0].shape[1]
        return LineField(np.zeros((2, width)), np.zeros((2, 2)), np.ones(width), (0.0, 0.0))
    return train(texts, np.array(good))


def score_documents(docs: DataFrame, field: LineField, good: float = GOOD) -> DataFrame:
    """``doc_id, score, predicted`` for every document; a null text scores as an empty one."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            chunk = np.cumsum([len(t) for t in texts]) // CHUNK_BYTES
            edges = np.flatnonzero(np.diff(chunk, prepend=-1, append=-2))
            scores = [field.score(texts[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))],
                names=["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= good).cast("int")))
