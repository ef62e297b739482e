"""Toxicity scores from a linear classifier over character n-grams.

The features are the distinct character n-grams of the lower-cased text, hashed.
Each is scaled by its naive Bayes log-count ratio: how much more often it occurs
in toxic than in other texts. A logistic regression on the scaled features is
trained on labelled texts, and every whole text is scored with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.workers import broadcast, id_and_text, map_batches

SIZES = (4, 5)                 # characters of an n-gram
BITS = 20                      # features are hashed to this many bits
MIXER = np.uint64(0x9E3779B97F4A7C15)


class Features:
    """The distinct hashed n-grams of one text at a time."""

    def __init__(self) -> None:
        self.seen = np.zeros(1 << BITS, bool)

    def of(self, text: str) -> np.ndarray:
        codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
        codes, grams = codes.astype(np.uint64), []
        for size in SIZES:
            gram = np.full(max(0, len(codes) - size + 1), size, np.uint64)
            for i in range(size):
                gram = gram * MIXER + codes[i:i + len(gram)]
            gram = (gram ^ (gram >> np.uint64(32))) * MIXER >> np.uint64(64 - BITS)
            grams.append(gram.astype(np.int64))
        found = np.concatenate(grams)
        if len(found) < 20_000:
            return np.unique(found)
        self.seen[found] = True
        distinct = np.flatnonzero(self.seen)
        self.seen[distinct] = False
        return distinct


@dataclass
class Model:
    """One weight per hashed n-gram, log-count ratio included, and the intercept."""

    weights: np.ndarray
    intercept: float

    def to_bytes(self) -> bytes:
        return np.append(self.weights, np.float32(self.intercept)).astype(np.float32).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Model:
        values = np.frombuffer(data, np.float32)
        return cls(values[:-1], float(values[-1]))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.intercept, -30, 30))))


def fit(features: list[np.ndarray], toxic: np.ndarray, *, smoothing: float = 10.0,
        penalty: float = 0.3, steps: int = 200) -> Model:
    """Train on the distinct n-grams of labelled texts.

    ``smoothing`` counts draw rare n-grams to a ratio of 1, ``penalty`` is the L2
    penalty. With one class only, or no texts, every score is the smoothed share
    of toxic texts.
    """
    toxic = toxic.astype(float)
    share = (toxic.sum() + 0.1) / (len(toxic) + 1)
    intercept = float(np.log(share / (1 - share)))
    weights = np.zeros(1 << BITS)
    if not 0 < toxic.sum() < len(toxic):
        return Model(weights.astype(np.float32), intercept)
    lengths = np.array([len(own) for own in features])
    used, column = np.unique(np.concatenate(features), return_inverse=True)
    row = np.repeat(np.arange(len(features)), lengths)
    present = np.bincount(column, minlength=len(used))
    in_toxic = np.bincount(column, toxic[row], len(used))
    ratio = np.log((in_toxic + smoothing * share) / toxic.sum()
                   / ((present - in_toxic + smoothing * (1 - share)) / (len(toxic) - toxic.sum())))
    # Accelerated gradient steps; the step length follows the largest scaled text.
    scale = np.bincount(row, ratio[column] ** 2, len(features)).mean()
    pace = 4 / (scale + 4 * penalty)
    now = ahead = np.zeros(len(used))
    bias = bias_ahead = intercept
    for step in range(1, steps + 1):
        margin = np.bincount(row, (ahead * ratio)[column], len(features)) + bias_ahead
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.bincount(column, error[row], len(used)) * ratio / len(toxic) + penalty * ahead / len(toxic)
        following, bias_following = ahead - pace * slope, bias_ahead - pace * error.mean()
        momentum = (step - 1) / (step + 2)
        ahead = following + momentum * (following - now)
        bias_ahead = bias_following + momentum * (bias_following - bias)
        now, bias = following, bias_following
    weights[used] = now * ratio
    margin = np.bincount(row, weights[used][column], len(features))
    return Model(weights.astype(np.float32), -boundary(margin, toxic))


def boundary(margin: np.ndarray, toxic: np.ndarray) -> float:
    """The margin that best parts both classes, halfway between its neighbours.

    Errors count by their share of the class. Toxic texts are rare, so the trained
    intercept alone would give them scores below one half.
    """
    order = np.argsort(margin)
    margin, toxic = margin[order], toxic[order]
    errors = np.cumsum(toxic / toxic.sum() - (1 - toxic) / (1 - toxic).sum())[:-1]
    gaps = np.where(np.isclose(errors, errors.min()), np.diff(margin), -1)
    best = int(gaps.argmax())
    return float((margin[best] + margin[best + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", *, rows: int = 2_000) -> Model:
    """Fit a model on a fixed sample of labelled texts.

    At most ``rows`` labels are taken, in the order of a hash of their id. The
    n-grams of their whole texts are found where the texts are; one task fits the
    model. Rows without a label are passed over.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "toxic").limit(rows))
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("text", "toxic")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            found = [features.of(text).astype(np.int32) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["grams", "toxic"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, toxic = [], []
        for batch in batches:
            found += [own.values.to_numpy() for own in batch.column(0)]
            toxic += batch.column(1).to_pylist()
        model = fit(found, np.array(toxic, int))
        yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()], pa.binary())], names=["model"])

    sample = map_batches(texts, grams, "grams array<int>, toxic int").repartition(1)
    models = sample.mapInArrow(fitted, "model binary").collect()
    return Model.from_bytes(models[0].model) if models else fit([], np.array([], int))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each whole text is toxic, from 0 to 1: (id, score).

    One row per input row, repeated rows included. A null or empty text gets the
    score of a text without n-grams.
    """
    shared = broadcast(docs.sparkSession, model.to_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, features = Model.from_bytes(shared.value), Features()
        for batch in batches:
            scores = [trained.score(features.of(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col), run, f"`{id_col}` {kind}, score double")


def keep_civil(docs: DataFrame, model: Model, text_col: str = "text", *, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns kept."""
    shared = broadcast(docs.sparkSession, model.to_bytes())
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, features = Model.from_bytes(shared.value), Features()
        for batch in batches:
            texts = batch.column(at).to_pylist()
            yield batch.filter(pa.array([trained.score(features.of(t or "")) < threshold for t in texts],
                                        pa.bool_()))

    return map_batches(docs, run, docs.schema)
