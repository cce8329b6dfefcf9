"""Quality scores from random-indexing word vectors and a small neural network.

Every word bucket has a fixed sparse random index vector.  Its word vector is the sum of the index
vectors of the words around it, so words used alike have similar vectors.  A document is the mean of
its word vectors.  A two-layer network maps that to a logit, and a temperature fitted on rows the
network did not train on turns it into a probability.

The model is fitted on at most `max_rows` labelled rows in expectation, chosen by a hash of the id.
Scoring reads every whole text.  Defined cases: null and empty texts are scored like any text, from
their zero vector; without labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import mix, slices, words

_U = np.uint64
BUCKET_BITS = 14
DIMENSIONS = 64
NONZEROS = 4
WINDOW = (-2, -1, 1, 2)
HIDDEN = 32
MAX_ROWS = 20_000
_FIT_TASKS = 8
_CHUNK = 1 << 16


@dataclass
class Model:
    """Word vectors, network weights and the temperature; without a network, a constant share."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...] | None
    temperature: float
    share: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.layers is None:
            return np.full(len(features), self.share)
        return 1 / (1 + np.exp(-np.clip(forward(self.layers, features)[1] / self.temperature, -40, 40)))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every bucket's index vector."""
    cells = np.arange((1 << BUCKET_BITS) * NONZEROS, dtype=_U).reshape(-1, NONZEROS)
    random = mix(cells + _U(99))
    return (random % _U(DIMENSIONS)).astype(np.int64), np.where(random >> _U(63), 1.0, -1.0)


def context_sums(bucket: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sums of the index vectors around each bucket's occurrences, within rows."""
    place, sign = index_vectors()
    size = (1 << BUCKET_BITS) * DIMENSIONS
    out = np.zeros(size)
    for shift in WINDOW:
        a, b = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
        together = row[a] == row[b]
        word, near = bucket[a][together], bucket[b][together]
        for k in range(NONZEROS):
            out += np.bincount(word * DIMENSIONS + place[near, k], sign[near, k], size)
    return out.reshape(-1, DIMENSIONS)


def pooled(vectors: np.ndarray, bucket: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row: the mean word vector and its length, the word count, and how words repeat.

    A mean forgets the order and variety of words.  So the share of words equal to the one before, and
    the number of different words against all of them, are features as well."""
    sums = np.zeros((len(bounds) - 1, DIMENSIONS), np.float32)
    for at in range(0, len(bucket), _CHUNK):
        cut = np.clip(bounds, at, at + _CHUNK) - at
        full = np.flatnonzero(np.diff(cut))
        sums[full] += np.add.reduceat(vectors[bucket[at : at + _CHUNK]], cut[:-1][full], axis=0)
    count = np.diff(bounds)[:, None]
    mean = sums / np.maximum(count, 1)
    row = np.repeat(np.arange(len(count)), count[:, 0])
    again = np.bincount(row[1:][(bucket[1:] == bucket[:-1]) & (row[1:] == row[:-1])], minlength=len(count))[:, None]
    keys = np.sort((row << BUCKET_BITS) | bucket)
    kinds = np.bincount(keys[np.r_[True, keys[1:] != keys[:-1]]] >> BUCKET_BITS if len(keys) else keys, minlength=len(count))
    variety = np.log1p(kinds[:, None]) - np.log1p(count)
    length = np.linalg.norm(mean, axis=1, keepdims=True)
    return np.hstack([mean, length, np.log1p(count) / 10, again / np.maximum(count, 1), variety]).astype(np.float32)


def _buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for piece in slices(column):
        found = words(piece, lower=False)
        yield piece.first, (found.hash >> _U(64 - BUCKET_BITS)).astype(np.int64), found.bounds, found.row


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << BUCKET_BITS, DIMENSIONS))
    for batch in batches:
        for _, bucket, _, row in _buckets(batch.column(0)):
            total += context_sums(bucket, row)
    yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()])], ["sums"])


def _features(vectors: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bucket, bounds, _ in _buckets(batch.column(0)):
                rows = [x.tobytes() for x in pooled(vectors, bucket, bounds)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(1).slice(first, len(rows))], ["features", "label"])

    return run


def forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden activations and logits; features are scaled by the mean and spread of the fitted rows."""
    w1, b1, w2, b2, centre, spread = layers
    hidden = np.tanh((x - centre) / spread @ w1 + b1)
    return hidden, hidden @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256) -> tuple[np.ndarray, ...]:
    """Adam on the log loss, with a light weight penalty."""
    random = np.random.default_rng(7)
    centre, spread = x.mean(0), x.std(0) + 1e-4
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    epochs = max(epochs, 2000 * batch // len(x) // 4)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), -(-len(x) // batch)):
            hidden, logit = forward((*weights, centre, spread), x[rows])
            error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [((x[rows] - centre) / spread).T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return (*weights, centre, spread)


def fit_temperature(logit: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss, from a fine grid."""
    grid = np.geomspace(0.25, 16, 61)
    losses = [np.logaddexp(0, np.where(y > 0, -logit, logit) / t).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Model:
    """Fit on docs (doc_id, text) joined with labels (doc_id, label 0 or 1)."""
    known = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    sample = frames.staged(sample, "labelled").coalesce(_FIT_TASKS)  # only after all tasks have read the documents
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    for row in sample.select("text").mapInArrow(_context, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row.sums, np.float32).reshape(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6
    rows = sample.mapInArrow(_features(vectors), "features binary, label int").toArrow()
    y = rows.column("label").to_numpy().astype(np.float64)
    if len(np.unique(y)) < 2:
        return Model(vectors, None, 1.0, float(y.mean()) if len(y) else 0.5)
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(len(y), -1)
    order = np.lexsort((*x.T[:3], y))  # the same rows in the same order, however tasks returned them
    x, y = x[order], y[order]
    held = np.arange(len(y)) % 5 == 4
    layers = train_network(x[~held], y[~held])
    temperature = fit_temperature(forward(layers, x[held])[1], y[held]) if held.any() else 1.0
    return Model(vectors, layers, temperature, float(y.mean()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add a score of 0 to 1 to every row of docs; docs needs a text column and keeps its others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            parts = [model.scores(pooled(model.vectors, b, bounds)) for _, b, bounds, _ in _buckets(column)]
            scores = pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))
            yield pa.RecordBatch.from_arrays([scores, *batch.columns[1:]], ["score", *batch.schema.names[1:]])

    kept = [c for c in docs.columns if c != "score"]
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.select(F.col("text").alias("_scored"), *kept).mapInArrow(run, ", ".join(["score double", *others]))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; rows whose id falls in the first of five folds are never learned from."""
    docs = frames.documents(spark, root).select("doc_id", "text")
    learned = frames.read_table(spark, root, "labels").where(frames.fold("doc_id", 5) != 0)
    model = fit(docs, learned.select("doc_id", F.col("quality").alias("label")))
    held_out = F.coalesce(frames.fold("doc_id", 5) == 0, F.lit(False))
    scored = score(docs.select("text", "doc_id", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
