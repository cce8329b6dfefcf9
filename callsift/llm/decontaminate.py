"""Find documents that contain benchmark passages, paraphrased ones included.

Latent semantic retrieval: benchmark items are cut into overlapping passages, weighted by TF-IDF with
document frequencies counted over the whole corpus, and reduced by a randomised singular value
decomposition whose products are summed over partitions.  Every document is scanned in windows of
the same width.  Windows whose cosine with a passage is high are candidates.  A candidate counts if
the longest common subsequence of words covers most of the item, or much of it with its answer, the
item's last words, in place.

Benchmarks are searched in batches of items, which bounds what tasks hold whatever their number.
Defined cases: null and empty texts and items match nothing; extra columns are ignored; items or
documents that share an id are matched on their own and reported once with the best values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import slices, words

WIDTH = 16
STRIDE = 8
RANK = 96
BATCH_ITEMS = 2000
KNOWN_SHARE = 0.25
COSINE = 0.5
SHARED, SHARED_WITH_ANSWER, ANSWER = 0.75, 0.55, 0.5
_SPARE = 10

Batches = Iterator[pa.RecordBatch]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per element of a."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    state = full
    for x in filter(places.__contains__, b):
        hit = state & places[x]
        state = ((state + hit) | (state - hit)) & full
    return len(a) - state.bit_count()


def window_starts(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, first word) of the windows over each row's words; the last one ends with the row."""
    counts = np.diff(bounds)
    pieces = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WIDTH) // STRIDE)), 0)
    row = np.repeat(np.arange(len(counts)), pieces)
    place = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRIDE
    return row, bounds[:-1][row] + np.minimum(place, np.maximum(counts[row] - WIDTH, 0))


@dataclass
class Space:
    """The latent space of some benchmark items."""

    terms: np.ndarray  # sorted word hashes
    weights: np.ndarray  # inverse document frequency of each term; the last is that of other words
    axes: np.ndarray  # term x rank; the last row is zero
    passages: np.ndarray  # unit vectors
    owner: np.ndarray  # item of each passage
    items: list[tuple[int, list[int]]]

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Unit latent vectors of windows of term numbers."""
        found = np.einsum("wt,wtd->wd", self.weights[terms].astype(np.float32), self.axes[terms])
        return found / (np.linalg.norm(found, axis=1, keepdims=True) + 1e-9)


def number_terms(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each word among the terms; len(terms) for other words."""
    at = np.searchsorted(terms, hashes)
    at[at == len(terms)] = 0
    return np.where(terms[at] == hashes, at, len(terms))


def windows(numbers: np.ndarray, first: np.ndarray, row: np.ndarray, bounds: np.ndarray, other: int) -> np.ndarray:
    """Term numbers in each window, padded with `other` after a short row's end."""
    at = first[:, None] + np.arange(WIDTH)
    inside = at < bounds[1:][row][:, None]
    return np.where(inside, numbers[np.minimum(at, len(numbers) - 1)], other)


def _document_frequency(terms: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        total = np.zeros(len(terms) + 1)
        for batch in batches:
            for piece in slices(batch.column(0)):
                found = words(piece)
                number = number_terms(terms, found.hash)
                known = number < len(terms)
                pairs = np.unique(found.row[known] * len(terms) + number[known])
                total[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
                total[-1] += piece.rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    return run


def _product(terms: np.ndarray, weights: np.ndarray, basis: np.ndarray, inner: bool) -> Callable[[Batches], Batches]:
    """Sums over the passages of a partition: A'A basis, or the Gram matrix of A basis if inner."""

    def run(batches: Batches) -> Batches:
        size = basis.shape[1] if inner else len(terms) + 1
        total = np.zeros((size, basis.shape[1]))
        for batch in batches:
            for piece in slices(batch.column(0), 200_000):
                numbers, row, first, bounds = _cut(terms, piece)
                if len(row):
                    seen = windows(numbers, first, row, bounds, len(terms))
                    weight = weights[seen]
                    reduced = np.einsum("wt,wtd->wd", weight, basis[seen])
                    if inner:
                        total += reduced.T @ reduced
                    else:
                        np.add.at(total, seen.ravel(), (weight[:, :, None] * reduced[:, None, :]).reshape(-1, basis.shape[1]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    return run


def _cut(terms: np.ndarray, piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    found = words(piece)
    row, first = window_starts(found.bounds)
    return number_terms(terms, found.hash), row, first, found.bounds


def decompose(items: DataFrame, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Right singular vectors of the passages' TF-IDF matrix, by two power steps from random ones."""
    rank = min(RANK + _SPARE, len(terms))
    basis = np.random.default_rng(17).normal(size=(len(terms) + 1, rank))
    for _ in range(3):
        basis[-1] = 0
        products = items.mapInArrow(_product(terms, weights, basis, inner=False), "sums binary")
        basis = np.linalg.qr(frames.sum_arrays(products, basis.size).reshape(basis.shape))[0]
    basis[-1] = 0
    products = items.mapInArrow(_product(terms, weights, basis, inner=True), "sums binary")
    vectors = np.linalg.eigh(frames.sum_arrays(products, rank * rank).reshape(rank, rank))[1][:, ::-1]
    return (basis @ vectors[:, :RANK]).astype(np.float32)


def fit_space(texts: DataFrame, items: DataFrame) -> Space | None:
    """Latent space of items (item_id, text), with document frequencies from texts (text)."""
    rows = items.where("item_id is not null and text is not null").toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    pieces = [(piece, words(piece)) for piece in slices(rows.column("text"))]
    hashes = [found.hash for _, found in pieces]
    if not sum(map(len, hashes)):
        return None
    terms = np.unique(np.concatenate(hashes))
    counted = frames.sum_arrays(texts.select("text").mapInArrow(_document_frequency(terms), "sums binary"), len(terms) + 1)
    idf = np.log((counted[-1] + 1) / (counted[:-1] + 1)) + 0.01
    weights = np.r_[idf, np.median(idf)]
    space = Space(terms, weights, decompose(items.select("text"), terms, weights), np.zeros(0), np.zeros(0), [])
    ids, passages, owner = rows.column("item_id").to_pylist(), [], []
    for piece, found in pieces:
        numbers, row, first, bounds = _cut(terms, piece)
        passages.append(space.project(windows(numbers, first, row, bounds, len(terms))))
        owner.append(row + len(space.items))
        for i in range(piece.rows):
            space.items.append((ids[len(space.items)], found.hash[bounds[i] : bounds[i + 1]].tolist()))
    space.passages, space.owner = np.concatenate(passages), np.concatenate(owner)
    return space


def judge(item: list[int], text: list[int]) -> tuple[float, float, bool]:
    """Share of the item, and of its answer, found in order in the text, and whether that is a leak."""
    shared = common_subsequence(item, text) / len(item)
    last = item[-max(3, len(item) // 4) :]
    answer = common_subsequence(last, text) / len(last)
    return shared, answer, shared >= SHARED or (shared >= SHARED_WITH_ANSWER and answer >= ANSWER)


def may_hold(item: list[int], text: list[int]) -> bool:
    """Whether enough of the item's words occur in the text, in any order, for a leak."""
    return sum(map(set(text).__contains__, item)) / len(item) >= min(SHARED, SHARED_WITH_ANSWER)


def regions(places: list[int], length: int) -> Iterator[tuple[int, int]]:
    """First and last place of each run of sorted places that spans at most half an item's length."""
    first = last = places[0]
    for place in places:
        if place - first > length // 2:
            yield first, last
            first = place
        last = place
    yield first, last


def _scan(space: Space) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        squares = space.weights**2
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            out = []
            for piece in slices(batch.column(1)):
                found = words(piece)
                bounds, numbers = found.bounds, number_terms(space.terms, found.hash)
                row, first = window_starts(bounds)
                last = np.minimum(first + WIDTH, bounds[1:][row])
                known, all_ = (np.r_[0.0, np.cumsum(x)] for x in (squares[numbers] * (numbers < len(space.terms)), squares[numbers]))
                likely = known[last] - known[first] >= KNOWN_SHARE * (all_[last] - all_[first])
                row, first = row[likely], first[likely]
                best: dict[tuple[int, int], list] = {}
                for at in range(0, len(row), 2000):
                    part = slice(at, at + 2000)
                    seen = windows(numbers, first[part], row[part], bounds, len(space.terms))
                    cosine = space.project(seen) @ space.passages.T
                    for w, p in np.argwhere(cosine >= COSINE).tolist():
                        key, place = (int(row[at + w]), int(space.owner[p])), int(first[at + w])
                        hit = best.setdefault(key, [0.0, []])
                        hit[0] = max(hit[0], float(cosine[w, p]))
                        hit[1].append(place)
                for (doc, item), (cosine, places) in best.items():
                    item_id, sequence = space.items[item]
                    verdicts = []
                    for start, stop in regions(sorted(set(places)), len(sequence)):
                        low = max(bounds[doc], start - len(sequence))
                        high = min(bounds[doc + 1], stop + WIDTH + len(sequence))
                        text = found.hash[low:high].tolist()
                        if may_hold(sequence, text):
                            verdicts.append(judge(sequence, text))
                    shared, answer, leak = max(verdicts, key=lambda v: (v[2], v[0]), default=(0.0, 0.0, False))
                    if leak:
                        out.append((ids[piece.first + doc], item_id, cosine, shared, answer))
            columns = list(zip(*out, strict=True)) if out else [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _LEAK_NAMES)

    return run


_LEAK_NAMES = ["doc_id", "item_id", "cosine", "shared", "answer"]
_LEAK_TYPE = "doc_id long, item_id long, cosine double, shared double, answer double"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    docs has doc_id and text, benchmark item_id and text.  cosine is the highest of any window, shared
    and answer the found shares of the item's words and of its last words."""
    texts, items = docs.where("doc_id is not null").select("doc_id", "text"), benchmark.select("item_id", "text")
    batches = -(-items.count() // BATCH_ITEMS)
    found = texts.sparkSession.createDataFrame([], _LEAK_TYPE)
    for i in range(batches):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == i)
        space = fit_space(texts, part)
        if space:
            found = found.union(texts.mapInArrow(_scan(space), _LEAK_TYPE))
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in _LEAK_NAMES[2:]))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_leaks(frames.documents(spark, root), frames.read_table(spark, root, "benchmark"))
