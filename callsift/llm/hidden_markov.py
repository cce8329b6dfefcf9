"""A hidden Markov language model of documents, trained by Baum-Welch over the whole corpus.

A word belongs to a class: one of its own for frequent words, else one by its last bytes.  Latent
states emit classes, and a class emits its words by their counts in the training texts, with one
count more and one unseen word.  A text's probability is therefore exact over all words, while the
emission table stays small.  The end of a text is a word as well.

1. Documents are packed into blocks of word hashes with a small vocabulary each.
2. The vocabularies meet in one shuffle, which gives every block the corpus counts of its words.
3. States start from clusters of sampled texts, settle on that sample, and then take
   `passes` Baum-Welch steps whose expected counts are summed over all training texts.
4. The scaled forward recursion gives each text its exact likelihood.

Training cuts long texts into runs of RUN words; scoring never does.  Defined cases: a null or empty
text is its end alone; a null id is a training text; without training texts all words are unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import slices, words

_U = np.uint64
STATES = 10
OWN_CLASS = 2000
TAIL_CLASSES = 4096
CLASSES = OWN_CLASS + TAIL_CLASSES
RUN = 256
SAMPLE_WORDS = 400_000
BLOCK_WORDS = 2_000_000
_COUNTED = STATES + STATES * STATES + STATES * CLASSES
_END = np.array([0x656E64], _U)

Batches = Iterator[pa.RecordBatch]


def _pack(numbers: np.ndarray) -> bytes:
    """Compress small integers byte plane by byte plane."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _with_ends(hashes: np.ndarray, tails: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add the end word to each row of words."""
    return np.insert(hashes, bounds[1:], _END[0]), np.insert(tails, bounds[1:], 0), bounds + np.arange(len(bounds))


def _blocks(batches: Batches) -> Batches:
    """Pack documents (doc_id, text, held_out) into blocks with a vocabulary each."""
    task, serial = TaskContext.get().partitionId(), 0
    parts: list[tuple] = []

    def close() -> pa.RecordBatch:
        nonlocal parts, serial
        ids, held, hashes, tails, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        vocabulary, first, number, total = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        learned = np.repeat(~held, counts)
        trained = np.bincount(number[learned], minlength=len(vocabulary))
        by_count = np.argsort(-total, kind="stable")  # frequent words get small numbers, which pack well
        place = np.empty_like(by_count)
        place[by_count] = np.arange(len(by_count))
        serial, parts = serial + 1, []
        return pa.RecordBatch.from_arrays(
            [
                pa.array([(task << 32) + serial]),
                pa.array([ids.tolist()], pa.list_(pa.int64())),
                pa.array([held.tolist()], pa.list_(pa.bool_())),
                pa.array([counts], pa.list_(pa.int32())),
                pa.array([_pack(place[number])]),
                pa.array([vocabulary[by_count].view(np.int64)], pa.list_(pa.int64())),
                pa.array([trained[by_count]], pa.list_(pa.int32())),
                pa.array([tails[first][by_count]], pa.list_(pa.int32())),
            ],
            ["block", "ids", "held", "counts", "packed", "words", "trained", "tails"],
        )

    size = 0
    for batch in batches:
        ids = np.array(batch.column(0).to_pylist(), object)
        held = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for piece in slices(batch.column(1)):
            found = words(piece)
            tail = found.part_hash(np.maximum(found.end - 2, found.start), found.end) % _U(TAIL_CLASSES)
            hashes, tails, bounds = _with_ends(found.hash, tail.astype(np.int32), found.bounds)
            rows = slice(piece.first, piece.first + piece.rows)
            parts.append((ids[rows], held[rows], hashes, tails, np.diff(bounds)))
            size += len(hashes)
            if size >= BLOCK_WORDS:
                yield close()
                size = 0
    if parts:
        yield close()


_BLOCK_TYPE = "block long, ids array<long>, held array<boolean>, counts array<int>, packed binary, words array<long>, trained array<int>, tails array<int>"


@dataclass
class Counts:
    """Corpus totals: training tokens, different training words, and for each class its word mass."""

    tokens: int
    kinds: int
    mass: np.ndarray


def count_words(blocks: DataFrame) -> DataFrame:
    """(block, place, word, total, class): the corpus count and class of every block's words."""
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "trained", "tails")).alias("place", "w"))
    total = F.sum("w.trained").over(Window.partitionBy("w.words"))
    return frames.staged(
        listed.select("block", "place", F.col("w.words").alias("word"), total.alias("total"), F.col("w.tails").alias("tail")), "counts"
    )


def classify(counted: DataFrame) -> tuple[DataFrame, Counts]:
    """Give the OWN_CLASS most frequent words a class each, and sum the classes."""
    kinds = counted.where("total > 0").groupBy("word").agg(F.first("total").alias("total"), F.first("tail").alias("tail"))
    top = [r.word for r in kinds.orderBy(F.desc("total"), "word").limit(OWN_CLASS).select("word").collect()]
    own = counted.sparkSession.createDataFrame([(w, i) for i, w in enumerate(top)], "word long, own int")
    group = F.coalesce("own", F.col("tail") + OWN_CLASS).alias("class")
    sums = kinds.join(F.broadcast(own), "word", "left").groupBy(group).agg(F.sum("total").alias("n"), F.count("word").alias("kinds"))
    mass, tokens, different = np.ones(CLASSES), 0, 0
    for r in sums.collect():
        mass[r["class"]] += r.n + r.kinds
        tokens, different = tokens + r.n, different + r.kinds
    return counted.join(F.broadcast(own), "word", "left").select("block", "place", "total", group), Counts(tokens, different, mass)


def _classes(counts: Counts) -> Callable[[Batches], Batches]:
    """Replace a block's words by classes, and sum what depends on word counts alone."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held, lengths, packed, known = (batch.column(i)[row] for i in range(5))
                place, total, group = (known.values.field(i).to_numpy() for i in range(3))
                order = np.argsort(place)
                total, group = total[order].astype(np.int64), group[order]
                number = _unpack(packed.as_py())
                lengths = lengths.values.to_numpy()
                starts = np.cumsum(lengths) - lengths
                plain = np.log10(total + 1.0)
                base = np.add.reduceat(plain[number], starts) - lengths * np.log10(counts.tokens + counts.kinds + 1.0)
                inner = np.add.reduceat((plain - np.log10(counts.mass[group]))[number], starts)
                seen = np.add.reduceat((total > 0)[number].astype(np.int64), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids.as_py()], pa.list_(pa.int64())),
                        pa.array([held.as_py()], pa.list_(pa.bool_())),
                        pa.array([lengths], pa.list_(pa.int32())),
                        pa.array([_pack(group[number])]),
                        *(pa.array([x], pa.list_(pa.float64())) for x in (base, inner)),
                        pa.array([seen], pa.list_(pa.int64())),
                    ],
                    ["ids", "held", "counts", "classes", "base", "inner", "known"],
                )

    return run


_CLASS_TYPE = "ids array<long>, held array<boolean>, counts array<int>, classes binary, base array<double>, inner array<double>, known array<long>"


@dataclass
class Model:
    """Start, transition and emission probabilities, and how often each state is used."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    used: np.ndarray


def expected_counts(model: Model, classes: np.ndarray, first: np.ndarray, length: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of runs of words, by scaled forward-backward.

    opening tells runs that begin a text; others begin in the states' usual shares."""
    order = np.argsort(-length, kind="stable")
    first, length, opening = first[order], length[order], opening[order]
    steps, k = int(length.max(initial=0)), len(model.start)
    active = np.searchsorted(-length, -np.arange(1, steps + 1), "right")
    emit = np.ascontiguousarray(model.emit.T)
    seen, ahead = [], []
    for t in range(steps):
        n = active[t]
        here = emit[classes[first[:n] + t]]
        state = np.where(opening[:n, None], model.start, model.used) if t == 0 else ahead[-1][:n] @ model.move
        state = state * here
        state /= state.sum(1, keepdims=True)
        seen.append(here)
        ahead.append(state)
    starts, moves = np.zeros(k), np.zeros((k, k))
    back = np.ones((len(first), k))
    weights = np.empty((int(length.sum()), k))
    places = np.empty(len(weights), np.int64)
    at = 0
    for t in range(steps - 1, -1, -1):
        n = active[t]
        joint = ahead[t] * back[:n]
        joint /= joint.sum(1, keepdims=True)
        weights[at : at + n], places[at : at + n] = joint, classes[first[:n] + t]
        at += n
        if t:
            later = seen[t] * back[:n]
            before = ahead[t - 1][:n]
            total = ((before @ model.move) * later).sum(1, keepdims=True)
            moves += model.move * (before.T @ (later / total))
            back[:n] = later @ model.move.T
            back[:n] /= back[:n].sum(1, keepdims=True)
        else:
            starts += joint[opening].sum(0)
    emissions = np.stack([np.bincount(places, weights[:, s], CLASSES) for s in range(k)])
    return np.concatenate([starts, moves.ravel(), emissions.ravel()])


def maximise(counts: np.ndarray, background: np.ndarray) -> Model:
    """Probabilities from expected counts; emissions lean on the class shares of the corpus."""
    k = STATES
    starts, moves, emissions = counts[:k], counts[k : k + k * k].reshape(k, k), counts[k + k * k :].reshape(k, CLASSES)
    emissions = emissions + 20 * background
    used = emissions.sum(1)
    moves = moves + 0.1
    starts = starts + 0.1
    return Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(1, keepdims=True), used / used.sum())


def runs(lengths: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the wanted texts into runs of RUN words: first word, length, whether it opens a text."""
    starts = np.cumsum(lengths) - lengths
    pieces = np.where(wanted, -(-lengths // RUN), 0)
    row = np.repeat(np.arange(len(lengths)), pieces)
    place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return starts[row] + place * RUN, np.minimum(RUN, lengths[row] - place * RUN), place == 0


def settle(classes: np.ndarray, lengths: np.ndarray, background: np.ndarray, steps: int = 12) -> Model:
    """Start states from clusters of texts with similar classes, then take Baum-Welch steps."""
    first, length, opening = runs(lengths, np.ones(len(lengths), bool))
    random = np.random.default_rng(5)
    run = np.repeat(np.arange(len(first)), length)
    words_of = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
    own = classes[words_of]
    group = random.integers(0, STATES, len(first))
    for _ in range(15):
        share = np.bincount(group[run] * CLASSES + own, minlength=STATES * CLASSES).reshape(STATES, CLASSES) + 50 * background
        log = np.log(share / share.sum(1, keepdims=True))
        group = np.stack([np.bincount(run, log[s][own], len(first)) for s in range(STATES)]).argmax(0)
    share = np.bincount(group[run] * CLASSES + own, minlength=STATES * CLASSES).reshape(STATES, CLASSES)
    moves = np.full((STATES, STATES), 1.0) + 50 * np.eye(STATES)
    model = maximise(np.concatenate([np.ones(STATES), moves.ravel(), share.ravel()]), background)
    for _ in range(steps):
        model = maximise(expected_counts(model, classes, first, length, opening), background)
    return model


def log_likelihood(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each text's classes by the scaled forward recursion, texts side by side."""
    order = np.argsort(-lengths, kind="stable")
    first, length = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-length, -np.arange(1, int(length.max(initial=0)) + 1), "right").tolist()
    emit = np.ascontiguousarray(model.emit.T)
    total, state = np.zeros(len(first)), None
    for t, n in enumerate(active):
        state = (model.start if state is None else state[:n] @ model.move) * emit[classes[first[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(first))
    out[order] = total
    return out


def _each(batches: Batches, *columns: str) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            cells = [batch.column(batch.schema.get_field_index(c))[row] for c in columns]
            yield [_unpack(c.as_py()) if pa.types.is_binary(c.type) else c.values.to_numpy(zero_copy_only=False) for c in cells]


def _sampled(share: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for classes, lengths, held in _each(batches, "classes", "counts", "held"):
            chosen = (random.random(len(lengths)) < share) & ~held.astype(bool)
            picked = classes[np.repeat(chosen, lengths)]
            yield pa.RecordBatch.from_arrays([pa.array([lengths[chosen]], pa.list_(pa.int32())), pa.array([_pack(picked)])], ["counts", "classes"])

    return run


def _expect(model: Model) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        total = np.zeros(_COUNTED)
        for classes, lengths, held in _each(batches, "classes", "counts", "held"):
            first, length, opening = runs(lengths, ~held.astype(bool))
            for at in range(0, len(first), 1000):
                part = slice(at, at + 1000)
                total += expected_counts(model, classes, first[part], length[part], opening[part])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    return run


def _score(model: Model, counts: Counts) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        names = ("ids", "held", "classes", "counts", "base", "inner", "known")
        for batch in batches:
            for row, (_, held, classes, lengths, base, inner, known) in enumerate(_each(iter([batch]), *names)):
                total = inner + log_likelihood(model, classes, lengths)
                columns = [batch.column(0)[row].values, held, lengths.astype(np.int64), known, np.full(len(lengths), counts.tokens), base, total]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _SCORE_NAMES)

    return run


_SCORE_NAMES = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def score_texts(docs: DataFrame, held_out: Column, passes: int = 2) -> DataFrame:
    """Train on rows of docs (doc_id, text) that are not held out, and score every row."""
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held"))
    blocks = frames.staged(rows.mapInArrow(_blocks, _BLOCK_TYPE), "blocks")
    placed, counts = classify(count_words(blocks))
    known = placed.groupBy("block").agg(F.collect_list(F.struct("place", "total", "class")).alias("known"))
    joined = blocks.select("block", "ids", "held", "counts", "packed").join(known, "block")
    encoded = joined.select("ids", "held", "counts", "packed", "known").mapInArrow(_classes(counts), _CLASS_TYPE)
    encoded = frames.staged(encoded, "classes")

    background = counts.mass / counts.mass.sum()
    sampled = encoded.mapInArrow(_sampled(min(1.0, SAMPLE_WORDS / max(1, counts.tokens))), "counts array<int>, classes binary")
    parts = [(np.array(r["counts"], np.int64), _unpack(r.classes)) for r in sampled.toLocalIterator() if r["counts"]]
    if parts:
        model = settle(np.concatenate([c for _, c in parts]), np.concatenate([n for n, _ in parts]), background)
        for _ in range(passes):
            model = maximise(frames.sum_arrays(encoded.mapInArrow(_expect(model), "sums binary"), _COUNTED), background)
    else:
        model = maximise(np.zeros(_COUNTED), background)
    return encoded.mapInArrow(
        _score(model, counts),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one of seven folds of ids is held out from training."""
    return score_texts(frames.documents(spark, root), frames.fold("doc_id", 7) == 2)
