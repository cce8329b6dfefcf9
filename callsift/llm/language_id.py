"""Language of documents from a linear-chain conditional random field over their words.

Each word has hashed features: itself (the lexicon), its affixes and its inner n-grams.  Their weights
and the transitions between languages are learned together; forward-backward then gives every word
a probability for each language, in code-switched text as well.  A document gets the language with
the largest mean probability.  Chains are runs of CHAIN words at most.

The field is fitted on a sample of labelled texts of about `fit_chars` characters, shared equally by
the languages.  Every whole text is labelled.  Defined cases: a text that is null or has no letter is
`und`, score 0; with nothing to learn from, every text is; rows without a language teach nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import Slice, mix, row_sums, slices, words

_U = np.uint64
FEATURE_BITS = 16
CHAIN = 64
FIT_CHARS = 10_000_000
UNKNOWN = "und"


@dataclass
class Field:
    """Weights of features and transitions for each language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word (words x features), and each row's first word."""
    found = words(piece)
    start, end = found.start, found.end
    spans = [(start, np.minimum(start + n, end)) for n in (2, 3)]
    spans += [(np.maximum(end - n, start), end) for n in (1, 2, 3, 4)]
    middle = (start + end) // 2
    spans.append((np.maximum(middle - 1, start), np.minimum(middle + 2, end)))
    columns = [found.hash, *(found.part_hash(a, b) for a, b in spans)]
    shifted = [mix(c + _U(k)) >> _U(64 - FEATURE_BITS) for k, c in enumerate(columns)]
    return np.stack(shifted, 1).astype(np.int32), found.bounds


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut rows of words into chains: (first word, number of words) of each."""
    counts = np.diff(bounds)
    pieces = -(-counts // CHAIN)
    row = np.repeat(np.arange(len(counts)), pieces)
    place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = bounds[:-1][row] + place * CHAIN
    return first, np.minimum(CHAIN, bounds[1:][row] - first)


def marginals(emission: np.ndarray, transitions: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and expected transitions, by forward-backward.

    All chains advance together, longest first, so that each step works on a block of rows."""
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    steps = int(length.max(initial=0))
    active = np.searchsorted(-length, -np.arange(1, steps + 1), "right")
    seen = np.exp(emission - emission.max(1, keepdims=True))
    move = np.exp(transitions)
    ahead = np.empty_like(seen)
    state = None
    for t in range(steps):
        at = first[: active[t]] + t
        state = seen[at] if state is None else (state[: active[t]] @ move) * seen[at]
        state = state / state.sum(1, keepdims=True)
        ahead[at] = state
    out, pairs = np.empty_like(seen), np.zeros_like(move)
    back = np.ones((len(first), seen.shape[1]))
    for t in range(steps - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        joint = ahead[at] * back[:n]
        out[at] = joint / joint.sum(1, keepdims=True)
        if t:
            later = seen[at] * back[:n]
            both = ahead[at - 1]
            total = ((both @ move) * later).sum(1, keepdims=True)
            pairs += move * (both.T @ (later / total))
            back[:n] = later @ move.T
            back[:n] /= back[:n].sum(1, keepdims=True)
    return out, pairs


def train(features: np.ndarray, bounds: np.ndarray, label: np.ndarray, languages: list[str], epochs: int = 6) -> Field:
    """Maximise the likelihood of the rows' languages by Adagrad over groups of chains."""
    n = len(languages)
    weights = np.zeros(((1 << FEATURE_BITS), n))
    transitions = np.zeros((n, n))
    scale_w, scale_t = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    first, length = chains(bounds)
    owner = np.searchsorted(bounds, first, "right") - 1
    random = np.random.default_rng(11)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(first)), max(1, len(first) // 256)):
            sizes = length[chosen]
            start = np.cumsum(sizes) - sizes
            word = np.repeat(first[chosen] - start, sizes) + np.arange(sizes.sum())
            target = np.repeat(label[owner[chosen]], sizes)
            used = features[word]
            found, pairs = marginals(weights[used].sum(1), transitions, start, sizes)
            error = -found
            error[np.arange(len(word)), target] += 1
            slope = np.stack(
                [np.bincount(used.ravel(), np.repeat(error[:, k], used.shape[1]), 1 << FEATURE_BITS) for k in range(n)], 1
            )
            slope = slope / len(word) - 1e-7 * weights
            stay = -pairs
            stay[np.arange(n), np.arange(n)] += np.bincount(label[owner[chosen]], sizes - 1, n)
            stay = stay / len(word) - 1e-4 * transitions
            for w, g, s in ((weights, slope, scale_w), (transitions, stay, scale_t)):
                s += g * g * 1e4
                w += 0.5 * g * 100 / np.sqrt(s + 1e-2)
    return Field(languages, weights.astype(np.float32), transitions)


def fit(docs: DataFrame, fit_chars: int = FIT_CHARS) -> Field | None:
    """Learn from docs (doc_id, text, lang); None if no row has both a text and a language."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r.chars for r in known.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars")).collect() if r.chars}
    if not sizes:
        return None
    languages = sorted(sizes)
    rates = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, fit_chars / len(sizes) / sizes[lang]))))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000
    rows = known.where(chosen).select("text", "lang").toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    parts, bounds = [], [np.zeros(1, np.int64)]
    for piece in slices(rows.column("text")):
        features, cut = word_features(piece)
        parts.append(features)
        bounds.append(cut[1:] + bounds[-1][-1])
    number = {lang: i for i, lang in enumerate(languages)}
    label = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
    return train(np.concatenate(parts), np.concatenate(bounds), label, languages) if parts else None


def _label(field: Field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*field.languages, UNKNOWN], object)
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for piece in slices(batch.column(0), 1_000_000):
                features, bounds = word_features(piece)
                emission = sum(field.weights[features[:, k]] for k in range(features.shape[1]))
                found, _ = marginals(emission.astype(np.float64), field.transitions, *chains(bounds))
                mean = row_sums(found, bounds) / np.maximum(np.diff(bounds), 1)[:, None]
                best.append(mean.argmax(1))
                score.append(mean.max(1))
            lettered = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            language = np.where(lettered, np.concatenate(best), len(field.languages))
            scores = np.where(lettered, np.clip(np.concatenate(score), 0, 1), 0.0)
            columns = [pa.array(names[language], pa.string()), pa.array(scores), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["lang_pred", "score", *batch.schema.names[2:]])

    return run


def label_documents(docs: DataFrame, field: Field | None, *keep: str) -> DataFrame:
    """lang_pred and score for every row of docs, with the columns named in keep."""
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered")
    if field is None:
        return docs.select(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *keep)
    rows = docs.select("text", lettered, *keep)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[2:]]
    return rows.mapInArrow(_label(field), ", ".join(["lang_pred string", "score double", *kept]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three of four folds of ids."""
    held_out = F.coalesce(frames.fold("doc_id", 4) == 2, F.lit(False))
    docs = frames.documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    return label_documents(docs, fit(docs.where("not held_out")), "doc_id", "held_out")
