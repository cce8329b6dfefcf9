"""Mine collocations: phrases whose words occur together far more often than apart.

Candidates grow word by word, as in Apriori: a phrase can only be frequent if its first words and its
last words are, so each pass over the texts extends the phrases of the last one and keeps those that
reach the least count.  All candidates are then counted with double-array tries of word codes, which
tasks get by broadcast.  Numpy moves the states of all positions of many texts through a trie
together, one word at a time; accepting states are counted per task, and Spark adds the counts up.
A trie holds at most MOST_PHRASES phrases.  More phrases are dealt to more tries, which go over the
texts one after another, so neither the driver nor a task ever holds more than one of them.

Words are told apart by 64-bit hashes of their language and bytes.  Defined cases: a null language
is `und`; a null or empty text has no words; repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import Slice, byte_prefix, mix, power_tables, slices

LEAST_COUNT = 100
LONGEST = 5
MOST_PHRASES = 1_000_000
TRIES = 100  # rounds in which few nodes find a place before a trie's array grows
_SPLIT = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SPACE = np.isin(np.arange(256), list(b" \t"))


class Positions:
    """The words of a slice of texts in order: hashes, byte spans, and the piece that each is in."""

    def __init__(self, piece: Slice, salts: np.ndarray):
        size = len(piece.data)
        split = _SPLIT[piece.data]
        inside = np.concatenate([[False], ~(split | _SPACE[piece.data]), [False]])
        edge = np.zeros(size + 1, bool)
        edge[piece.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.row = np.searchsorted(piece.offsets, self.start, "right") - 1
        self.piece = np.cumsum(split)[self.start] + self.row if size else self.start
        prefix, inverse = byte_prefix(piece.data, lower=True), power_tables(size + 1)[1]
        self.hash = mix((prefix[self.end] - prefix[self.start]) * inverse[self.start] + salts[self.row]).view(np.int64)


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Slice, list[str], Positions]]:
    """Slices of (lang, text) rows with their languages and words."""
    for batch in batches:
        for piece in slices(batch.column("text")):
            langs = batch.column("lang").slice(piece.first, piece.rows).to_pylist()
            known = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
            yield piece, langs, Positions(piece, np.array([known[x] for x in langs], np.uint64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice with their counts, and each language's words in all (no key)."""
    for piece, langs, found in _positions(batches):
        keys, at, n = np.unique(found.hash, return_index=True, return_counts=True)
        raw = piece.data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)]
        per_row = np.bincount(found.row, minlength=piece.rows)
        rows = [pa.array([langs[r] for r in found.row[at].tolist()] + langs, pa.string())]
        rows += [pa.array([*words, *[None] * piece.rows], pa.string()), pa.array([*keys.tolist(), *[None] * piece.rows], pa.int64())]
        yield pa.RecordBatch.from_arrays([*rows, pa.array(np.concatenate([n, per_row]), pa.int64())], ["lang", "word", "key", "n"])


class Trie:
    """A double-array trie of phrases: from state s, word code c leads to base[s] + c if that slot's
    check is s.  `words` holds the words of all phrases one after another, `lengths` how many each has."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, keys: np.ndarray):
        self.keys = keys
        self.words = np.unique(words)
        self.longest = int(lengths.max())
        codes = np.zeros((len(keys), self.longest), np.int32)
        codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.searchsorted(self.words, words) + 1
        node, parents, symbols, nodes = np.zeros(len(keys), np.int64), [], [], 1
        for step in range(codes.shape[1]):
            longer = lengths > step
            edges, place = np.unique(node[longer] * (len(self.words) + 1) + codes[longer, step], return_inverse=True)
            node[longer] = nodes + place
            parents.append(edges // (len(self.words) + 1))
            symbols.append(edges % (len(self.words) + 1))
            nodes += len(edges)
        parent, symbol = np.concatenate(parents), np.concatenate(symbols)
        first = self._bases(parent, symbol, nodes)
        slot = np.zeros(nodes, np.int64)
        slot[1:] = first[parent] + symbol
        size = int(slot.max()) + len(self.words) + 2
        self.base, self.check = np.full(size, 0, np.int32), np.full(size, -1, np.int32)
        self.base[slot], self.check[slot[1:]] = first, slot[parent]
        self.phrase = np.full(size, -1, np.int32)
        self.phrase[slot[node]] = np.arange(len(keys))

    def _bases(self, parent: np.ndarray, symbol: np.ndarray, nodes: int) -> np.ndarray:
        """A base for each node so that no two children share a slot.

        Nodes with many children go first; all of similar size try random places together, and the
        array grows where few of them fit many times over.  So it stays a few times as long as the trie
        has nodes, and a whole trie fits a task and the driver."""
        rng = np.random.default_rng(0)
        fan = np.bincount(parent, minlength=nodes)
        start = np.cumsum(fan) - fan
        base, room = np.zeros(nodes, np.int64), 2 * len(parent) + 1
        used = np.zeros(room + len(self.words) + 1, bool)
        used[0] = True
        misses = 0
        for size in range(int(fan.max()).bit_length(), 0, -1):
            left = np.flatnonzero((fan >> (size - 1)) == 1)
            while len(left):
                width = fan[left]
                begin = np.cumsum(width) - width
                edge = np.arange(width.sum()) + np.repeat(start[left] - begin, width)
                tried = rng.integers(0, room, len(left))
                slot = np.repeat(tried, width) + symbol[edge]
                free = np.zeros(len(slot), bool)
                free[np.unique(slot, return_index=True)[1]] = True
                fits = np.logical_and.reduceat(free & ~used[slot], begin)
                base[left[fits]] = tried[fits]
                used[slot[np.repeat(fits, width)]] = True
                misses += 3 * fits.sum() < len(left)
                if misses == TRIES:
                    more, misses = room // 8 + 1, 0
                    room, used = room + more, np.concatenate([used, np.zeros(more, bool)])
                left = left[~fits]
        return base

    def walk(self, found: Positions) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each word, the positions whose phrase is still in the trie, and their states."""
        codes = np.minimum(np.searchsorted(self.words, found.hash), len(self.words) - 1)
        codes = np.where(self.words[codes] == found.hash, codes + 1, 0)
        at, state = np.flatnonzero(codes), 0
        for step in range(self.longest):
            if step:
                on = at + step < len(codes)
                on[on] = found.piece[at[on] + step] == found.piece[at[on]]
                at, state = at[on], state[on]
            slot = self.base[state] + codes[at + step]
            on = (self.check[slot] == state) & (codes[at + step] > 0)
            at, state = at[on], slot[on]
            yield at, state


def _extensions(trie: Trie, whole: bool) -> Callable:
    """Count the words that follow the trie's phrases, all of one length.

    If the trie holds all phrases of that length, the phrase from the second word on has to be one."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _positions(batches):
            phrase, length = np.full(len(found.hash) + 1, -1, np.int64), trie.longest
            for at, state in trie.walk(found):
                ends = trie.phrase[state]
                phrase[at[ends >= 0]] = ends[ends >= 0]
            at = np.flatnonzero(phrase >= 0)
            at = at[at + length < len(found.hash)]
            at = at[found.piece[at] == found.piece[at + length]]
            if whole:
                at = at[phrase[at + 1] >= 0]
            pairs = mix(found.hash[at + length].view(np.uint64) + phrase[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, one, n = np.unique(pairs, return_index=True, return_counts=True)
            at = at[one]
            yield pa.RecordBatch.from_arrays([trie.keys[phrase[at]], found.hash[at + length], n], ["prefix", "next", "n"])

    return extend


def _occurrences(trie: Trie) -> Callable:
    """Count the accepting states that all positions of a task's texts reach, as one array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(trie.keys) + 1)
        for _, _, found in _positions(batches):
            for _, state in trie.walk(found):
                total += np.bincount(trie.phrase[state] + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total[1:].tobytes()])], ["sums"])

    return count


def _tries(phrases: DataFrame, limit: int) -> Iterator[Trie]:
    """Tries that together hold all phrases (key, words), built one at a time."""
    tries = -(-phrases.count() // limit)
    for number in range(tries):
        part = phrases.where(F.pmod("key", F.lit(tries)) == number).select("key", "words").toArrow()
        if part.num_rows:
            words = part.column("words").combine_chunks()
            yield Trie(words.flatten().to_numpy(), words.value_lengths().to_numpy(), part.column("key").to_numpy())


def _over_texts(texts: DataFrame, trie: Trie, job: Callable, kinds: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(trie)
    return texts.mapInArrow(lambda batches: job(shared.value)(batches), kinds)


def extended_phrases(texts: DataFrame, phrases: DataFrame, least: int, limit: int) -> DataFrame:
    """(prefix, next, n) for each of the phrases and each word that follows it `least` times."""
    whole = phrases.count() <= limit
    parts = []
    for trie in _tries(phrases, limit):
        found = _over_texts(texts, trie, lambda trie: _extensions(trie, whole), "prefix long, next long, n long")
        parts.append(frames.staged(found.groupBy("prefix", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "longer"))
    return reduce(DataFrame.union, parts)


def phrase_counts(texts: DataFrame, phrases: DataFrame, limit: int) -> DataFrame:
    """(key, a): how often each of the phrases occurs."""
    parts = []
    for trie in _tries(phrases, limit):
        # Whole numbers up to 2**53 stay exact as doubles.
        a = frames.sum_arrays(_over_texts(texts, trie, _occurrences, "sums binary"), len(trie.keys)).astype(np.int64)
        counts = texts.sparkSession.createDataFrame(pa.table({"key": trie.keys, "a": a}), "key long, a long")
        parts.append(frames.staged(counts, "occurrences"))
    return reduce(DataFrame.union, parts)


def frequent_phrases(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, limit: int = MOST_PHRASES) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) for every phrase of up to `longest` words that occurs `least` times in
    the texts (lang, text) of a language, and (lang, n) with the number of all its words."""
    counted = texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
    lower = F.translate(F.min("word"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = counted.groupBy("lang", "key").agg(lower.alias("phrase"), F.sum("n").alias("a"))
    words = frames.staged(words.where((F.col("a") >= least) | F.col("key").isNull()), "words")
    totals = words.where("key is null and a > 0").select("lang", F.col("a").alias("n"))
    words = words.where("key is not null")
    levels = [words.select("key", "lang", "phrase", F.array("key").alias("words"))]
    while len(levels) < longest and not levels[-1].isEmpty():
        last = levels[-1]
        longer = extended_phrases(texts, last, least, limit).join(last.withColumnRenamed("key", "prefix"), "prefix")
        named = longer.join(words.select(F.col("key").alias("next"), F.col("phrase").alias("word")), "next")
        grown = named.select(
            F.xxhash64("prefix", "next").alias("key"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("words", F.array("next")).alias("words")
        )
        levels.append(frames.staged(grown, "phrases"))
    single = words.select("lang", "phrase", F.lit(1).alias("size"), "a")
    phrases = reduce(DataFrame.union, levels[1:]) if len(levels) > 1 else levels[0].limit(0)
    if phrases.isEmpty():
        return single, totals
    several = phrases.join(phrase_counts(texts, phrases, limit), "key").select("lang", "phrase", F.size("words").alias("size"), "a")
    return frames.staged(single.union(several), "counts"), totals


def _part(start: Column, size: Column) -> Column:
    """The words of a phrase from number `start` on."""
    return F.array_join(F.slice("words", start, size), " ")


def collocations(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Score the phrases of two or more words in counts (lang, phrase, size, a).

    The score is 1000 times how much more often a phrase occurs than its two parts would together by
    chance, rounded down, at the cut where this is lowest.  A phrase that only occurs inside a longer
    one is left out."""
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    start, size = F.col("start"), F.col("part_size")
    inner = phrases.select("lang", "words", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("start"))
    inner = inner.select("*", F.explode(F.expr("sequence(2, greatest(2, size - start + 1))")).alias("part_size"))
    inner = inner.where("part_size < size and start + part_size <= size + 1")
    covers = inner.groupBy("lang", _part(start, size).alias("phrase")).agg(F.max("a").alias("longer"))
    free = phrases.join(covers, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 100 * a")
    cut = free.join(frames.small_side(totals), "lang").select("lang", "phrase", "a", "n", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "a", "n", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = "decimal(17,0)"
    score = F.expr(f"(cast(1000 as decimal(4,0)) * cast(a as {exact}) * cast(n as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a", "n").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, root: str, most: int = 2000) -> DataFrame:
    """The first `most` collocations of each language of the documents, by score, count and phrase."""
    texts = frames.documents(spark, root).select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    scored = collocations(*frequent_phrases(texts))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
