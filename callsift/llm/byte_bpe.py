"""Byte-level BPE: texts to token ids by a vocabulary of merge ranks, and ids back to bytes.

A text is cut by the vocabulary's split pattern, and each piece is encoded on its own: as one token
if it is one, else by merging the neighbours of lowest rank, leftmost first, until none has a rank.
Its parts form a linked list.  Mergeable neighbours wait in one bucket per rank, as positions in that
list, and a bitmap of two levels marks the filled buckets, so two find-first-set steps find the next
rank.  Positions that an earlier merge outdated are skipped.  So time hardly grows faster than the
bytes, however long a piece is.  The new short pieces of many texts share one list and queue, and
all their merges of one rank are made at once with numpy.

Defined cases: a null or empty text has no tokens; special tokens are ordinary text; rows, their
order and their other columns stay as they are.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import slices

#: Pieces of text that tokens never cross: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: After a slice that leaves a task with more known pieces than this, it starts anew.
REMEMBERED = 300_000
_BITS = 8
_MASK = (1 << _BITS) - 1
_SHORT = 100
_SLICE_BYTES = 4_000_000


class RankQueue:
    """Positions by merge rank, the lowest rank first.

    Both bitmap levels have words of 256 bits, or more in the top one for over 65,536 ranks."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * ((ranks >> _BITS) + 1)
        self.top = 0

    def push(self, ranks: Iterable[int], positions: Iterable[int], add: Callable = heappush) -> None:
        """Add positions; `add` may be list.append where whole ranks are taken and order is of no use."""
        buckets, words = self.buckets, self.words
        for rank, position in zip(ranks, positions, strict=True):
            bucket = buckets[rank]
            if bucket:
                add(bucket, position)
            else:
                words[rank >> _BITS] |= 1 << (rank & _MASK)
                self.top |= 1 << (rank >> _BITS)
                bucket.append(position)

    def lowest(self) -> int:
        """The lowest rank with positions; the queue must not be empty."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        return (word << _BITS) + (bits & -bits).bit_length() - 1

    def pop(self, rank: int) -> int:
        """Remove and return the first position of the lowest rank."""
        bucket = self.buckets[rank]
        return heappop(bucket) if len(bucket) > 1 else self.take(rank)[0]

    def take(self, rank: int) -> list[int]:
        """Remove and return all positions of the lowest rank."""
        word = rank >> _BITS
        self.words[word] &= self.words[word] - 1
        if not self.words[word]:
            self.top &= self.top - 1
        positions, self.buckets[rank] = self.buckets[rank], []
        return positions


class Vocabulary:
    """Tokens by rank, and the rank of each pair of tokens that merge into one.

    Ranks are the ids.  Every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1
        self.longest = max(map(len, ranks))
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.none + 1) + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        # Merging into a calm token never makes a neighbour mergeable at a lower rank.
        self.calm = np.ones(self.none + 1, bool)
        for part in np.divmod(self.keys, self.none + 1):
            self.calm[part[self.merged < part]] = False
        # The byte 255 never occurs in UTF-8; it separates pieces.
        self.bytes = np.array([ranks[bytes([b])] for b in range(255)] + [self.none], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks at which tokens merge, -1 where they do not."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)

    def merge_one(self, raw: bytes) -> bytes:
        """Token ids of one piece of any length, packed as 32-bit integers, merge by merge."""
        ranks, queue, n = self.ranks.get, RankQueue(self.none), len(raw)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting = [-1] * (n + 1)

        def look(at: int) -> None:
            end = after[after[at]] if after[at] < n else n + 1
            rank = ranks(raw[at:end], -1) if end <= n and end - at <= self.longest else -1
            waiting[at] = rank
            if rank >= 0:
                queue.push((rank,), (at,))

        for at in range(n):
            look(at)
        while queue.top:
            rank = queue.lowest()
            at = queue.pop(rank)
            if waiting[at] != rank:
                continue
            gone = after[at]
            waiting[gone] = -1
            after[at] = after[gone]
            before[after[at]] = at
            look(at)
            if at:
                look(before[at])
        cuts = [0]
        while cuts[-1] < n:
            cuts.append(after[cuts[-1]])
        return np.array([ranks(raw[a:b]) for a, b in pairwise(cuts)], np.int32).tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each of many short pieces, packed as 32-bit integers, merged rank by rank."""
        token = self.bytes[np.frombuffer(b"\xff" + b"\xff".join(pieces) + b"\xff", np.uint8)]
        size = len(token)
        piece = np.cumsum(token == self.none, dtype=np.int32)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        waiting = np.full(size, -1, np.int32)  # the rank at which a part merges with the next one
        waiting[:-1] = self.pair_ranks(token[:-1], token[1:])
        queue = RankQueue(self.none)
        first = np.flatnonzero(waiting >= 0)
        queue.push(waiting[first].tolist(), first.tolist(), list.append)
        alive = np.ones(size, bool)
        while queue.top:
            rank = queue.lowest()
            at = np.array(queue.take(rank))
            at = at[waiting[at] == rank]
            if len(at) > 1:
                at = self._together(np.unique(at), rank, after, piece, queue)
            elif not len(at):
                continue
            gone = after[at]
            end = after[gone]
            after[at], before[end] = end, at
            token[at], waiting[gone], alive[gone] = rank, -1, False
            start = np.concatenate([at, before[at]])
            found = self.pair_ranks(token[start], token[after[start]])
            waiting[start] = found
            open_ = found >= 0
            if open_.any():
                queue.push(found[open_].tolist(), start[open_].tolist(), list.append)
        kept = token[alive]
        ends = np.flatnonzero(kept == self.none).tolist()
        packed = kept.tobytes()
        return [packed[4 * a + 4 : 4 * b] for a, b in pairwise(ends)]

    def _together(self, at: np.ndarray, rank: int, after: np.ndarray, piece: np.ndarray, queue: RankQueue) -> np.ndarray:
        """The sorted positions that merge now; the queue takes back those that have to wait."""
        if not self.calm[rank]:
            # A merge may open a lower rank beside it, which comes before the piece's next merge.
            leads = np.diff(piece[at], prepend=-1) != 0
            later = at[~leads].tolist()
            queue.push([rank] * len(later), later, list.append)
            return at[leads]
        # Of neighbours that overlap, every second one merges, from the left.
        chained = np.zeros(len(at), bool)
        chained[1:] = after[at[:-1]] == at[1:]
        if not chained.any():
            return at
        place = np.arange(len(at))
        return at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]


class Encoder:
    """Encodes texts and remembers the pieces that it has met."""

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(split).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        cut = [self.pieces(text) for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        raw = [piece.encode() for piece in new]
        ids = [self.vocabulary.ranks.get(r) for r in raw]
        short = iter(self.vocabulary.merge([r for r, known in zip(raw, ids, strict=True) if known is None and len(r) <= _SHORT]))
        for piece, r, known in zip(new, raw, ids, strict=True):
            if known is not None:
                self.known[piece] = known.to_bytes(4, sys.byteorder)
            else:
                self.known[piece] = next(short) if len(r) <= _SHORT else self.vocabulary.merge_one(r)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut]


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """A vocabulary from lines of a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file that the driver can open; tasks get it by broadcast.

    A vocabulary has a fixed size, some 50,000 to 200,000 short tokens, whatever the corpus."""
    with open(path, "rb") as file:
        return Vocabulary(read_ranks(file))


def _lists(rows: list[np.ndarray], values: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows), values))


def _with_column(df: DataFrame, name: str, kind: str) -> str:
    kept = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema if f.name != name]
    return ", ".join([*kept, f"`{name}` {kind}"])


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])


def encode_texts(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", split: str = SPLIT) -> DataFrame:
    """df with the token ids of column `text` in column `ids`, an array of ints."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, split)
        for batch in batches:
            for piece in slices(batch.column(text), _SLICE_BYTES):
                rows = batch.slice(piece.first, piece.rows)
                found = encoder.encode([t or "" for t in rows.column(text).to_pylist()])
                yield _replaced(rows, ids, _lists(found, pa.int32()))

    return df.mapInArrow(encode, _with_column(df, ids, "array<int>"))


def decode_ids(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """df with the bytes that the token ids in column `ids` stand for in column `decoded`.

    Null ids count as none; an id that the vocabulary lacks is an error."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.ranks.items()}
        for batch in batches:
            # One row's ids at a time become Python numbers, which take ten times their room in Arrow.
            texts = [b"".join(map(tokens.__getitem__, row.as_py() or ())) for row in batch.column(ids)]
            yield _replaced(batch, decoded, pa.array(texts, pa.binary()))

    return df.mapInArrow(decode, _with_column(df, decoded, "binary"))


def encoded_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes decoded from them.

    ranks is the path of a file of merge ranks, by default VOCABULARY in $TOKENIZER_DIR.  Where
    decoded_sha256 is the digest of the text, the ids hold all of it."""
    vocabulary = load_vocabulary(ranks or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(frames.documents(spark, root).select("doc_id", "text"), vocabulary).drop("text")
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
