"""Find every byte covered by a long string that occurs more than once in a corpus.

A string of `length` bytes contains one chosen anchor: the gram with the smallest hash.  Equal
strings choose equal anchors, so a repeat is always found among the occurrences of one anchor.
Consecutive strings with the same anchor form a segment.

1. Segments with equal bytes are repeats as a whole, found by their hash in one shuffle.
2. Where an anchor has differing segments, their bytes go to the anchor's shard.  Each shard sorts
   a suffix array by Larsson-Sadakane refinement and reads repeats off Kasai common prefixes.
   An anchor with more text than one shard holds continues in the next, and the shards are merged
   by binary search of one's strings in the other's suffix array.

Defined cases: null and empty texts, and texts shorter than `length`, have no repeats; a repeated
row repeats all its strings; strings never cross rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.text import Slice, byte_prefix, mix, power_tables, slices

_U = np.uint64
_GRAM = 32
_PLACE_BITS = _U(30)
SHARD_BYTES = 1_500_000
_LANE = 512

Batches = Iterator[pa.RecordBatch]


def segments(piece: Slice, length: int) -> dict[str, np.ndarray]:
    """Runs of start positions whose strings choose the same anchor, for all rows of a slice."""
    n, gram = len(piece.data), min(_GRAM, length)
    reach = length - gram + 1
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "span", "anchor", "segment")}
    prefix, inverse = byte_prefix(piece.data), power_tables(n + 1)[1]
    grams = (prefix[gram:] - prefix[:-gram]) * inverse[: n - gram + 1]
    order = ((grams * _U(0x9E3779B97F4A7C15)) >> _PLACE_BITS) << _PLACE_BITS
    order |= np.arange(len(order), dtype=_U)
    anchor = (sliding_minimum(order, reach) & _U((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    starts = np.arange(len(anchor))
    row = np.repeat(np.arange(piece.rows), np.diff(piece.offsets))[: len(anchor)]
    whole = starts + length <= piece.offsets[row + 1]
    starts, anchor, row = starts[whole], anchor[whole], row[whole]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]) if len(row) else starts
    span = np.diff(np.r_[first, len(starts)])
    at, row, anchor = starts[first], row[first], anchor[first]
    stop = at + span - 1 + length
    return {
        "row": row,
        "start": at - piece.offsets[row],
        "span": span,
        "anchor": mix(grams[anchor]).view(np.int64),
        "segment": mix((prefix[stop] - prefix[at]) * inverse[at]).view(np.int64),
    }


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values, from running minima of blocks both ways."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _segment_rows(length: int) -> Callable[[Batches], Batches]:
    """One row for each distinct segment of a text, with all places where it starts there."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in slices(batch.column(1)):
                found = segments(piece, length)
                order = np.lexsort((found["start"], found["segment"], found["row"]))
                f = {k: v[order] for k, v in found.items()}
                new = (f["segment"][1:] != f["segment"][:-1]) | (f["row"][1:] != f["row"][:-1])
                first = np.flatnonzero(np.r_[True, new]) if len(order) else order
                places = pa.ListArray.from_arrays(
                    pa.array(np.r_[first, len(order)], pa.int32()), pa.array(f["start"], pa.int32())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(f["anchor"][first]),
                        pa.array(f["segment"][first]),
                        pa.array(keys[piece.first + f["row"][first]]),
                        pa.array(f["span"][first].astype(np.int32)),
                        places,
                    ],
                    ["anchor", "segment", "key", "span", "starts"],
                )

    return run


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first `depth` bytes at least.

    Larsson-Sadakane: a suffix's rank is the place where its group begins.  Each round doubles the
    sorted depth, and sorts only groups of several suffixes, by the rank of the suffix that far on."""
    n = len(text)
    packed = np.zeros(n + 7, _U)  # the end of the text comes before every byte, zero bytes included
    packed[:n] = text + _U(1)
    key = np.zeros(n, _U)
    for i in range(7):
        key = (key << _U(9)) | packed[i : n + i]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    sorted_to = 7
    todo = np.flatnonzero(~(new & np.r_[new[1:], True]))
    while sorted_to < depth and len(todo):
        suffix = order[todo]
        group = rank[suffix]
        key = group * (n + 2) + rank[np.minimum(suffix + sorted_to, n)]
        by = np.argsort(key, kind="stable")
        suffix, key, group = suffix[by], key[by], group[by]
        order[todo] = suffix
        new = np.r_[True, key[1:] != key[:-1]]
        rank[suffix] = np.maximum.accumulate(np.where(new, todo, 0)) + 1
        todo = todo[~(new & np.r_[new[1:], True])]
        sorted_to *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Common prefix length, up to `most`, of each suffix in `order` with the one before it.

    Kasai: going through the text, the length drops by one at most from a suffix to the next, provided
    that whole suffixes are in order.  The text is cut into lanes that advance together."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    found = np.zeros(n, np.int64)
    padded = np.r_[text.astype(np.int16), np.zeros(most + 1, np.int16)]
    at = np.arange(0, n, _LANE)
    stop = np.minimum(at + _LANE, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        more = (other >= 0) & (length < most) & (np.maximum(at, other) + length < n)
        more &= padded[at + length] == padded[np.maximum(other, 0) + length]
        ended = ~more
        found[at[ended]] = length[ended]
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + ended
        if (at == stop).any():
            open_ = at < stop
            at, stop, length = at[open_], stop[open_], length[open_]
    return found[order]


class Shard:
    """Segments of one or more anchors and which of their strings repeat."""

    def __init__(self, parts: list[tuple[int, int, bytes]], length: int):
        self.length = length
        self.text = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        sizes = np.array([len(p[2]) for p in parts])
        self.ends = np.cumsum(sizes)
        self.key = np.array([p[0] for p in parts])
        self.shift = np.array([p[1] for p in parts]) - (self.ends - sizes)
        whole = np.zeros(len(self.text), bool)  # suffixes that are strings of a segment, not its tail
        for end, size in zip(self.ends, sizes, strict=True):
            whole[end - size : end - length + 1] = True
        # In full: common prefixes read off an order that stops at `length` can come out too long.
        order = suffix_array(self.text, len(self.text))
        same = common_prefixes(self.text, order, length) >= length
        keep = whole[order]
        group = np.cumsum(~same)[keep]
        self.order = order[keep]
        self.repeated = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)

    def strings(self) -> np.ndarray:
        return sliding_window_view(self.text, self.length)

    def merge(self, other: Shard) -> None:
        """Mark strings found in both shards, by binary search in the other's suffix array."""
        mine, theirs = self.strings(), other.strings()
        for at in range(0, len(self.order), 20_000):
            wanted = mine[self.order[at : at + 20_000]]
            low = _search(theirs, other.order, wanted, before_equal=True)
            high = _search(theirs, other.order, wanted, before_equal=False)
            self.repeated[at : at + 20_000] |= high > low
            hits = np.zeros(len(other.order) + 1, np.int64)
            np.add.at(hits, low[high > low], 1)
            np.add.at(hits, high[high > low], -1)
            other.repeated |= np.cumsum(hits)[:-1] > 0

    def spans(self) -> pa.RecordBatch:
        """Runs of repeated start positions as (key, start, stop); stop is the end of the last string."""
        place = np.sort(self.order[self.repeated])
        part = np.searchsorted(self.ends, place, "right")
        new = np.r_[True, (np.diff(place) != 1) | (np.diff(part) != 0)] if len(place) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(place)][: len(first)] - 1
        start = place[first] + self.shift[part[first]]
        stop = place[last] + self.shift[part[last]] + self.length
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.key[part[first]], start, stop)], ["key", "start", "stop"])


def _search(strings: np.ndarray, order: np.ndarray, wanted: np.ndarray, before_equal: bool) -> np.ndarray:
    """For each wanted string, how many in sorted `order` come before it (or are at most equal)."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    rows = np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        there = strings[order[middle]]
        differ = there != wanted
        at = differ.argmax(axis=1)
        below = np.where(differ[rows, at], there[rows, at] < wanted[rows, at], not before_equal)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _shard_search(length: int, shard_bytes: int) -> Callable[[Batches], Batches]:
    """Rows come sorted by anchor.  A shard ends where an anchor ends, or continues in the next."""

    def run(batches: Batches) -> Batches:
        parts: list[tuple[int, int, bytes]] = []
        kept: list[Shard] = []
        size, last = 0, None

        def close(anchor_ends: bool) -> Iterator[pa.RecordBatch]:
            nonlocal parts, kept, size
            if parts:
                shard = Shard(parts, length)
                for earlier in kept:
                    shard.merge(earlier)
                kept.append(shard)
                parts, size = [], 0
            if anchor_ends:
                yield from (shard.spans() for shard in kept)
                kept = []

        for batch in batches:
            for anchor, key, start, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if anchor != last and (kept or size > shard_bytes // 2):
                    yield from close(True)
                elif size > shard_bytes:
                    yield from close(False)
                last = anchor
                parts.append((key, start, text))
                size += len(text)
        yield from close(True)

    return run


def _merge_spans(length: int) -> Callable[[Batches], Batches]:
    """Join overlapping and touching strings of each key, given as runs of start positions."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            runs = batch.column(1)
            counts, flat = np.diff(runs.offsets.to_numpy()), runs.flatten()
            starts, span = flat.field(0), flat.field(1).to_numpy(zero_copy_only=False)
            places = np.diff(starts.offsets.to_numpy())
            row = np.repeat(np.repeat(np.arange(len(counts)), counts), places)
            # Rows lie apart on one line, so that one pass joins the strings of all rows.
            start = starts.flatten().to_numpy().astype(np.int64) + (row << 40)
            order = np.argsort(start)
            start, stop, row = start[order], (start + np.repeat(span, places) - 1 + length)[order], row[order]
            reach = np.maximum.accumulate(stop) if len(stop) else stop
            first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]]) if len(stop) else row
            last = np.r_[first[1:], len(stop)][: len(first)] - 1
            apart = row[first] << 40
            merged = pa.StructArray.from_arrays([pa.array(start[first] - apart), pa.array(reach[last] - apart)], ["start", "stop"])
            bounds = np.searchsorted(row[first], np.arange(len(counts) + 1))
            spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), merged)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["key", "spans"])

    return run


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a key that stands for both, so that rows sharing an id stay apart."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))


def repeated_spans(docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(key, spans) for each text with repeats, keys as in `keyed`.

    spans is an array of (start, stop) byte ranges, sorted and apart.  It covers exactly the bytes
    of strings of `length` bytes that also start anywhere else in the corpus."""
    texts = keyed(docs)
    by_anchor, by_segment = Window.partitionBy("anchor"), Window.partitionBy("anchor", "segment")
    found = (
        texts.select("key", "text")
        .mapInArrow(_segment_rows(length), "anchor long, segment long, key long, span int, starts array<int>")
        .withColumn("mixed", F.min("segment").over(by_anchor) != F.max("segment").over(by_anchor))
        .withColumn("times", F.sum(F.size("starts")).over(by_segment))
        .withColumn("lead", F.min("key").over(by_segment) == F.col("key"))
        .withColumn("single", F.min("times").over(by_anchor) == 1)
    )
    found = frames.staged(found.where("times > 1 or (mixed and single)"), "segments")
    whole = found.where("times > 1").select("key", "starts", "span")

    probe = F.struct("anchor", F.col("starts")[0].alias("start"), "span")
    probes = found.where("mixed and single and lead").groupBy("key").agg(F.collect_list(probe).alias("probes"))
    cut = f"transform(probes, p -> struct(p.anchor, p.start, substring(cast(text as binary), p.start + 1, p.span + {length - 1}) as part))"
    parts = (
        texts.select("key", "text")
        .join(frames.small_side(frames.staged(probes, "probes"), limit=200_000), "key")
        .select("key", F.explode(F.expr(cut)).alias("p"))
        .select("p.anchor", "key", F.col("p.start").cast("long").alias("start"), "p.part")
    )
    sorted_parts = parts.repartition("anchor").sortWithinPartitions("anchor")
    rest = sorted_parts.mapInArrow(_shard_search(length, shard_bytes), "key long, start long, stop long")
    runs = rest.select("key", F.array(F.col("start").cast("int")).alias("starts"), (F.col("stop") - F.col("start") + 1 - length).cast("int").alias("span"))
    runs = whole.union(runs).groupBy("key").agg(F.collect_list(F.struct("starts", "span")).alias("runs"))
    return runs.mapInArrow(_merge_spans(length), "key long, spans array<struct<start:long,stop:long>>")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, text and its repeated spans (null if none) for every row of docs."""
    return keyed(docs).join(frames.small_side(frames.staged(spans, "spans"), limit=200_000), "key", "left").drop("key")


def _digests(batches: Batches) -> Batches:
    for batch in batches:
        out = []
        texts, spans = batch.column(1).cast(pa.binary()), batch.column(2)
        for doc, text, cuts in zip(batch.column(0), texts, spans, strict=True):
            raw, cuts = text.as_py() or b"", cuts.as_py() or []
            kept, at = hashlib.sha256(), 0
            for cut in cuts:
                kept.update(raw[at : cut["start"]])
                at = cut["stop"]
            kept.update(raw[at:])
            removed = sum(c["stop"] - c["start"] for c in cuts)
            out.append((doc.as_py(), len(raw), removed, len(cuts), kept.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True) if out else [()] * 5, _DIGEST_TYPES, strict=True)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


_DIGEST_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]


def repeated_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many repeats of 200-byte strings cover, and a digest of the rest."""
    docs = frames.documents(spark, root)
    return with_spans(docs, repeated_spans(docs)).mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
