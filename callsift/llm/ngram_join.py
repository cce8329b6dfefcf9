"""Similarity join of documents on word shingles by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.  For a
query set this asks which indexed sets share at least T shingles with it.  Each search task holds an
inverted index; for a query it merges the short lists with a heap, keeps documents that can still
reach T, and probes the long lists for those only (DivideSkip).

Which documents meet in a task is decided by signatures without loss.  The hash range is cut into
more parts than two linked sets of that size can have differences, so linked sets agree on several
whole parts.  A signature is the hash of one part, and only documents sharing enough are compared.
Documents are first compared with the smallest one of their groups of equal signatures.  Only groups
that still span several components are searched in full, which keeps groups of copies linear.

With 2 * need - 1 shared signatures, two linked documents either have one of them as the smallest in
`need` groups, and are compared at once, or are both among the others in `need` groups.  So both steps
leave out documents that meet in fewer groups, without losing a link.

Defined cases: a null, empty or blank text has no shingles and no links; a text with fewer words
than a shingle has one, its whole word sequence; repeated rows of an id are one document.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.llm.components import connected_components
from callsift.llm.text import Slice, mix, row_sums, slices, words

_U = np.uint64
_TOKEN_BITS = 48
_QUERIES_PER_TASK = 20_000
# Linked sets have to meet in one more group for every so many shingles that they may differ in.
_PER_NEED = 8
_MOST_NEED = 127
_PROBED = 256
_MERGED = 8
# How much a probe of a long list costs against merging it; higher values leave fewer lists to probe.
_PROBE_COST = 0.3


def shingle_sets(piece: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 48-bit shingle hashes of each row, and where each row's set begins."""
    found = words(piece)
    row, bounds, h = found.row, found.bounds, found.hash
    tokens, owner = np.zeros(0, _U), np.zeros(0, np.int64)
    if len(h) >= size:
        joined = h[: len(h) - size + 1].copy()
        for i in range(1, size):
            joined = mix(joined) + h[i : len(h) - size + 1 + i]
        whole = row[: len(joined)] == row[size - 1 :]
        tokens, owner = mix(joined[whole]), row[: len(joined)][whole]
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        one = np.array([hash_sequence(h[bounds[i] : bounds[i + 1]]) for i in short], _U)
        tokens, owner = np.concatenate([tokens, one]), np.concatenate([owner, short])
    keys = np.sort((owner.astype(_U) << _U(_TOKEN_BITS)) | (tokens >> _U(64 - _TOKEN_BITS)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(piece.rows + 1, dtype=_U) << _U(_TOKEN_BITS))
    return keys & _U((1 << _TOKEN_BITS) - 1), starts


def hash_sequence(h: np.ndarray) -> int:
    """Hash of a sequence shorter than a shingle; its length keeps it apart from shingles."""
    joined = np.array([len(h)], _U)
    for x in h:
        joined = mix(joined) + x
    return int(mix(joined)[0])


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower ends of size bands; linked sets are in the same band or in neighbouring ones."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array([*ends, ends[-1] * 100 // percent + 1])


def band_parts(ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each band label: the number of hash parts, how many of them may be empty, and `need`.

    Label j is shared by sets of bands j-1 and j.  Linked sets of them differ in at most `most`
    shingles, so of most + shared + empty parts, `shared` that are filled are equal if at most `empty`
    are empty in both.  Sets with more empty parts also give signatures to those."""
    parts, empty, needs = [1], [0], [1]
    for j in range(1, len(ends)):
        most = (100 - percent) * 2 * int(ends[j] - 1) // (100 + percent)
        need = min(1 + most // _PER_NEED, _MOST_NEED)
        shared = 2 * need - 1
        per_part = ends[max(j - 2, 0)] / (most + shared)
        spare = 0 if most == 0 else 1 + int(2 * (most + shared) * np.exp(-per_part))
        parts.append(most + shared + spare)
        empty.append(spare)
        needs.append(need)
    return np.array(parts), np.array(empty), np.array(needs)


def signatures(tokens: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) pairs of all sets.

    The last 8 bits of a signature are its kind: `need`, and one bit to tell a set's two labels apart."""
    sizes = np.diff(starts)
    ends = size_bands(percent, int(sizes.max(initial=1)))
    parts, spare, needs = band_parts(ends, percent)
    band = np.searchsorted(ends, sizes, "right")
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(tokens + _U(1))
    rows, out = [], []
    for label in (band, band + 1):
        k = parts[np.minimum(label, len(parts) - 1)]
        part = (((tokens >> _U(16)) * k[owner].astype(_U)) >> _U(32)).astype(np.int64)
        cell = owner * (int(k.max(initial=1)) + 1) + part
        first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
        sums = np.add.reduceat(mixed, first) if len(first) else np.zeros(0, _U)
        row, place = owner[first], part[first]
        bare = k - np.bincount(row, minlength=len(sizes))
        for i in np.flatnonzero((bare > spare[np.minimum(label, len(parts) - 1)]) & (sizes > 0)):
            gaps = np.setdiff1d(np.arange(k[i]), place[row == i])
            row, place = np.r_[row, np.full(len(gaps), i)], np.r_[place, gaps]
            sums = np.r_[sums, np.zeros(len(gaps), _U)]
        rows.append(row)
        whole = mix(mix(sums + _U(7)) + (label[row].astype(_U) << _U(32)) + place.astype(_U))
        kind = needs[np.minimum(label, len(needs) - 1)] * 2 + label % 2
        out.append((whole & ~_U(255)) | kind[row].astype(_U))
    return np.concatenate(rows), np.concatenate(out)


def _signature_rows(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in slices(batch.column(1)):
                tokens, starts = shingle_sets(piece, size)
                row, sig = signatures(tokens, starts, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sig.view(np.int64)), pa.array(ids[piece.first + row])], ["signature", "doc"]
                )

    return run


def _set_sizes(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(shingle_sets(piece, size)[1]) for piece in slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["doc_id", "n_shingles"]
            )

    return run


def merge_lists(lists: list[np.ndarray]) -> np.ndarray:
    """All entries of sorted lists in order; a heap gives the shortest lists to merge next."""
    heap = [(len(one), i, one) for i, one in enumerate(lists)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        runs = [heapq.heappop(heap)[2] for _ in range(min(_MERGED, len(heap)))]
        run = np.sort(np.concatenate(runs), kind="stable")
        heapq.heappush(heap, (len(run), made, run))
        made += 1
    return heap[0][2]


class InvertedIndex:
    """Inverted lists over some sets, searched for sets that share enough tokens with a query."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        self.ids, self.percent = ids, percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate([np.zeros(0, _U), *sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.lexsort((owner, tokens))
        self.owner = owner[order]
        self.tokens, self.begin = np.unique(tokens[order], return_index=True)
        self.end = np.r_[self.begin[1:], len(tokens)]
        # Token rank and document in one sorted array, so one call probes many lists.
        self.postings = np.repeat(np.arange(len(self.tokens)), self.end - self.begin) * len(sets) + self.owner

    def search(self, query: np.ndarray) -> list[int]:
        """Ids of all indexed sets whose similarity to the query reaches the threshold."""
        need = -(-self.percent * len(query) // 100)
        if not len(self.tokens) or not len(query):
            return []
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        hit = at[self.tokens[at] == query]
        if len(hit) < need:
            return []
        length = self.end[hit] - self.begin[hit]
        hit = hit[np.argsort(length, kind="stable")]
        n_long = min(need - 1, int(need / (_PROBE_COST * np.log2(length.max() + 1) + 1)))
        short, long = hit[: len(hit) - n_long], hit[len(hit) - n_long :]
        merged = merge_lists([self.owner[self.begin[i] : self.end[i]] for i in short])
        first = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]])
        counts = np.diff(np.r_[first, len(merged)])
        able = counts + n_long >= need
        docs, counts = merged[first[able]], counts[able]
        found = []
        for at in range(0, len(docs), _PROBED):
            doc, shared = docs[at : at + _PROBED], counts[at : at + _PROBED]
            probes = long * len(self.ids) + doc[:, None]
            spot = np.minimum(np.searchsorted(self.postings, probes), len(self.postings) - 1)
            shared = shared + (self.postings[spot] == probes).sum(1)
            linked = 100 * shared >= self.percent * (len(query) + self.sizes[doc] - shared)
            found += [self.ids[i] for i in doc[linked]]
        return found


def _search(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come sorted by block, its indexed documents before its queries.

    Of the links found in a block, only those that join two of its components so far are returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, ids, sets = None, None, [], []
        parent: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := parent.get(node, node)) != node:
                parent[node] = parent.get(up, up)
                node = up
            return node

        for batch in batches:
            blocks, query, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            left, right = [], []
            for piece in slices(batch.column(3)):
                tokens, starts = shingle_sets(piece, size)
                for i in range(piece.rows):
                    row, own = piece.first + i, tokens[starts[i] : starts[i + 1]]
                    if blocks[row] != block:
                        block, index, ids, sets = blocks[row], None, [], []
                        parent.clear()
                    if not query[row]:
                        ids.append(int(doc[row]))
                        sets.append(own)
                        continue
                    if index is None:
                        index = InvertedIndex(ids, sets, percent)
                        sets = []
                    for partner in index.search(own):
                        a, b = top(int(doc[row])), top(partner)
                        if a != b:
                            parent[a] = b
                            left.append(int(doc[row]))
                            right.append(partner)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["doc", "partner"])

    return run


def _links(texts: DataFrame, routes: DataFrame, size: int, percent: int) -> DataFrame:
    """Search the blocks of `routes` (block, query, doc); texts are (doc_id, text)."""
    rows = texts.join(frames.small_side(routes), texts.doc_id == routes.doc).select("block", "query", "doc", "text")
    placed = rows.repartition("block").sortWithinPartitions("block", "query")
    return placed.mapInArrow(_search(size, percent), "doc long, partner long")


def link_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, component_id) of the documents that have links.

    docs needs doc_id and text; other columns are ignored.  Texts link when
    100 * shared >= percent * all shingles of the two.  component_id is the smallest linked id."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = texts.mapInArrow(_signature_rows(size, percent), "signature long, doc long")
    group = Window.partitionBy("signature")
    peers = rows.select("*", F.min("doc").over(group).alias("pivot"), F.max("doc").over(group).alias("last"))
    shared = frames.staged(peers.where("pivot <> last").drop("last"), "signatures")

    met = _meeting_enough(shared.where("doc <> pivot"), "doc", "pivot")
    pairs = frames.staged(met.select("doc", "pivot").distinct(), "pairs")
    blocks = max(8, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    load = frames.staged(pairs.groupBy("pivot").agg(F.ceil(F.count("doc") / _QUERIES_PER_TASK).alias("salts")), "load")
    block = F.expr(f"pmod(xxhash64(pivot, salt), {blocks})").alias("block")
    asked = pairs.join(load, "pivot").withColumn("salt", F.expr("pmod(xxhash64(doc), salts)"))
    indexed = load.withColumn("salt", F.explode(F.expr("sequence(0L, salts - 1)")))
    routes = asked.select(block, F.lit(1).alias("query"), "doc").union(
        indexed.select(block, F.lit(0).alias("query"), F.col("pivot").alias("doc"))
    )
    links = frames.staged(_links(texts, frames.staged(routes.distinct(), "routes"), size, percent), "links")
    found = connected_components(links, "doc", "partner")

    rest = frames.staged(_open_groups(shared, found, blocks), "routes")
    if rest.isEmpty():
        return found.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    more = _links(texts, rest, size, percent)
    found = connected_components(links.union(more), "doc", "partner")
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def _meeting_enough(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys with as many signatures of one kind as that kind needs."""
    kind = F.col("signature").bitwiseAND(F.lit(255)).cast("int").alias("kind")
    counted = rows.groupBy(*keys, kind).agg(F.count(F.lit(1)).alias("groups"))
    return counted.where("groups >= shiftright(kind, 1)")


def _open_groups(shared: DataFrame, found: DataFrame, blocks: int) -> DataFrame:
    """Routes to search the signature groups whose members, pivot aside, are in several components.

    A missing link joins two components, so one of its ends is outside the pivot's component.  Those
    documents are indexed, and all members are queries.  Groups with the same pivot share most members,
    so they are searched together; for pivots with very many documents, by part of the signatures.
    Documents in fewer of these groups than a link needs are left out."""
    placed = shared.join(found, shared.doc == found.node, "left").withColumn("component", F.coalesce("component", "doc"))
    other = F.when(F.col("doc") != F.col("pivot"), F.col("component"))
    home = F.max(F.when(F.col("doc") == F.col("pivot"), F.col("component"))).alias("home")
    mixed = placed.groupBy("signature").agg(F.min(other).alias("low"), F.max(other).alias("high"), home)
    members = frames.staged(placed.where("doc <> pivot").join(mixed.where("low <> high"), "signature"), "members")
    able = frames.staged(_meeting_enough(members, "doc").select("doc").distinct(), "able")
    members = members.join(frames.small_side(able), "doc", "left_semi")
    load = members.groupBy("pivot").agg(F.ceil(F.approx_count_distinct("doc") / _QUERIES_PER_TASK).alias("salts"))
    members = members.join(load, "pivot")
    block = F.expr(f"pmod(xxhash64(pivot, pmod(signature, salts)), {blocks})").alias("block")
    indexed = members.where("component <> home").select(block, F.lit(0).alias("query"), "doc")
    return indexed.union(members.select(block, F.lit(1).alias("query"), "doc")).distinct()


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shingle count and the smallest id reachable by links.

    Three-word shingles, similarity of at least 0.9."""
    docs = frames.documents(spark, root)
    sizes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_set_sizes(3), "doc_id long, n_shingles long")
    joined = sizes.join(link_components(docs, size=3, percent=90), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
