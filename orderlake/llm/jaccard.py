"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

1. Equal shingle sets are one class, and only its smallest document goes on.
2. Two sets that are similar enough share one of their first shingles, in any order that is the same
   for all documents and as long as "first" covers what the sets may differ in.  The order here puts
   shingles that many documents share last, so that common lines and passages bring nobody together.
3. Documents meet in a tile per shingle, split further where a shingle is hot.  Within a tile only
   neighbouring size bands are compared, first by hashed bitmaps: bits in which two bitmaps differ
   stand for shingles in which the sets differ, which bounds the overlap from above.
4. For pairs that pass, the sorted shingle arrays are intersected exactly.

A hot tile first proposes only a spanning tree of its best pairs.  Once these are decided, it proposes
all pairs between documents that are still apart, so no link is lost and none is tested in vain.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.bitmaps import bitmap_of, matching
from orderlake.llm.components import components
from orderlake.llm.counters import far_above_usual, texts_of
from orderlake.llm.staging import stored
from orderlake.llm.text_arrays import mix, shingle_hashes, slices, words_of

WIDTH = 5
#: Two documents link when PERCENT of their united shingles are shared.
PERCENT = 80

_CELL_BITS = 22
#: Bits that stand for a set in a tile, and the most where a hot tile compares all its rows.  A wide
#: bitmap has as many as the set needs.
_BITS, _MOST_BITS = 512, 1 << 14
#: Rows of a tile up to which all its pairs are proposed at once, and above which it is split.
_SMALL_TILE, _LARGE_TILE = 64, 2048
#: Pairs that a task holds before it passes them on.
_PAIRS_AT_ONCE = 1 << 16


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    h, text, _ = shingle_hashes(words_of(texts), WIDTH)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    return [np.unique(h[a:b]) for a, b in zip(cuts, cuts[1:])]


def _cell(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def common_cells(docs: DataFrame) -> np.ndarray:
    """Packed flags of the cells of hashed shingles that far more documents than usual hit."""
    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (_cell(s) for part in slices(batch) for s in _sets(part.column("text")))

    return far_above_usual(docs.select("text"), count, 1 << _CELL_BITS)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n (shingles), a digest of the set, its bitmaps and its first shingles."""
    common = docs.sparkSession.sparkContext.broadcast(common_cells(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.unpackbits(common.value).astype(bool)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for s in _sets(part.column("text")):
                    first = len(s) - -(-len(s) * PERCENT // 100) + 1 if len(s) else 0
                    last = late[_cell(s)]
                    order = np.concatenate([s[~last], s[last]])[:first]
                    width = max(_BITS, 1 << len(s).bit_length())
                    wide = np.bincount((mix(s, 3) % np.uint64(width)).astype(np.int64), minlength=width)
                    wide = np.packbits(wide & 1 == 1).tobytes()
                    rows.append((len(s), *(int(mix(s, k).sum().view(np.int64)) if len(s) else 0 for k in (1, 2)),
                                 *(_folded(wide, min(width, most) // 8).tobytes() for most in (_BITS, _MOST_BITS)), wide,
                                 order.view(np.int64)))
                columns = zip(*rows)
                kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * 3, pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    names=["doc_id", "n", "digest", "digest2", "bits", "more_bits", "wide", "first"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n long, digest long, digest2 long, bits binary, more_bits binary, wide binary, first array<long>")


class _Tile:
    """Rows of one or more tiles: their numbers, documents, set sizes, bitmaps and labels."""

    def __init__(self, rows: pa.Table) -> None:
        key = [rows.column(c).to_numpy() for c in ("shingle", "tile")]
        new = np.ones(rows.num_rows, bool)
        new[1:] = (key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1])
        self.cuts = np.append(np.flatnonzero(new), rows.num_rows)
        self.tile = np.cumsum(new)
        self.doc, self.n, self.label = (rows.column(c).to_numpy() for c in ("doc_id", "n", "label"))
        self.bits = rows.column("bits").to_pylist()
        self.even = None  # all bitmaps in one array, once they are known to have the same width

    def gap(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Differing bits, as a share of the most with which documents i and j may still link; inf: apart."""
        if self.even is None:
            self.even = np.frombuffer(b"".join(self.bits), np.uint64).reshape(-1, _BITS // 64)
        a, b = self.n[i], self.n[j]
        most = (a + b) * (100 - PERCENT) / (100 + PERCENT)
        gap = np.bitwise_count(self.even[i] ^ self.even[j]).sum(-1, dtype=np.int64) / most
        near = (np.minimum(a, b) * 100 >= np.maximum(a, b) * PERCENT) & (self.label[i] != self.label[j]) & (gap <= 1)
        return np.where(near, gap, np.inf)

    def small(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs that may link within tiles of few rows."""
        few = np.repeat(np.diff(self.cuts), np.diff(self.cuts)) <= _SMALL_TILE
        for lag in range(1, _SMALL_TILE):
            i = np.flatnonzero(few[:-lag] & (self.tile[:-lag] == self.tile[lag:])) if lag < len(few) else []
            if not len(i):
                return
            i = i[np.isfinite(self.gap(i, i + lag))]
            yield i, i + lag

    def trees(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For tiles of many rows: the best pairs that connect as much as all that may link."""
        for a, b in zip(self.cuts, self.cuts[1:]):
            if b - a <= _SMALL_TILE:
                continue
            rows = np.arange(a, b)
            best, nearest, tree = np.full(len(rows), np.inf), rows.copy(), []
            while len(rows):
                k = best.argmin()
                i = rows[k]
                if best[k] < np.inf:
                    tree.append((nearest[k], i))
                rows, best, nearest = (np.delete(x, k) for x in (rows, best, nearest))
                gap = self.gap(np.full(len(rows), i), rows)
                closer = gap < best
                best[closer], nearest[closer] = gap[closer], i
            yield tuple(np.array(tree, np.int64).reshape(-1, 2).T)

    def apart(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For tiles of many rows: all pairs of different labels that may link, by bitmaps of any width."""
        width = np.array([len(x) for x in self.bits])
        for a, b in zip(self.cuts, self.cuts[1:]):
            rows = a + np.argsort(self.n[a:b], kind="stable")  # so widths rise as well
            for w in np.unique(width[rows]):
                # Linked sets differ in size by less than two, so their widths are equal or one is double.
                near = rows[(width[rows] == w) | (width[rows] == 2 * w)]
                marks = np.array([_folded(self.bits[i], w) for i in near])
                n, label = self.n[near], self.label[near]
                last = np.searchsorted(n, n * 100 / PERCENT, "right")  # the next size band begins
                for k in range(int((width[near] == w).sum())):
                    j = slice(k + 1, last[k])
                    differ = np.bitwise_count(marks[j] ^ marks[k]).sum(-1, dtype=np.int64)
                    found = (label[j] != label[k]) & (differ * (100 + PERCENT) <= (n[j] + n[k]) * (100 - PERCENT))
                    j = near[j][found]
                    yield np.full(len(j), near[k]), j


def _folded(bits: bytes, width: int) -> np.ndarray:
    """A bitmap brought to a smaller width (in bytes): it is the XOR of its parts."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 8))


def candidate_pairs(tiles: DataFrame, again: bool = False) -> DataFrame:
    """Pairs a < b that may link, from rows shingle, tile, doc_id, n, bits, label sorted by tile."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            t, found, size = _Tile(rows), [], 0
            for i, j in t.apart() if again else itertools.chain(t.small(), t.trees()):
                found.append((t.doc[i], t.doc[j]))
                size += len(i)
                if size > _PAIRS_AT_ONCE:
                    yield in_order(found)
                    found, size = [], 0
            if size:
                yield in_order(found)

        def in_order(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            i, j = (np.concatenate(x) for x in zip(*found))
            a, b = np.unique(np.stack([np.minimum(i, j), np.maximum(i, j)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows = pa.Table.from_batches(held)
            cut = int(_Tile(rows).cuts[-2])  # the last tile may go on
            if cut:
                yield from pairs(rows.slice(0, cut))
            held = rows.slice(cut).combine_chunks().to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held))

    return tiles.mapInArrow(compare, "a long, b long").distinct()


def _may_link(a: bytes, b: bytes, sizes: int) -> bool:
    """Whether two wide bitmaps allow a link between sets of `sizes` shingles together."""
    width = min(len(a), len(b))
    return np.bitwise_count(_folded(a, width) ^ _folded(b, width)).sum(dtype=np.int64) * (100 + PERCENT) <= sizes * (100 - PERCENT)


def linked_pairs(docs: DataFrame, signed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough.

    The wide bitmaps of `signed` rule out most others before any text moves; exact intersection decides.
    """
    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_may_link(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("wide", "wide2", "sizes")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keep = []
                for s, t in zip(_sets(part.column("text")), _sets(part.column("other"))):
                    shared = len(np.intersect1d(s, t, assume_unique=True))
                    keep.append(100 * shared >= PERCENT * (len(s) + len(t) - shared) > 0)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    marks = signed.select(F.col("doc_id").alias("a"), "n", "wide")
    other = signed.select(F.col("doc_id").alias("b"), F.col("n").alias("n2"), F.col("wide").alias("wide2"))
    pairs = stored(pairs.join(marks, "a").join(other, "b")
                   .select("a", "b", "wide", "wide2", (F.col("n") + F.col("n2")).alias("sizes"))
                   .mapInArrow(sieve, "a long, b long"), "pairs")
    texts = stored(texts_of(docs, pairs.select(F.explode(F.array("a", "b")))), "texts")
    both = (pairs.join(texts.withColumnRenamed("doc_id", "a"), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b"))
    return both.select("a", "b", "text", "other").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_shingles, copy_of and component_id.

    copy_of is the smallest document with the same shingles, component_id the smallest one that links
    lead to, each the document itself if there is no other.  A text without words, or null, links with
    nothing.  A text of fewer than five words is one shingle.  Links within a group are not listed, as
    only those that connect it are looked for.
    """
    signed = stored(signatures(docs), "signatures")
    digest = ["n", "digest", "digest2"]
    classes = stored(signed.filter("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("copy_of")), "classes")
    heads = stored(signed.drop("wide", *digest[1:])
                   .join(classes.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi"), "heads")
    first = heads.select("doc_id", F.explode("first").alias("shingle"))
    shared = stored(first.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), "shingles")
    met = matching(first, "shingle", bitmap_of(shared.select("shingle"), shared.count())).join(shared, "shingle")
    blocks = F.ceil(F.col("rows") / _LARGE_TILE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    tile = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.least(own, k) * blocks + F.greatest(own, k))
    met = stored(met.select("doc_id", "shingle", "rows", F.explode(tile).alias("tile")), "tiles")

    def tiles(rows: DataFrame, label: DataFrame, bits: str) -> DataFrame:
        marks = heads.select("doc_id", "n", F.col(bits).alias("bits")).join(label, "doc_id", "left")
        return (rows.join(marks.withColumn("label", F.coalesce("label", "doc_id")), "doc_id")
                .select("shingle", "tile", "doc_id", "n", "bits", "label")
                .repartition("shingle", "tile").sortWithinPartitions("shingle", "tile"))

    nobody = classes.select(F.col("copy_of").alias("doc_id"), F.col("copy_of").alias("label")).limit(0)
    links = stored(linked_pairs(docs, signed, candidate_pairs(tiles(met, nobody, "bits"))), "near")
    found = components(links)
    hot = met.filter(F.col("rows") > _SMALL_TILE)
    if hot.take(1):
        label = found.select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
        more = linked_pairs(docs, signed, candidate_pairs(tiles(hot, label, "more_bits"), again=True))
        found = components(links.unionByName(more))
    return (signed.join(classes, digest, "left")
            .join(found.select(F.col("node").alias("copy_of"), "component"), "copy_of", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("copy_of", "doc_id").alias("copy_of"),
                    F.coalesce("component", "copy_of", "doc_id").alias("component_id")))
