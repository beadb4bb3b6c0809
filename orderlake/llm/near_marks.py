"""Near-duplicate documents by 64-bit fingerprints: all texts whose fingerprints differ in few bits.

A fingerprint holds, for each bit, the majority of that bit in the hashes of all runs of three words.
Two fingerprints that differ in at most RADIUS bits share at least 8 - RADIUS of their eight bytes.

1. An inverted index lists fingerprints by the bytes at three positions in one half.  Whoever shares five
   bytes shares three in one of the halves, and so meets in a list.
2. Within a list the bytes that two fingerprints share by position are counted.  Pairs that reach the
   guaranteed number are verified bit by bit.
3. A long list, as thousands of near copies make it, is split by the bytes at two more positions.  Its
   parts leave only three bytes open, so every near fingerprint is looked up instead of compared.

Lists pass on a tree of links, not all pairs, and equal fingerprints count once.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.staging import stored

WIDTH, SEED = 3, 42
RADIUS = 3

_BYTES = 8
_SHARED = _BYTES - RADIUS
_WORDS_AT_ONCE = 1 << 16
#: Rows of a list up to which they are compared with each other, and up to which that is done for many lists at once.
_LONG, _SHORT = 1024, 32

_HALVES = [p for half in (range(4), range(4, 8)) for p in itertools.combinations(half, 3)]
_PARTS = [(*p, *q) for p in _HALVES for q in itertools.combinations(sorted(set(range(_BYTES)) - set(p)), 2)]
#: Positions of the bytes that each kind of list has in common.
_KINDS = [*_HALVES, *_PARTS]


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text in UTF-8; 0 without words, and one run of all words if they are few."""
    digest = functools.partial(xxhash.xxh64_intdigest, seed=SEED)
    votes, runs, words, rest = np.zeros(64, np.int64), 0, [], text.lower()
    while rest:
        more = rest.split(None, _WORDS_AT_ONCE)
        rest = more.pop() if len(more) > _WORDS_AT_ONCE else b""
        words = words[-WIDTH + 1:] + more
        if len(words) >= WIDTH:
            runs += _vote(votes, list(map(digest, map(b" ".join, zip(*(words[k:] for k in range(WIDTH)))))))
    if words and not runs:
        runs = _vote(votes, [digest(b" ".join(words))])
    return int.from_bytes(np.packbits(2 * votes > runs).tobytes(), "big")


def _vote(votes: np.ndarray, hashes: list[int]) -> int:
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes += bits.sum(axis=0, dtype=np.int64)
    return len(hashes)


def with_marks(docs: DataFrame) -> DataFrame:
    """doc_id and mark, the fingerprint as a signed number, of every document (null text: empty)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks.view(np.int64))], names=["doc_id", "mark"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(sign, "doc_id long, mark long"))


def _bytes_at(marks: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """The bytes at some positions, as one number."""
    out = np.zeros(len(marks), np.uint64)
    for p in positions:
        out = out << np.uint64(8) | marks >> np.uint64(8 * (_BYTES - 1 - p)) & np.uint64(255)
    return out


def _entries(marks: DataFrame, first: int, kinds: int) -> DataFrame:
    """Index entries (list, mark, head): per mark those of `kinds` kinds, from `first` on.

    With a column `list` the kinds are those that split it.
    """
    split = "list" in marks.columns

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy().view(np.uint64)
            of = batch.column("list").to_numpy() % len(_KINDS) if split else np.zeros(len(mark), np.int64)
            for k in range(first, first + kinds):
                rows = np.flatnonzero(of == (k - first) // (len(_PARTS) // len(_HALVES)) if split else of == 0)
                lists = _bytes_at(mark[rows], _KINDS[k]) * np.uint64(len(_KINDS)) + np.uint64(k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists.view(np.int64)), *(batch.column(c).take(pa.array(rows)) for c in ("mark", "head"))],
                    names=["list", "mark", "head"])

    return marks.mapInArrow(enter, "list long, mark long, head long")


def _linked(x: np.ndarray) -> np.ndarray:
    """Whether fingerprints that differ by these bits share enough bytes and differ in few bits."""
    shared = (x.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
    out = shared >= _SHARED
    out[out] = np.bitwise_count(x[out]) <= RADIUS
    return out


def _tree(n: int, near: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect rows 0 to n-1 as much as all links do; near(i) gives and takes away the rows next to i."""
    seen = np.zeros(n, bool)
    for start in range(n):
        todo = [] if seen[start] else [start]
        seen[start] = True
        while todo:
            i = todo.pop()
            for j in near(i).tolist():
                if not seen[j]:
                    seen[j] = True
                    todo.append(j)
                    yield i, j


@functools.cache
def _open_bits() -> np.ndarray:
    """All ways to change up to RADIUS of the bits that a part of a long list leaves open."""
    bits = 8 * (_BYTES - _SHARED)
    return np.array([sum(1 << b for b in chosen) for n in range(1, RADIUS + 1)
                     for chosen in itertools.combinations(range(bits), n)], np.int64)


def _links_of_list(kind: int, mark: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links within one list of different fingerprints, as pairs of rows."""
    if kind < len(_HALVES):
        left = np.arange(len(mark))

        def near(i: int) -> np.ndarray:
            nonlocal left
            found = _linked(mark[left] ^ mark[i])
            out, left = left[found], left[~found]
            return out
    else:
        cells = _bytes_at(mark, tuple(set(range(_BYTES)) - set(_KINDS[kind]))).astype(np.int64)
        order = np.argsort(cells)
        waiting = np.zeros(1 << 8 * (_BYTES - _SHARED), bool)
        waiting[cells] = True

        def near(i: int) -> np.ndarray:
            around = cells[i] ^ _open_bits()
            around = around[waiting[around]]
            waiting[around] = False
            return order[np.searchsorted(cells, around, sorter=order)]

    return _tree(len(mark), near)


def _links(entries: DataFrame) -> DataFrame:
    """Links (a, b) between the heads of near fingerprints, from index entries."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_lists(batches):
            lists, mark, head = (rows.column(c).to_numpy() for c in ("list", "mark", "head"))
            mark = mark.view(np.uint64)
            cuts = np.flatnonzero(np.diff(lists, prepend=lists[0] - 1, append=lists[-1] - 1))
            size = np.repeat(np.diff(cuts), np.diff(cuts))
            found = [(np.zeros(0, np.int64),) * 2]
            for lag in range(1, _SHORT):
                i = np.flatnonzero((size[:-lag] <= _SHORT) & (lists[:-lag] == lists[lag:])) if lag < len(lists) else found[0][0]
                if not len(i):
                    break
                i = i[_linked(mark[i] ^ mark[i + lag])]
                found.append((i, i + lag))
            for a in cuts[:-1][np.diff(cuts) > _SHORT]:
                tree = list(_links_of_list(int(lists[a] % len(_KINDS)), mark[a:a + size[a]]))
                found.append(tuple(a + np.array(tree, np.int64).reshape(-1, 2).T))
            i, j = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(head[i]), pa.array(head[j])], names=["a", "b"])

    return entries.repartition("list").sortWithinPartitions("list").mapInArrow(compare, "a long, b long")


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut so that no list is in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("list").to_numpy()
        cut = int(np.searchsorted(lists, lists[-1]))  # where the last list begins
        if held and (cut or held[-1].column("list")[-1].as_py() != lists[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held.clear()
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def groups_of(heads: DataFrame) -> DataFrame:
    """node and component for all heads but the smallest of each group, from different fingerprints (mark, head)."""
    entries = stored(_entries(heads, 0, len(_HALVES)), "entries")
    long = entries.groupBy("list").count().filter(F.col("count") > _LONG).select("list", F.lit(True).alias("long"))
    entries = entries.join(long, "list", "left")
    parts = _entries(entries.filter("long").drop("long"), len(_HALVES), len(_PARTS))
    links = stored(_links(entries.filter("long is null").drop("long").unionByName(parts)), "near")
    return components(links)


def near_marks(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): fingerprint, 16 hexadecimal digits, and component_id.

    component_id is the smallest document that links between fingerprints lead to, itself included.
    Texts without words, and null ones, have fingerprint zero and link like any other.  Documents need
    different ids; rows without one have no result.
    """
    marks = stored(with_marks(docs.filter("doc_id is not null")), "marks")
    heads = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("head")), "heads")
    found = groups_of(heads)
    groups = heads.join(found.withColumnRenamed("node", "head"), "head", "left").select(
        "mark", F.coalesce("component", "head").alias("component_id"))
    return marks.join(groups, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
