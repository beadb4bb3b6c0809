"""Packing of tokenised documents into as few fixed-length sequences as possible.

How full sequences can be depends only on how many pieces have each length, a table of at most
`capacity` rows however many documents there are.  The packing is planned on that table:

1. Dominance: a set that fills a sequence together with the longest open piece, and that no other
   choice can beat, is fixed for good.  That holds for a piece that fills the rest exactly, for the
   largest piece that fits when no two fit, and for an empty rest.
2. What is left is packed best-fit: the longest piece goes to the fullest sequence that can take it.

Both steps handle all pieces of a length at once, so the plan is short.  Spark then numbers the
pieces of each length and looks up every piece's sequence and place.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.staging import stored
from orderlake.llm.tokens import token_ids

CAPACITY = 2048

#: A planned group of alike sequences: how many, and the piece lengths in each, in order.
Pattern = tuple[int, tuple[int, ...]]


def dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Fix every sequence whose content is proven best, from the longest pieces on; return the rest too.

    With a piece goes the largest other one that fits.  No choice beats the two if they fill the
    sequence, or if no two pieces fit beside the first.
    """
    left = {n: k for n, k in counts.items() if k > 0}
    lengths = sorted(left)
    fixed: list[Pattern] = []

    def fix(many: int, *content: int) -> None:
        fixed.append((many, content))
        for n in content:
            left[n] -= many
            if not left[n]:
                lengths.remove(n)

    for longest in sorted(left, reverse=True):
        while many := left[longest]:
            room = capacity - longest
            others = lengths[:bisect.bisect_right(lengths, room)]
            if others and others[-1] == longest and many == 1:
                others.pop()
            if not others:
                fix(many, longest)
                continue
            partner, least = others[-1], others[0]
            spare = left[least] - (least == longest)
            two = 2 * least if spare > 1 else least + others[1] if len(others) > 1 else capacity
            if partner != room and two <= room:
                break
            if partner == longest:
                fixed.append((many // 2, (longest, longest)))
                left[longest] = many % 2
                if not left[longest]:
                    lengths.remove(longest)
            else:
                fix(min(many, left[partner]), longest, partner)
    return fixed, {n: k for n, k in left.items() if k}


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing over lengths with multiplicities."""
    open_by_room: dict[int, list[Pattern]] = defaultdict(list)
    rooms: list[int] = []

    def put(many: int, content: tuple[int, ...], room: int) -> None:
        if not open_by_room[room]:
            bisect.insort(rooms, room)
        open_by_room[room].append((many, content))

    for length in sorted(counts, reverse=True):
        many = counts[length]
        while many:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if many >= each:
                    put(many // each, (length,) * each, capacity - each * length)
                if many % each:
                    put(1, (length,) * (many % each), capacity - many % each * length)
                break
            room = rooms[at]
            there, content = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            each = min(room // length, many)
            taken = min(there, many // each)
            if there > taken:
                put(there - taken, content, room)
            put(taken, content + (length,) * each, room - each * length)
            many -= taken * each
    return [p for group in open_by_room.values() for p in group]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Sequences for `counts` pieces of each length; every piece is in exactly one."""
    fixed, rest = dominating_sets(counts, capacity)
    return fixed + best_fit(rest, capacity)


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """By length: rows (first rank, first sequence, offset); ranks count the pieces of a length."""
    used: Counter[int] = Counter()
    rows = defaultdict(list)
    sequence = 0
    for many, content in patterns:
        offset = 0
        for length in content:
            rows[length].append((used[length], sequence, offset))
            used[length] += many
            offset += length
        sequence += many
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def tokenised_pieces(docs: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and its block and rank there.

    A document is its token ids and a closing 0; null texts count as empty.  Only documents longer
    than `capacity` are cut, and their first piece takes what is over.  `block` numbers the task that
    made the row, `rank` the pieces of one length within a block.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(folder, text.as_py() or ""), 0], "<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    end = start + ((len(ids) - start - 1) % capacity + 1)
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end]),
                                 block, seen[length]))
                    seen[length] += 1
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "rank"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, block long, rank long")


def pack(docs: DataFrame, folder: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `capacity` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset per piece; offsets in a
    sequence leave no gap.  `folder` holds the vocabulary (default: $TOKENIZER_DIR).  Repeated rows
    are packed as often as they come.
    """
    pieces = stored(tokenised_pieces(docs, folder or os.environ["TOKENIZER_DIR"], capacity), "pieces")
    per_block = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"] for r in  # at most `capacity` rows
              per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros((2, len(rank)), np.int64)
            for n in np.unique(length):
                rows, of = places.value[n], np.flatnonzero(length == n)
                at = np.searchsorted(rows[:, 0], rank[of], "right") - 1
                sequence[of] = rows[at, 1] + rank[of] - rows[at, 0]
                offset[of] = rows[at, 2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return (pieces.join(offsets, ["length", "block"])
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("base") + F.col("rank")).alias("rank"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))
