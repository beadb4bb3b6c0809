"""Large arrays of counters that every task fills for its rows and Spark adds up block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.bitmaps import bitmap_of, matching
from orderlake.llm.staging import small_batches, stored

_BLOCK = 1 << 16


def _summed_blocks(docs: DataFrame, count: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> DataFrame:
    """Blocks of counters that have any count: block, counts and their total.

    Between tasks they are split into planes of equal bytes, so that they compress well.
    """
    blocks = -(-size // _BLOCK)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(blocks * _BLOCK, np.uint32)
        for batch in batches:
            for found in count(batch):
                np.add.at(total, found, np.uint32(1))
        rows = [(b, c.view(np.uint8).reshape(-1, 4).T.tobytes())
                for b, c in enumerate(total.reshape(-1, _BLOCK)) if c.any()]
        yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int32()),
                                          pa.array([c for _, c in rows], pa.binary())], names=["block", "planes"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, planes in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
                sums[block] = sums.get(block, 0) + part.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary()),
             pa.array([int(c.sum()) for c in sums.values()], pa.int64())], names=["block", "counts", "total"])

    return (docs.mapInArrow(fill, "block int, planes binary").repartition("block")
            .mapInArrow(add, "block int, counts binary, total long"))


def summed(docs: DataFrame, count: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """How often each counter below `size` is in the arrays that `count` gives for the batches of `docs`.

    The sum reaches the driver as `size` numbers however many rows there are.
    """
    out = np.zeros((-(-size // _BLOCK), _BLOCK), np.int64)
    with small_batches(docs.sparkSession):
        rows = _summed_blocks(docs, count, size).toArrow()
    for block, counts in zip(rows.column("block").to_pylist(), rows.column("counts").to_pylist()):
        out[block] = np.frombuffer(counts, np.int64)
    return out.ravel()[:size]


def far_above_usual(docs: DataFrame, count: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """Packed flags of the counters that far exceed their mean, six times its root and 16 more.

    Executors compare, so that the driver gets a bit for each counter instead of its sum.
    """
    blocks = stored(_summed_blocks(docs, count, size), "counters")
    usual = (blocks.agg(F.sum("total")).first()[0] or 0) / size
    limit = usual + 6 * usual**0.5 + 16

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [np.packbits(np.frombuffer(c, np.int64) > limit).tobytes() for c in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(flags, pa.binary())], names=["block", "flags"])

    out = np.zeros((-(-size // _BLOCK), _BLOCK // 8), np.uint8)
    rows = blocks.select("block", "counts").mapInArrow(compare, "block int, flags binary").toArrow()
    for block, flags in zip(rows.column("block").to_pylist(), rows.column("flags").to_pylist()):
        out[block] = np.frombuffer(flags, np.uint8)
    return out.ravel()[:-(-size // 8)]


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in `ids` (one long column) and of a few others.

    It spares a join with `ids` most of the texts: tasks know the ids by a bitmap.
    """
    hashes = ids.dropna().select(F.xxhash64(F.col(ids.columns[0]).cast("long")))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    return matching(docs.withColumn("hash", F.xxhash64("doc_id")), "hash", bitmap_of(hashes, ids.count())).drop("hash")
