"""Sets of 64-bit hashes as bitmaps: small enough for every task, with a bound on their size.

A bitmap answers "may be in the set" or "is not in the set".  The more hashes it holds, the more often
it says "may be" of others, so it only ever spares work; what it lets through is decided exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bitmap has between 2**16 and 2**29 bits (64 MB), about 16 for each hash.
_LEAST_BITS, _MOST_BITS = 16, 29


class Bitmap:
    """Flags for the leading bits of hashes."""

    def __init__(self, flags: np.ndarray) -> None:
        self.flags = flags
        self.shift = np.uint64(64 - (len(flags) * 8 - 1).bit_length())

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash whether it may be in the set."""
        cell = hashes >> self.shift
        return (self.flags[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def __or__(self, other: Bitmap) -> Bitmap:
        """The union; the larger bitmap sets the size."""
        small, large = sorted((self, other), key=lambda b: len(b.flags))
        times = len(large.flags) // len(small.flags)
        bits = np.repeat(np.unpackbits(small.flags, bitorder="little"), times)
        return Bitmap(large.flags | np.packbits(bits, bitorder="little"))


def bitmap_of(hashes: DataFrame, size: int) -> Bitmap:
    """The bitmap of a column of hashes (long), of which there are about `size`.

    Executors set the bits, so only the flags reach the driver.
    """
    bits = min(_MOST_BITS, max(_LEAST_BITS, math.ceil(math.log2(16 * size + 1))))
    cell = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits) + 1
    blocks = (hashes.groupBy(F.bitmap_bucket_number(cell).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("flags")).toArrow())
    flags = np.zeros((-(-(1 << bits) // 32768), 4096), np.uint8)
    for block, part in zip(blocks.column("block").to_pylist(), blocks.column("flags").to_pylist()):
        flags[block - 1] = np.frombuffer(part, np.uint8)
    return Bitmap(flags.ravel()[:(1 << bits) // 8])


def matching(rows: DataFrame, column: str, bitmap: Bitmap, inside: bool = True) -> DataFrame:
    """Rows whose hash in `column` may be in the bitmap, or with inside=False those whose hash is not."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(batch.column(column).to_numpy().view(np.uint64)) == inside))

    return rows.mapInArrow(pick, rows.schema)
