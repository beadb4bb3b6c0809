"""Document fingerprints whose bits agree as far as the documents do, and the search among them.

Every run of three words votes on each of 128 bits with the bits of its hash; longer runs, which are
rarer, weigh more.  A fingerprint is 32 hexadecimal digits.  A document without words has the
fingerprint of no votes, all zeros.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_arrays import mix, shingle_hashes, slices, words_of

BITS, WIDTH = 128, 3
_DIGITS = BITS // 4
_MOST_WEIGHT = 31
_TERMS_AT_ONCE = 1 << 15


def fingerprints_of(texts: pa.Array) -> list[str]:
    """The fingerprint of each text (null: empty)."""
    words = words_of(texts)
    terms, text, first = shingle_hashes(words, WIDTH)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    sizes = np.concatenate([[0], np.cumsum(words.end - words.start)])
    weight = sizes[np.minimum(first + WIDTH, words.first[text + 1])] - sizes[first]
    weight = np.minimum(weight, _MOST_WEIGHT).astype(np.float32)
    digests = np.stack([terms, mix(terms, 1)], axis=1).view(np.uint8)
    out = []
    for a, b in zip(cuts, cuts[1:]):
        votes = np.zeros(BITS)
        for at in range(a, b, _TERMS_AT_ONCE):
            to = min(b, at + _TERMS_AT_ONCE)
            votes += weight[at:to] @ np.unpackbits(digests[at:to], axis=1).astype(np.float32)
        out.append(np.packbits(2 * votes > weight[a:b].sum(dtype=np.float64)).tobytes().hex())
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add fingerprints to `docs`: `columns` names a new column for each text column.

    Other columns pass through; text columns in `columns` are dropped.
    """
    kept = [c for c in docs.columns if c not in columns]
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), *(f"`{c}` string" for c in columns.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [pa.array([f for part in slices(batch, c) for f in fingerprints_of(part.column(c))],
                              pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *marks],
                                             names=[*kept, *columns.values()])

    return docs.mapInArrow(add, schema)


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    def half(x: Column, at: int) -> Column:
        return F.conv(F.substring(x, at, 16), 16, -10).cast("long")

    return sum((F.bit_count(half(a, at).bitwiseXOR(half(b, at))) for at in (1, 17)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of the angle between two documents' terms, as their fingerprints show it; at least 0."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(np.pi) * distance(a, b) / BITS))


def near_fingerprints(marks: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of different fingerprints within `radius` bits: fingerprint, other, distance.

    `marks` has a column `fingerprint`; equal ones count once, so that copies cost nothing.  The
    digits are cut into `blocks`, more than `radius`.  Two near fingerprints agree in all but
    `radius` of them, so they meet in the table of one choice of `blocks - radius` blocks.
    """
    if not 0 <= radius < blocks <= _DIGITS:
        raise ValueError("blocks must be more than radius and at most the number of digits")
    cuts = [_DIGITS * k // blocks for k in range(blocks + 1)]
    parts = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    keys = [F.concat(F.lit(f"{k}:"), *chosen)
            for k, chosen in enumerate(itertools.combinations(parts, blocks - radius))]
    tables = (marks.select("fingerprint").filter("fingerprint is not null").distinct()
              .select("fingerprint", F.explode(F.array(*keys)).alias("key")))
    other = tables.select(F.col("fingerprint").alias("other"), "key")
    return (tables.join(other, "key").filter("fingerprint < other").select("fingerprint", "other").distinct()
            .withColumn("distance", distance(F.col("fingerprint"), F.col("other")))
            .filter(F.col("distance") <= radius))
