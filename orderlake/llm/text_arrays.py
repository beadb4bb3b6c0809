"""Words and hashes of whole Arrow text columns, computed on the UTF-8 bytes with numpy.

A word is a run of bytes other than space and tab to carriage return; A-Z count as a-z.  All
separators are ASCII, so working on bytes gives the same words as working on characters.  No Python
string is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection for each seed)."""
    h = h ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """The words of some texts, in order.

    hashes: one 64-bit value per word; first: index of each text's first word, plus the total;
    start, end: byte span of each word in data, the joined bytes of the texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def word(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of the texts (null: empty) and where each text begins, plus the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def words_of(texts: pa.Array, marks: bytes = b"") -> Words:
    """Split texts (null: empty) into words and hash them; ASCII characters in `marks` also part words."""
    data, at = text_bytes(texts)
    is_word = _IS_WORD.copy()
    is_word[list(marks)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edge = at[(at > 0) & (at < len(data))]
    before[edge] = False
    after[edge - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers_of(_BASE_INVERSE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, at), start, end, data)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about SLICE_BYTES each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths.astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of `width` words within a text; a shorter text with words is one run.

    Returns the hashes, the index of each run's text and that of its first word, in text order.
    """
    n, text = words.counts, words.text_of_word()
    left = np.repeat(words.first[1:], n) - np.arange(len(text))  # words from here to the text's end
    short = np.repeat(n, n) < width
    at = np.flatnonzero((left >= width) | (short & (left == np.repeat(n, n))))
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    h = np.zeros(len(at), np.uint64)
    for k in range(width):
        h = mix(h * np.uint64(3) + np.where(left[at] > k, padded[at + k], np.uint64(k)))
    return h, text[at], at


def edge_buckets(words: Words, width: int, buckets: int) -> np.ndarray:
    """A bucket below `buckets` for each word's first `width` bytes, or last ones if negative."""
    code = np.zeros(len(words.start), np.uint32)
    for k in range(abs(width)):
        at = words.start + k if width > 0 else words.end - 1 - k
        inside = (at >= words.start) & (at < words.end)
        byte = _LOWER[words.data[np.where(inside, at, 0)]] if len(at) else at
        code = code * np.uint32(257) + np.where(inside, byte, 0).astype(np.uint32)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(8)).astype(np.int64) % buckets
