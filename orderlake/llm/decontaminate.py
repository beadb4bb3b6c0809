"""Benchmark items in training texts: n-gram seeds find them, local alignment scores them.

Every run of three words of an item is a seed, however many texts have it.  Around each seed that a
text shares with an item, Smith-Waterman alignment of words tells how much of the item is there, with
words changed, added or left out in between.  Passages that have too few of the item's words to reach
the least score in any order are not aligned; common seeds lead to many of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_arrays import mix, shingle_hashes, slices, words_of

WIDTH = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the best possible alignment score from which on a text holds an item.
LEAST_SCORE = 0.5
#: Bytes of items that are searched for at once; more items are searched for in several passes.
ITEM_BYTES = 16 << 20
_CELLS_AT_ONCE = 1 << 20
_SIEVE_BITS = 22


def _top(h: np.ndarray) -> np.ndarray:
    return h >> np.uint64(64 - _SIEVE_BITS)


def _of_item(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Top bits of a hash of each word together with its item."""
    return _top(mix(words + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


@dataclass
class Items:
    """Benchmark items: ids, words (hashes, from `first` on), and seeds sorted by hash.

    item and at: the item and word that a seed begins with.
    """

    ids: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        words = words_of(rows.column("text"))
        seeds, item, at = shingle_hashes(words, WIDTH)
        order = np.argsort(seeds, kind="stable")
        return cls(rows.column("item_id").to_numpy(), words.hashes, words.first, seeds[order], item[order], at[order])

    def sieves(self) -> tuple[np.ndarray, np.ndarray]:
        """Which top bits the seeds have, and which ones the words of items have together with their item."""
        seeds, words = np.zeros((2, 1 << _SIEVE_BITS), bool)
        seeds[_top(self.seeds)] = True
        words[_of_item(self.hashes, np.repeat(np.arange(len(self.ids)), np.diff(self.first)))] = True
        return seeds, words


def _places(h: np.ndarray, text: np.ndarray, at: np.ndarray, items: Items, sieve: np.ndarray) -> np.ndarray:
    """Text, item and begin of the item, in steps of its slack, by every run that is a seed; each once."""
    may = np.flatnonzero(sieve[_top(h)])
    a, b = (np.searchsorted(items.seeds, h[may], side) for side in ("left", "right"))
    total = np.cumsum(b - a)
    cuts = [0, *(np.flatnonzero(np.diff(total // _CELLS_AT_ONCE)) + 1), len(may)]
    found = []
    for low, high in zip(cuts, cuts[1:]):
        n = (b - a)[low:high]
        run = np.repeat(may[low:high], n)
        seed = np.arange(len(run)) + np.repeat(a[low:high] - (np.cumsum(n) - n), n)
        item = items.item[seed]
        begin = at[run] - (items.at[seed] - items.first[item])
        found.append(np.unique(np.stack([text[run], item, begin // _slack(items, item)]), axis=1))
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _slack(items: Items, item: np.ndarray) -> np.ndarray:
    """By how many words the begin of a copy may differ between its seeds."""
    return (items.first[item + 1] - items.first[item]) // 4 + 4


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of word hashes with the same row of `items`.

    Rows are padded with 0 in `items` and 1 in `passages`, which match nothing.
    """
    steps = -GAP * np.arange(passages.shape[1], dtype=np.int32)
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(items.shape[1]):
        row = above[:, :-1] + np.where(passages == items[:, k:k + 1], MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above[:, 1:] + GAP), 0)
        row = np.maximum.accumulate(row + steps, axis=1) - steps  # gaps along the passage
        above[:, 1:] = row
        best = np.maximum(best, row.max(1))
    return best


def _scores(words: np.ndarray, low: np.ndarray, high: np.ndarray, items: Items, item: np.ndarray,
            sieve: np.ndarray) -> np.ndarray:
    """Alignment score of words[low:high] with each item, as a share of the item's best.

    It is 0 where even a match of every word that the item has would stay below LEAST_SCORE.
    """
    n = np.diff(items.first)[item]
    out = np.zeros(len(item))
    order = np.argsort(n, kind="stable")
    at = 0
    while at < len(order):
        widest = np.maximum.accumulate((high - low)[order[at:at + _CELLS_AT_ONCE // 16]])
        many = max(1, int(np.searchsorted(widest * np.arange(1, len(widest) + 1), _CELLS_AT_ONCE)))
        rows = order[at:at + many]
        cells = low[rows, None] + np.arange((high - low)[rows].max())
        passage = np.where(cells < high[rows, None], words[np.minimum(cells, len(words) - 1)], np.uint64(1))
        enough = sieve[_of_item(passage, item[rows, None])].sum(1) >= LEAST_SCORE * n[rows]
        rows, passage = rows[enough], passage[enough]
        at += many
        if not len(rows):
            continue
        cells = items.first[item[rows], None] + np.arange(n[rows].max())
        text = np.where(cells < items.first[item[rows] + 1, None],
                        items.hashes[np.minimum(cells, len(items.hashes) - 1)], np.uint64(0))
        out[rows] = align(passage, text) / (MATCH * n[rows])
    return out


def _search(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        seeds, of_items = items.sieves()
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                # Seeds of one copy agree in where it begins but for words added or left out: one window each.
                doc, item, step = _places(*shingle_hashes(words, WIDTH), items, seeds)
                slack = _slack(items, item)
                begin = step * slack
                low = np.maximum(begin - slack, words.first[doc])
                high = np.minimum(begin + np.diff(items.first)[item] + 2 * slack, words.first[doc + 1])
                score = _scores(words.hashes, low, high, items, item, of_items)
                order = np.lexsort((-score, item, doc))
                best = np.ones(len(order), bool)
                best[1:] = (np.diff(doc[order]) != 0) | (np.diff(item[order]) != 0)
                rows = order[best & (score[order] >= LEAST_SCORE)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc[rows])), pa.array(items.ids[item[rows]]),
                     pa.array(score[rows]), pa.array(low[rows] - words.first[doc[rows]]),
                     pa.array(high[rows] - words.first[doc[rows]])],
                    names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, score double, first_word long, end_word long")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which texts hold which items: doc_id, item_id, score, and the words it was found within.

    `docs` has doc_id and text, `benchmark` item_id and text.  A row per text and item, with the best
    score; 1 is a whole copy.  Texts and items without words, or null, are in no row.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    found = []
    for k in range(parts):
        block = Items.of(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).toArrow())
        found.append(_search(docs, block))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
