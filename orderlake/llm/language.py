"""Language of a text, from filters that return all languages containing an n-gram at once.

The filter is a Bloom filter cut by bits: each of its cells holds one bit per language, and the AND
of the cells an n-gram hashes to is the set of languages that use it.  Counting these bits over a
text, less what false positives add, gives the share of the text that each language explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_arrays import slices, text_bytes

UNKNOWN = "und"
GRAM = 4
#: An n-gram belongs to a language that it makes up this share of, so a language has 1/share at most.
LEAST_SHARE = 2e-5
CELLS, HASHES = 1 << 20, 2

_CLASS = np.full(256, 0x20, np.uint8)  # ASCII letters in lower case, other bytes above 127 as they are
_CLASS[128:] = np.arange(128, 256)
_CLASS[97:123] = _CLASS[65:91] = np.arange(97, 123)


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of letter bytes that begin with a letter, and where each text's begin, plus the end."""
    data, at = text_bytes(texts)
    data = np.concatenate([_CLASS[data], np.full(GRAM, 0x20, np.uint8)]).astype(np.uint32)
    n = len(data) - GRAM
    grams = np.zeros(n, np.uint32)
    for k in range(GRAM):
        grams = grams << np.uint32(8) | data[k:n + k]
    inside = data[:n] != 0x20
    left = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], left[at]


@dataclass
class LanguageFilter:
    """languages: names by bit; cells: a bit set per cell; false_rate: by language."""

    languages: list[str]
    cells: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def _at(grams: np.ndarray, k: int) -> np.ndarray:
        h = grams * np.uint32((0x9E3779B1, 0x85EBCA6B)[k])
        return (h ^ h >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(12)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """From the n-grams of each language."""
        languages = sorted(grams)
        cells = np.zeros((max(1, -(-len(languages) // 8)), CELLS), np.uint8)
        for i, language in enumerate(languages):
            for k in range(HASHES):
                cells[i // 8, cls._at(grams[language].astype(np.uint32), k)] |= np.uint8(1 << i % 8)
        full = np.array([(cells[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))])
        return cls(languages, cells, full**HASHES)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """The share of each text's n-grams in each language, corrected for false positives."""
        grams, at = grams_of(texts)
        total = np.diff(at)
        out = np.zeros((len(texts), len(self.languages)))
        places = [self._at(grams, k) for k in range(HASHES)]
        for group, cells in enumerate(self.cells):
            found = np.bitwise_and.reduce([cells[p] for p in places])
            for i in range(8 * group, min(8 * group + 8, len(self.languages))):
                hits = np.concatenate([[0], np.cumsum(found >> i % 8 & 1, dtype=np.int64)])
                share = np.diff(hits[at]) / np.maximum(total, 1)
                out[:, i] = (share - self.false_rate[i]) / (1 - self.false_rate[i])
        return np.clip(out, 0, 1)


def count_grams(docs: DataFrame) -> DataFrame:
    """lang, gram, n over all rows with both a text and a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for part in slices(batch):
                names = part.column("lang")
                for name in pc.unique(names).to_pylist():
                    texts = part.column("text").filter(pc.equal(names, name))
                    parts = held.setdefault(name, [])
                    parts.append(np.unique(grams_of(texts)[0], return_counts=True))
                    if len(parts) > 8:
                        held[name] = [merged(parts)]
        for name, parts in held.items():
            grams, n = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"])

    return (docs.filter("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learn every language in `docs` (text, lang) from the n-grams of all its texts.

    What reaches the driver is bounded: 1 / LEAST_SHARE n-grams a language at most.
    """
    counts = count_grams(docs)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = (counts.join(F.broadcast(totals), "lang")  # a row per language
                .filter(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram").toArrow())
    names = frequent.column("lang")
    return LanguageFilter.build({
        name: frequent.column("gram").filter(pc.equal(names, name)).to_numpy()
        for name in pc.unique(names).to_pylist()})


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """`docs` with lang_pred and score: the language that explains most of `text`, and how much.

    Without letters, or with nothing learned, the language is `und` and the score 0.  Of equal
    languages the first by name counts.  All other columns pass through.
    """
    docs = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes) + ", lang_pred string, score double"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                shares = model.shares(part.column(at)) if model.languages else np.zeros((len(part), 1))
                best, score = shares.argmax(1), shares.max(1)
                letters = pc.fill_null(pc.match_substring_regex(part.column(at), r"\pL"), False)
                none = ~letters.to_numpy(zero_copy_only=False) | (not model.languages)
                best[none], score[none] = len(model.languages), 0.0
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                    names=[*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)
