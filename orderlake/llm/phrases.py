"""Phrases whose words keep company: counted exactly, proposed by a sample of the documents.

1. A sample proposes words and pairs that may be frequent.  Together with their border, the phrases that
   are not proposed but whose parts all are, they are counted over all documents.
2. A frequent phrase on the border may have longer ones that nobody counted.  As long as there are such
   phrases, another pass counts what they open up, and only that.
3. A last pass counts the frequent phrases by their text.  All passes before it know phrases by a hash;
   two that share one are counted together, which can only add a phrase to the last pass.

Counts are taken within a language and within pieces of text between punctuation marks and line ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.bitmaps import Bitmap, bitmap_of, matching
from orderlake.llm.staging import stored
from orderlake.llm.text_arrays import Words, mix, slices, words_of

#: Words of the longest phrase.
LONGEST = 3
#: Characters that end a piece of text, beside line ends.
MARKS = b".,;:!?"
UNKNOWN_LANGUAGE = "und"

#: One document in SAMPLE is in the sample, where SAMPLE_COUNT occurrences make a phrase a proposal.
SAMPLE, SAMPLE_COUNT = 4, 2

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*MARKS, *range(0x0A, 0x0E)]] = True
#: Hashes, and phrases with their text, that a task holds before it adds up equal ones.
_HELD, _HELD_TEXTS = 1 << 21, 1 << 19
_LENGTH = np.uint64(3)  # the last two bits of a phrase's hash are its number of words


def _phrases(part: pa.RecordBatch) -> tuple[Words, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of the texts, the row of each, and per length the hashes and first words of all phrases."""
    words = words_of(part.column("text"), MARKS)
    row = words.text_of_word()
    langs = part.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)
    piece = np.cumsum(_ENDS_PIECE[words.data])[words.start] if len(row) else row
    h = mix(words.hashes ^ seeds[langs.indices.to_numpy()][row]) if len(row) else words.hashes
    first, out = np.arange(len(row)), []
    for n in range(1, LONGEST + 1):
        out.append((h & ~_LENGTH | np.uint64(n), first))
        # One word more: where the next word is in the same piece of the same text.
        last = first + n
        go = last < len(row)
        go[go] = (row[first[go]] == row[last[go]]) & (piece[first[go]] == piece[last[go]])
        h, first = mix(h[go] * np.uint64(3) + words.hashes[first[go] + n]), first[go]
    return words, row, out


def _parts_held(found: list[tuple[np.ndarray, np.ndarray]], n: int, known: Bitmap) -> np.ndarray:
    """For each phrase of n words whether both phrases of n - 1 words in it are known."""
    parts, at = found[n - 2]
    held = np.zeros(int(at[-1]) + 2 if len(at) else 1, bool)
    held[at] = known.holds(parts)
    first = found[n - 1][1]
    return held[first] & held[first + 1]


def _hash_counts(docs: DataFrame, known: Bitmap | None = None, counted: Bitmap | None = None) -> DataFrame:
    """Occurrences (n) of phrases by hash: of single words and pairs; or, if any are known, of words and of
    longer phrases with known parts; or only of those that were not yet counted, knowing `counted`."""
    shared = docs.sparkSession.sparkContext.broadcast((known, counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted = shared.value
        held: list[np.ndarray] = []

        def added() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["phrase", "n"])

        for batch in batches:
            for part in slices(batch):
                _, _, found = _phrases(part)
                if known is None:
                    held += [found[0][0], found[1][0]]
                    continue
                if counted is None:
                    held.append(found[0][0])
                for n in range(2, LONGEST + 1):
                    new = _parts_held(found, n, known)
                    if counted is not None:
                        new &= ~_parts_held(found, n, counted)
                    held.append(found[n - 1][0][new])
                if sum(map(len, held)) > _HELD:
                    yield added()
        if held:
            yield added()

    return docs.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _frequent_hashes(docs: DataFrame, least: int) -> DataFrame:
    """Hashes (phrase) of all phrases that occur at least `least` times, and perhaps of a few others."""
    sample = docs.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    proposed = stored(_hash_counts(sample).filter(F.col("n") >= min(SAMPLE_COUNT, least)).select("phrase"), "proposed")
    known = bitmap_of(proposed, proposed.count())
    found = stored(_hash_counts(docs, known).filter(F.col("n") >= least).select("phrase"), "phrases")
    new = found
    while True:
        missed = stored(matching(new.filter(F.col("phrase").bitwiseAND(int(_LENGTH)) < LONGEST), "phrase", known, inside=False), "missed")
        size = missed.count()
        if not size:
            return found
        wider = known | bitmap_of(missed, size)
        new = stored(_hash_counts(docs, wider, known).filter(F.col("n") >= least).select("phrase"), "phrases")
        found, known = found.unionByName(new), wider


def _spelled(words: Words, at: np.ndarray) -> pa.Array:
    """The text of words, A-Z as a-z."""
    size = words.end[at] - words.start[at]
    ends = np.concatenate([[0], np.cumsum(size)])
    taken = words.data[np.repeat(words.start[at] - ends[:-1], size) + np.arange(ends[-1])]
    taken = np.where((taken >= ord("A")) & (taken <= ord("Z")), taken + 32, taken).astype(np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(taken)])


def _rows(lang: pa.Array, text: pa.Array, words: int, n: np.ndarray) -> pa.Table:
    return pa.table({"lang": lang, "phrase": text, "words": pa.array(np.full(len(n), words, np.int32)), "n": pa.array(n, pa.int64())})


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """lang, phrase, words and n of all phrases of one to three words that occur at least `least` times.

    The empty phrase (words = 0) holds the number of all words of a language.
    """
    docs = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    frequent = _frequent_hashes(docs, least)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(frequent, frequent.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def added() -> Iterator[pa.RecordBatch]:
            rows = pa.concat_tables(held).combine_chunks()
            held.clear()
            _, one, group = np.unique(rows.column("hash").to_numpy(), return_index=True, return_inverse=True)
            n = np.bincount(group, rows.column("n").to_numpy()).astype(np.int64)
            rows = rows.select(["lang", "phrase", "words"]).take(pa.array(one)).append_column("n", pa.array(n))
            yield from rows.combine_chunks().to_batches()

        for batch in batches:
            for part in slices(batch):
                words, row, found = _phrases(part)
                lang = part.column("lang")
                yield from _rows(lang, pa.array([""] * len(lang)), 0, words.counts).to_batches()
                for size, (hashes, first) in enumerate(found, 1):
                    keep = shared.value.holds(hashes)
                    keys, one, n = np.unique(hashes[keep], return_index=True, return_counts=True)
                    one = first[keep][one]
                    text = pc.binary_join_element_wise(*(_spelled(words, one + k) for k in range(size)), pa.scalar(" ", pa.large_string()))
                    rows = _rows(lang.take(pa.array(row[one])), text.cast(pa.string()), size, n)
                    held.append(rows.append_column("hash", pa.array(keys)))
                if sum(map(len, held)) > _HELD_TEXTS:
                    yield from added()
        if held:
            yield from added()

    return (docs.mapInArrow(count, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The `top` phrases of every language (lang, null: `und`) whose words occur together more than apart.

    A phrase of two or three words that occurs a >= `least` times is cut in two parts, which occur l and r
    times; it scores a*a / (l*r) in millionths, for the cut where that is least.  A phrase is left out if
    a longer one makes up `covered` percent of its occurrences.  Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score.  Null texts count as empty; a language without frequent phrases
    has no row.  Ties go to the more frequent phrase, then to the first by its bytes.
    """
    counts = stored(phrase_counts(docs, least), "counts")
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a").withColumn("parts", F.split("phrase", " "))

    def joined(first: int | F.Column, size: int | F.Column) -> F.Column:
        return F.array_join(F.slice("parts", first, size), " ")

    k = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("*", k).select(
        "lang", "phrase", "words", "a", "k", joined(1, F.col("k")).alias("left"),
        joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumn("top", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn(
        "score", F.expr("top div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"))
    scored = (cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = phrases.filter("words > 2").select(
        "lang", "a", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(inner, ["lang", "phrase"], "left")
            .filter(100 * F.coalesce("longer", F.lit(0)) < covered * F.col("a"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    sizes = counts.filter("words = 0").select("lang", "n")
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
