"""Log probability of texts under a class-based bigram model of words.

Exchange clustering puts words into classes so that the class of a word tells as much as possible
about the next one's.  A text's probability is that of its chain of classes times that of each word
within its class.  The most frequent words are clustered one by one, beside groups of the others by
their last letters.  Then every other word that is not rare joins the class that its neighbours in all
training texts suggest, and only rare words keep the class of their ending.  Counts cover every token of
the training texts; rare words stay in Spark tables.

Words split at white space and A-Z count as a-z.  Every text closes with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.counters import summed
from orderlake.llm.staging import stored
from orderlake.llm.text_arrays import Words, edge_buckets, slices, words_of

#: Words clustered one by one, groups of the others by their last three letters, and classes.
TOP, ENDINGS, CLASSES = 1500, 500, 48
#: Words that make up this share of all tokens have a class of their own and go to every task: 1/share of them at most.
BROADCAST_SHARE = 1e-6
#: How far, in nats, the neighbours of a word must favour another class over that of its ending.
ENDING_WEIGHT = 3.0
_KINDS = TOP + ENDINGS + 1  # the last: end of text
_WORDS_AT_ONCE = 1 << 21


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash), ending, n: every word of all texts with its count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            word, ending, n = map(np.concatenate, zip(*held))
            unique, first, row = np.unique(word, return_index=True, return_inverse=True)
            return unique, ending[first], np.bincount(row, n).astype(np.int64)

        def sent() -> pa.RecordBatch:
            word, ending, n = merged()
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)],
                                              names=["word", "ending", "n"])

        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                unique, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                held.append((unique, edge_buckets(words, -3, ENDINGS)[first], n))
                if sum(len(h[0]) for h in held) > _WORDS_AT_ONCE:
                    held[:] = [merged()]
                    if len(held[0][0]) > _WORDS_AT_ONCE // 2:
                        yield sent()
        if held:
            yield sent()

    return (docs.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def _places(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in `known` (sorted), and whether it is there at all."""
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    return at, known[at] == hashes if len(known) else np.zeros(len(at), bool)


def _kinds(words: Words, top: np.ndarray) -> np.ndarray:
    """What is clustered in place of each word: itself if it is in `top` (sorted), or its ending."""
    at, known = _places(words.hashes, top)
    return np.where(known, at, TOP + edge_buckets(words, -3, ENDINGS))


def _chain(words: Words, kinds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The kinds of all tokens with each text's `end` token, after one more; and where texts begin."""
    texts = np.arange(len(words.first) - 1)
    chain = np.full(len(kinds) + len(texts) + 1, end)
    chain[1 + np.arange(len(kinds)) + words.text_of_word()] = kinds
    return chain, words.first[:-1] + texts


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 6) -> np.ndarray:
    """A class for each row of `pairs`, which counts how often one kind follows another.

    The most frequent kinds begin with a class each, and the others join one by one.  Then kinds move to
    the class that raises the likelihood of the class bigrams most, until none moves or after `sweeps`
    rounds.  The last kind, the end of text, stays alone in the last class.
    """
    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    after, before = pairs.sum(1), pairs.sum(0)
    order = np.argsort(-(after + before), kind="stable")
    order = order[(order != len(pairs) - 1) & ((after + before)[order] > 0)]
    member = np.zeros((len(pairs), classes))
    member[order[:classes - 1], np.arange(len(order[:classes - 1]))] = 1
    member[-1, -1] = 1
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in order:
            right, left, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = int(member[w].argmax()) if member[w].any() else None
            if old is not None:
                right[old] -= own
                left[old] -= own
                table[old] -= right
                table[:, old] -= left
                table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            diagonal = np.diag(table)
            gain = (xlogx(table + right) - xlogx(table)).sum(1) + (xlogx(table + left[:, None]) - xlogx(table)).sum(0)
            gain += xlogx(diagonal + right + left + own) - xlogx(diagonal + right) - xlogx(diagonal + left) + xlogx(diagonal)
            gain -= xlogx(rows + right.sum() + own) - xlogx(rows) + xlogx(columns + left.sum() + own) - xlogx(columns)
            gain[-1] = -np.inf
            new = int(gain.argmax())
            if old is not None and gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            member[w] = 0
            member[w, new] = 1
            moved += new != old
        if not moved:
            break
    return member.argmax(1)


def neighbour_classes(docs: DataFrame, frequent: np.ndarray, of: np.ndarray, ending: np.ndarray,
                      fixed: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each word in `frequent` (sorted hashes) that best explains its neighbours in `docs`.

    of: the words' classes so far; ending: those of all other words, by ending; table: how often one class
    follows another.  Words that are `fixed` keep their class.  Tasks count a word's neighbours by class
    before they send them on.
    """
    after = np.log(table / table.sum(1, keepdims=True))  # of the next class, by class
    into = np.log(table / table.sum(0))  # of a word's place in its class, by the class before
    gains = np.concatenate([into, after.T])  # by neighbour: class before, then class after
    shared = docs.sparkSession.sparkContext.broadcast((frequent, of, ending, fixed))
    sides = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, of, ending, fixed = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            key, n = map(np.concatenate, zip(*held))
            unique, row = np.unique(key, return_inverse=True)
            return unique, np.bincount(row, n).astype(np.int64)

        def sent() -> pa.RecordBatch:
            key, n = merged()
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(key // sides), pa.array(key % sides), pa.array(n)],
                                              names=["word", "side", "n"])

        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                at, known = _places(words.hashes, frequent)
                chain, _ = _chain(words, _classes(words, frequent, of, ending), CLASSES - 1)
                place = 1 + np.arange(len(at)) + words.text_of_word()
                free = np.flatnonzero(known)
                free = free[~fixed[at[free]]]
                keys = at[free] * sides
                held.append(np.unique(np.concatenate([keys + chain[place[free] - 1], keys + CLASSES + chain[place[free] + 1]]),
                                      return_counts=True))
                if sum(len(h[0]) for h in held) > _WORDS_AT_ONCE:
                    held[:] = [merged()]
                    if len(held[0][0]) > _WORDS_AT_ONCE // 2:
                        yield sent()
        if held:
            yield sent()

    def added(words: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(words, kind="stable")
        unique, begin = np.unique(words[order], return_index=True)
        return unique, np.add.reduceat(scores[order], begin) if len(begin) else scores

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, of, _, _ = shared.value
        held = [(np.zeros(0, np.int64), np.zeros((0, CLASSES)))]
        for batch in batches:
            word, side, n = (c.to_numpy() for c in batch.columns)
            held.append(added(word, gains[side] * n[:, None]))
            if sum(len(h[0]) for h in held[1:]) > max(len(held[0][0]), 1 << 16):
                held = [added(*map(np.concatenate, zip(*held)))]
        words, score = added(*map(np.concatenate, zip(*held)))
        score[np.arange(len(words)), of[words]] += ENDING_WEIGHT
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(score[:, :-1].argmax(1))], names=["word", "class"])

    chosen = (docs.select("text").mapInArrow(count, "word long, side long, n long").repartition("word")
              .mapInArrow(choose, "word long, class long").toArrow())  # a row for each frequent word at most
    out = of.copy()
    out[chosen.column("word").to_numpy()] = chosen.column("class").to_numpy()
    return out


def _classes(words: Words, frequent: np.ndarray, of: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """The class of each word: its own if it is in `frequent` (sorted), or that of its ending."""
    at, known = _places(words.hashes, frequent)
    return np.where(known, of[at] if len(of) else 0, ending[edge_buckets(words, -3, ENDINGS)])


@dataclass
class ClassModel:
    """What every task needs; the counts of rarer words are in `words`, a table word, n.

    frequent, of, logs: sorted hashes of the words that every task knows, their classes and the log10 of
    their counts; ending: classes of all other words by their ending; step: log10 probability of a token's
    class after another's, with that of a word of count 1 in it.
    """

    words: DataFrame
    frequent: np.ndarray
    of: np.ndarray
    logs: np.ndarray
    ending: np.ndarray
    step: np.ndarray
    tokens: int
    ends: int
    vocabulary: int


def learn_classes(docs: DataFrame) -> ClassModel:
    """Count all words and class bigrams of `docs` (text; null: empty) and cluster the words."""
    words = stored(count_words(docs), "words")
    ends = docs.count()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, vocabulary = total[0] + ends, total[1] + (ends > 0)
    is_frequent = F.col("n") >= BROADCAST_SHARE * tokens
    known = words.filter(is_frequent).toArrow()
    hashes = known.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = hashes[order]
    counts, endings = (known.column(c).to_numpy()[order] for c in ("n", "ending"))
    top = np.sort(np.lexsort((frequent, -counts))[:TOP])
    top_words = frequent[top]

    def count_kinds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            these = words_of(part.column("text"))
            chain, _ = _chain(these, _kinds(these, top_words), _KINDS - 1)
            yield chain[:-1] * _KINDS + chain[1:]

    pairs = summed(docs.select("text"), count_kinds, _KINDS**2).reshape(_KINDS, _KINDS)
    kinds = exchange(pairs)
    member = np.eye(CLASSES)[kinds]
    ending = kinds[TOP:-1]
    of = ending[endings]
    of[top] = kinds[:len(top)]
    fixed = np.zeros(len(frequent), bool)
    fixed[top] = True
    of = neighbour_classes(docs, frequent, of, ending, fixed, member.T @ pairs @ member + 0.1)

    def count_classes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            these = words_of(part.column("text"))
            chain, _ = _chain(these, _classes(these, frequent, of, ending), CLASSES - 1)
            yield chain[:-1] * CLASSES + chain[1:]

    table = summed(docs.select("text"), count_classes, CLASSES**2).reshape(CLASSES, CLASSES) + 0.1
    rest = words.filter(~is_frequent).groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("n")).toArrow()  # a row per ending
    mass = (np.bincount(of, counts + 0.5, CLASSES) + 0.5
            + np.bincount(ending[rest.column("ending").to_numpy()], rest.column("n").to_numpy(), CLASSES))
    mass[-1] = 1  # the end token is all of its class
    step = np.log10(table / table.sum(1, keepdims=True)) - np.log10(mass)
    return ClassModel(words.select("word", "n"), frequent, of, np.log10(counts + 0.5), ending, step, tokens, ends, vocabulary)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """log10 probabilities of each text (null: empty) of `docs`, which has doc_id and text.

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score (each word by its own
    count, half a count added) and score (the class model).  Each row counts by itself, repeats too.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model.frequent, model.of, model.logs, model.ending, model.step))
    unit = model.tokens + 0.5 * (model.vocabulary + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, of, logs, ending, step = shared.value
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                classes, first = _chain(words, _classes(words, frequent, of, ending), CLASSES - 1)
                steps = np.add.reduceat(step[classes[:-1], classes[1:]], first) if len(first) else first
                at, known = _places(words.hashes, frequent)
                sums = np.concatenate([[0], np.cumsum(np.append(logs, 0)[at] * known)])
                seen = np.concatenate([[0], np.cumsum(known)])
                rare = words.hashes[~known].view(np.int64)
                begin = words.first - seen[words.first]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts + 1), pa.array(np.diff(seen[words.first])),
                     pa.array(np.diff(sums[words.first])), pa.array(steps.astype(np.float64)),
                     pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(rare))],
                    names=["doc_id", "n_tokens", "seen", "logs", "steps", "rare"])

    parts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, seen long, logs double, steps double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = (parts.select("row", F.explode("rare").alias("word")).join(model.words, "word", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest")))
    logs = F.col("logs") + F.coalesce("rest", F.lit(0.0))
    end = float(np.log10(model.ends + 0.5))
    return parts.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0)) + int(model.ends > 0)).alias("n_known"),
        (logs + end - F.col("n_tokens") * float(np.log10(unit))).alias("base_score"),
        (logs + F.col("steps")).alias("score"))
