"""Toxicity of texts: a small recurrent network reads every window of words.

A word enters as the sum of three learned vectors: its own, that of its first four bytes and that of
its last three, so that unseen forms of known stems still count.  Gated recurrent units read each
window in both directions, attention pools their states, and a text scores as its worst window.
The network is trained with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.counters import texts_of
from orderlake.llm.staging import stored
from orderlake.llm.text_arrays import Words, edge_buckets, slices, words_of

#: Most labelled texts of either label that are learned from.
SAMPLE = 2000
WINDOW, STRIDE = 32, 16
INPUTS, STATES = 8, 8
_WORDS, _PARTS = 4096, 1 << 16
_LEAST_TEXTS = 5  # that a word or part must be in to start from its label statistics
_STEPS, _BATCH = 400, 256
_RATE, _TABLE_RATE = 0.01, 0.5  # of the adaptive steps of the network, of the plain ones of the table
_WINDOWS_AT_ONCE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of all overlapping windows (time by window; -1: no word), and each one's text.

    A text without words has one empty window.
    """
    n = words.counts
    many = 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(n)), many)
    k = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    at = k * STRIDE + np.arange(WINDOW)[:, None]
    return np.where(at < n[text], words.first[text] + at, -1), text


@dataclass
class Network:
    """vocabulary: sorted word hashes; weights: arrays by name."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray]

    def rows(self, words: Words) -> np.ndarray:
        """Rows of the input table for each word, one for itself and one for each part."""
        at = np.searchsorted(self.vocabulary, words.hashes)
        known = np.append(self.vocabulary, np.uint64(0))[at] == words.hashes
        own = np.where(known & (at < len(self.vocabulary)), at + 1, 0)
        return np.stack([own, 1 + _WORDS + edge_buckets(words, 4, _PARTS), 1 + _WORDS + _PARTS + edge_buckets(words, -3, _PARTS)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words = words_of(texts)
        inputs = np.zeros((len(words.hashes) + 1, INPUTS), np.float32)  # the last: no word
        inputs[:-1] = sum(self.weights["table"][r] for r in self.rows(words))
        at, text = windows_of(words)
        worst = np.full(len(texts), -np.inf, np.float32)
        for k in range(0, len(text), _WINDOWS_AT_ONCE):
            logit, _ = forward(self.weights, inputs[at[:, k:k + _WINDOWS_AT_ONCE]])
            np.maximum.at(worst, text[k:k + _WINDOWS_AT_ONCE], logit)
        return _sigmoid(worst.astype(np.float64))


def forward(w: dict[str, np.ndarray], x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logits of windows x (time, window, input); with `keep`, also what `backward` needs."""
    both = np.stack([x, x[::-1]])
    pre = both @ w["in"][:, None] + w["bias"][:, None, None]
    n = STATES
    h = np.zeros((2, x.shape[1], n), x.dtype)
    states, steps = np.empty((2, *x.shape[:2], n), x.dtype), []
    for t in range(len(x)):
        back = h @ w["back"]
        gates = _sigmoid(pre[:, t, :, :2 * n] + back[..., :2 * n])
        keep_old, reset = gates[..., :n], gates[..., n:]
        new = np.tanh(pre[:, t, :, 2 * n:] + reset * back[..., 2 * n:])
        if keep:
            steps.append((h, keep_old, reset, new, back[..., 2 * n:]))
        h = keep_old * (h - new) + new
        states[:, t] = h
    seen = np.concatenate([states[0], states[1, ::-1]], axis=-1)
    weight = np.exp(np.clip(seen @ w["attend"], -30, 30))
    weight /= weight.sum(0)
    pooled = (weight[..., None] * seen).sum(0)
    return pooled @ w["out"] + w["out_bias"], (both, steps, seen, weight, pooled)


def backward(w: dict[str, np.ndarray], d: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights and of the inputs, from those of the logits."""
    both, steps, seen, weight, pooled = kept
    n = STATES
    d_pooled = d[:, None] * w["out"]
    d_weight = (seen * d_pooled).sum(-1)
    d_attend = weight * (d_weight - (weight * d_weight).sum(0))
    d_seen = weight[..., None] * d_pooled + d_attend[..., None] * w["attend"]
    d_states = np.stack([d_seen[..., :n], d_seen[::-1, :, n:]])
    g = {"out": pooled.T @ d, "out_bias": d.sum(keepdims=True), "attend": np.einsum("tbs,tb->s", seen, d_attend),
         "back": np.zeros_like(w["back"])}
    d_pre = np.empty((*both.shape[:3], 3 * n), both.dtype)
    carry = np.zeros_like(steps[0][0])
    for t in reversed(range(len(steps))):
        h, keep_old, reset, new, back = steps[t]
        dh = d_states[:, t] + carry
        d_new = dh * (1 - keep_old) * (1 - new**2)
        d_keep = dh * (h - new) * keep_old * (1 - keep_old)
        d_reset = d_new * back * reset * (1 - reset)
        d_pre[:, t] = np.concatenate([d_keep, d_reset, d_new], axis=-1)
        d_back = np.concatenate([d_keep, d_reset, d_new * reset], axis=-1)
        g["back"] += h.transpose(0, 2, 1) @ d_back
        carry = dh * keep_old + d_back @ w["back"].transpose(0, 2, 1)
    g["in"] = np.einsum("ktbi,ktbo->kio", both, d_pre, optimize=True)
    g["bias"] = d_pre.sum((1, 2))
    d_both = d_pre @ w["in"][:, None].transpose(0, 1, 3, 2)
    return g, d_both[0] + d_both[1, ::-1]


def _log_odds(row: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How much more of the toxic texts than of the others have each row of a table."""
    pairs = np.unique(np.stack([row, text]), axis=1)
    bad = np.bincount(pairs[0], toxic[pairs[1]], size)
    good = np.bincount(pairs[0], ~toxic[pairs[1]], size)
    odds = np.log((bad + 1) / (toxic.sum() + 1)) - np.log((good + 1) / ((~toxic).sum() + 1))
    return np.where(bad + good >= _LEAST_TEXTS, odds, 0)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 1) -> Network:
    """Train a network on texts of both labels."""
    draw = np.random.default_rng(seed)
    words = words_of(texts)
    text = words.text_of_word()
    unique, row = np.unique(words.hashes, return_inverse=True)
    odds = _log_odds(row, text, toxic, len(unique))
    chosen = np.sort(np.argsort(-np.abs(odds), kind="stable")[:_WORDS])
    table = draw.normal(0, 0.05, (1 + _WORDS + 2 * _PARTS, INPUTS)).astype(np.float32)
    n = STATES
    net = Network(unique[chosen], {
        "table": table, "in": draw.normal(0, 0.4, (2, INPUTS, 3 * n)), "back": draw.normal(0, 0.3, (2, n, 3 * n)),
        "bias": np.zeros((2, 3 * n)), "attend": draw.normal(0, 0.3, 2 * n), "out": draw.normal(0, 0.3, 2 * n),
        "out_bias": np.zeros(1)})
    w = net.weights = {k: v.astype(np.float32) for k, v in net.weights.items()}
    rows = net.rows(words)
    table = w["table"]
    table[0] = 0
    table[1:1 + len(chosen), 0] += odds[chosen]
    for k in (1, 2):
        begin = 1 + _WORDS + (k - 1) * _PARTS
        table[begin:begin + _PARTS, k] += _log_odds(rows[k] - begin, text, toxic, _PARTS)

    # A text's label goes to its most suspicious windows: the worst one if toxic, a few if not.
    at, of = windows_of(words)
    start = np.append(sum(table[r, k] for k, r in enumerate(rows)), 0)
    worst = np.lexsort((-np.sort(start[at], axis=0)[-4:].sum(0), of))
    rank = np.arange(len(worst)) - np.searchsorted(of[worst], of[worst])
    picked = worst[rank < np.where(toxic[of[worst]], 1, 3)]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items() if k != "table"}
    for step in range(1, _STEPS + 1):
        batch = draw.choice(picked, min(_BATCH, len(picked)), replace=False)
        here = at[:, batch]
        x = sum(table[r[here]] for r in rows) * (here >= 0)[..., None]
        logit, kept = forward(w, x.astype(np.float32), keep=True)
        error = (_sigmoid(logit) - toxic[of[batch]]).astype(np.float32) / len(batch)
        g, d_x = backward(w, error, kept)
        for r in rows:
            np.add.at(table, r[here][here >= 0], -_TABLE_RATE * d_x[here >= 0])
        for k, (m, s) in moments.items():
            m += 0.1 * (g[k] - m)
            s += 0.01 * (g[k]**2 - s)
            w[k] -= _RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | float:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    At most `sample` labels of each kind are drawn, by a hash of their ids, and only their texts move.
    Nulls are left out.  With one label only, the answer is that label for all texts; with none it is 0.
    """
    rows = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter("toxic in (0, 1)").dropna().distinct()
    drawn = stored(reduce(DataFrame.unionByName, (
        rows.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1))), "sample")
    both = (texts_of(docs, drawn.select("doc_id")).join(F.broadcast(drawn), "doc_id")  # 2 * sample rows at most
            .filter("text is not null").select("toxic", "text").orderBy("toxic", "text").toArrow())
    toxic = both.column("toxic").to_numpy() == 1
    if not 0 < toxic.sum() < len(toxic):
        return float(toxic.any())
    return train(both.column("text"), toxic)


def score_toxicity(docs: DataFrame, model: Network | float) -> DataFrame:
    """`docs` with `score`, the probability that `text` is toxic, over all of its windows.

    Empty and null texts score as an empty window.  All other columns pass through.
    """
    docs = docs.drop("score")
    if isinstance(model, float):
        return docs.withColumn("score", F.lit(model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(shared.value.score(part.column("text")))],
                    names=[*part.schema.names, "score"])

    return docs.mapInArrow(score, ", ".join(f"`{c}` {t}" for c, t in docs.dtypes) + ", score double")
