"""Near duplicates, packing, the language model, benchmark leaks and toxicity on made-up rows."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from orderlake.llm import class_lm, components, decontaminate, jaccard, packing, toxicity
from orderlake.llm.text_arrays import words_of
from orderlake.llm.tokens import token_ids

DRAW = np.random.default_rng(7)
VOCABULARY = ["".join(DRAW.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(n):
    return list(DRAW.choice(VOCABULARY, n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def edited(text, every):
    return [w if k % every else "changed" + w for k, w in enumerate(text, 1)]


def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_SMALL_TILE", 6)  # so that few rows are many
    monkeypatch.setattr(jaccard, "_LARGE_TILE", 12)
    base, shared = prose(120), prose(60)
    texts = [" ".join(edited(base, k)) for k in range(40, 90, 2)] + [" ".join(base)] * 5
    texts += [" ".join(prose(60) + shared) for _ in range(15)] + ["", None, "a b", "A  b", "a", " \t", "x " * 3000]
    docs = spark.createDataFrame([(5 * k + 3, t) for k, t in enumerate(texts)], "doc_id long, text string")
    sets = {}
    for k, t in enumerate(texts):
        w = words(t)
        sets[5 * k + 3] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert out == {k: (len(s), group[k]) for k, s in sets.items()}
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(90, 80), (80, 90), (7, 7), (70, 70)]
    found = components.components(spark.createDataFrame(links, "x long, y long").repartition(7))
    assert dict(map(tuple, found.collect())) == {**{k: 1 for k in range(2, 61)}, 90: 80}


def fewest(pieces, capacity):
    """Bins needed, by trying every assignment."""
    best = len(pieces)

    def put(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(pieces):
            best = len(bins)
            return
        for room in set(bins):
            if room >= pieces[k]:
                rest = list(bins)
                rest.remove(room)
                put(k + 1, [*rest, room - pieces[k]])
        put(k + 1, [*bins, capacity - pieces[k]])

    put(0, [])
    return best


def test_dominating_sets_never_cost_a_sequence():
    for _ in range(200):
        pieces = sorted(DRAW.integers(1, 18, DRAW.integers(1, 9)).tolist(), reverse=True)
        fixed, rest = packing.dominating_sets(dict(Counter(pieces)), 17)
        left = [n for n, k in rest.items() for _ in range(k)]
        assert sum(many for many, _ in fixed) + fewest(left, 17) == fewest(pieces, 17)
        assert Counter(n for many, c in packing.plan(dict(Counter(pieces)), 17) for n in c * many) == Counter(pieces)


def test_packed_documents_can_be_restored(spark):
    texts = ["", None, " ".join(prose(900)), "short <|endoftext|>", *(" ".join(prose(k)) for k in range(1, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, capacity=512).toPandas()
    folder = os.environ["TOKENIZER_DIR"]
    lengths = rows.groupby("doc_id").length.sum()
    assert all(lengths[k] == len(token_ids(folder, t or "")) + 1 for k, t in enumerate(texts))
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    assert packing.pack(docs.limit(0)).count() == 0


def test_fast_vocabulary_gives_the_tokenizer_ids():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("It's <|endoftext|> 12  \n\n x", "für 漢字 😀\t.", "a" * 3000, " ".join(prose(50)),
                 "x" + "\n" * 1_000_000 + " y <|endoftext|>", " " * 19_999 + "z"):
        assert token_ids(folder, text) == slow.encode(text, add_special_tokens=False).ids


def test_word_probabilities_match_counting(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "BROADCAST_SHARE", 0.01)  # so that most counts come from the join
    texts = [" ".join(prose(40)) for _ in range(30)] + ["", None, "NEVER seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_lm.learn_classes(docs.filter("doc_id < 32"))
    counts = Counter(w for t in texts[:32] for w in [*words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in class_lm.score_texts(docs, model).collect():
        tokens = [*words(texts[r["doc_id"]]), None]
        expected = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert abs(r["base_score"] - expected) < 1e-9 * len(tokens)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert r["score"] < 0


def test_exchange_finds_classes_that_follow_each_other():
    pairs = np.zeros((13, 13))
    pairs[:6, 6:12] = pairs[6:12, :6] = 50
    of = class_lm.exchange(pairs, classes=3)
    assert len(set(of[:6])) == len(set(of[6:12])) == 1 and len(set(of)) == 3


def test_words_join_the_class_that_their_neighbours_suggest(spark):
    texts = ["red fox red owl red fox", None, "", "red owl red fox", "dim fox dim owl"] * 3
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    names = ["red", "fox", "owl", "dim"]
    hashes = words_of(pa.array(names)).hashes
    order = np.argsort(hashes)
    is_colour = np.isin(np.array(names)[order], ["red", "dim"])
    fixed = np.isin(np.array(names)[order], ["red", "fox"])
    table = np.full((class_lm.CLASSES, class_lm.CLASSES), 0.1)
    table[4, 7] = table[7, 4] = 100  # colours are in class 4, animals in class 7
    begun = np.where(fixed, np.where(is_colour, 4, 7), 2)
    of = class_lm.neighbour_classes(docs, hashes[order], begun, np.full(class_lm.ENDINGS, 2), fixed, table)
    assert of.tolist() == np.where(is_colour, 4, 7).tolist()


def test_leaks_are_found_whole_and_edited(spark):
    items = [prose(n) for n in (15, 40, 60)]
    texts = [prose(200) + items[0] + prose(50), prose(10) + edited(items[1], 8), items[2], prose(300), items[2][:15] + prose(90)]
    docs = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(texts)), (8, None), (9, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*((k, " ".join(t)) for k, t in enumerate(items)), (7, None), (6, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 2)}
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_edited_and_cut_items_are_found_however_many_texts_share_them(spark):
    items = [prose(40), prose(40)]
    passages = [edited(items[0], 8), items[1][:26], items[1][5:8]]  # the last is too little of an item
    docs = spark.createDataFrame([(50 * p + k, " ".join(prose(100) + passage + prose(50)))
                                  for p, passage in enumerate(passages) for k in range(50)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, bench).collect())
    assert found == [(k, k // 50) for k in range(100)]


def test_gradients_and_learning():
    n, draw = toxicity.STATES, np.random.default_rng(0)
    w = {"in": draw.normal(0, 0.4, (2, toxicity.INPUTS, 3 * n)), "back": draw.normal(0, 0.3, (2, n, 3 * n)),
         "bias": draw.normal(0, 0.1, (2, 3 * n)), "attend": draw.normal(0, 0.3, 2 * n), "out": draw.normal(0, 0.3, 2 * n),
         "out_bias": np.zeros(1)}
    x, d = draw.normal(0, 1, (5, 3, toxicity.INPUTS)), draw.normal(0, 1, 3)
    _, kept = toxicity.forward(w, x, keep=True)
    gradients, d_x = toxicity.backward(w, d, kept)
    for a, g in [*((w[k], gradients[k]) for k in w), (x, d_x)]:
        for i in draw.integers(0, a.size, 4):
            at, values = a.flat[i], []
            for a.flat[i] in (at + 1e-5, at - 1e-5):
                values.append(toxicity.forward(w, x)[0] @ d)
            a.flat[i] = at
            assert abs((values[0] - values[1]) / 2e-5 - g.flat[i]) < 1e-6
    # "badword" stands for any word that only toxic texts have.
    texts = [" ".join(prose(80) + ["badword"] * (k % 2) + prose(40)) for k in range(300)]
    net = toxicity.train(pa.array(texts[:200]), np.arange(200) % 2 == 1)
    score = net.score(pa.array([*texts[200:], "", None]))
    assert ((score[:100] >= 0.5) == (np.arange(100) % 2 == 1)).mean() > 0.95 and score[-1] == score[-2] < 0.5
