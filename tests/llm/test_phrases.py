import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm import phrases
from orderlake.llm.bitmaps import bitmap_of
from orderlake.llm.phrases import collocations

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def counted_plainly(rows, least, top):
    """Collocations of (text, lang) rows by counting every phrase in dictionaries."""
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for q in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[q] = max(longer[q], a)
        found = []
        for p, a in frequent.items():
            if 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_equals_plain_counting(spark, odd_dir, top):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang")
    assert sorted(map(tuple, collocations(docs, top=top).collect())) == counted_plainly(docs.collect(), 10, top)


def test_finds_what_the_sample_misses(spark, monkeypatch):
    # A sample of next to nothing proposes nothing, so every pair and triple is found by a further pass.
    monkeypatch.setattr(phrases, "SAMPLE", 1 << 40)
    rows = [(f"new york city hall {k}", "en") for k in range(12)] + [("New  York\tcity, hall", None)] * 10
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = sorted(map(tuple, collocations(docs).collect()))
    assert found == counted_plainly(rows, 10, 2000)
    assert ("und", 1, "new york city", 10, 10, 10, 40, 1_000_000) in found


def test_odd_rows(spark):
    long = "ab " * 300_000
    rows = [(None, None), ("", "en"), (" \t\n", "en"), ("?!.", "fr"), (long, "de"), ("a.a a b É é", "es")] * 2
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string")
    result = collocations(docs)
    assert tuple(result.columns) == COLUMNS
    assert sorted(map(tuple, result.collect())) == counted_plainly(rows, 10, 2000)
    assert collocations(docs.limit(0)).collect() == []


def test_bitmaps_hold_their_hashes(spark):
    hashes = spark.range(3000).select(F.xxhash64("id").alias("h"))
    few, many = bitmap_of(hashes.limit(10), 10), bitmap_of(hashes, 1 << 20)
    values = hashes.toPandas()["h"].to_numpy().view("uint64")
    assert many.holds(values).all() and (few | many).holds(values).all()
    assert few.holds(values).sum() < 30
