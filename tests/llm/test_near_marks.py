import random
import re

import numpy as np
import pytest
import xxhash

from orderlake.llm.near_marks import groups_of, near_marks, with_marks

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def marked_plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped_plainly(marks):
    """The smallest id that each id's links lead to, by comparing all fingerprints."""
    ids, values = list(marks), np.array(list(marks.values()), np.uint64)
    group = np.array(ids)
    changed = True
    while changed:
        low = np.array([group[np.bitwise_count(values ^ v) <= 3].min() for v in values])
        changed, group = (low != group).any(), low
    return dict(zip(ids, group.tolist()))


def test_equals_comparing_all(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"]).filter("doc_id is not null").cache()
    marks = {r.doc_id: marked_plainly(r.text) for r in docs.collect()}
    groups = grouped_plainly(marks)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_marks(docs).collect()} == {
        d: (f"{m:016x}", groups[d]) for d, m in marks.items()}


@pytest.mark.parametrize("open_bits", [range(64), range(0, 24), range(30, 64, 3)])
def test_large_groups_of_near_fingerprints(spark, open_bits):
    # Thousands of fingerprints a few bits from one centre, so that index lists are long and are split.
    draw = random.Random(1)
    marks = {(0x0123456789ABCDEF ^ sum(1 << b for b in draw.sample(open_bits, draw.randint(0, 5)))) for _ in range(4000)}
    marks = {i: m for i, m in enumerate(sorted(marks))}
    heads = spark.createDataFrame([(int(np.uint64(m).view(np.int64)), i) for i, m in marks.items()], "mark long, head long")
    found = {i: i for i in marks}
    found |= {r["node"]: r["component"] for r in groups_of(heads).collect()}
    assert found == grouped_plainly(marks)


def test_odd_rows(spark):
    long = " ".join(str(k % 70_001) for k in range(200_000))  # longer than what is hashed at once
    rows = [(5, None), (4, " \t"), (3, "one"), (9, "ONE"), (8, "one two"), (7, long), (6, long.replace(" ", "\n\n"))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, mark long")
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_marks(docs).collect()}
    assert {d: m for d, (m, _) in found.items()} == {d: marked_plainly(t) for d, t in rows}
    assert {d: c for d, (_, c) in found.items()} == {5: 4, 4: 4, 3: 3, 9: 3, 8: 8, 7: 6, 6: 6}
    assert near_marks(docs.limit(0)).collect() == []
    assert with_marks(docs).columns == ["doc_id", "mark"]
