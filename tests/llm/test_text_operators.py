"""Chat formatting, personal data, fingerprints, languages and quality on small made-up rows."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import chat, language, pii, simhash
from orderlake.llm.text_arrays import shingle_hashes, words_of

WORDS = {"en": "the quick brown fox jumps over this lazy dog with thirty other animals".split(),
         "de": "der schnelle braune fuchs springt über den faulen hund und schläft nicht".split()}


def prose(lang, n, seed):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS[lang], n))


@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB \t\n\r\x1fé漢😀.", max_size=12)), max_size=6))
def test_words_match_plain_splitting(texts):
    import re
    expected = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    words = words_of(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(w) for w in expected]
    flat = [w for text in expected for w in text]
    assert len(set(zip(flat, words.hashes.tolist()))) == len(set(flat)) == len(set(words.hashes.tolist()))
    _, text, _ = shingle_hashes(words, 3)
    assert text.tolist() == [i for i, w in enumerate(expected) for _ in range(max(len(w) - 2, min(len(w), 1)))]


def test_chats_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template's markers.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\\"), (1, 1, "assistant", "a\\|<\\|b\n"),
             (1, 2, "assistant", "<|im_next|>"), (1, 3, None, None), (2, None, "assistant", "x"),
             (2, None, "assistant", "x"), (3, 0, "odd\nrole", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(rows)).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert out[conv]["n_turns"] == len(mine)
        assert out[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert out[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert out[conv]["loss_chars"] == len(loss)
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers; the card and account numbers only pass their checksums.
    text = "é mail a.b@x.example.com_c@y.org, 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111, +1 (23) 456-78 " \
           "GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, 987-65-4321"
    kinds = [(s["kind"], text[s["start"]:s["end"]]) for s in pii.find_spans(text)]
    assert kinds[:5] == [("email", "a.b@x.example.com"), ("email", "_c@y.org"), ("ip", "10.0.0.25"),
                         ("card", "4111 1111 1111 1111"), ("phone", "+1 (23) 456-78")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds and ("ssn", "123-45-6789") in kinds
    docs = spark.createDataFrame([(1, text, "k"), (2, None, None), (3, "", "k"), (4, "9" * 200_000 + "a" * 200_000 + "@", "k")],
                                 "doc_id long, text string, pii_spans string")
    out = {r["doc_id"]: r for r in pii.with_spans(docs, redact=True).collect()}
    assert out[1]["text"].startswith("é mail <EMAIL><EMAIL>, 10.0.0.256 <IP>, card <CARD>, <PHONE>")
    assert out[2]["text"] is None and not out[2]["pii_spans"] and not out[4]["pii_spans"]


@pytest.mark.parametrize("account", ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "AT611904300234573201",
                                     "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
@pytest.mark.parametrize("around", ["{}", "{} BIC ABCD", "{} EUR", "{} 2024 1234", "AB12 {} X", "{} {}", "A {}, B"])
def test_account_numbers_end_before_the_next_word(account, around):
    # Made-up numbers that only pass their checksum.
    text = around.replace("{}", account)
    found = [text[s["start"]:s["end"]] for s in pii.find_spans(text) if s["kind"] == "iban"]
    assert found == [account] * around.count("{}")


def test_fingerprints_follow_the_text_and_the_search_finds_all(spark):
    base = prose("en", 400, 1)
    texts = [base, base, base[:-400] + prose("de", 60, 2), prose("de", 400, 3), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = {r["doc_id"]: r["fingerprint"] for r in simhash.with_fingerprints(docs, {"text": "fingerprint"}).collect()}
    apart = [bin(int(marks[0], 16) ^ int(marks[k], 16)).count("1") for k in (1, 2, 3)]
    assert apart[0] == 0 < apart[1] < 40 < apart[2] and marks[4] == marks[5] == "0" * 32
    draw = np.random.default_rng(5)
    values = [int.from_bytes(draw.bytes(16)) for _ in range(40)]
    values += [v ^ sum(1 << int(b) for b in draw.choice(128, k % 5, False)) for k, v in enumerate(values)]
    table = spark.createDataFrame([(f"{v:032x}",) for v in values + values[:9]], "fingerprint string")
    found = {(r["fingerprint"], r["other"], r["distance"]) for r in simhash.near_fingerprints(table).collect()}
    every = sorted({f"{v:032x}" for v in values})
    assert found == {(a, b, d) for a in every for b in every
                     if a < b and (d := bin(int(a, 16) ^ int(b, 16)).count("1")) <= 3}


def test_languages_are_told_apart(spark):
    rows = [(k, prose(lang, 60, k), lang) for k, lang in enumerate(["en", "de"] * 10)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(100, prose("en", 30, 99), "x"), (101, prose("de", 30, 98), None), (102, None, "x"), (103, "12 %% 漢", "x"), (104, "?! 7", "x")]
    out = {r["doc_id"]: r for r in language.predict_language(
        spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()}
    assert [out[k]["lang_pred"] for k in (100, 101, 102, 104)] == ["en", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in out.values())
    # A sign that the training texts hold is no letter.
    signs = language.learn_languages(spark.createDataFrame([("😀 😀 😀 ab", "en")] * 5, "text string, lang string"))
    sign = language.predict_language(spark.createDataFrame([("😀 😀",), ("😀 😀 a",)], "text string"), signs).collect()
    assert [r["lang_pred"] for r in sign] == ["und", "en"] and sign[0]["score"] == 0
    nothing = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language.predict_language(spark.createDataFrame(odd[:1], "doc_id long, text string, lang string"), nothing) \
        .first()["lang_pred"] == "und"


@pytest.mark.parametrize("text", ["", None])
def test_empty_tables_and_texts(spark, text):
    one = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pii.span_digests(one).first()["spans"] == ""
    assert pii.span_digests(one.limit(0)).count() == 0
    assert simhash.with_fingerprints(one.limit(0), {"text": "f"}).count() == 0
