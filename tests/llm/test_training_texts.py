"""Fill-in-middle texts, token counts and resampling against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import re
import unicodedata
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import infill, jobs, resample, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, form string"
BLANK = r"[\x20\x09-\x0D]"
UNIT = re.compile(rf"{BLANK}*[^\x20\x09-\x0D]+|{BLANK}+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _infilled(doc_id, text):
    units, digest = UNIT.findall(text), _sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), out


def test_infill_of_whole_table(spark, data_root):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    expected = {(i, *_infilled(i, t)[:4], _sha(_infilled(i, t)[4]), _sha(t)) for i, t in docs.items()}
    assert {tuple(r) for r in jobs.infill_digests(spark, f"{data_root}/odd").collect()} == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n é😀<PSM>"), max_size=12), min_size=1, max_size=30))
def test_infilled_texts_are_restored(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], DOCS)
    out = infill.infill_texts(docs, percent=100, suffix_first=50)
    rows = out.select("text", "infill", infill.restored_text(F.col("infill"), F.col("form")).alias("back")).collect()
    assert all(r["back"] == r["text"] for r in rows)
    assert all((r["infill"] == r["text"]) == (not r["text"] or any(m in r["text"] for m in ("<P>", "<S>", "<M>"))) for r in rows)


def test_infill_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", "x"), (1, None, "x"), (1, None, "x"), (2, "", None)], DOCS)
    rows = infill.infill_texts(docs).collect()
    assert sorted((r["infill"] or "", r["units"]) for r in rows if r["text"] != "a b") == [("", 0)] * 3
    assert [r["infill"] for r in rows if r["text"] == "a b"] == [_infilled(None, "a b")[4]]
    assert infill.infill_texts(docs.limit(0)).count() == 0


def test_units_of_very_long_texts(monkeypatch):
    long = ("word  other\n" * 300_000) + " "
    assert infill.unit_ends(long) == [m.end() for m in UNIT.finditer(long)]
    monkeypatch.setattr(infill, "PART_CHARS", 3)
    for text in ("", "  ", "a", "ab cd   efghij k ", "abcdefgh", "     a     b"):
        assert infill.unit_ends(text) == [m.end() for m in UNIT.finditer(text)]


@pytest.fixture(scope="module")
def counters():
    with open(VOCABULARY, encoding="utf-8") as file:
        spec = file.read()
    return token_counts.TokenCounter(spec), Tokenizer.from_str(spec)


def _count(known, text):
    return len(known.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abTheLL' \n\t19ȩ́́̌̇ÉİΣσß漢ǅ!?. 　😀") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_token_counts_of_the_library(counters, text):
    assert counters[0].count(text) == _count(counters[1], text)


def test_token_counts_of_every_character_and_long_texts(counters, monkeypatch):
    counter, known = counters
    points = [chr(p) for p in range(0x30000) if not 0xD800 <= p < 0xE000]
    for i in range(0, len(points), 500):
        for between in ("", "a", " "):
            assert counter.count(text := between.join(points[i : i + 500])) == _count(known, text), i
    texts = ["<|endoftext|>it's<|startoftext|><|endoftext", "<|ENDOFTEXT|>", "x" * 5000, "don't stop " * 900, None, "", " "]
    assert [counter.count(t) for t in texts] == [_count(known, t) for t in texts]
    monkeypatch.setattr(token_counts, "PART_CHARS", 7)
    monkeypatch.setattr(token_counts, "CACHE_WORDS", 3)
    assert [counter.count(t) for t in texts] == [_count(known, t) for t in texts]


def test_whole_words_are_one_token(counters):
    counter, known = counters
    assert len(counter.whole) > 30_000 and {"the", "!", "straße"} & set(counter.whole) >= {"the", "!"}
    assert {len(e.ids) for e in known.encode_batch(counter.whole[:2000], add_special_tokens=False)} == {1}


def test_token_totals_of_whole_table(spark, data_root, counters):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    expected = {(i, len(t.encode()), n := _count(counters[1], t), n > 2048) for i, t in docs.items()}
    assert {tuple(r) for r in jobs.token_totals(spark, f"{data_root}/odd").collect()} == expected


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_counts.TokenCounter(file.read())


def _resampled(docs, target, percent, longest, seed, least_words=20, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in docs]
    s, t = (Counter(b for f in fs for b in f) for fs in ([f for *_, f in found], [features(x)[1] for x in target]))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for i, n_words, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(_sha(f"{seed}:{i}")[:8], 16)
        rows.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    best = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(best[: len(best) * percent // 100], 1)}
    return {(i, n, weight, score, rank.get(i)) for i, _, n, weight, score in rows}


def test_resampling_of_whole_table(spark, data_root):
    docs, target = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "benchmark"))
    told = [(r["doc_id"], r["text"]) for r in docs.collect()], [r["text"] for r in target.collect()]
    assert {tuple(r) for r in jobs.resampled_documents(spark, f"{data_root}/odd").collect()} == _resampled(*told, 10, 1, 2024)
    small = {tuple(r) for r in resample.resample(docs, target, percent=40, longest=3, buckets=97, least_words=2).collect()}
    assert small == _resampled(*told, 40, 3, 0, 2, 97)


def test_resampling_of_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b", "y"), (2, None, "z"), (3, "", None)]
    docs, target = spark.createDataFrame(rows, DOCS), spark.createDataFrame([("b",), (None,)], "text string")
    out = resample.resample(docs, target, percent=100, least_words=2)
    assert sorted(r["rank"] for r in out.collect() if r["rank"]) == [1, 2, 3]
    assert {(r["doc_id"], r["n_features"], r["weight"]) for r in out.where("doc_id > 1").collect()} == {(2, 0, 0), (3, 0, 0)}
    assert resample.drawn_documents(docs, out).count() == 2
    assert resample.resample(docs.limit(0), target, percent=50).count() == 0
    assert resample.resample(docs, target.limit(0), percent=0).where("rank is not null").count() == 0


def test_overlapping_ngrams_in_order():
    found = [m[0] for p in resample.ngram_patterns(2) for m in p.finditer(b"ab a ab c", overlapped=True)]
    assert found == [b"ab", b"a", b"ab", b"c", b"ab a", b"a ab", b"ab c"]
