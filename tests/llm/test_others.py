"""Chats, URL rules and vector search."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.llm import chat, jobs, neighbours, url_filter

PARTS = st.lists(st.sampled_from([*"<|>a\n\\", "<|im_end|>\n", "<|im_next|>"]), max_size=9).map("".join)
TURN = "conv_id long, turn long, role string, text string"


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb<|"]), PARTS), min_size=1, max_size=12))
def test_turns_are_read_back(spark, said):
    # Turns made up to hold control strings and parts of them.
    rows = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(said)], TURN)
    out = chat.format_conversations(rows).select(chat.read_turns(F.col("formatted")), chat.loss_text(F.col("segments")), "formatted").first()
    assert [tuple(t) for t in out[0]] == said
    assert out[1] == "".join(text for role, text in said if role == "assistant")


def test_same_role_turns_merge_and_nulls_are_empty(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, None, None, None), (2, 1, "assistant", None), (None, 1, "user", "x")]
    out = {r["conv_id"]: r["formatted"] for r in chat.format_conversations(spark.createDataFrame(rows, TURN)).collect()}
    assert out[1] == "<|im_start|>\n<|im_end|>\n<|im_start|>user\nb<|im_next|>c<|im_end|>\n"
    assert out[2] == "<|im_start|>assistant\n<|im_end|>\n" and len(out) == 3


def test_longest_rule_decides(spark):
    urls = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "http://EXAMPLE.net/de/": ("net/", "block"), "http://example.net": (None, "allow"),
        "http://notexample.com/de/": (None, "allow"), "x://example.com/de/?q=/en/": ("example.com/de/", "block"), "no scheme.net/": (None, "allow"),
        "http://x.org/fr/a\nb": ("org/fr/", "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, rule string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()} == urls
    assert url_filter.judge_urls(pages, []).where("verdict = 'block'").count() == 0


def test_many_rules_match_a_check_of_every_rule(spark):
    rng = np.random.default_rng(3)
    label = lambda: "abcdefgh"[rng.integers(8)] * int(rng.integers(1, 4))
    site = lambda: ".".join(label() for _ in range(rng.integers(1, 4))) + "/" + "/".join(label() for _ in range(rng.integers(0, 3)))
    rules = [url_filter.Rule(s, "block" if len(s) % 2 else "allow") for s in sorted({site() for _ in range(20_000)})]
    urls = [f"http://{site()}" for _ in range(300)]

    def judged(url):
        host, _, path = url.removeprefix("http://").partition("/")
        fits = lambda r: (f".{host}".endswith("." + r.site.partition("/")[0]) and f"{path}".startswith(r.site.partition("/")[2]))
        best = min(filter(fits, rules), key=lambda r: (-len(r.site), r.site), default=url_filter.Rule(None, "allow"))
        return best.site, best.verdict

    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert len(found) == 300 and len({r["rule"] for r in found}) > 50
    assert all((r["rule"], r["verdict"]) == judged(r["url"]) for r in found)


def test_hilbert_curve_visits_every_cell_in_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_recall_against_all_vectors(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()
    ids, unit = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    found, hits, queries = {}, 0, np.flatnonzero(ids % 50 == 0)
    for r in jobs.vector_neighbours(spark, f"{data_root}/sf0.1").collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    for q in queries:
        score = unit @ unit[q]
        score[q] = -2
        hits += len(found[ids[q]] & set(ids[np.argsort(-score)[:5]].tolist()))
    assert hits / (5 * len(queries)) >= 0.9


def test_each_length_is_searched_and_ranked_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=8 if i % 4 else 5) for i in range(200)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 3 == 0, k=4).collect()
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    expected = {}
    for q in range(0, 200, 3):
        alike = [(-cosine(vectors[q], v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        expected |= {(q, rank): i for rank, (_, i) in enumerate(sorted(alike)[:4], 1)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in got} == expected
    assert all(abs(r["score"] - cosine(vectors[r["query_id"]], vectors[r["vec_id"]])) < 1e-12 for r in got)


def test_ties_and_unusable_vectors(spark):
    nan, vectors = float("nan"), [(i, [1.0, 0.0]) for i in range(9)]
    vectors += [(20, [0.0, 1.0]), (21, None), (22, [0.0, 0.0]), (23, [nan, 1.0]), (24, [1.0, None]), (25, []), (None, [1.0, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    got = neighbours.nearest(table, F.col("vec_id").isin(0, 8, 22), k=3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, 1), (0, 2), (0, 3), (8, 0), (8, 1), (8, 2)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
