"""Web pages: text extraction, tokens, split, vocabulary, features and the classifier."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.functions.html import register_html_functions
from kiln.operators import pages as P
from kiln.operators.classify import PageClassifier, fit_page_classifier
from kiln.plans import pages
from kiln.sources.files import read_csv, write_csv
from kiln.sources.tables import WEB_PAGES
from oracle import assert_same, duckdb_rows

# A made-up page exercising markup, a script holding </p>, a comment and an entity.
SAMPLE = '<p>The <b>Café</b> &amp; MENU</p><script>var t="</p>";</script><!-- ad --><p>e-mail</p>'


def _python_text(h, sep):
    if h is None:
        return None
    h = re.sub(r"(?s)<!--.*?-->", sep, h)
    h = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", sep, h)
    h = re.sub(r"<[A-Za-z/!][^>]*>", sep, h)
    return html.unescape(h)


def test_fixture_tokens(spark):
    df = spark.createDataFrame([(1, SAMPLE), (2, None), (3, ""), (4, "plain &lt;b&gt; text &#8217;")], WEB_PAGES)
    plain = {r.page_id: r.tokens for r in P.tokenize(P.page_text(df)).collect()}
    spaced = {r.page_id: r.tokens for r in P.tokenize(P.page_text(df, " ")).collect()}
    assert plain[1] == ["caf", "menue", "mail"]
    assert spaced[1] == ["caf", "e", "mail"]
    assert plain[2] == []
    texts = {r.page_id: r.text for r in P.page_text(df).collect()}
    assert texts[2] is None and texts[3] == "" and texts[4] == "plain <b> text ’"
    assert {r.page_id: r.text for r in P.page_text(spark.createDataFrame([(5, "<p>a</p><p>b</p>")], WEB_PAGES), " ").collect()}[5] == " a  b "


@pytest.mark.parametrize("name,sep", [("page_text", ""), ("page_text_spaced", " "), ("page_text_sql", "")])
def test_text_matches_plain_python(spark, odd, name, sep):
    raw = dict(duckdb_rows("SELECT page_id, html FROM web_pages", odd).values.tolist())
    got = {r.page_id: r.text for r in getattr(pages, name)(spark, odd).collect()}
    assert got.keys() == raw.keys()
    assert all(got[k] == _python_text(raw[k], sep) for k in raw)


def test_sql_function(spark):
    register_html_functions(spark)
    assert spark.sql("SELECT html_to_text('<b>x</b>&amp;y') AS t").first().t == "x&y"
    assert spark.sql("SELECT html_to_text(CAST(NULL AS STRING)) AS t").first().t is None


@pytest.mark.parametrize("name", ["page_split", "tag_index", "label_integrity"])
def test_matches_duckdb(spark, odd, name):
    assert_same(getattr(pages, name)(spark, odd), getattr(pages, name.upper() + "_SQL"), odd)


def test_joins_keep_repeats(spark, odd):
    labelled = pages.labelled_pages(spark, odd)
    exp = duckdb_rows("SELECT count(*) AS n FROM page_labels WHERE tag IS NOT NULL AND page_id IN (SELECT page_id FROM web_pages)", odd)
    assert labelled.count() == exp.n[0]
    scored = pages.pages_to_score(spark, odd)
    exp = duckdb_rows("SELECT count(*) AS n FROM score_requests WHERE page_id IN (SELECT page_id FROM web_pages)", odd)
    assert scored.count() == exp.n[0]


def test_vocabulary_and_counts_brute_force(spark, sf):
    tokens = {r.page_id: r.tokens for r in pages.page_tokens(spark, sf).collect()}
    train = {r.page_id for r in pages.page_split(spark, sf).collect() if r.split == "train"}
    df, tf = Counter(), Counter()
    for pid in train:
        tf.update(tokens[pid])
        df.update(set(tokens[pid]))
    kept = sorted((t for t in df if df[t] >= 5), key=lambda t: (-tf[t], t))[:10000]
    vocab = {r.term: (r.term_index, r.doc_freq, r.term_count) for r in pages.page_vocabulary(spark, sf).collect()}
    assert vocab == {t: (i, df[t], tf[t]) for i, t in enumerate(kept)}
    counts = {(r.page_id, r.term_index): r.term_count for r in pages.page_term_counts(spark, sf).collect()}
    index = {t: i for i, t in enumerate(kept)}
    exp = Counter()
    for pid, toks in tokens.items():
        for t in toks:
            if t in index:
                exp[(pid, index[t])] += 1
    assert counts == dict(exp)


def test_classifier_beats_majority_and_round_trips(spark, sf):
    holdout = pages.page_classifier_train(spark, sf).collect()
    acc = sum(r.tag == r.predicted for r in holdout) / len(holdout)
    majority = Counter(r.tag for r in holdout).most_common(1)[0][1] / len(holdout)
    assert acc > majority
    tags = {r.tag for r in pages.tag_index(spark, sf).collect()}
    predicted = pages.page_tag_predictions(spark, sf).collect()
    assert {r.tag for r in predicted} <= tags
    by_id = {}
    for r in predicted:
        assert by_id.setdefault(r.page_id, r.tag) == r.tag


def test_hyphenated_tag_decodes_whole(spark, tmp_path):
    # Made-up training pages for two tags, one with a hyphen.
    train = spark.createDataFrame(
        [(i, "e-learning" if i % 2 else "news", ("course module lesson " if i % 2 else "breaking story report ") * 3) for i in range(12)],
        "page_id long, tag string, text string",
    )
    model = fit_page_classifier(train, ["course", "module", "lesson", "breaking", "story", "report"], ["e-learning", "news"])
    model.save(str(tmp_path / "m"))
    loaded = PageClassifier.load(str(tmp_path / "m"))
    out = {r.page_id: r.predicted for r in loaded.predict(train.select("page_id", "text")).collect()}
    assert out[1] == "e-learning" and out[2] == "news"


def test_multiline_csv_round_trip(spark, tmp_path):
    # Made-up page with a newline and doubled quotes inside a field.
    df = spark.createDataFrame([(1, 'line one\nsaid "hi"'), (2, None)], WEB_PAGES)
    path = write_csv(df, str(tmp_path / "pages"), header=True, single_file=True)
    back = read_csv(spark, path, WEB_PAGES, header=True, multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.where(F.col("html").contains("\n")).count() == 1


def test_single_tag_training_still_predicts(spark):
    # Made-up pages that all carry one tag.
    train = spark.createDataFrame([(i, "news", "breaking story report " * 3) for i in range(6)], "page_id long, tag string, text string")
    model = fit_page_classifier(train, ["breaking", "story", "report"], ["news"])
    assert {r.predicted for r in model.predict(train.select("page_id", "text")).collect()} == {"news"}



def test_crossval_folds_cover_every_example_once(spark, sf):
    folds = pages.page_classifier_crossval(spark, sf).collect()
    exp = duckdb_rows(
        "SELECT count(*) AS n FROM (SELECT DISTINCT page_id, tag FROM page_labels "
        "WHERE tag IS NOT NULL AND page_id IN (SELECT page_id FROM web_pages))", sf)
    assert sum(r.examples for r in folds) == exp.n[0]
    assert sorted(r.fold for r in folds) == list(range(len(folds)))
    assert sum(r.correct for r in folds) / sum(r.examples for r in folds) > max(r.majority_share for r in folds) / 2


def test_term_relevance_matches_its_definition(spark):
    """Mutual information summed over every case and tag; one page has two tags and one term is on every page."""
    words = {1: ["all", "red", "red"], 2: ["all", "red"], 3: ["all", "blue"], 4: ["all"], 5: ["all", "blue", "red"]}
    pairs = [(1, "x"), (1, "y"), (2, "x"), (3, "y"), (4, "z"), (5, "y"), (5, "y")]
    tokens = spark.createDataFrame(list(words.items()), "page_id long, tokens array<string>")
    vocab = P.vocabulary(tokens, min_doc_freq=2)
    got = {r.term: r for r in P.term_relevance(spark.createDataFrame(pairs, "page_id long, tag string"), tokens, vocab).collect()}
    pairs, tags = set(pairs), Counter(t for _, t in set(pairs))
    assert got.keys() == {"all", "red", "blue"} and got["all"].information == 0.0
    for term, row in got.items():
        cases = Counter((term in words[p], t) for p, t in pairs)
        held = sum(n for (h, _), n in cases.items() if h)
        share = lambda h: (held if h else len(pairs) - held) / len(pairs)
        bits = sum(n / len(pairs) * math.log2(n / len(pairs) / (share(h) * tags[t] / len(pairs))) for (h, t), n in cases.items())
        assert row.examples == held and row.information == pytest.approx(bits, abs=1e-12)
        assert row.top_tag == min(tags, key=lambda t: (-cases[True, t] / tags[t], t))


def test_relevance_covers_the_vocabulary(spark, odd):
    rows = pages.term_tag_relevance(spark, odd).collect()
    assert {r.term for r in rows} == {r.term for r in pages.page_vocabulary(spark, odd).collect()}
    assert len({r.term for r in rows}) == len(rows) and max(r.information for r in rows) > 0.1
