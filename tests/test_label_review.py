"""Labels judged by classifiers that never saw the page."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.operators import pages as P
from kiln.operators.classify import Settings
from kiln.operators.label_review import fold_terms, review_labels, terms_of_others
from kiln.operators.tuning import cross_accuracy
from kiln.plans import pages
from kiln.sources.tables import read_table

TOKENS = "page_id long, tokens array<string>"


def test_review_of_whole_table(spark, sf):
    rows = pages.page_label_review(spark, sf).collect()
    examples = P.examples(read_table(spark, sf, "web_pages"), read_table(spark, sf, "page_labels")).select("page_id", "tag").collect()
    assert sorted((r.page_id, r.tag) for r in rows) == sorted(map(tuple, examples))
    assert all(0 <= r.tag_probability <= 1 for r in rows)
    assert len({(r.page_id, r.suggested) for r in rows}) == len({r.page_id for r in rows})
    right = sum(r.suggested == r.tag for r in rows)
    assert right > Counter(r.tag for r in rows).most_common(1)[0][1]


def test_fold_vocabulary_is_that_of_the_other_pages(spark):
    tokens = spark.createDataFrame([(i, ["a", "b", f"t{i % 3}", "a"]) for i in range(30)] + [(99, None)], TOKENS)
    dealt = tokens.withColumn("fold", P.hash_fold(F.col("page_id"), 1, 3))
    counts = fold_terms(dealt)
    for fold in range(3):
        expected = P.vocabulary(dealt.where(F.col("fold") != fold), 4, 2).collect()
        assert P.top_terms(terms_of_others(counts, fold), 4, 2).collect() == expected


def test_few_pages_and_unknown_tags(spark):
    examples = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "page_id long, tag string")
    tokens = spark.createDataFrame([(1, ["a"]), (2, None)], TOKENS)
    got = {(r.page_id, r.tag): (r.suggested, r.tag_probability) for r in review_labels(examples, tokens).collect()}
    assert got[1, "x"] == got[1, "y"] == ("z", 0.0) and got[2, "z"][0] in "xy" and got[2, "z"][1] == 0.0
    alone = review_labels(examples.where("page_id = 2"), tokens.where("page_id = 2")).collect()
    assert [tuple(r) for r in alone] == [(2, "z", None, 0.0)]
    assert review_labels(examples.limit(0), tokens.limit(0)).count() == 0


def test_requests_are_scored_without_training_again(spark, sf, monkeypatch):
    first = pages.page_tag_predictions(spark, sf).collect()
    read = []
    monkeypatch.setattr(pages, "_labels", lambda *a: read.append(a))
    assert sorted(pages.page_tag_predictions(spark, sf).collect()) == sorted(first) and not read


def test_tuning_finds_the_settings_that_tag_unseen_pages(spark, data_root):
    """A penalty too strong to learn anything loses; the best settings' classifier is saved and scored on the holdout."""
    folder = f"{data_root}/sf0.01"
    candidates = [Settings(penalty=1e6), Settings()]
    rows = {r.penalty: r for r in pages.page_classifier_tuning(spark, folder, candidates).collect()}
    assert rows[0.3].chosen and not rows[1e6].chosen and rows[0.3].accuracy > rows[1e6].accuracy
    own = pages.page_classifier_train(spark, folder).collect()
    assert rows[0.3].holdout_accuracy == pytest.approx(sum(r.tag == r.predicted for r in own) / len(own))
    assert rows[1e6].holdout_accuracy is None


def test_one_page_cannot_be_judged(spark):
    example = spark.createDataFrame([(1, "news")], "page_id long, tag string")
    tokens = spark.createDataFrame([(1, ["word"])], "page_id long, tokens array<string>")
    assert set(cross_accuracy(example, tokens).values()) == {None}
