"""The entity tagger's jobs on one saved model: accuracy, reports that add up, and tags that agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.plans import articles

KEY = ["file_name", "sent_idx", "token_pos"]


@pytest.fixture(scope="module")
def tested(spark, odd):
    return articles.entity_tagger_train(spark, odd).cache()


def test_tagger_beats_the_outside_label(tested):
    right, outside = tested.agg(F.avg((F.col("tag") == F.col("predicted")).cast("int")), F.avg((F.col("tag") == "O").cast("int"))).first()
    assert right > outside


def test_corpus_tags_agree_with_the_tested_sentences(spark, odd, tested):
    tags = articles.crf_tags(spark, odd)
    assert tags.count() == articles.token_label_repair(spark, odd).count()
    both = tested.select(*KEY, F.col("predicted").alias("tested")).join(tags, on=KEY)
    assert both.count() == tested.count()
    assert both.where(~F.col("tested").eqNullSafe(F.col("predicted"))).isEmpty()


def test_reports_add_up_to_the_tested_tokens(spark, odd, tested):
    tokens = tested.count()
    report = {r.label: r for r in articles.entity_tagger_evaluate(spark, odd).collect()}
    cells = articles.token_confusion_matrix(spark, odd).collect()
    assert sum(r.support for r in report.values()) == sum(c.tokens for c in cells) == tokens
    for label, r in report.items():
        assert r.support == sum(c.tokens for c in cells if c.tag == label)
        right = sum(c.tokens for c in cells if c.tag == c.predicted == label)
        assert r.recall == pytest.approx(right / r.support if r.support else 0)


def test_weights_cover_every_label_pair_once(spark, odd):
    weights = articles.crf_weights(spark, odd)
    pairs = weights.where("kind = 'transition'").select("label", "to_label")
    assert pairs.count() == pairs.distinct().count() == pairs.select("label").distinct().count() ** 2
    state = weights.where("kind = 'state'")
    assert state.count() == state.select("feature", "label").distinct().count() > 0
    assert state.where("weight = 0 OR weight IS NULL").isEmpty()
