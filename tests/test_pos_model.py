"""Part-of-speech tags chosen for whole sentences."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from kiln.operators import sequence as Q
from kiln.operators.pos_model import tag_in_context, train_pos_model
from kiln.plans import articles
from kiln.sources.tables import read_table

CORPUS = "sentence_id long, position int, word string, pos string"


def test_better_than_the_lexicon_on_held_out_sentences(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = articles.context_pos_tagger(spark, folder).collect()
    corpus = read_table(spark, folder, "pos_corpus")
    held_out = articles.held_out_sentences(corpus)
    tested = corpus.join(held_out, "sentence_id", "left_semi")
    assert len(rows) == tested.count() > 1000
    learned = corpus.join(held_out, "sentence_id", "left_anti")
    lexicon = Q.tag_pos(tested.withColumnRenamed("pos", "told"), learned)
    assert sum(r.pos == r.predicted for r in rows) > lexicon.where("pos = told").count()
    sentences, tags = defaultdict(list), defaultdict(set)
    for r in sorted(rows, key=lambda r: (r.sentence_id, r.position)):
        sentences[r.sentence_id].append((r.word, r.predicted))
    for s in sentences.values():
        tags[tuple(w for w, _ in s)].add(tuple(t for _, t in s))
    assert all(len(t) == 1 for t in tags.values())


def test_one_word_takes_the_tag_that_fits(spark):
    # Sentences made up so that "run" is a noun after "the" and a verb after "they".
    told = [[("the", "DT"), ("run", "NN")], [("they", "PRP"), ("run", "VB")]] * 5
    model = train_pos_model(spark.createDataFrame([(i, k, w, p) for i, s in enumerate(told) for k, (w, p) in enumerate(s)], CORPUS))
    tokens = spark.createDataFrame([(1, 1, "run", "a"), (1, 0, "the", "b"), (2, 0, "they", "c"), (2, 1, "run", "d"), (2, 2, "rerun", None)], "s long, k int, word string, own string")
    got = {(r.s, r.k): (r.word, r.own, r.tag) for r in tag_in_context(model, tokens, ["s"], "k", "tag").collect()}
    assert got[1, 1] == ("run", "a", "NN") and got[2, 1] == ("run", "d", "VB") and got[1, 0][2] == "DT" and got[2, 2][2] in ("NN", "VB")
    assert tag_in_context(model, tokens.limit(0), ["s"], "k").count() == 0
    nothing = train_pos_model(spark.createDataFrame([], CORPUS))
    assert tag_in_context(nothing, tokens, ["s"], "k").where(F.col("predicted").isNotNull()).isEmpty()
