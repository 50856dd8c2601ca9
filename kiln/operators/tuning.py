"""Choosing the page classifier's settings by how well they tag pages that the classifier never saw."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import pages as P
from kiln.operators.classify import Settings, regression
from kiln.operators.label_review import deal_folds, fold_terms, terms_of_others
from kiln.sources.files import write_table

#: Around the usual settings: weaker penalties, a part of L1, and smaller and larger vocabularies.
CANDIDATES = [
    Settings(), Settings(penalty=0.03), Settings(penalty=0.003), Settings(penalty=0.03, l1_share=0.5),
    Settings(min_pages=2), Settings(min_pages=2, penalty=0.03), Settings(vocab_size=1000), Settings(vocab_size=1000, penalty=0.03)]


def cross_accuracy(examples: DataFrame, tokens: DataFrame, candidates: Sequence[Settings] = CANDIDATES, folds: int = 3) -> dict[Settings, float | None]:
    """Share of ``examples`` (distinct ``page_id`` and ``tag``) that each candidate tags right.

    Every page is judged once, by a classifier whose vocabulary and weights
    come from the pages of the other folds. ``tokens`` holds each page once;
    texts are tokenised and terms counted once for all candidates. Without
    two pages there is nothing to judge, and the accuracies are None.
    """
    spark = examples.sparkSession
    dealt, used = deal_folds(write_table(spark, tokens, "tuning-tokens"), folds)
    if len(used) < 2:
        return dict.fromkeys(candidates)
    counts = write_table(spark, fold_terms(dealt), "tuning-terms")
    labelled = write_table(spark, examples.join(dealt, "page_id"), "tuning-examples")
    right = dict.fromkeys(candidates, 0)
    words = lambda s: (s.vocab_size, s.min_pages)
    for fold in used:
        others = labelled.where(F.col("fold") != fold)
        tags = [r.tag for r in P.tag_index(others).orderBy("tag_index").collect()]
        numbered = StringIndexerModel.from_labels(tags, inputCol="tag", outputCol="label")
        truth = F.get(F.array(*map(F.lit, tags)), F.col("prediction").cast("int")) == F.col("tag")
        known = terms_of_others(counts, fold)
        for (size, min_pages), group in groupby(sorted(candidates, key=words), words):
            terms = [r.term for r in P.top_terms(known, size, min_pages).orderBy("term_index").collect()]
            vectors = P.count_vectorizer(terms or [" "])
            train = numbered.transform(vectors.transform(others)).select("features", "label").persist()
            own = vectors.transform(labelled.where(F.col("fold") == fold)).select("features", "tag").persist()
            for settings in group:
                model = regression(reg_param=settings.penalty, l1_share=settings.l1_share).fit(train)
                right[settings] += model.transform(own).where(truth).count()
            train.unpersist()
            own.unpersist()
    judged = labelled.count()
    return {settings: n / judged for settings, n in right.items()}
