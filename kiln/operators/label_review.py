"""Review of training labels by classifiers that never saw the page they judge.

Pages are dealt into folds by a hash of their id, and each fold is judged by a
classifier fitted on the others. Texts are tokenised once for all folds. So are
terms counted: a fold's vocabulary comes from the totals less the fold's own counts.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators import pages as P
from kiln.operators.classify import regression
from kiln.sources.files import write_table


def fold_terms(tokens: DataFrame) -> DataFrame:
    """Per ``fold`` and ``term``, in how many pages it stands and how often."""
    per_page = tokens.select("fold", "page_id", F.explode("tokens").alias("term")).groupBy("fold", "page_id", "term").agg(F.count("*").alias("n"))
    return per_page.groupBy("fold", "term").agg(F.count("*").alias("doc_freq"), F.sum("n").alias("term_count"))


def terms_of_others(counts: DataFrame, fold: int) -> DataFrame:
    """Counts of each term over all folds but one."""
    own = lambda c: F.sum(c) - F.coalesce(F.sum(F.when(F.col("fold") == fold, F.col(c))), F.lit(0))
    return counts.groupBy("term").agg(own("doc_freq").alias("doc_freq"), own("term_count").alias("term_count"))


def deal_folds(tokens: DataFrame, folds: int) -> tuple[DataFrame, list[int]]:
    """``tokens`` with a ``fold`` per page, and the folds in use: at least two unless there is only one page."""
    several = tokens.limit(2).count() > 1
    for seed in count(P.SPLIT_SEED):  # a handful of pages could all fall into one fold
        dealt = tokens.withColumn("fold", P.hash_fold(F.col("page_id"), seed, folds))
        used = sorted(r.fold for r in dealt.select("fold").distinct().collect())
        if len(used) > 1 or not several:
            return dealt, used


def review_labels(examples: DataFrame, tokens: DataFrame, folds: int = 5) -> DataFrame:
    """``suggested`` tag and ``tag_probability`` for every example (distinct ``page_id`` and ``tag``).

    ``tokens`` holds each page once with its ``tokens``. The probability is that
    of the example's own tag, 0 if no other fold has it. A page that is the only one gets no suggestion.
    """
    spark = examples.sparkSession
    tokens = write_table(spark, tokens.withColumn("tokens", F.coalesce("tokens", F.array())), "review-tokens")
    dealt, used = deal_folds(tokens, folds)
    if len(used) < 2:
        return examples.select("page_id", "tag", F.lit(None).cast("string").alias("suggested"), F.lit(0.0).alias("tag_probability"))
    counts = write_table(spark, fold_terms(dealt), "review-terms")
    labelled = write_table(spark, examples.join(dealt, "page_id"), "review-examples")
    reviewed = None
    for fold in used:
        own, others = F.col("fold") == fold, labelled.where(F.col("fold") != fold)
        tags = [r.tag for r in P.tag_index(others).orderBy("tag_index").collect()]
        terms = [r.term for r in P.top_terms(terms_of_others(counts, fold)).orderBy("term_index").collect()]
        # A few short pages may share no term often enough; then tags are judged by their frequency alone.
        vectors = P.count_vectorizer(terms or [" "])
        model = regression().fit(StringIndexerModel.from_labels(tags, inputCol="tag", outputCol="label").transform(vectors.transform(others)))
        known = F.array(*map(F.lit, tags))
        judged = model.transform(vectors.transform(labelled.where(own))).select(
            "page_id", "tag", F.get(known, F.col("prediction").cast("int")).alias("suggested"),
            F.coalesce(F.get(vector_to_array("probability"), (F.array_position(known, F.col("tag")) - 1).cast("int")), F.lit(0.0)).alias("tag_probability"))
        reviewed = judged if reviewed is None else reviewed.unionByName(judged)
    return write_table(spark, reviewed, "label-review")
