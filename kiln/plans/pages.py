"""Page-classification jobs, with DuckDB statements for those SQL can state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.html import register_html_functions
from kiln.operators import metrics as X
from kiln.operators import pages as P
from kiln.operators.classify import MAX_ITER, PageClassifier, Settings, fit_page_classifier
from kiln.operators.label_review import review_labels
from kiln.operators.tuning import CANDIDATES, cross_accuracy
from kiln.session import new_work_dir
from kiln.sources.files import write_csv, write_table
from kiln.sources.models import is_complete, mark_complete, model_folder
from kiln.sources.tables import read_table, table_path


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_pages")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_labels")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return P.page_text(_pages(spark, folder))


def page_text_spaced(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text with a space for each removed piece of markup."""
    return P.page_text(_pages(spark, folder), separator=" ")


def page_text_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Page text through SQL with a registered extraction function."""
    fn = register_html_functions(spark)
    _pages(spark, folder).createOrReplaceTempView("web_pages")
    return spark.sql(f"SELECT page_id, {fn}(html) AS text FROM web_pages")


def labelled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Training tags joined to cleaned page text."""
    pages = _pages(spark, folder)
    lab = P.labelled(pages, _labels(spark, folder)).select("page_id", "tag")
    return lab.join(P.page_text(pages), on="page_id", how="inner").select("page_id", "tag", "text")


def pages_to_score(spark: SparkSession, folder: str) -> DataFrame:
    """Requested page ids joined to cleaned page text."""
    requests = read_table(spark, folder, "score_requests").select("page_id")
    return requests.join(P.page_text(_pages(spark, folder)), on="page_id", how="inner")


def page_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case tokens of each page without stop words."""
    return P.tokenize(P.page_text(_pages(spark, folder))).select("page_id", "tokens")


def page_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 70/30 train and holdout split of labelled pages."""
    return P.page_split(_pages(spark, folder), _labels(spark, folder))


def tag_index(spark: SparkSession, folder: str) -> DataFrame:
    """Training tags numbered by descending frequency."""
    return P.tag_index(P.examples(_pages(spark, folder), _labels(spark, folder), "train"))


def _train_tokens(pages: DataFrame, labels: DataFrame) -> DataFrame:
    train_ids = P.examples(pages, labels, "train").select("page_id").distinct()
    return P.tokenize(P.page_text(pages.join(train_ids, on="page_id", how="left_semi")))


def page_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 most frequent terms found in at least five training pages."""
    return P.vocabulary(_train_tokens(_pages(spark, folder), _labels(spark, folder)))


def page_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse raw counts of vocabulary terms per page."""
    pages, labels = _pages(spark, folder), _labels(spark, folder)
    vocab = P.vocabulary(_train_tokens(pages, labels))
    return P.term_counts(P.tokenize(P.page_text(pages)), vocab)


def term_tag_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each vocabulary term tells about a page's tag, to choose stop words and key words by evidence."""
    pages = _pages(spark, folder)
    train = P.examples(pages, _labels(spark, folder), "train")
    tokens = write_table(spark, P.tokenize(_text_of(pages, train)).select("page_id", "tokens"), "train-tokens")
    return P.term_relevance(train, tokens, P.vocabulary(tokens))


def label_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Label lines for missing pages, null tags, repeats and conflicts, written as a report."""
    return write_table(spark, P.label_integrity(_pages(spark, folder), _labels(spark, folder)), "label-integrity")


def _text_of(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Text of the pages that ``ids`` names; that of others is never extracted."""
    return P.page_text(pages.join(ids.select("page_id").distinct(), on="page_id", how="left_semi"))


def page_model(spark: SparkSession, folder: str, model_path: str | None = None, chosen: Settings = Settings()) -> str:
    """The folder of the page classifier; it is trained only if none is saved for these tables and settings.

    Only the vocabulary (capped) and the tag list reach the driver.
    """
    settings = {
        "max_iter": MAX_ITER, **chosen._asdict(),
        "stop_words": P.STOP_WORDS, "tokens": P.TOKEN_PATTERN, "split": [P.SPLIT_SEED, P.TRAIN_SHARE]}
    path = model_path or model_folder(spark, "page-classifier", [table_path(folder, "web_pages"), table_path(folder, "page_labels")], settings)
    if not is_complete(spark, path):
        pages = _pages(spark, folder)
        train = P.examples(pages, _labels(spark, folder), "train")
        texts = write_table(spark, _text_of(pages, train), "page-train")
        vocab = [r.term for r in P.vocabulary(P.tokenize(texts), chosen.vocab_size, chosen.min_pages).orderBy("term_index").collect()]
        tags = [r.tag for r in P.tag_index(train).orderBy("tag_index").collect()]
        fit_page_classifier(train.join(texts, on="page_id"), vocab, tags, reg_param=chosen.penalty, l1_share=chosen.l1_share).save(path)
        mark_complete(spark, path)
    return path


def train_page_classifier(spark: SparkSession, folder: str, model_path: str | None = None, chosen: Settings = Settings()) -> tuple[str, DataFrame]:
    """The model folder and ``(page_id, tag, predicted)`` for every holdout example."""
    path, pages = page_model(spark, folder, model_path, chosen), _pages(spark, folder)
    holdout = P.examples(pages, _labels(spark, folder), "holdout")
    scored = PageClassifier.load(path).predict(holdout.join(_text_of(pages, holdout), on="page_id"))
    return path, scored.select("page_id", "tag", "predicted")


def page_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout examples with true and predicted tag from a freshly trained, saved model."""
    return write_table(spark, train_page_classifier(spark, folder)[1], "page-holdout")


def page_tag_predictions(spark: SparkSession, folder: str, submission_path: str | None = None) -> DataFrame:
    """Tag the requested pages with the saved models and write the submission CSV."""
    model = PageClassifier.load(page_model(spark, folder))
    requests = read_table(spark, folder, "score_requests").select("page_id")
    texts = requests.join(_text_of(_pages(spark, folder), requests), on="page_id", how="inner")
    tagged = write_table(spark, model.predict(texts).select("page_id", F.col("predicted").alias("tag")), "page-predictions")
    write_csv(tagged.select(F.col("page_id").alias("Webpage_id"), F.col("tag").alias("Tag")),
              submission_path or new_work_dir(spark, "submission"), header=True, single_file=True)
    return tagged


def page_classifier_crossval(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Accuracy of the page classifier on each of ``folds`` repeatable folds of the labelled pages.

    Pages are assigned to folds by a hash of their id (all examples of a page
    stay together); each fold is scored by a model whose vocabulary, tag
    numbering and weights were fitted on the other folds only. Columns:
    ``fold``, ``examples``, ``correct``, ``accuracy`` and ``majority_share``
    (the share of the fold's most common tag, the bar to beat).
    """
    pages, labels = _pages(spark, folder), _labels(spark, folder)
    labelled = P.labelled(pages, labels).select("page_id", "tag").distinct()
    texts = write_table(spark, P.page_text(pages.join(labelled.select("page_id").distinct(), on="page_id", how="left_semi")), "crossval-text")
    data = write_table(spark, labelled.join(texts, on="page_id", how="inner").withColumn(
        "fold", P.hash_fold(F.col("page_id"), P.SPLIT_SEED, folds)), "crossval-examples")
    scored = None
    for k in range(folds):
        train, test = data.where(F.col("fold") != k), data.where(F.col("fold") == k)
        docs = P.tokenize(texts.join(train.select("page_id").distinct(), on="page_id", how="left_semi"))
        vocab = [r.term for r in P.vocabulary(docs).orderBy("term_index").collect()]
        tags = [r.tag for r in P.tag_index(train).orderBy("tag_index").collect()]
        if not tags:
            continue
        fold_scores = fit_page_classifier(train, vocab, tags).predict(test).select("fold", "tag", "predicted")
        scored = fold_scores if scored is None else scored.unionByName(fold_scores)
    if scored is None:
        return spark.createDataFrame([], "fold int, examples long, correct long, accuracy double, majority_share double")
    scored = write_table(spark, scored, "crossval-scores")
    per_tag = scored.groupBy("fold", "tag").agg(F.count(F.lit(1)).alias("_n"))
    majority = per_tag.groupBy("fold").agg(F.max("_n").alias("_top"))
    totals = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("examples"), F.sum(F.when(F.col("tag") == F.col("predicted"), 1).otherwise(0)).cast("long").alias("correct")
    )
    return totals.join(majority, on="fold").select(
        "fold", "examples", "correct", (F.col("correct") / F.col("examples")).alias("accuracy"),
        (F.col("_top") / F.col("examples")).alias("majority_share"),
    )


def page_label_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every training label next to the tag that a classifier suggests which never saw the page."""
    pages = _pages(spark, folder)
    labelled = P.labelled(pages, _labels(spark, folder)).select("page_id", "tag").distinct()
    return review_labels(labelled, P.tokenize(_text_of(pages, labelled)).select("page_id", "tokens"))


def page_classifier_tuning(spark: SparkSession, folder: str, candidates: Sequence[Settings] = CANDIDATES) -> DataFrame:
    """Accuracy of every candidate setting on training pages it never saw; the classifier with the best one is saved.

    Among equal accuracies the first candidate is chosen. Only the chosen and
    the usual settings are then scored on the holdout, which plays no part in the choice.
    """
    pages = _pages(spark, folder)
    train = P.examples(pages, _labels(spark, folder), "train").select("page_id", "tag")
    accuracy = cross_accuracy(train, P.tokenize(_text_of(pages, train)).select("page_id", "tokens"), candidates)
    best = max(candidates, key=lambda s: accuracy[s] or 0.0)
    on_holdout = {}
    if accuracy[best] is not None:
        for chosen in {best, Settings()}:
            right = F.avg((F.col("tag") == F.col("predicted")).cast("double")).alias("share")
            on_holdout[chosen] = train_page_classifier(spark, folder, chosen=chosen)[1].agg(right).first().share
    return spark.createDataFrame(
        [(*s, accuracy[s], s == best, on_holdout.get(s)) for s in candidates],
        "vocab_size int, min_pages int, penalty double, l1_share double, accuracy double, chosen boolean, holdout_accuracy double")


def page_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per tag on the holdout."""
    holdout = page_classifier_train(spark, folder)
    return X.classification_report(holdout, "tag", "predicted", label_name="tag")


def page_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout examples by true and predicted tag."""
    return X.confusion_matrix(page_classifier_train(spark, folder), "tag", "predicted", "examples")


_LABELLED = """
WITH lab AS (
  SELECT l.page_id, l.tag FROM page_labels l WHERE l.tag IS NOT NULL
    AND l.page_id IN (SELECT page_id FROM web_pages)
), ex AS (
  SELECT DISTINCT page_id, tag,
    CASE WHEN ('0x' || substr(md5('100:' || page_id), 1, 8))::BIGINT < 0.7 * 4294967296 THEN 'train' ELSE 'holdout' END AS split
  FROM lab
)"""

PAGE_SPLIT_SQL = _LABELLED + """
SELECT DISTINCT page_id, split FROM ex
"""

TAG_INDEX_SQL = _LABELLED + """
, c AS (SELECT tag, count(*) AS examples FROM ex WHERE split = 'train' GROUP BY tag)
SELECT tag, (row_number() OVER (ORDER BY examples DESC, tag) - 1)::INTEGER AS tag_index, examples::BIGINT AS examples FROM c
"""

LABEL_INTEGRITY_SQL = """
WITH per_page AS (
  SELECT page_id, count(*) AS lines, bool_or(tag IS NULL) AS null_tag,
         count(DISTINCT tag) AS tags, count(tag) - count(DISTINCT tag) AS extra
  FROM page_labels GROUP BY page_id
)
SELECT page_id, 'no_page' AS reason, lines::BIGINT AS lines FROM per_page WHERE page_id NOT IN (SELECT page_id FROM web_pages)
UNION ALL SELECT page_id, 'null_tag', lines::BIGINT FROM per_page WHERE null_tag
UNION ALL SELECT page_id, 'repeated', lines::BIGINT FROM per_page WHERE extra > 0
UNION ALL SELECT page_id, 'conflict', lines::BIGINT FROM per_page WHERE tags >= 2
"""
