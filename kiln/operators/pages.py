"""Web pages: text, tokens, labels, the repeatable split and bag-of-words features."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.html import html_to_text

# Stop words removed from page tokens, ignoring case; they replace Spark's default list.
STOP_WORDS = [
    "a", "and", "are", "as", "by", "i", "in", "LinkedIn", "Menu", "navigation",
    "of", "Search", "that", "the", "to", "Twitter", "you",
]
TOKEN_PATTERN = r"\W"
SPLIT_SEED = 100
TRAIN_SHARE = 0.7
VOCAB_SIZE = 10000
MIN_DOC_FREQ = 5


def page_text(pages: DataFrame, separator: str = "") -> DataFrame:
    """``(page_id, text)``: visible text of each page."""
    return pages.select("page_id", html_to_text("html", separator).alias("text"))


def token_stages(text_col: str = "text", out: str = "tokens") -> list:
    """Lower-case split at non-word ASCII characters, then stop-word removal."""
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_raw_tokens", pattern=TOKEN_PATTERN, gaps=True, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol="_raw_tokens", outputCol=out, stopWords=STOP_WORDS, caseSensitive=False),
    ]


def tokenize(texts: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Adds ``out``: the text's tokens in order with repeats; null text gives an empty array."""
    df = texts.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    t, s = token_stages("_text", out)
    return s.transform(t.transform(df)).drop("_raw_tokens", "_text")


def labelled(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label lines with a tag whose page exists; repeats and second tags kept."""
    return labels.where(F.col("tag").isNotNull()).join(pages.select("page_id"), on="page_id", how="left_semi")


def split_bucket(key: Column, seed: int, share: float) -> Column:
    """True when the first 8 hex digits of md5('<seed>:<key>') fall below ``share`` of 2^32.

    Depends only on the key, so the split repeats under any partitioning.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("long")
    return h < F.lit(share * 2**32)


def page_split(pages: DataFrame, labels: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    """``(page_id, split)`` with 'train' or 'holdout' for each labelled page."""
    ids = labelled(pages, labels).select("page_id").distinct()
    return ids.select("page_id", F.when(split_bucket(F.col("page_id"), seed, share), "train").otherwise("holdout").alias("split"))


def hash_fold(key: Column, seed: int, folds: int) -> Column:
    """Fold number 0..folds-1 from the first 8 hex digits of md5('<seed>:<key>')."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("long")
    return F.floor(h * folds / F.lit(2**32)).cast("int")


def examples(pages: DataFrame, labels: DataFrame, side: str | None = None) -> DataFrame:
    """Distinct (page_id, tag) examples with their split side, optionally one side only."""
    ex = labelled(pages, labels).select("page_id", "tag").distinct()
    ex = ex.withColumn("split", F.when(split_bucket(F.col("page_id"), SPLIT_SEED, TRAIN_SHARE), "train").otherwise("holdout"))
    return ex.where(F.col("split") == side) if side else ex


def tag_index(train_examples: DataFrame) -> DataFrame:
    """``(tag, tag_index, examples)``: tags numbered by descending frequency, ties by tag.

    One row per distinct tag, so the final numbering window holds only the
    label set.
    """
    counts = train_examples.groupBy("tag").agg(F.count(F.lit(1)).alias("examples"))
    w = Window.orderBy(F.desc("examples"), F.asc("tag"))
    return counts.select("tag", (F.row_number().over(w) - 1).cast("int").alias("tag_index"), "examples")


def vocabulary(train_tokens: DataFrame, size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(term, term_index, doc_freq, term_count)`` for the top terms of the training pages.

    Terms in at least ``min_doc_freq`` pages, ordered by total count then
    term; the top ``size`` are taken with a distributed top-k before the
    numbering.
    """
    per_page = train_tokens.select("page_id", F.explode("tokens").alias("term")).groupBy("page_id", "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_terms(per_page.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("n").alias("term_count")), size, min_doc_freq)


def top_terms(terms: DataFrame, size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """The vocabulary among counted ``terms``, numbered."""
    top = terms.where(F.col("doc_freq") >= min_doc_freq).orderBy(F.desc("term_count"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"), "doc_freq", "term_count")


def term_relevance(train_examples: DataFrame, tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(term, examples, information, top_tag)`` per vocabulary term: how much it tells about the tag.

    ``information`` is the mutual information in bits between a page holding
    the term and its tag, over all ``(page_id, tag)`` examples. Tags without the
    term share one closed form, so only pairs that occur are counted.
    ``top_tag`` has the largest share of its examples holding the term (ties to
    the first in code-point order). The vocabulary is capped, so it is broadcast.
    """
    pairs = train_examples.select("page_id", "tag").distinct()
    per_tag = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("of_tag"))
    total = F.lit(float(pairs.count()))
    held = tokens.select("page_id", F.explode(F.array_distinct("tokens")).alias("term")).join(F.broadcast(vocab.select("term")), on="term")
    counts = held.join(pairs, on="page_id").groupBy("term", "tag").agg(F.count(F.lit(1)).alias("n")).join(per_tag, on="tag")
    counts = counts.withColumn("examples", F.sum("n").over(Window.partitionBy("term")))
    without, absent = F.col("of_tag") - F.col("n"), total - F.col("examples")
    bits = lambda n, of_case: F.when(n > 0, n / total * F.log2(n * total / (of_case * F.col("of_tag")))).otherwise(0.0)
    summed = counts.groupBy("term", "examples").agg(
        F.sum(bits(F.col("n"), F.col("examples")) + bits(without, absent)).alias("seen"),
        (total - F.sum("of_tag")).alias("elsewhere"),
        F.min(F.struct((-F.col("n") / F.col("of_tag")).alias("share"), "tag")).alias("top"))
    unseen = F.when(F.col("elsewhere") > 0, F.col("elsewhere") / total * F.log2(total / absent)).otherwise(0.0)
    return summed.select("term", "examples", F.greatest(F.col("seen") + unseen, F.lit(0.0)).alias("information"), F.col("top.tag").alias("top_tag"))


def term_counts(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(page_id, term_index, term_count)`` for vocabulary terms present in each page.

    The vocabulary is capped at its configured size, so it is broadcast.
    """
    exploded = tokens.select("page_id", F.explode("tokens").alias("term"))
    hits = exploded.join(F.broadcast(vocab.select("term", "term_index")), on="term", how="inner")
    return hits.groupBy("page_id", "term_index").agg(F.count(F.lit(1)).alias("term_count"))


def count_vectorizer(vocab_terms: list[str], input_col: str = "tokens", output_col: str = "features") -> CountVectorizerModel:
    """Raw term counts over a fixed, ordered vocabulary."""
    return CountVectorizerModel.from_vocabulary(vocab_terms, inputCol=input_col, outputCol=output_col)


def label_integrity(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(page_id, reason, lines)`` for label problems: no_page, null_tag, repeated, conflict."""
    per_line = labels.groupBy("page_id", "tag").agg(F.count(F.lit(1)).alias("n"))
    per_page = per_line.groupBy("page_id").agg(
        F.sum("n").alias("lines"),
        F.max(F.when(F.col("tag").isNull(), 1).otherwise(0)).alias("null_tag"),
        F.max(F.when(F.col("tag").isNotNull() & (F.col("n") > 1), 1).otherwise(0)).alias("repeated"),
        F.count("tag").alias("tags"),
    )
    known = per_page.join(pages.select("page_id", F.lit(1).alias("known")), on="page_id", how="left")
    reasons = F.array(
        F.when(F.col("known").isNull(), F.lit("no_page")),
        F.when(F.col("null_tag") == 1, F.lit("null_tag")),
        F.when(F.col("repeated") == 1, F.lit("repeated")),
        F.when(F.col("tags") >= 2, F.lit("conflict")),
    )
    return known.select("page_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"), "lines")
