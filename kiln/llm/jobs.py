"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations`` as Parquet. Where an operator's real output
is long (token ids, formatted chats), a job returns digests of it beside counts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (
    bpe, chat, decontaminate, infill, language, neighbours, pii, quality, resample, samples, shards, simhash, token_counts, url_filter,
)

SHARDS = 24
#: Documents of each label that the quality model is fitted on.
QUALITY_SAMPLE = 2000
#: Documents of each language that the language model is fitted on.
LANGUAGE_SAMPLE = 500
KEEP_SCORE = 0.3
#: Tokens that a training sequence can hold.
TOKEN_LIMIT = 2048
#: Keys the surrogates of personal data. Set KILN_SURROGATE_KEY to a secret to get the same ones in every run; without it each run draws its own.
SURROGATE_KEY = os.environ.get("KILN_SURROGATE_KEY") or secrets.token_hex(32)
URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(key: str, folds: int):
    return F.crc32(F.col(key).cast("string")) % folds


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns the digests of both."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, ranks_path()), ranks_path())
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents in shards of near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    items = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("same_text"))
    placed = shards.assign_shards(items, "same_text", "size", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """Fitted on labelled documents; every fifth, by the hash of its id, is held out."""
    labels = _read(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    good_share = labels.agg(F.avg("quality")).first()[0]
    sample = samples.labelled_sample(docs, labels, "doc_id", "text", "quality", QUALITY_SAMPLE, per_label=True)
    return quality.fit_quality(sample, good_share)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document's text; 1 is predicted from a score of 0.3."""
    docs = _read(spark, folder, "documents")
    score = quality_model(spark, docs, folder).score(F.col("text"))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Counts each document's words that lie in benchmark passages, and names the items."""
    found = decontaminate.find_benchmark(_read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and names the smallest document its near-duplicates lead to."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), shingle=3, max_bits=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language with a model fitted on two thirds of the ids."""
    docs = _read(spark, folder, "documents")
    known = docs.where(_fold("doc_id", 3) != 1).select("doc_id", "lang")
    model = language.fit_language(samples.labelled_sample(docs, known, "doc_id", "text", "lang", LANGUAGE_SAMPLE, per_label=True))
    predicted = docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), model.predict(F.col("text")).alias("_p"))
    return predicted.select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and returns digests of what is read back from the formatted text."""
    formatted = chat.format_conversations(conversations).withColumn("_turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.withColumn("_loss", chat.loss_text(F.col("segments"))).select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page by the standard rules; pages that no rule fits are allowed."""
    return url_filter.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return neighbours.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, vector="embedding")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for the personal data and secrets in its text."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_entities(docs, SURROGATE_KEY, count="n_replaced")


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearranges half of the documents for fill-in-middle training; returns digests of the result and of the text restored from it."""
    docs = infill.infill_texts(_read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(infill.restored_text(F.col("infill"), F.col("form")), 256).alias("restored_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counts every document's tokens by the lower-case word vocabulary, and marks documents above the limit of a sequence."""
    count = token_counts.token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = F.coalesce("text", F.lit(""))
    counted = _read(spark, folder, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the tenth of the documents whose words are most like the benchmark's, by weight and chance."""
    tables = (_read(spark, folder, name) for name in ("documents", "benchmark"))
    return resample.resample(*tables, percent=10, longest=1, seed=2024)
