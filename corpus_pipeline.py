"""From raw documents to token ids: quality filter, near-duplicates, benchmark passages, personal data, tokens.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last adds their tokens. ``run`` writes each
stage's result to the shared folder before the next reads it, so a lost executor
costs one stage at most.

Documents need a ``doc_id`` and a ``text``; all their other columns, whatever
their names, pass through unchanged. Null and empty texts are judged and kept or
dropped like any other, and a null stays null until its tokens are counted (none).
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import bpe, decontaminate, jobs, pii, simhash
from kiln.sources.files import write_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose quality score is below 0.3. All empty texts score alike; repeated rows share their fate."""
    return docs.where(jobs.quality_model(spark, docs, folder).score(F.col("text")) >= jobs.KEEP_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates; texts without words are one such group."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with one word in twenty or more from benchmark passages; texts without words stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_benchmark(docs.select("text", F.struct("*").alias("_document")), benchmark)
    return found.where(~decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("_document.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts surrogates in place of personal data and secrets."""
    return pii.replace_entities(docs, jobs.SURROGATE_KEY)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``n_tokens``, ``token_ids`` and ``token_ends`` of each text; the documents' own columns of these names give way."""
    return bpe.encode_texts(docs, jobs.ranks_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
