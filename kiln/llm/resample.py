"""Resampling of documents towards a target, by importance weights of hashed n-grams.

Every run of one to ``longest`` words is a feature, hashed into a bucket by its
CRC. A bucket's gain is the logarithm of how much more frequent it is in the
target than in all documents, in thousandths, each count smoothed by one. A
document weighs the mean gain of its features. Random noise, fixed by the seed
and the id, is added to the weight, and the documents with the highest sums are
drawn: a sample without replacement in which weight decides the chances.

Words are found by a scan with overlapping matches over the text with single
spaces between its words: every match is an n-gram as it stands there.

Null and empty texts have no features and weight 0. Repeated rows count, and are
drawn, as often as they come. Rows without an id come last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.bpe import slices
from kiln.llm.decontaminate import words_of
from kiln.sources.files import write_table

HASHED = "struct<n_words long, features binary>"


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """For each length, whole words with one space between them; to be matched with overlaps."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]


def text_buckets(spaced: bytes, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """The bucket of every n-gram, repeats included."""
    crcs = [crc32(m[0]) for pattern in patterns for m in pattern.finditer(spaced, overlapped=True)]
    return (np.array(crcs, np.int64) % buckets).astype("<u4")


def hashed_features(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """``docs`` with ``n_words`` and the packed buckets of the text's ``features`` in place of the text."""

    @F.arrow_udf(HASHED)
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = ngram_patterns(longest)
        for batch in batches:
            for (texts,) in slices(batch):
                words = [words_of(t) for t in texts.to_pylist()]
                found = [text_buckets(b" ".join(w), patterns, buckets).tobytes() for w in words]
                yield pa.StructArray.from_arrays([pa.array(map(len, words), pa.int64()), pa.array(found, pa.binary())], ["n_words", "features"])

    return docs.withColumn("_hashed", hashed(F.col(text))).drop(text).select("*", "_hashed.*").drop("_hashed")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket, over all rows. Each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_py(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    for r in hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratio = lambda s, t: (t + 1) * all_source / ((s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` (from 1) in that order; no task holds more than one range of them."""
    spark = rows.sparkSession
    ranges = write_table(spark, rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offset = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(F.broadcast(offset), "_range").withColumn("place", F.col("_offset") + F.col("_place")).drop("_range", "_offset", "_place")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and have a ``rank`` from 1, best first, ties to the smaller id; for the others it is null.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    hashed = write_table(spark, hashed_features(ids, "_text", longest, buckets), "hashed-documents")
    wanted = hashed_features(target.select(F.col(target_text).alias("_text")), "_text", longest, buckets)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets)))

    @F.arrow_udf("long")
    def weight(features: pa.Array) -> pa.Array:
        found = (np.frombuffer(f.as_py(), "<u4") for f in features)
        return pa.array([int(gains.value[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") + 0.5) / 4294967296
    scored = hashed.select(
        "doc_id", "n_words", (F.octet_length("features") / 4).cast("long").alias("n_features"), weight("features").alias("weight"))
    scored = write_table(spark, scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scored-documents")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered(scored.where(enough), F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))


def drawn_documents(docs: DataFrame, resampled: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that :func:`resample` has drawn; with repeated ids, all rows of a drawn id."""
    drawn = resampled.where("rank IS NOT NULL").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(drawn, doc_id, "left_semi")
