"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each set if it is set in over half of the hashes of a
text's word shingles. Fingerprints that differ in at most ``max_bits`` bits link
their documents, and linked documents form components.

Links are found by deletion variants. A fingerprint is cut into so few segments
that one of them differs by at most one bit. Each segment is indexed as it is and
once for every set bit with that bit deleted; two segments one bit apart then
share a value, and an equality join finds them. Every match is verified on the
whole fingerprints. Copies share one fingerprint, so they never meet in the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.sources.files import write_table

#: Hashes counted at a time.
COUNT_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    joined, starts, last = b" ".join(words), (ends - lengths).tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNT_BLOCK):
        bits = np.unpackbits(hashes[i : i + COUNT_BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """64-bit fingerprint of shingles of ``shingle`` words, split at ASCII white space, A-Z in lower case."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return fingerprints(text)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a > b`` of the distinct fingerprints in column ``print`` that differ in at most ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    value = lambda s: F.shiftrightunsigned("print", s * width).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
    cut = prints.select("print", F.posexplode(F.array(*[value(s) for s in range(segments)])).alias("segment", "value"))
    set_bits = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda b: F.expr("value").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), b)) != 0)
    deleted = F.transform(set_bits, lambda b: F.expr("value").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), b)))
    variants = cut.select(F.col("print").alias("other"), "segment", F.explode(F.concat(F.array("value"), deleted)).alias("value"))
    close = (F.col("print") != F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits)
    # Spark judges the variants by the size of the fingerprints, some thirty times too low, and would send them all to every task.
    pairs = cut.join(variants.hint("merge"), ["segment", "value"]).where(close)
    return pairs.select(F.greatest("print", "other").alias("a"), F.least("print", "other").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of the links ``a > b`` that isn't a root itself.

    Every pass hangs each node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left. The
    number of passes grows with the logarithm of the longest chain. Each pass
    is written to the shared folder, so lineage stays short.
    """
    spark = links.sparkSession
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    stars = write_table(spark, links.select("a", "b"), "links")
    before, now = None, state(stars)
    while now[0] and now != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        hung = large.join(least, "a").where(F.col("b") != F.col("_least")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
        stars = write_table(spark, hung.union(least.select("a", F.col("_least").alias("b"))).distinct(), "links")
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``print``, ``root`` (the component's smallest fingerprint) and ``component_id`` of every row."""
    spark = docs.sparkSession
    prints = write_table(spark, docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    heads = prints.groupBy("print").agg(F.min("doc_id").alias("head"))
    roots = components(fingerprint_links(heads.select("print"), max_bits)).withColumnRenamed("node", "print")
    heads = heads.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = heads.groupBy("root").agg(F.min("head").alias("component_id"))
    of_print = heads.join(least, "root").select("print", "root", "component_id")
    return prints.join(of_print, "print").select("doc_id", "print", "root", "component_id")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id in the row's component, which may be its
    own; ids that are null are never chosen. Texts without words (null, empty
    or only white space) have fingerprint 0 and link like any other. Repeated rows are returned as often as they come.
    """
    found = _grouped(docs, doc_id, text, shingle, max_bits)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id.

    An id may stand on different texts; each row is then judged by its own
    text. Rows without an id can't be told apart and stay.
    """
    found = write_table(docs.sparkSession, _grouped(docs, doc_id, text, shingle, max_bits), "components")
    first = F.col("doc_id") == F.col("component_id")
    ids = found.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(doc_id)).agg(F.count("*").alias("_rows"), F.max(first).alias("_first"))
    dropped = ids.where("NOT _first").select(doc_id)
    # Texts are dealt out by id and looked up in a table of dropped ids, at any size; they are never sorted.
    kept = docs.join(dropped.hint("shuffle_hash"), doc_id, "left_anti")
    repeated = ids.where("_first AND _rows > 1").select(doc_id)
    if repeated.isEmpty():
        return kept
    # These ids don't tell which of their rows stay; id and fingerprint together do.
    chosen = found.where(first).groupBy("root", F.col("doc_id").alias(doc_id)).agg(F.min("print").alias("_print")).select(doc_id, "_print")
    rows = kept.join(repeated, doc_id, "left_semi").withColumn("_print", fingerprint(F.col(text), shingle))
    once = rows.join(chosen, [doc_id, "_print"], "left_semi").dropDuplicates([doc_id, "_print"]).drop("_print")
    return kept.join(repeated, doc_id, "left_anti").unionByName(once)
