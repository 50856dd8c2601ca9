"""Benchmark passages inside documents.

Every benchmark item is cut into windows of ``window`` consecutive words; an
item with fewer words is one window. Containing a window means containing all
of its words, so its rarest word alone is the prefix that a document must share
with it. Documents are joined to windows on that word. The word's position in
the window then fixes where the window would have to start, which must lie
inside the document, and the words there are compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.sources.files import write_table

#: Windows held in memory at a time (some 300 bytes each). A larger benchmark takes several passes.
BLOCK_WINDOWS = 200_000
HITS = "struct<n_words long, spans array<struct<first long, last long>>, items array<string>>"
# Words are runs of digits, letters a-z (A-Z in lower case) and everything beyond ASCII; other bytes separate them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct ``window`` (its words, space-joined) and ``item`` rows; items without words have none, and ``item`` is null for those without an id."""

    @F.arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        cut = []
        for words in map(words_of, texts.to_pylist()):
            starts = range(max(1, len(words) - window + 1)) if words else ()
            cut.append([b" ".join(words[i : i + window]).decode() for i in starts])
        return pa.array(cut, pa.list_(pa.string()))

    return benchmark.select(F.explode(windows(F.col(text))).alias("window"), F.col(item_id).cast("string").alias("item")).distinct()


def word_counts(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary occurs, over all documents."""

    def count(batches):
        for batch in batches:
            found = Counter()
            for value in batch.column(0).to_pylist():
                found.update(vocabulary.intersection(words_of(value)))
            yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counts.collect()}


class WindowIndex:
    """Windows by their rarest word."""

    def __init__(self, windows: dict[bytes, list[str]], counts: dict[bytes, int]):
        self.items = windows
        shapes = defaultdict(set)
        for key in windows:
            words = key.split(b" ")
            rarest = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i], i))
            shapes[words[rarest]].add((rarest, len(words)))
        self.shapes = dict(shapes)

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the spans of words (first, last) inside any occurrence, and the items that occur."""
        words, spans, items = words_of(text), [], set()
        if self.shapes.keys().isdisjoint(words):
            return len(words), spans, items
        starts = {
            (at - offset, length)
            for at, word in enumerate(words) if word in self.shapes
            for offset, length in self.shapes[word] if 0 <= at - offset <= len(words) - length
        }
        for start, length in sorted(starts):
            if (found := self.items.get(b" ".join(words[start : start + length]))) is not None:
                items.update(found)
                if spans and start <= spans[-1][1] + 1:
                    spans[-1] = (spans[-1][0], max(spans[-1][1], start + length - 1))
                else:
                    spans.append((start, start + length - 1))
        return len(words), spans, items


def _search(text: Column, shared) -> Column:
    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        rows = [shared.value.search(t) for t in texts.to_pylist()]
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.array(
            [{"n_words": n, "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items)} for n, spans, items in rows],
            pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]),
        )

    return search(text)


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``items``.

    ``items`` holds the ids, as strings in order, of the benchmark items with a
    window in the text; items without an id count for ``n_hit`` alone. A null or empty text has no words. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    windows = write_table(spark, benchmark_windows(benchmark, item_id, item_text, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found, columns = docs, []
    for block in range(blocks):
        if block:
            found = write_table(spark, found, "benchmark-hits")
        held = defaultdict(list)
        for r in windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block).collect():
            held[r["window"].encode()].extend([] if r["item"] is None else [r["item"]])
        vocabulary = frozenset(word for key in held for word in key.split(b" "))
        counts = word_counts(docs, text, vocabulary) if vocabulary else {}
        columns.append(f"_hits_{block}")
        found = found.withColumn(columns[-1], _search(F.col(text), spark.sparkContext.broadcast(WindowIndex(dict(held), counts))))
    spans = F.array_sort(F.flatten(F.array(*[F.col(f"{c}.spans") for c in columns])))
    # Spans in order; each adds what lies beyond the furthest word so far.
    add = lambda acc, s: F.struct(
        (acc["hit"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"] - 1, acc["end"]))).alias("hit"),
        F.greatest(acc["end"], s["last"]).alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("end"))
    return found.withColumns({
        "n_words": F.col(f"{columns[0]}.n_words"),
        "n_hit": F.aggregate(spans, start, add, lambda acc: acc["hit"]),
        "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.items") for c in columns])))),
    }).drop(*columns)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty comes from the benchmark."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
