"""Part-of-speech tags that depend on the sentence: a hidden Markov model.

The model is counts from a tagged corpus: tags of each word, tags of words by
their last three letters, and pairs of neighbouring tags. A word's score for a tag
leans on its own counts as far as they go and on its ending beyond that. Scores are
worked out once per distinct word; only the best path through a sentence runs in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.crf import viterbi

#: How many sightings of a word weigh as much as what its ending suggests.
TRUST = 1.0
START = ""
#: Sentences decoded together, padded to the longest.
SENTENCES = 256


def ending(word: str) -> Column:
    """The last three letters in lower case; the whole word if it is shorter."""
    return F.right(F.lower(word), F.lit(3))


def _tag_counts(rows: DataFrame, key: str) -> DataFrame:
    """``key`` with a map from tag to its number of rows."""
    counts = rows.groupBy(key, "pos").agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("tags"))


@dataclass
class PosModel:
    """Tables of a trained model: ``words`` and ``endings`` with their tags, and ``pairs`` of tags in a row."""

    words: DataFrame
    endings: DataFrame
    pairs: DataFrame

    def save(self, path: str) -> None:
        for name in ("words", "endings", "pairs"):
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PosModel:
        return cls(*[spark.read.parquet(f"{path}/{name}") for name in ("words", "endings", "pairs")])


def train_pos_model(corpus: DataFrame) -> PosModel:
    """A model from a corpus of ``sentence_id``, ``position``, ``word`` and ``pos``."""
    before = F.lag("pos", 1, START).over(Window.partitionBy("sentence_id").orderBy("position"))
    pairs = corpus.select(before.alias("before"), "pos").groupBy("before", "pos").agg(F.count("*").alias("n"))
    return PosModel(_tag_counts(corpus, "word"), _tag_counts(corpus.withColumn("ending", ending("word")), "ending"), pairs)


def _smoothed(tags: Column, known: list[str], fallback: Column) -> Column:
    """Share of each known tag: the counts in map ``tags`` together with the ``fallback`` shares."""
    total = F.aggregate(F.coalesce(F.map_values(tags), F.array().cast("array<long>")), F.lit(0).cast("long"), lambda a, n: a + n)
    names = F.array(*map(F.lit, known))
    counted = F.transform(names, lambda t: F.coalesce(F.try_element_at(tags, t), F.lit(0)))
    return F.zip_with(counted, fallback, lambda n, share: (n + TRUST * share) / (total + TRUST))


def tag_in_context(model: PosModel, tokens: DataFrame, sentence: list[str], position: str, out: str = "predicted") -> DataFrame:
    """``tokens`` with the tag ``out`` of each ``word``, chosen for its whole sentence; null if the model has learned nothing.

    ``sentence`` names the columns that identify a sentence, ``position`` the order inside it. Repeated rows are tagged as repeated words.
    """
    pairs = {(r.before, r.pos): r.n for r in model.pairs.collect()}  # at most the square of the tag set
    known = sorted({pos for _, pos in pairs})
    if not known:
        return tokens.withColumn(out, F.lit(None).cast("string"))
    counts = np.array([[pairs.get((a, b), 0) for b in known] for a in [START, *known]], float)
    share = counts.sum(0) / counts.sum()
    moves = np.log((counts + share) / (counts.sum(1, keepdims=True) + 1))

    words = tokens.select("word").distinct().withColumn("ending", ending("word"))
    words = words.join(model.words.withColumnRenamed("tags", "_own"), "word", "left").join(model.endings.withColumnRenamed("tags", "_alike"), "ending", "left")
    prior = F.array(*map(F.lit, share.tolist()))
    likely = _smoothed(F.col("_own"), known, _smoothed(F.col("_alike"), known, prior))
    scores = words.select("word", F.zip_with(likely, prior, lambda p, q: F.log(p / q)).alias("_scores"))

    @F.arrow_udf("array<int>")
    def best_path(scores: pa.Array) -> pa.Array:
        lengths = scores.value_lengths().to_numpy(zero_copy_only=False)
        flat = scores.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(known)).copy()
        ends, paths = np.cumsum(lengths), []
        flat[ends - lengths] += moves[0]
        for i in range(0, len(lengths), SENTENCES):
            some = lengths[i : i + SENTENCES]
            padded = np.zeros((len(some), some.max(), len(known)))
            padded[np.arange(some.max()) < some[:, None]] = flat[ends[i] - lengths[i] : ends[i + len(some) - 1]]
            paths += [p.tolist() for p in viterbi(padded, some, moves[1:])]
        return pa.array(paths, pa.list_(pa.int32()))

    rest = [c for c in tokens.columns if c not in sentence]
    row = F.struct(F.col(position).alias("_at"), F.struct(*rest).alias("_row"), "_scores")
    whole = tokens.where(F.col("word").isNotNull()).join(scores, "word").groupBy(*sentence).agg(F.sort_array(F.collect_list(row)).alias("_tokens"))
    tagged = whole.withColumn("_path", best_path(F.col("_tokens._scores")))
    names = F.array(*map(F.lit, known))
    each = F.transform("_tokens", lambda t, i: F.struct(t["_row"].alias("row"), F.get(names, F.get(F.col("_path"), i)).alias("tag")))
    return tagged.select(*sentence, F.explode(each).alias("_t")).select(*sentence, "_t.row.*", F.col("_t.tag").alias(out))
