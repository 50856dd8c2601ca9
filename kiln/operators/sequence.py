"""Token sequences for the entity tagger: POS tags, feature strings, sentences, splits.

A sentence is ``(file_name, sent_idx)`` with tokens in ``token_pos`` order.
Windows here are per sentence, so a window never holds more than one
sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SENTENCE = ["file_name", "sent_idx"]
DEFAULT_POS = "NN"
TEST_SHARE = 0.2

# Word-shape tests with the same meaning as Python's str methods, in Java regex.
_CASED_UPPER = r"[\p{Lu}\p{Lt}]"
_UNCASED = r"[^\p{Lu}\p{Ll}\p{Lt}]"
TITLE_PATTERN = rf"^{_UNCASED}*(?:{_CASED_UPPER}\p{{Ll}}*(?:{_UNCASED}+|$))+$"
DIGIT_PATTERN = r"^\p{Nd}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_upper(word: str | Column) -> Column:
    """Some upper-case letter and no lower- or title-case letter."""
    w = _col(word)
    return F.coalesce(w.rlike(r"\p{Lu}") & ~w.rlike(r"[\p{Ll}\p{Lt}]"), F.lit(False))


def is_title(word: str | Column) -> Column:
    """Upper- or title-case letters only start words; lower-case letters only follow cased ones."""
    return F.coalesce(_col(word).rlike(TITLE_PATTERN), F.lit(False))


def is_digit(word: str | Column) -> Column:
    """Non-empty and all decimal digits."""
    return F.coalesce(_col(word).rlike(DIGIT_PATTERN), F.lit(False))


def _flag(c: Column) -> Column:
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))


def suffix(word: str | Column, n: int) -> Column:
    """Last ``n`` characters, or the whole word if shorter."""
    return F.right(_col(word), F.lit(n))


def pos_lexicon(corpus: DataFrame) -> DataFrame:
    """``(word, pos, tokens)``: each word's most frequent tag, ties to the first tag in code-point order."""
    counts = corpus.groupBy("word", "pos").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("word").agg(
        F.min_by("pos", F.struct((-F.col("n")).alias("k"), F.col("pos").alias("p"))).alias("pos"),
        F.sum("n").alias("tokens"),
    )


def suffix_lexicon(corpus: DataFrame, max_len: int = 3) -> DataFrame:
    """``(suffix, pos)``: the most frequent tag among corpus words ending in each 1 to ``max_len`` character suffix."""
    low = F.lower("word")
    sfx = F.explode(F.array_distinct(F.array(*[suffix(low, k) for k in range(1, max_len + 1)]))).alias("suffix")
    rows = corpus.select("pos", low.alias("_w"), sfx).where(F.length("suffix") <= F.length("_w"))
    counts = rows.groupBy("suffix", "pos").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("suffix").agg(
        F.min_by("pos", F.struct((-F.col("n")).alias("k"), F.col("pos").alias("p"))).alias("pos")
    )


def tag_pos(tokens: DataFrame, corpus: DataFrame, default: str = DEFAULT_POS) -> DataFrame:
    """Adds ``pos``: the word's lexicon tag, else its 3-character suffix tag, else ``default``.

    Both lexicons are aggregates of the tagged corpus, one row per distinct
    word or suffix; the joins are equi-joins that adaptive execution turns
    into broadcasts when those tables are small.
    """
    lex = pos_lexicon(corpus).select("word", F.col("pos").alias("_lex_pos"))
    sfx = suffix_lexicon(corpus).select(F.col("suffix").alias("_sfx"), F.col("pos").alias("_sfx_pos"))
    t = tokens.withColumn("_sfx", suffix(F.lower("word"), 3))
    t = t.join(lex, on="word", how="left").join(sfx, on="_sfx", how="left")
    return t.withColumn("pos", F.coalesce("_lex_pos", "_sfx_pos", F.lit(default))).drop("_sfx", "_lex_pos", "_sfx_pos")


def _neighbour(word: Column, pos: Column, prefix: str) -> list[Column]:
    """The five features describing a neighbouring token, in their fixed order."""
    parts = [
        ("word.lower", F.lower(word)),
        ("word.istitle", _flag(is_title(word))),
        ("word.isupper", _flag(is_upper(word))),
        ("word.isdigit", _flag(is_digit(word))),
        ("postag", pos),
    ]
    return [F.concat(F.lit(f"{prefix}{name}="), value) for name, value in parts]


def token_features(tagged: DataFrame) -> DataFrame:
    """Adds ``features``: the token's 8 feature strings plus 5 for each neighbour or BOS/EOS."""
    w = Window.partitionBy(*SENTENCE).orderBy("token_pos")
    word, pos = F.col("word"), F.col("pos")
    prev_word, prev_pos = F.lag("word").over(w), F.lag("pos").over(w)
    next_word, next_pos = F.lead("word").over(w), F.lead("pos").over(w)
    first = F.lag("token_pos").over(w).isNull()
    last = F.lead("token_pos").over(w).isNull()
    own = F.array(
        F.lit("bias"),
        F.concat(F.lit("word.lower="), F.lower(word)),
        F.concat(F.lit("word[-3:]="), suffix(word, 3)),
        F.concat(F.lit("word[-2:]="), suffix(word, 2)),
        F.concat(F.lit("word.isupper="), _flag(is_upper(word))),
        F.concat(F.lit("word.istitle="), _flag(is_title(word))),
        F.concat(F.lit("word.isdigit="), _flag(is_digit(word))),
        F.concat(F.lit("postag="), pos),
    )
    before = F.when(first, F.array(F.lit("BOS"))).otherwise(F.array(*_neighbour(prev_word, prev_pos, "-1:")))
    after = F.when(last, F.array(F.lit("EOS"))).otherwise(F.array(*_neighbour(next_word, next_pos, "+1:")))
    return tagged.withColumn("features", F.concat(own, before, after))


def sentences(tagged: DataFrame) -> DataFrame:
    """One row per sentence: ordered ``words``, ``pos`` and ``tags`` arrays."""
    grouped = tagged.groupBy(*SENTENCE).agg(
        F.array_sort(F.collect_list(F.struct("token_pos", "word", "pos", "tag"))).alias("_t")
    )
    return grouped.select(
        *SENTENCE,
        F.size("_t").cast("int").alias("n_tokens"),
        F.col("_t.word").alias("words"),
        F.col("_t.pos").alias("pos"),
        F.col("_t.tag").alias("tags"),
    )


def sentence_side(file_name: str | Column = "file_name", sent_idx: str | Column = "sent_idx", share: float = TEST_SHARE) -> Column:
    """'test' for sentences whose md5('<file_name>:<sent_idx>') bucket falls below ``share``."""
    key = F.concat(_col(file_name), F.lit(":"), _col(sent_idx).cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.when(h < F.lit(share * 2**32), F.lit("test")).otherwise(F.lit("train"))


def sentence_split(tokens: DataFrame) -> DataFrame:
    """``(file_name, sent_idx, split)`` for every sentence with a token."""
    return tokens.select(*SENTENCE).distinct().withColumn("split", sentence_side())


def tag_transitions(tokens: DataFrame) -> DataFrame:
    """Counts of (from_tag, to_tag) over consecutive tokens of each sentence."""
    w = Window.partitionBy(*SENTENCE).orderBy("token_pos")
    pairs = tokens.select(F.col("tag").alias("from_tag"), F.lead("tag").over(w).alias("to_tag"), F.lead("token_pos").over(w).alias("_next"))
    return pairs.where(F.col("_next").isNotNull()).groupBy("from_tag", "to_tag").agg(F.count(F.lit(1)).alias("pairs"))


def feature_index(featured: DataFrame) -> DataFrame:
    """Observed (feature, tag) pairs with their token counts."""
    return featured.select(F.explode("features").alias("feature"), "tag").groupBy("feature", "tag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def gazetteer_predictions(tokens: DataFrame, words: list[str], label: str, outside: str = "O") -> DataFrame:
    """Adds ``predicted``: ``label`` for listed words (lower-cased match), else ``outside``."""
    return tokens.withColumn("predicted", F.when(F.lower("word").isin(words), F.lit(label)).otherwise(F.lit(outside)))

