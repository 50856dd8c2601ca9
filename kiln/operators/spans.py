"""Span-annotated articles: flatten, align labels to tokens, cut references, repair labels.

An article is one row with nested ``sentences[].tokens[]`` and ``mentions[]``;
offsets are character positions in the whole article. Articles are keyed by
``file_name``; ``doc_id`` is derived from it but may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN_KEY = ["file_name", "sent_idx", "token_pos"]
OUTSIDE = "O"
MARKER = "REFERENCES"

# Entity labels folded into the outside label before training.
COLLAPSED_LABELS = [
    "I-AgeGroupOfPatient", "I-AuthorNameInVancouver", "I-PageOfPublication", "I-RaceOfPatient",
    "I-ReporterAltPhone", "I-ReporterFaxNumber", "I-ReporterPhoneNumber", "I-ReporterPostalCode",
    "I-ReporterSalutation", "I-ReporterState", "I-ReporterSuffix",
]
# Drug names always labelled as suspected products (exact, case-sensitive match).
GAZETTEER = ["atorvastatin", "clozapine", "fluoxetine", "ibuprofen", "olanzapine", "quetiapine"]
PRODUCT_LABEL = "I-SuspectedProductName"
INDICATION_LABEL = "I-ReportedIndication"
# Filler tokens cleared from reported indications.
INDICATION_FILLERS = ["(", ")", "a", "and", "be", "from", "in", "management", "of", "other", "the", "to", "with"]
YEAR_LABEL = "I-YearOfPublication"
# Lone tokens that signal a year span running over into volume and pages.
YEAR_OVERRUN_WORDS = ["1", "2", "5", "0", ":"]


def doc_id_from_path(path: str | Column) -> Column:
    """Text after the last '-' and before the following '.'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(p, "-", -1), ".", 1)


def sentence_id(token_id: str | Column) -> Column:
    """Token id without its ``-t<digits>`` ending."""
    t = F.col(token_id) if isinstance(token_id, str) else token_id
    return F.regexp_replace(t, r"-t[0-9]+$", "")


def article_tokens(articles: DataFrame, *more: str) -> DataFrame:
    """One row per token with file, sentence and position keys and its offsets.

    ``more`` names further columns of ``articles`` to repeat for every token.
    Tokens that ``label_tokens`` has labelled also bring their ``tag``.
    """
    labelled = "tag" in articles.schema["sentences"].dataType.elementType["tokens"].dataType.elementType.names
    sents = articles.select("file_name", *more, F.posexplode("sentences").alias("sent_idx", "s"))
    toks = sents.select("file_name", *more, "sent_idx", F.posexplode("s.tokens").alias("token_pos", "t"))
    return toks.select(
        "file_name",
        doc_id_from_path("file_name").alias("doc_id"),
        F.col("sent_idx").cast("int").alias("sent_idx"),
        F.col("token_pos").cast("int").alias("token_pos"),
        sentence_id("t.id").alias("sentence_id"),
        F.col("t.id").alias("token_id"),
        F.col("t.begin").alias("token_begin"),
        F.col("t.end").alias("token_end"),
        F.col("t.text").alias("word"),
        F.col("t.whiteSpace").alias("white_space"),
        *([F.col("t.tag")] if labelled else []),
        *more,
    )


def article_mentions(articles: DataFrame, prefix: str = "I-") -> DataFrame:
    """One row per mention with its file-order position and prefixed label."""
    m = articles.select("file_name", F.posexplode("mentions").alias("mention_pos", "m"))
    return m.select(
        "file_name",
        doc_id_from_path("file_name").alias("doc_id"),
        F.col("mention_pos").cast("int").alias("mention_pos"),
        F.col("m.begin").alias("mention_begin"),
        F.col("m.end").alias("mention_end"),
        F.concat(F.lit(prefix), F.col("m.type")).alias("tag"),
    )


def covering_pairs(tokens: DataFrame, mentions: DataFrame, bucket: int = 256) -> DataFrame:
    """Token-mention pairs of a file with ``mention_begin < token_end <= mention_end``.

    A range join: each mention is listed under every ``bucket``-wide offset
    block its covered ends fall in, and tokens meet mentions only in the
    block of their end offset, so a long article never pairs every token
    with every mention.
    """
    m = mentions.where(F.col("tag").isNotNull() & (F.col("mention_end") > F.col("mention_begin"))).select(
        "file_name", "mention_pos", "mention_begin", "mention_end", F.col("tag").alias("_mention_tag"),
        F.explode(
            F.sequence(F.floor((F.col("mention_begin") + 1) / bucket), F.floor(F.col("mention_end") / bucket))
        ).alias("_block"),
    )
    t = tokens.select(*TOKEN_KEY, "token_end", F.floor(F.col("token_end") / bucket).alias("_block"))
    pairs = t.join(m, on=["file_name", "_block"], how="inner").where(
        (F.col("mention_begin") < F.col("token_end")) & (F.col("token_end") <= F.col("mention_end"))
    )
    return pairs.select(*TOKEN_KEY, "mention_pos", F.col("_mention_tag").alias("tag"))


def label_tokens(articles: DataFrame, prefix: str = "I-") -> DataFrame:
    """``articles`` with a ``tag`` in every token: the label of the latest mention covering its end, or ``O``.

    Tokens and mentions lie in the same row, so nothing is joined or shuffled.
    Each sentence first picks the mentions that reach into it, and its tokens
    look only at those.
    """
    bounds = F.transform("sentences", lambda s: F.struct(
        s["tokens"].alias("tokens"), F.array_min(s["tokens"]["end"]).alias("first"), F.array_max(s["tokens"]["end"]).alias("last")))
    near = lambda s: F.filter("mentions", lambda m: m["type"].isNotNull() & (m["begin"] < s["last"]) & (m["end"] >= s["first"]))
    picked = F.transform(bounds, lambda s: F.struct(s["tokens"].alias("tokens"), near(s).alias("near")))

    def tag(t: Column, mentions: Column) -> Column:
        covering = F.filter(mentions, lambda m: (m["begin"] < t["end"]) & (t["end"] <= m["end"]))
        return F.coalesce(F.concat(F.lit(prefix), F.try_element_at(covering, F.lit(-1))["type"]), F.lit(OUTSIDE))

    labelled = F.transform(picked, lambda s: F.struct(
        F.transform(s["tokens"], lambda t: F.struct(
            *[t[name].alias(name) for name in ("begin", "end", "id", "text", "whiteSpace")], tag(t, s["near"]).alias("tag"))).alias("tokens")))
    return articles.withColumn("sentences", labelled)


def unaligned_mentions(tokens: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentions with a label that cover no token end at all."""
    covered = covering_pairs(tokens, mentions).select("file_name", "mention_pos").distinct()
    m = mentions.where(F.col("tag").isNotNull())
    return m.join(covered, on=["file_name", "mention_pos"], how="left_anti").select(
        "file_name", "mention_pos", "mention_begin", "mention_end", "tag"
    )


def tokens_before_marker(articles: DataFrame, marker: str = MARKER) -> DataFrame:
    """Tokens of each article up to the first whose upper-cased word is ``marker``, which is dropped as well.

    Articles without the marker keep every token.
    """
    hits = F.transform("sentences", lambda s: F.filter(s["tokens"], lambda t: F.upper(t["text"]) == marker))
    first = F.get(F.get(F.filter(hits, lambda h: F.size(h) > 0), F.lit(0)), F.lit(0))
    tokens = article_tokens(articles.withColumn("_cut", first["end"]), "_cut")
    return tokens.where(F.col("_cut").isNull() | (F.col("token_end") < F.col("_cut"))).drop("_cut")


def build_tokens(articles: DataFrame) -> DataFrame:
    """Labelled, cut token table of the articles."""
    return tokens_before_marker(label_tokens(articles)).select(
        "file_name", "doc_id", "sent_idx", "token_pos", "token_id", "token_begin", "token_end", "word",
        "white_space", "tag",
    )


def collapse_labels(tokens: DataFrame, labels: list[str] = COLLAPSED_LABELS) -> DataFrame:
    """Rule 1: listed labels become ``O``."""
    return tokens.withColumn("tag", F.when(F.col("tag").isin(labels), F.lit(OUTSIDE)).otherwise(F.col("tag")))


def apply_gazetteer(tokens: DataFrame, words: list[str] = GAZETTEER, label: str = PRODUCT_LABEL) -> DataFrame:
    """Rule 2: listed words (exact, case-sensitive) take ``label`` whatever they carried."""
    return tokens.withColumn("tag", F.when(F.col("word").isin(words), F.lit(label)).otherwise(F.col("tag")))


def clear_fillers(tokens: DataFrame, words: list[str] = INDICATION_FILLERS, label: str = INDICATION_LABEL) -> DataFrame:
    """Rule 3: listed filler words labelled ``label`` become ``O``."""
    return tokens.withColumn(
        "tag", F.when((F.col("tag") == label) & F.col("word").isin(words), F.lit(OUTSIDE)).otherwise(F.col("tag"))
    )


def repair_labels(tokens: DataFrame) -> DataFrame:
    """All three repair rules in order."""
    return clear_fillers(apply_gazetteer(collapse_labels(tokens)))


def label_audit(collapsed: DataFrame, words: list[str] = GAZETTEER) -> DataFrame:
    """Labels the listed words carry before the gazetteer forces them."""
    return collapsed.where(F.col("word").isin(words)).groupBy("tag").agg(F.count(F.lit(1)).alias("tokens"))


def label_words(collapsed: DataFrame, label: str = INDICATION_LABEL) -> DataFrame:
    """Distinct lower-cased words carrying ``label``, with counts."""
    return collapsed.where(F.col("tag") == label).groupBy(F.lower("word").alias("word")).agg(
        F.count(F.lit(1)).alias("tokens")
    )


def label_counts(repaired: DataFrame) -> DataFrame:
    """Tokens and articles per label."""
    return repaired.groupBy("tag").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_distinct("file_name").alias("articles")
    )


def suspect_years(collapsed: DataFrame) -> DataFrame:
    """Year-labelled tokens whose word is a lone digit or colon."""
    return collapsed.where((F.col("tag") == YEAR_LABEL) & F.col("word").isin(YEAR_OVERRUN_WORDS)).select(
        "file_name", "sent_idx", "token_pos", "word"
    )


def preview(repaired: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` tokens in (file, sentence, position) order, ranked from 1."""
    first = repaired.select("file_name", "sent_idx", "token_pos", "word", "tag").orderBy(*TOKEN_KEY).limit(n)
    rank = F.row_number().over(Window.orderBy(*TOKEN_KEY))
    return first.select(rank.cast("int").alias("preview_rank"), "file_name", "sent_idx", "token_pos", "word", "tag")
