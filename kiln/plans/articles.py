"""Annotated case-report jobs: token table, label repair, audits, features and the CRF tagger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import crf as C
from kiln.operators import metrics as X
from kiln.operators import sequence as Q
from kiln.operators import spans as S
from kiln.operators.pos_model import PosModel, tag_in_context, train_pos_model
from kiln.sources.files import write_table
from kiln.sources.models import is_complete, mark_complete, model_folder
from kiln.sources.tables import read_table, table_path

REPAIRED = ["file_name", "doc_id", "sent_idx", "token_pos", "word", "tag"]
CRF_ITERATIONS = 200


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "annotated_articles")


def _built(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_tokens(_articles(spark, folder))


def _collapsed(spark: SparkSession, folder: str) -> DataFrame:
    return S.collapse_labels(_built(spark, folder))


def _repaired(spark: SparkSession, folder: str) -> DataFrame:
    return S.repair_labels(_built(spark, folder)).select(*REPAIRED)


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return Q.tag_pos(_repaired(spark, folder), read_table(spark, folder, "pos_corpus"))


def article_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every article."""
    return S.article_tokens(_articles(spark, folder))


def article_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per annotated span."""
    return S.article_mentions(_articles(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens labelled by the latest mention covering their end offset."""
    return S.article_tokens(S.label_tokens(_articles(spark, folder))).select(
        "file_name", "doc_id", "sent_idx", "token_pos", "word", "tag"
    )


def unaligned_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions that label no token."""
    a = _articles(spark, folder)
    return S.unaligned_mentions(S.article_tokens(a), S.article_mentions(a))


def article_token_build(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled token table cut at each article's references section, written as a table."""
    return write_table(spark, _built(spark, folder), "article-tokens")


def token_label_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Token table after the three label repair rules, written as a table."""
    return write_table(spark, _repaired(spark, folder), "repaired-tokens")


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Labels carried by the listed drug names before the gazetteer."""
    return S.label_audit(_collapsed(spark, folder))


def label_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-cased words annotated as reported indication."""
    return S.label_words(_collapsed(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and articles per repaired label."""
    return S.label_counts(_repaired(spark, folder))


def token_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five repaired tokens in document order."""
    return S.preview(_repaired(spark, folder))


def suspect_year_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Year-labelled lone digits and colons."""
    return S.suspect_years(_collapsed(spark, folder))


def pos_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent part-of-speech tag per word of the tagged corpus."""
    return Q.pos_lexicon(read_table(spark, folder, "pos_corpus")).select("word", "pos", "tokens")


def pos_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Part-of-speech tag of every repaired token."""
    return _tagged(spark, folder).select("file_name", "sent_idx", "token_pos", "word", "pos")


def held_out_sentences(corpus: DataFrame, share: float = 0.2) -> DataFrame:
    """``sentence_id`` of the corpus sentences kept from learning; a hash of the words decides, so copies stay on one side."""
    words = F.transform(F.sort_array(F.collect_list(F.struct("position", "word"))), lambda w: w["word"])
    digest = corpus.groupBy("sentence_id").agg(F.md5(F.array_join(words, " ")).alias("_digest"))
    return digest.where(F.conv(F.left("_digest", F.lit(8)), 16, 10).cast("long") < share * 2**32).select("sentence_id")


def pos_model(spark: SparkSession, folder: str) -> PosModel:
    """The saved part-of-speech model, trained first if there is none for this corpus."""
    path = model_folder(spark, "pos-model", [table_path(folder, "pos_corpus")], {"held_out": 0.2})
    if not is_complete(spark, path):
        corpus = read_table(spark, folder, "pos_corpus")
        train_pos_model(corpus.join(held_out_sentences(corpus), "sentence_id", "left_anti")).save(path)
        mark_complete(spark, path)
    return PosModel.load(spark, path)


def context_pos_tagger(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out corpus tokens with true and predicted tag; the repaired article tokens are tagged too and written as a table."""
    model, corpus = pos_model(spark, folder), read_table(spark, folder, "pos_corpus")
    write_table(spark, tag_in_context(model, _repaired(spark, folder), ["file_name", "sent_idx"], "token_pos", "pos"), "context-pos-tags")
    held_out = corpus.join(held_out_sentences(corpus), "sentence_id", "left_semi")
    return tag_in_context(model, held_out, ["sentence_id"], "position").select("sentence_id", "position", "word", "pos", "predicted")


def _featured(spark: SparkSession, folder: str) -> DataFrame:
    return Q.token_features(_tagged(spark, folder))


def token_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature strings of every token."""
    return _featured(spark, folder).select("file_name", "sent_idx", "token_pos", "features")


def sentence_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered words, POS tags and labels per sentence."""
    return Q.sentences(_tagged(spark, folder))


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 80/20 train and test split of sentences."""
    return Q.sentence_split(_repaired(spark, folder))


def tag_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent label pair counts within sentences."""
    return Q.tag_transitions(_repaired(spark, folder))


def crf_feature_index(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (feature, label) pairs of the training sentences."""
    f = _featured(spark, folder).where(Q.sentence_side() == "train")
    return Q.feature_index(f)


def gazetteer_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label scores of the dictionary baseline on test sentences."""
    test = _repaired(spark, folder).where(Q.sentence_side() == "test")
    pred = Q.gazetteer_predictions(test, S.GAZETTEER, S.PRODUCT_LABEL)
    return X.classification_report(pred, "tag", "predicted")


def tagger_model(spark: SparkSession, folder: str, max_iter: int = CRF_ITERATIONS, featured: DataFrame | None = None) -> str:
    """Folder of the entity model of this folder's articles, trained on the train sentences only if none is saved.

    A model saved for the same inputs and settings is found again, also by a
    later application, so scoring jobs never repeat the training.
    """
    inputs = [table_path(folder, "annotated_articles"), table_path(folder, "pos_corpus")]
    path = model_folder(spark, "entity-crf", inputs, {"c1": 0.1, "c2": 0.01, "max_iter": max_iter})
    if not is_complete(spark, path):
        tokens = featured or _split_features(spark, folder)
        C.train_crf(spark, tokens.where(F.col("split") == "train"), max_iter=max_iter).save(spark, path)
        mark_complete(spark, path)
    return path


def _split_features(spark: SparkSession, folder: str) -> DataFrame:
    return write_table(spark, _featured(spark, folder).withColumn("split", Q.sentence_side()), "featured-tokens")


def train_tagger(spark: SparkSession, folder: str, max_iter: int = CRF_ITERATIONS) -> tuple[str, DataFrame]:
    """The entity model's folder and the featured tokens of this folder's articles."""
    featured = _split_features(spark, folder)
    return tagger_model(spark, folder, max_iter, featured), featured


def entity_tagger_train(spark: SparkSession, folder: str) -> DataFrame:
    """Test-sentence tokens with true and predicted label from a freshly trained, reloaded model."""
    path, featured = train_tagger(spark, folder)
    model = C.CrfModel.load(spark, path)
    tagged = C.tag_crf(spark, model, featured.where(F.col("split") == "test"))
    return write_table(spark, tagged.select("file_name", "sent_idx", "token_pos", "tag", "predicted"), "tagger-test")


def entity_tagger_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Token-level scores per label of the tagger on test sentences."""
    return X.classification_report(entity_tagger_train(spark, folder), "tag", "predicted")


def entity_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """Span-level precision, recall, F1 and support per entity label of the tagger on test sentences."""
    return X.span_report(entity_tagger_train(spark, folder), ["file_name", "sent_idx"], "token_pos", "tag", "predicted")


def token_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test tokens by true and predicted label."""
    return X.confusion_matrix(entity_tagger_train(spark, folder), "tag", "predicted", "tokens")


def crf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted CRF weights: state weights per (feature, label) and transition weights."""
    path, _ = train_tagger(spark, folder)
    model = C.CrfModel.load(spark, path)
    state = model.state.select(F.lit("state").alias("kind"), "feature", "label", F.lit(None).cast("string").alias("to_label"), "weight")
    trans = model.transitions.select(
        F.lit("transition").alias("kind"), F.lit(None).cast("string").alias("feature"), F.col("from_label").alias("label"),
        "to_label", "weight",
    )
    return state.unionByName(trans)


def crf_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the corpus tagged with the saved CRF model."""
    path, featured = train_tagger(spark, folder)
    model = C.CrfModel.load(spark, path)
    return C.tag_crf(spark, model, featured).select("file_name", "sent_idx", "token_pos", "word", "predicted")


_TOKENS = """
WITH s AS (
  SELECT file_name, unnest(sentences) AS s, generate_subscripts(sentences, 1) - 1 AS sent_idx FROM annotated_articles
), t AS (
  SELECT file_name, sent_idx::INTEGER AS sent_idx, unnest(s.tokens) AS t, generate_subscripts(s.tokens, 1) - 1 AS token_pos FROM s
), tok AS (
  SELECT file_name, split_part(string_split(file_name, '-')[-1], '.', 1) AS doc_id, sent_idx, token_pos::INTEGER AS token_pos,
         regexp_replace(t.id, '-t[0-9]+$', '') AS sentence_id, t.id AS token_id, t.begin AS token_begin, t."end" AS token_end,
         t.text AS word, t.whiteSpace AS white_space
  FROM t
), men AS (
  SELECT file_name, (generate_subscripts(mentions, 1) - 1)::INTEGER AS mention_pos, unnest(mentions) AS m FROM annotated_articles
), mentions AS (
  SELECT file_name, mention_pos, m.begin AS mention_begin, m."end" AS mention_end, 'I-' || m.type AS tag FROM men
), best AS (
  SELECT t.file_name, t.sent_idx, t.token_pos, arg_max(m.tag, m.mention_pos) AS tag
  FROM tok t JOIN mentions m ON t.file_name = m.file_name AND m.mention_begin < t.token_end AND t.token_end <= m.mention_end
  WHERE m.tag IS NOT NULL
  GROUP BY ALL
), aligned AS (
  SELECT tok.*, coalesce(best.tag, 'O') AS tag FROM tok LEFT JOIN best USING (file_name, sent_idx, token_pos)
), cut AS (
  SELECT file_name, arg_min(token_end, (sent_idx, token_pos)) AS c FROM aligned WHERE upper(word) = 'REFERENCES' GROUP BY ALL
), built AS (
  SELECT a.* FROM aligned a LEFT JOIN cut USING (file_name) WHERE cut.c IS NULL OR a.token_end < cut.c
), collapsed AS (
  SELECT * REPLACE (CASE WHEN tag IN ('I-AgeGroupOfPatient', 'I-AuthorNameInVancouver', 'I-PageOfPublication',
    'I-RaceOfPatient', 'I-ReporterAltPhone', 'I-ReporterFaxNumber', 'I-ReporterPhoneNumber', 'I-ReporterPostalCode',
    'I-ReporterSalutation', 'I-ReporterState', 'I-ReporterSuffix') THEN 'O' ELSE tag END AS tag)
  FROM built
), repaired AS (
  SELECT * REPLACE (CASE
    WHEN word IN ('atorvastatin', 'clozapine', 'fluoxetine', 'ibuprofen', 'olanzapine', 'quetiapine') THEN 'I-SuspectedProductName'
    WHEN tag = 'I-ReportedIndication' AND word IN ('(', ')', 'a', 'and', 'be', 'from', 'in', 'management', 'of', 'other', 'the', 'to', 'with') THEN 'O'
    ELSE tag END AS tag)
  FROM collapsed
)"""

ARTICLE_TOKENS_SQL = _TOKENS + """
SELECT file_name, doc_id, sent_idx, token_pos, sentence_id, token_id, token_begin, token_end, word, white_space FROM tok
"""

ARTICLE_MENTIONS_SQL = _TOKENS + """
SELECT file_name, split_part(string_split(file_name, '-')[-1], '.', 1) AS doc_id, mention_pos, mention_begin, mention_end, tag
FROM mentions
"""

ALIGNED_TOKENS_SQL = _TOKENS + """
SELECT file_name, doc_id, sent_idx, token_pos, word, tag FROM aligned
"""

UNALIGNED_MENTIONS_SQL = _TOKENS + """
SELECT m.file_name, m.mention_pos, m.mention_begin, m.mention_end, m.tag FROM mentions m
WHERE m.tag IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM tok t WHERE t.file_name = m.file_name AND m.mention_begin < t.token_end AND t.token_end <= m.mention_end)
"""

ARTICLE_TOKEN_BUILD_SQL = _TOKENS + """
SELECT file_name, doc_id, sent_idx, token_pos, token_id, token_begin, token_end, word, white_space, tag FROM built
"""

TOKEN_LABEL_REPAIR_SQL = _TOKENS + """
SELECT file_name, doc_id, sent_idx, token_pos, word, tag FROM repaired
"""

LABEL_AUDIT_SQL = _TOKENS + """
SELECT tag, count(*)::BIGINT AS tokens FROM collapsed
WHERE word IN ('atorvastatin', 'clozapine', 'fluoxetine', 'ibuprofen', 'olanzapine', 'quetiapine') GROUP BY tag
"""

LABEL_WORDS_SQL = _TOKENS + """
SELECT lower(word) AS word, count(*)::BIGINT AS tokens FROM collapsed WHERE tag = 'I-ReportedIndication' GROUP BY 1
"""

LABEL_COUNTS_SQL = _TOKENS + """
SELECT tag, count(*)::BIGINT AS tokens, count(DISTINCT file_name)::BIGINT AS articles FROM repaired GROUP BY tag
"""

TOKEN_PREVIEW_SQL = _TOKENS + """
SELECT (row_number() OVER (ORDER BY file_name, sent_idx, token_pos))::INTEGER AS preview_rank, file_name, sent_idx, token_pos, word, tag
FROM repaired ORDER BY file_name, sent_idx, token_pos LIMIT 5
"""

SUSPECT_YEAR_TOKENS_SQL = _TOKENS + """
SELECT file_name, sent_idx, token_pos, word FROM collapsed
WHERE tag = 'I-YearOfPublication' AND word IN ('1', '2', '5', '0', ':')
"""

SENTENCE_SPLIT_SQL = _TOKENS + """
SELECT DISTINCT file_name, sent_idx,
  CASE WHEN ('0x' || substr(md5(file_name || ':' || sent_idx), 1, 8))::BIGINT < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
FROM repaired
"""

TAG_TRANSITIONS_SQL = _TOKENS + """
, p AS (
  SELECT tag AS from_tag, lead(tag) OVER w AS to_tag, lead(token_pos) OVER w AS nxt FROM repaired
  WINDOW w AS (PARTITION BY file_name, sent_idx ORDER BY token_pos)
)
SELECT from_tag, to_tag, count(*)::BIGINT AS pairs FROM p WHERE nxt IS NOT NULL GROUP BY ALL
"""

POS_LEXICON_SQL = """
WITH c AS (SELECT word, pos, count(*) AS n FROM pos_corpus GROUP BY ALL)
SELECT word, arg_min(pos, (-n, pos)) AS pos, sum(n)::BIGINT AS tokens FROM c GROUP BY word
"""

POS_TAGS_SQL = _TOKENS + """
, lex AS (
  SELECT word, arg_min(pos, (-n, pos)) AS pos FROM (SELECT word, pos, count(*) AS n FROM pos_corpus GROUP BY ALL) GROUP BY word
), sfx_rows AS (
  SELECT DISTINCT sentence_id, position, pos, right(lower(word), k) AS suffix
  FROM pos_corpus, range(1, 4) r(k) WHERE length(word) >= k
), sfx AS (
  SELECT suffix, arg_min(pos, (-n, pos)) AS pos FROM (SELECT suffix, pos, count(*) AS n FROM sfx_rows GROUP BY ALL) GROUP BY suffix
)
SELECT r.file_name, r.sent_idx, r.token_pos, r.word, coalesce(lex.pos, sfx.pos, 'NN') AS pos
FROM repaired r LEFT JOIN lex ON lex.word = r.word LEFT JOIN sfx ON sfx.suffix = right(lower(r.word), 3)
"""

GAZETTEER_BASELINE_REPORT_SQL = _TOKENS + """
, gt AS (
  SELECT tag, CASE WHEN lower(word) IN ('atorvastatin', 'clozapine', 'fluoxetine', 'ibuprofen', 'olanzapine', 'quetiapine')
                   THEN 'I-SuspectedProductName' ELSE 'O' END AS predicted
  FROM repaired
  WHERE ('0x' || substr(md5(file_name || ':' || sent_idx), 1, 8))::BIGINT < 0.2 * 4294967296
), labels AS (SELECT tag AS label FROM gt UNION SELECT predicted FROM gt), sc AS (
  SELECT label,
    (SELECT count(*) FROM gt WHERE gt.tag = labels.label) AS support,
    (SELECT count(*) FROM gt WHERE gt.predicted = labels.label) AS predicted,
    (SELECT count(*) FROM gt WHERE gt.tag = labels.label AND gt.predicted = labels.label) AS correct
  FROM labels
), r AS (
  SELECT label, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall, support FROM sc
)
SELECT label, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  support::BIGINT AS support
FROM r
"""

_FEATURED = POS_TAGS_SQL.replace(
    "SELECT r.file_name, r.sent_idx, r.token_pos, r.word, coalesce(lex.pos, sfx.pos, 'NN') AS pos",
    ", tagged AS (SELECT r.file_name, r.sent_idx, r.token_pos, r.word, r.tag, coalesce(lex.pos, sfx.pos, 'NN') AS pos",
).rstrip() + """
), shaped AS (
  SELECT *,
    CASE WHEN regexp_matches(word, '\\p{Lu}') AND NOT regexp_matches(word, '[\\p{Ll}\\p{Lt}]') THEN 'True' ELSE 'False' END AS up,
    CASE WHEN regexp_full_match(word, '[^\\p{Lu}\\p{Ll}\\p{Lt}]*(?:[\\p{Lu}\\p{Lt}]\\p{Ll}*(?:[^\\p{Lu}\\p{Ll}\\p{Lt}]+|$))+') THEN 'True' ELSE 'False' END AS title,
    CASE WHEN regexp_full_match(word, '\\p{Nd}+') THEN 'True' ELSE 'False' END AS digit
  FROM tagged
), nb AS (
  SELECT *,
    lag(word) OVER w AS pw, lag(pos) OVER w AS pp, lag(up) OVER w AS pu, lag(title) OVER w AS pt, lag(digit) OVER w AS pd,
    lead(word) OVER w AS nw, lead(pos) OVER w AS np, lead(up) OVER w AS nu, lead(title) OVER w AS nt, lead(digit) OVER w AS nd,
    lag(token_pos) OVER w IS NULL AS first_tok, lead(token_pos) OVER w IS NULL AS last_tok
  FROM shaped WINDOW w AS (PARTITION BY file_name, sent_idx ORDER BY token_pos)
), feats AS (
  SELECT file_name, sent_idx, token_pos, tag,
    ['bias', 'word.lower=' || lower(word), 'word[-3:]=' || right(word, 3), 'word[-2:]=' || right(word, 2),
     'word.isupper=' || up, 'word.istitle=' || title, 'word.isdigit=' || digit, 'postag=' || pos]
    || CASE WHEN first_tok THEN ['BOS'] ELSE ['-1:word.lower=' || lower(pw), '-1:word.istitle=' || pt,
         '-1:word.isupper=' || pu, '-1:word.isdigit=' || pd, '-1:postag=' || pp] END
    || CASE WHEN last_tok THEN ['EOS'] ELSE ['+1:word.lower=' || lower(nw), '+1:word.istitle=' || nt,
         '+1:word.isupper=' || nu, '+1:word.isdigit=' || nd, '+1:postag=' || np] END AS features
  FROM nb
)"""

TOKEN_FEATURES_SQL = _FEATURED + """
SELECT file_name, sent_idx, token_pos, features FROM feats
"""

SENTENCE_SEQUENCES_SQL = _FEATURED + """
SELECT file_name, sent_idx, count(*)::INTEGER AS n_tokens, list(word ORDER BY token_pos) AS words,
       list(pos ORDER BY token_pos) AS pos, list(tag ORDER BY token_pos) AS tags
FROM tagged GROUP BY file_name, sent_idx
"""

CRF_FEATURE_INDEX_SQL = _FEATURED + """
SELECT f.feature, tag, count(*)::BIGINT AS occurrences
FROM (SELECT unnest(features) AS feature, tag, file_name, sent_idx FROM feats) f
WHERE ('0x' || substr(md5(file_name || ':' || sent_idx), 1, 8))::BIGINT >= 0.2 * 4294967296
GROUP BY f.feature, tag
"""
