"""Annotated articles: the case-report fixture, JSON loading, oracles and feature strings."""

from __future__ import annotations

import json

import pytest

from kiln.operators import sequence as Q
from kiln.operators import spans as S
from kiln.plans import articles
from kiln.sources.files import read_documents
from kiln.sources.tables import ANNOTATED_DOCUMENT, read_table
from oracle import assert_same

# A made-up case report: two sentences, overlapping mentions in file order, then references.
CASE = {
    "sentences": [
        {"tokens": [
            {"begin": 0, "end": 5, "id": "s0-t0", "text": "Asian", "whiteSpace": True},
            {"begin": 6, "end": 9, "id": "s0-t1", "text": "man", "whiteSpace": True},
            {"begin": 10, "end": 14, "id": "s0-t2", "text": "took", "whiteSpace": True},
            {"begin": 15, "end": 24, "id": "s0-t3", "text": "ibuprofen", "whiteSpace": True},
            {"begin": 25, "end": 28, "id": "s0-t4", "text": "for", "whiteSpace": True},
            {"begin": 29, "end": 39, "id": "s0-t5", "text": "management", "whiteSpace": True},
            {"begin": 40, "end": 42, "id": "s0-t6", "text": "of", "whiteSpace": True},
            {"begin": 43, "end": 47, "id": "s0-t7", "text": "pain", "whiteSpace": False},
        ]},
        {"tokens": [
            {"begin": 48, "end": 58, "id": "s1-t0", "text": "References", "whiteSpace": True},
            {"begin": 59, "end": 64, "id": "s1-t1", "text": "Smith", "whiteSpace": False},
        ]},
    ],
    "mentions": [
        {"begin": 0, "end": 9, "type": "AgeGroupOfPatient"},
        {"begin": 0, "end": 5, "type": "RaceOfPatient"},
        {"begin": 29, "end": 47, "type": "ReportedIndication"},
    ],
}
NO_MARKER = {
    "sentences": [{"tokens": [{"begin": 0, "end": 4, "id": "s0-t0", "text": "Only", "whiteSpace": False}]}],
    "mentions": [],
}


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("articles")
    (folder / "case-17.json").write_text(json.dumps(CASE, indent=1))
    (folder / "batch-02-case-9.json").write_text(json.dumps(NO_MARKER, indent=1))
    return read_documents(spark, str(folder / "*.json"), ANNOTATED_DOCUMENT)


def test_reads_one_document_per_file(documents):
    assert sorted(r.file_name for r in documents.collect()) == ["batch-02-case-9.json", "case-17.json"]


def test_alignment_cut_and_repair(documents):
    aligned = {(r.file_name, r.sent_idx, r.token_pos): r.tag for r in S.article_tokens(S.label_tokens(documents)).collect()}
    assert [aligned[("case-17.json", 0, i)] for i in range(8)] == [
        "I-RaceOfPatient", "I-AgeGroupOfPatient", "O", "O", "O",
        "I-ReportedIndication", "I-ReportedIndication", "I-ReportedIndication",
    ]
    built = S.build_tokens(documents)
    repaired = {(r.file_name, r.sent_idx, r.token_pos): r.tag for r in S.repair_labels(built).collect()}
    assert [repaired[("case-17.json", 0, i)] for i in range(8)] == [
        "O", "O", "O", "I-SuspectedProductName", "O", "O", "O", "I-ReportedIndication",
    ]
    assert ("case-17.json", 1, 0) not in repaired
    assert repaired[("batch-02-case-9.json", 0, 0)] == "O"
    doc_ids = {r.file_name: r.doc_id for r in built.collect()}
    assert doc_ids == {"case-17.json": "17", "batch-02-case-9.json": "9"}


def test_builds_labelled_tokens_in_one_scan_without_exchange(spark, sf, capsys):
    S.repair_labels(S.build_tokens(read_table(spark, sf, "annotated_articles"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_labels_tokens_with_missing_parts(spark):
    # Made-up articles: no mentions, a mention without a type, a sentence without tokens, a missing token, a marker without an end.
    token = lambda b, e, w: (b, e, "t", w, True)
    rows = [
        ("a", [([token(0, 2, "ab")],)], None),
        ("b", [(None,), ([None, token(3, 5, "cd"), token(6, 9, None)],)], [(0, 9, "X"), (3, 5, None)]),
        ("c", [([token(0, 2, "ef"), token(3, None, "references"), token(4, 6, "gh")],)], [(0, 6, "Y")]),
        ("d", [], []),
    ]
    schema = ("file_name string, sentences array<struct<tokens array<struct<begin int, end int, id string, text string, whiteSpace boolean>>>>, "
              "mentions array<struct<begin int, end int, type string>>")
    got = sorted((r.file_name, r.sent_idx, r.token_pos, r.tag) for r in S.build_tokens(spark.createDataFrame(rows, schema)).collect())
    assert got == [("a", 0, 0, "O"), ("b", 1, 0, "O"), ("b", 1, 1, "I-X"), ("b", 1, 2, "I-X"),
                   ("c", 0, 0, "I-Y"), ("c", 0, 1, "O"), ("c", 0, 2, "I-Y")]


def test_features_of_first_token(spark):
    tagged = spark.createDataFrame(
        [("f", 0, 0, "Asian", "JJ"), ("f", 0, 1, "man", "NN"), ("g", 0, 0, "Solo", "NN")],
        "file_name string, sent_idx int, token_pos int, word string, pos string",
    )
    feats = {(r.file_name, r.token_pos): r.features for r in Q.token_features(tagged).collect()}
    assert feats[("f", 0)] == [
        "bias", "word.lower=asian", "word[-3:]=ian", "word[-2:]=an", "word.isupper=False", "word.istitle=True",
        "word.isdigit=False", "postag=JJ", "BOS", "+1:word.lower=man", "+1:word.istitle=False",
        "+1:word.isupper=False", "+1:word.isdigit=False", "+1:postag=NN",
    ]
    assert len(feats[("f", 1)]) == 14 and feats[("f", 1)][-1] == "EOS"
    assert len(feats[("g", 0)]) == 10


def test_word_shapes_match_python(spark):
    words = ["Asian", "ABC", "A1", "abc", "Ab Cd", "AbC", "123", "١٢٣", "²", "ǅungla", "ÉCOLE", "x-Ray", "-", "", "Mc'Donald", "O'Neil"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = df.select("word", Q.is_upper("word").alias("u"), Q.is_title("word").alias("t"), Q.is_digit("word").alias("d")).collect()
    for r in got:
        assert (r.u, r.t, r.d) == (r.word.isupper(), r.word.istitle(), r.word.isdigit() and r.word.isdecimal()), r.word


ORACLE_NAMES = [
    "article_tokens", "article_mentions", "aligned_tokens", "unaligned_mentions", "article_token_build",
    "token_label_repair", "label_audit", "label_words", "label_counts", "token_preview", "suspect_year_tokens",
    "sentence_split", "tag_transitions", "pos_lexicon", "pos_tags", "gazetteer_baseline_report",
    "token_features", "sentence_sequences", "crf_feature_index",
]


@pytest.mark.parametrize("name", ORACLE_NAMES)
def test_matches_duckdb(spark, sf, name):
    assert_same(getattr(articles, name)(spark, sf), getattr(articles, name.upper() + "_SQL"), sf)


def test_sequences_and_transitions_agree(spark, odd):
    seqs = articles.sentence_sequences(spark, odd).collect()
    assert all(len(r.words) == len(r.pos) == len(r.tags) == r.n_tokens for r in seqs)
    tokens = sum(r.n_tokens for r in seqs)
    pairs = sum(r.pairs for r in articles.tag_transitions(spark, odd).collect())
    assert pairs == tokens - len(seqs)
    index = articles.crf_feature_index(spark, odd).collect()
    assert all(r.occurrences > 0 for r in index)
