"""Tests for the toxicity classifier. The toxic phrases are synthetic."""

import zlib

import pyarrow.parquet as pq
import pytest

from loanloom.llm import jobs
from loanloom.llm.toxicity import drop_toxic, fit_toxicity
from tests.helpers import assert_rows, write_tables
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, table_rows

LABEL_SCHEMA = "doc_id LONG, toxic INT"
# A unigram, a bigram and a skip-gram. The last two are toxic only in this word order.
TOXIC_PHRASES = ["Grumbo!", "go wug", "you {} blick"]
CLEAN_PHRASES = ["", "wug go", "blick {} you"]


def make_text_with_phrase(seed, phrase):
    return f"{generate_text(seed, 15)} {phrase.format(generate_text(seed + 5000, 1))} {generate_text(seed + 9000, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    phrases = (TOXIC_PHRASES + CLEAN_PHRASES * 3) * 50
    docs = documents(
        spark,
        [(i, make_text_with_phrase(i, p)) for i, p in enumerate(phrases)]
        + EDGE_CASE_DOCS,
    )
    labels = [(i, int(phrase in TOXIC_PHRASES)) for i, phrase in enumerate(phrases)]
    labels += [(0, 0), (900, 0), (901, None), (None, 1), (903, 7), (907, 0), (12345, 1)]
    return fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def scores(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(model.score()).collect()
    ]


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    actual = scores(
        spark,
        model,
        [
            make_text_with_phrase(7000, phrase)
            for phrase in TOXIC_PHRASES + CLEAN_PHRASES
        ],
    )
    assert min(actual[:3]) > 0.8 and max(actual[3:]) < 0.1
    assert 3 <= len(model.weights) < 50


def test_long_text_is_scored_without_truncation(spark, model):
    clean, toxic = scores(
        spark, model, [generate_text(1, 200_000), generate_text(1, 200_000) + " grumbo"]
    )
    assert clean < 0.3 < toxic


def test_score_ignores_feature_frequency(spark, model):
    single_score, repeated_score = scores(spark, model, ["grumbo", "grumbo " * 50])
    assert single_score == repeated_score


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    docs = documents(spark, [(1, "what a GRUMBO"), *EDGE_CASE_DOCS])
    assert_rows(drop_toxic(docs, model), documents(spark, EDGE_CASE_DOCS).collect())


def test_handles_empty_labels_and_documents(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert scores(spark, model, ["grumbo", None]) == pytest.approx([0.1, 0.1])
    assert scores(spark, model, []) == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(table_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = {i for i in labels if zlib.crc32(b"%d" % i) % 4 == 2}
    predictions = jobs.toxicity(spark, sample_dir).collect()
    assert {
        row.doc_id for row in predictions if row.held_out
    } & labels.keys() == held_out
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    flagged = {row.doc_id for row in predictions if row.predicted} & held_out
    toxic = {i for i in held_out if labels[i]}
    assert len(flagged & toxic) >= max(0.9 * len(flagged), 0.6 * len(toxic))

    flipped = [
        {"doc_id": i, "toxic": label ^ (i in held_out)} for i, label in labels.items()
    ]
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    write_tables(tmp_path, sample_dir, labels=flipped, documents=docs)
    assert_rows(jobs.toxicity(spark, str(tmp_path)), predictions)
