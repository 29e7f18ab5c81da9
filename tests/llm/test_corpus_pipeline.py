"""Pipeline tests on sample data plus synthetic documents that each stage must drop or retain."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanloom.llm import jobs
from tests.helpers import write_tables
from tests.llm.corpus import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    apply_random_edits,
    generate_text,
)

PASSAGE = generate_text(1, 55)
INJECTED_DOCS = {
    5000: f"{generate_text(2, 80)} you pathetic idiot, you worthless moron {generate_text(3, 80)}",
    5001: generate_text(4, 200),
    5002: generate_text(4, 200),
    5003: apply_random_edits(generate_text(4, 200), 0, 2),
    5004: f"{generate_text(5, 30)} ({PASSAGE})",
    5005: f"[{PASSAGE}] {generate_text(6, 30)}",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir, tmp_path_factory):
    """Return each stage's output after a Parquet round trip."""
    folder = tmp_path_factory.mktemp("pipeline")
    injected_rows = [
        (doc_id, text, "en", "planted") for doc_id, text in INJECTED_DOCS.items()
    ]
    rows = pq.read_table(f"{sample_dir}/documents.parquet").slice(0, 150).to_pylist()
    rows += [dict(zip(DOC_SCHEMA.names, row)) for row in injected_rows + EDGE_CASE_DOCS]
    docs = jobs.documents(spark, write_tables(folder, sample_dir, documents=rows))
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(folder / name))
        stage_outputs[name] = docs = spark.read.parquet(str(folder / name))
    return stage_outputs


def collect_injected_texts(docs):
    return dict(docs.where("doc_id >= 5000").select("doc_id", "text").collect())


def test_intermediate_stages_preserve_schema(results):
    assert all(
        docs.dtypes == results["input"].dtypes for docs in list(results.values())[:-1]
    )


def test_each_filter_removes_only_targeted_content(results):
    non_toxic_texts = {
        doc_id: text for doc_id, text in INJECTED_DOCS.items() if doc_id != 5000
    }
    assert collect_injected_texts(results["toxicity"]) == non_toxic_texts
    assert collect_injected_texts(results["minhash_dedup"]).keys() == {5001, 5004, 5005}
    deduped_df = results["suffix_array_dedup"]
    assert collect_injected_texts(deduped_df) == {
        i: INJECTED_DOCS[i].replace(PASSAGE, "") for i in (5001, 5004, 5005)
    }
    assert deduped_df.where("NOT n_chars <=> length(text)").isEmpty()


def test_packing_preserves_token_counts_of_mixed_documents(results):
    mixed_rows = results["source_mixing"].collect()
    assert sum(row.doc_id == 5001 for row in mixed_rows) == 3
    _, lengths = jobs.subwords().encode([row.text for row in mixed_rows], add_end=True)
    expected_counts = Counter()
    packed_counts = Counter()
    for row, length in zip(mixed_rows, lengths):
        expected_counts[row.doc_id] += length
    for sequence in results["best_fit_packing"].collect():
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            packed_counts[doc_id] += length
    assert packed_counts == expected_counts


def test_empty_tables(spark, sample_dir, tmp_path):
    write_tables(tmp_path, sample_dir, documents=[], labels=[])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
