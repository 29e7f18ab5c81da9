import numpy as np
import pytest

from loanloom.llm import jobs
from loanloom.llm.embedding_dedup import group_similar_vectors
from tests.helpers import assert_rows
from tests.llm.corpus import embeddings, invalid_vectors, get_component_ids, table_rows


def brute_force_dedup(rows, threshold=0.98):
    ids, vectors, labels = map(list, zip(*rows))
    vectors = np.array(vectors) / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array(labels, float)
    adjacency = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    group_ids = get_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (i, int(n), group_id, i == group_id)
        for i, n, group_id in zip(ids, adjacency.sum(axis=1), group_ids)
    ]


def make_clustered_rows():
    """Generate noisy clusters, a transitive chain along an arc, many duplicates and extreme norms."""
    rng = np.random.default_rng(0)
    vectors = list(
        np.repeat(rng.normal(size=(70, 16)), 12, 0) + rng.normal(0, 0.16, (840, 16))
    )
    vectors += [
        np.pad([np.cos(angle), np.sin(angle)], (0, 14))
        for angle in np.arange(0, 3, 0.19)
    ]
    vectors += [vectors[0]] * 400 + [vectors[1] * 1e200, vectors[1] * 1e-200]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, vector.tolist(), 0) for i, vector in zip(ids, vectors)]
    rows += [(5000 + i, row[1], [1, None][i % 2]) for i, row in enumerate(rows[:60])]
    return [*rows, rows[30], (None, rows[40][1], 0), (None, [-1.0] * 16, 0)]


@pytest.mark.parametrize("block_rows", [100, 4096])
def test_neighbor_counts_and_groups_match_brute_force(spark, at_scale, block_rows):
    rows = make_clustered_rows()
    invalid_rows = invalid_vectors(16)
    result_df = group_similar_vectors(
        embeddings(spark, rows + invalid_rows), 0.98, block_rows, sample_rows=50
    )
    assert_rows(
        result_df,
        brute_force_dedup(rows) + [(i, 0, i, True) for i, _, _ in invalid_rows],
    )


def test_one_dimensional_vectors(spark):
    rows = [(1, [2.0], 0), (2, [3.0], 0), (3, [-1.0], 0)]
    assert_rows(group_similar_vectors(embeddings(spark, rows)), brute_force_dedup(rows))


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]], ids=["no rows", "no vectors"])
def test_empty_input_or_null_embeddings(spark, rows):
    assert_rows(
        group_similar_vectors(embeddings(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = table_rows(tiny_dir, "embeddings", "vec_id", "embedding", "label")
    assert_rows(jobs.embedding_dedup(spark, tiny_dir), brute_force_dedup(rows))
