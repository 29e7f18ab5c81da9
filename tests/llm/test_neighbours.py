import numpy as np
import pytest

from loanloom.llm import jobs
from loanloom.llm.multi_index import BinaryCoder, MultiIndex
from loanloom.llm.neighbours import build_index
from loanloom.llm.vectors import normalise_rows
from tests.helpers import assert_rows
from tests.llm.corpus import embeddings, invalid_vectors, table_rows


@pytest.mark.parametrize("n_codes", [1, 300, 20_000])
def test_probing_finds_all_codes_at_each_hamming_distance(n_codes):
    rng = np.random.default_rng(0)
    bit_flips = np.packbits(
        rng.random((n_codes, 64)) < rng.random((n_codes, 1)), axis=1
    )
    query = 0xFEDC_BA98_7654_3210
    codes = bit_flips.view(np.uint64).ravel() ^ query
    distances = np.bitwise_count(codes ^ query)
    ids_by_radius = [sorted(ids) for ids in MultiIndex(codes).rings(query)]
    assert ids_by_radius == [
        np.flatnonzero(distances == radius).tolist() for radius in range(65)
    ]


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = normalise_rows(
        np.repeat(rng.normal(size=(20, 64)), 50, 0) + rng.normal(0, 0.3, (1000, 64))
    )
    coder = BinaryCoder.fit(sample)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    centred = sample - coder.mean
    assert (
        np.abs(centred @ coder.projection).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


def recall(results, rows, query_ids, k):
    """Return recall@k, asserting that the results are ranked by their exact cosine similarity."""
    ids = np.array([row[0] for row in rows])
    vectors = normalise_rows(np.array([row[1] for row in rows]))
    n_hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, vectors @ vectors[ids == query_id][0]))
        del cosines[query_id]
        top_k = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [cosines[r.vec_id] for r in top_k], 1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        n_hits += len(
            {row.vec_id for row in top_k} & set(sorted(cosines, key=cosines.get)[-k:])
        )
    assert len(results) == k * len(query_ids)
    return n_hits / len(results)


@pytest.mark.parametrize("length", [8, 200])
def test_recall_across_shards_with_uncentred_vectors(spark, at_scale, length):
    rng = np.random.default_rng(0)
    vectors = 1 + np.repeat(rng.normal(size=(100, length)), 15, 0)
    rows = list(enumerate((vectors + rng.normal(0, 0.5, vectors.shape)).tolist()))
    index = build_index(embeddings(spark, rows), sample_rows=500)
    result = index.search(
        embeddings(spark, rows[::25]), k=5, shard_rows=400, block_queries=40
    )
    assert recall(result.collect(), rows, range(0, 1500, 25), 5) >= 0.9


def test_search_handles_ties_few_candidates_and_invalid_rows(spark):
    rows = [(1, [1.0, 0, 0]), (4, [0, 2.0, 0]), (3, [0, 1.0, 0]), (2, [-1.0, 0, 0])]
    df = embeddings(
        spark, [*rows, rows[0], rows[1], (None, [1.0, 0, 0]), *invalid_vectors(3)]
    )
    result = build_index(df).search(
        df.where("vec_id = 1 OR vec_id > 100"), k=5, shard_rows=1
    )
    assert_rows(result, [(1, 1, 3, 0.0), (1, 2, 4, 0.0), (1, 3, 2, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["no rows", "one row"])
def test_search_is_empty_without_candidates_or_queries(spark, rows):
    df = embeddings(spark, rows)
    index = build_index(df)
    assert index.search(df).collect() == index.search(df.limit(0)).collect() == []


def test_nearest_neighbours_job_recall_on_sample_data(spark, sample_dir):
    rows = table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert (
        recall(jobs.nearest_neighbours(spark, sample_dir).collect(), rows, query_ids, 5)
        >= 0.9
    )
