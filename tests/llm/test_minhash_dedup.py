from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import jobs
from loanloom.llm.minhash import MinHash
from loanloom.llm.minhash_dedup import drop_near_duplicates, group_near_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_text,
    get_component_ids,
    table_rows,
    tokenize,
)


def extract_shingles(text, shingle_size):
    words = tokenize(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size):
    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1], shingle_size) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    group_ids = get_component_ids(ids, edges)
    return [
        (i, len(shingles), group_id, i == group_id)
        for i, shingles, group_id in zip(ids, shingle_sets, group_ids)
    ]


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    # A Jaccard similarity of 80/100 meets the threshold; 79/100 does not.
    texts = [numbered_words(0, 104), numbered_words(0, 84)]
    texts += [numbered_words(200, 304), numbered_words(200, 283)]
    texts += [numbered_words(400 + 10 * i, 504 + 10 * i) for i in (3, 1, 4, 0, 2)]
    texts += ["Two words", "two\n WORDS ", "words two", "É", "é"]
    texts += [
        generate_text(1, 90_000),
        generate_text(1, 90_000) + " more",
        generate_text(1, 60_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCS, (None, "two words")]
    assert_rows(
        group_near_duplicates(documents(spark, rows)), brute_force_dedup(rows, 5)
    )


def test_skewed_buckets_preserve_matches_across_blocks(spark, at_scale):
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [original] * 30 + [
        apply_random_edits(original, i, 1 + i % 5) for i in range(60)
    ]
    # Near-duplicate pairs that are too dissimilar to the original and match only each other.
    texts += [
        apply_random_edits(apply_random_edits(original, 100 + i, 5), j, 1)
        for i in range(15)
        for j in (i, -i - 1)
    ]
    texts += [f"{passage} {generate_text(300 + i, 8 + i)}" for i in range(30)]
    rows = list(enumerate(reversed(texts)))
    result_df = group_near_duplicates(documents(spark, rows), block_shingles=200)
    assert_rows(result_df, brute_force_dedup(rows, 5))


@pytest.mark.parametrize("n_common, least, most", [(800, 0.99, 1.0), (200, 0.0, 0.03)])
def test_lsh_collision_rate_is_within_bounds(n_common, least, most):
    n_exclusive = (1000 - n_common) // 2
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (500, 1000), np.uint64)
    sizes = np.full(500, 1000 - n_exclusive)
    keys_a, keys_b = (
        MinHash().half_keys(sets.ravel(), sizes)
        for sets in (shingle_hashes[:, n_exclusive:], shingle_hashes[:, :-n_exclusive])
    )
    left_matches, right_matches = np.split(keys_a == keys_b, 2, axis=1)
    assert (
        least <= np.mean(left_matches.any(axis=1) & right_matches.any(axis=1)) <= most
    )


def test_blank_texts_produce_no_shingles():
    shingles, sizes = MinHash().shingle_sets(pa.array(["", " "]))
    assert sizes.tolist() == [0, 0] and MinHash().half_keys(shingles, sizes).shape == (
        2,
        24,
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (3, text),
        (None, text),
        *EDGE_CASE_DOCS,
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_ids = [3, *(row[0] for row in set(EDGE_CASE_DOCS))]
    assert_rows(
        deduped_df.select("doc_id", "node"),
        [(doc_id, "node") for doc_id in expected_ids],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = table_rows(tiny_dir, "documents", "doc_id", "text")
    assert_rows(jobs.minhash_dedup(spark, tiny_dir), brute_force_dedup(rows, 4))
