import hashlib
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm import jobs
from loanloom.llm.suffix_dedup import find_repeats, remove_repeats
from loanloom.llm.suffix_sort import rank_suffixes
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    generate_text,
    table_rows,
)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 17, b"ab" * 12]), max_size=40
    ),
    st.integers(1, 45),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    text = b"".join(parts) + b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    suffixes = [(start % 2, text[start : start + depth]) for start in starts]
    sorted_suffixes = sorted(suffixes)
    ranks = rank_suffixes(np.frombuffer(text, np.uint8), starts, starts % 2, depth)
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def brute_force_dedup(rows, window):
    """Yield (doc_id, n_bytes, duplicate spans, retained bytes) for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for row, text in zip(rows, texts):
        dup_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                dup_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", dup_mask)]
        yield row[0], len(text), spans, bytes(
            b for b, is_dup in zip(text, dup_mask) if not is_dup
        )


def assert_matches_brute_force(spark, rows, window, **options):
    actual = find_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


def test_find_repeats_handles_boundary_lengths_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 80).replace("é", "e")
    texts = [f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"]
    texts += [f"{delimiter}{passage[250:450]}{delimiter}" for delimiter in "34"] + [
        passage[250:450]
    ]
    texts += [
        "ab" * 100 + "a",
        "cd" * 101,
        "5" + generate_text(2, 40) + "6" + generate_text(2, 40) + "7",
    ]
    # A window must not cross a document boundary.
    texts += [
        generate_text(3, 40)[:150],
        generate_text(3, 40)[150:],
        generate_text(3, 40),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_DOCS], 200)


@pytest.mark.parametrize("window", [3, 40, 200])
def test_finds_frequent_passage_split_across_blocks(spark, at_scale, window):
    shared = generate_text(1, 60)
    line = generate_text(2, 12)
    texts = [
        f"{generate_text(i, 25)} {shared} {generate_text(-i, 30)}\n{line}\n{i}"
        for i in range(10, 50)
    ]
    texts += [apply_random_edits(generate_text(3, 200), i, 3) for i in range(15)] + [
        generate_text(3, 200)
    ] * 10
    assert_matches_brute_force(spark, list(enumerate(texts)), window, block_pieces=8)


def test_long_text_is_searched_without_truncation(spark):
    long_text = generate_text(1, 80_000)
    assert_matches_brute_force(
        spark, [(1, long_text), (2, long_text[246_500:248_000] + long_text[-300:])], 200
    )


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    shared = generate_text(1, 40)
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    rows = [
        (1, f"aé{shared}éb", "fr"),
        (2, f"c©{shared}èd", None),
        (3, None),
        (None, "short"),
    ]
    docs = documents(spark, rows)
    deduplicated = remove_repeats(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.select("doc_id", "text", "lang", "cut"),
        [(1, "ab", "fr", "cut"), (2, "cd", None, "cut"), (3, None, None, "cut")]
        + [(None, "short", None, "cut")],
    )


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_suffix_array_dedup_job_matches_brute_force(spark, tiny_dir):
    rows = table_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force_dedup(rows, 200)
    ]
    assert_rows(jobs.suffix_array_dedup(spark, tiny_dir).drop("spans"), expected)
