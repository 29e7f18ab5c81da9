from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm import jobs
from loanloom.llm.packing import Packer, pack_documents, plan_packing
from loanloom.llm.subwords import SubwordTokenizer, tokenizer_file
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

# Capacity 16 has the lowest cost per token.
SMALL_PACKER = Packer((8, 16, 32), {8: 12, 16: 18, 32: 40}.get, pool_pieces=200)


@pytest.fixture(scope="module")
def subwords():
    return SubwordTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))


def test_best_fit_opens_cheapest_capacity_then_downsizes():
    # 20 needs the largest bin and leaves 12 free. 13 opens a 16-token bin, the best fit for 3.
    assert SMALL_PACKER.best_fit([20, 13, 8, 3]) == (
        [0, 1, 0, 1],
        [0, 0, 20, 13],
        [32, 16],
    )
    # Two 7-token chunks share a 16-token bin; the third gets its own 8-token bin.
    assert SMALL_PACKER.best_fit([7, 7, 7]) == ([0, 0, 1], [0, 7, 0], [16, 8])
    # Each chunk opens a 10-token bin that no other chunk fits into, so it is downsized to 6.
    assert Packer((6, 10), {6: 9, 10: 10}.get).best_fit([6, 6, 6])[2] == [6, 6, 6]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_single_capacity_matches_standard_best_fit(sizes):
    free_space, expected = [], []
    for size in sizes:
        candidates = [(free, i) for i, free in enumerate(free_space) if free >= size]
        free_space += [] if candidates else [16]
        expected.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[expected[-1]] -= size
    assert Packer((16,)).best_fit(sizes)[0] == expected


def test_capacities_must_be_positive():
    with pytest.raises(ValueError):
        Packer((0, 8))


def test_long_text_token_ids_match_reference_tokenizer(subwords):
    text = "\n\n".join(f"It's  {generate_text(i, 40)}: {i} \n" for i in range(200))
    expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode(text).ids
    assert subwords.encode([text])[0].tolist() == expected


def test_every_token_is_packed_exactly_once(spark, at_scale, subwords):
    rows = [
        *((i, generate_text(i, i % 17)) for i in range(150)),
        (200, generate_text(0, 3000)),
        *EDGE_CASE_DOCS,
    ]
    rows += [(300, "one of many")] * 80
    expected = Counter()
    for row in rows:
        ids, _ = subwords.encode([row[1] or ""], add_end=True)
        expected.update(
            (row[0], pos, *ids[pos : pos + 32]) for pos in range(0, len(ids), 32)
        )
    actual = Counter()
    for sequence in pack_documents(
        documents(spark, rows), subwords, SMALL_PACKER
    ).collect():
        ids = np.frombuffer(sequence.tokens, subwords.dtype)
        assert sequence.capacity == min(
            c for c in SMALL_PACKER.capacities if c >= len(ids)
        )
        assert len(ids) == sequence.n_tokens == sum(sequence.lengths)
        chunk_keys = zip(sequence.doc_ids, sequence.doc_offsets)
        chunks = np.split(ids, np.cumsum(sequence.lengths))
        actual.update((*key, *chunk) for key, chunk in zip(chunk_keys, chunks))
    assert actual == expected


def test_plan_is_independent_of_partitioning(spark, subwords):
    docs = documents(
        spark, [(i % 250, generate_text(i % 250, i % 5)) for i in range(500)]
    )
    expected = plan_packing(docs.coalesce(1), subwords, SMALL_PACKER).collect()
    assert_rows(plan_packing(docs.repartition(3), subwords, SMALL_PACKER), expected)


def test_pack_documents_handles_empty_input(spark, subwords):
    assert pack_documents(documents(spark, []), subwords).collect() == []


def test_packing_job_pads_less_than_one_percent(spark, sample_dir):
    sequences = defaultdict(list)
    for chunk in (
        jobs.best_fit_packing(spark, sample_dir).orderBy("sequence_offset").collect()
    ):
        assert chunk.sequence_offset == sum(
            sequences[chunk.sequence_id, chunk.capacity]
        )
        sequences[chunk.sequence_id, chunk.capacity].append(chunk.n_tokens)
    assert all(sum(lengths) <= capacity for (_, capacity), lengths in sequences.items())
    assert sum(map(sum, sequences.values())) > 0.99 * sum(
        capacity for _, capacity in sequences
    )
