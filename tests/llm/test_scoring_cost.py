"""Tests that scoring optimisations preserve words, token ids and counts."""

from collections import Counter
from itertools import product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import jobs, lm_scoring
from loanloom.llm.attention import AttentionModel, ModelConfig
from loanloom.llm.words import _pack_word_counts, map_word_counts, split_words
from loanloom.operators import skew
from tests.helpers import assert_rows
from tests.llm.corpus import documents, generate_text
from tests.llm.test_lm_scoring import BASELINE_COLUMNS, reference_baseline_scores

# Synthetic cases: invalid UTF-8, null bytes, Unicode whitespace and lengths near the key size.
EDGE_CASE_WORDS = [
    *(
        b"\xe2\x82",
        b"\x80a",
        b"\xc9\xff",
        b"a",
        b"a\0",
        b"\0",
        b"\0" * 16,
        b"it's",
        b"'",
        b"s",
    ),
    *(
        word.encode()
        for word in ("a\xa0", "\xa0b", "\u2003", "\u0085\u2003", "\x1c", "日本語")
    ),
    *(
        b"x" * size + suffix
        for size in (6, 7, 8, 14, 15, 16, 40)
        for suffix in (b"y", b"z")
    ),
]


def test_words_are_batched_into_one_tokenizer_call():
    tokenizer = jobs.subwords()
    expected = [
        tokenizer.encode([" " + w.decode(errors="replace")])[0].tobytes()
        for w in EDGE_CASE_WORDS
    ]
    tokenizer._encoding = mock.Mock(wraps=tokenizer._encoding)
    assert (
        lm_scoring._encode_packed_ids(tokenizer, pa.array(EDGE_CASE_WORDS)).to_pylist()
        == expected
    )
    assert len(tokenizer._encoding.method_calls) == 1


def test_training_does_not_compute_log_likelihoods():
    model = AttentionModel(np.ones(300))
    initial_weights = model.weights.copy()
    with mock.patch.object(np, "log", wraps=np.log) as log_spy:
        model.learn(np.arange(299), np.array([299]))
    assert not log_spy.called and (model.weights != initial_weights).any()


def test_words_split_on_whitespace_and_text_boundaries():
    texts = [
        b"",
        b"A",
        b"Zb\x0b\x0cc\r\n",
        b" ",
        b"\t".join(EDGE_CASE_WORDS),
        b"@[`{",
        b"",
    ]
    for text_slice in (slice(0), slice(1), slice(2, 5), slice(None)):
        words, n_words = split_words(pa.array(texts)[text_slice])
        expected = [text.lower().split() for text in texts[text_slice]]
        assert words.to_pylist() == [
            word for text_words in expected for word in text_words
        ]
        assert n_words.tolist() == list(map(len, expected))


@pytest.mark.parametrize("n_known", [0, 1, 2000])
def test_lexicon_matches_only_known_words(n_known):
    words = [*EDGE_CASE_WORDS, *(b"w%d" % i**3 for i in range(4000)), b"long" * 3000]
    known = pa.array(words[::2][:n_known], pa.binary())
    tokenizer = jobs.subwords()
    ids = lm_scoring._encode_packed_ids(tokenizer, known)
    table = pa.table(dict(word=known, n=np.arange(n_known) + 1, ids=ids))
    lexicon = lm_scoring._build_lexicon(table, tokenizer)
    lookup_result = lexicon.read(pa.array([b" ".join(words)]))
    assert sorted(lookup_result.rare.to_pylist()) == sorted(
        set(words) - set(known.to_pylist())
    )
    expected, _ = tokenizer.encode(
        " " + word.decode(errors="replace") for word in words
    )
    assert lexicon.encode(lookup_result)[0].tolist() == expected.tolist()


def test_scoring_handles_hash_collisions_and_limits_hot_keys_to_frequent_words(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_WORD_KEY", "length(word)")
    train_rows = [(i, generate_text(i, 20)) for i in range(4)]
    rows = [*train_rows, (4, generate_text(4, 20)), (5, "unheard " * 500)]
    model = lm_scoring.fit_language_model(
        documents(spark, train_rows), jobs.subwords(), lexicon_words=5
    )
    with mock.patch.object(
        skew, "hot_row_marker", wraps=skew.hot_row_marker
    ) as marker_spy:
        scores = model.score(documents(spark, rows))
    assert_rows(
        scores.select(BASELINE_COLUMNS), reference_baseline_scores(train_rows, rows)
    )
    assert [row.word for row in marker_spy.call_args.args[0].collect()] == [
        b"unheard"
    ] * 500


def test_lookahead_splitter_is_only_needed_for_adjacent_whitespace():
    # Synthetic cases: all short combinations of letters, digits, marks and whitespace.
    alphabet = ["", *"s7'.é\u0301\r \xa0\u2003\x85\x1c"]
    words = ["".join(chars).encode() for chars in product(alphabet, repeat=3)]
    tokenizer = jobs.subwords()
    for batch in [words, *([word] for word in words)]:
        expected = tokenizer.encode(" " + word.decode() for word in batch)
        assert all(map(np.array_equal, tokenizer.encode_words(batch), expected))
    tokenizer._encoding = mock.Mock(wraps=tokenizer._encoding)
    tokenizer.encode_words([b"it's", b"12.", "a\xa0b".encode()])
    assert not tokenizer._encoding.method_calls


def test_packing_word_counts_reduces_shuffle_rows():
    text = b" ".join(b"w%d" % i for i in range(100_000))
    buckets, packed_words, _ = _pack_word_counts(pa.record_batch(dict(text=[text])))
    assert len(buckets) < 5000
    assert sorted(b" ".join(packed_words.to_pylist()).split()) == sorted(text.split())


@pytest.mark.parametrize("n_buckets", [1, 7, 4096])
def test_word_counts_are_fully_aggregated_across_bucket_splits(
    spark, monkeypatch, n_buckets
):
    monkeypatch.setattr("loanloom.llm.words._N_BUCKETS", n_buckets)
    monkeypatch.setattr("loanloom.llm.words._MERGING_BYTES", 64)
    texts = [
        b"",
        b" \n",
        *[b"\t".join(EDGE_CASE_WORDS)] * 2,
        b"A " * 70_000,
        generate_text(1, 200).encode(),
    ]
    rdd = spark.sparkContext.parallelize([(text,) for text in texts], len(texts))
    totals = map_word_counts(
        rdd.toDF("text BINARY"), lambda *cols: cols, "word BINARY, n BIGINT"
    )
    expected = Counter(b" ".join(texts).lower().split())
    assert sorted(map(tuple, totals.collect())) == sorted(expected.items())


@pytest.mark.parametrize(
    "shape", [ModelConfig(), ModelConfig(3, 4, 4), ModelConfig(5, 11, 2)]
)
@pytest.mark.parametrize("large", [None, "query", "distance", "tree"])
def test_only_windows_with_extreme_logits_are_scored_with_clipping(shape, large):
    rng = np.random.default_rng(0)
    sizes = np.array([*range(35), 20_000])
    model = AttentionModel(1e4 / np.arange(1, 302) ** 2, shape)
    model.weights = rng.normal(0, 0.3, model.weights.shape)
    if large:
        model._part(large)[:] *= 1000
    tokens = rng.integers(0, model.end, sizes.sum())
    windows = model.windows(tokens, sizes)
    expected = np.bincount(
        windows.texts, model.evaluate(windows.inputs, windows.targets)
    )
    with mock.patch.object(model, "evaluate", wraps=model.evaluate) as clipping_spy:
        scores = model.log10_probabilities(tokens, sizes)
    assert scores == pytest.approx(expected / np.log(10), rel=1e-8)
    assert clipping_spy.called == bool(large)
