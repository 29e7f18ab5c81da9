import math
import zlib
from collections import Counter

import numpy as np
import pytest

from loanloom.llm import jobs
from loanloom.llm.attention import AttentionModel, ModelConfig
from loanloom.llm.lm_scoring import fit_language_model
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    table_rows,
    tokenize,
)

# This vocabulary size exactly fills the hierarchical softmax tree.
VOCAB_SIZE = 301
BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def network():
    """Return a small, randomly initialized float64 model in which every weight affects the output."""
    model = AttentionModel(
        1e4 / np.arange(1, VOCAB_SIZE + 1) ** 2,
        ModelConfig(width=4, context=6, stride=4),
    )
    model.weights = np.random.default_rng(1).normal(0, 0.5, model.weights.shape)
    return model


def random_token_sequences(*lengths):
    return np.random.default_rng(2).integers(0, VOCAB_SIZE - 1, sum(lengths)), np.array(
        lengths
    )


def test_gradients_match_finite_differences(network):
    windows = network.windows(*random_token_sequences(13, 0, 6))
    gradients = []
    network.evaluate(windows.inputs, windows.targets, gradients)
    grad_indices, grad_values = map(np.concatenate, zip(*gradients))
    assert len(set(grad_indices)) == len(grad_indices)

    def compute_loss(weights):
        network.weights = weights
        return -network.evaluate(windows.inputs, windows.targets).sum()

    initial_weights = network.weights
    for step in np.random.default_rng(3).normal(0, 1e-6, (10, *initial_weights.shape)):
        central_difference = (
            compute_loss(initial_weights + step) - compute_loss(initial_weights - step)
        ) / 2
        assert central_difference == pytest.approx(
            np.sum(grad_values * step[grad_indices]), rel=1e-5
        )


def test_next_token_distribution_is_normalized_and_causal(network):
    inputs = np.tile([5, 6, 7, 8, 9, 10], (VOCAB_SIZE, 1))
    targets = np.full((VOCAB_SIZE, 4), -1)
    targets[:, 1] = np.arange(VOCAB_SIZE)
    log_probs = network.evaluate(inputs, targets)
    assert np.exp(log_probs).sum() == pytest.approx(1)
    assert network.evaluate(np.where(inputs > 8, 0, inputs), targets) == pytest.approx(
        log_probs
    )
    assert network.evaluate(np.where(inputs < 8, 0, inputs), targets) != pytest.approx(
        log_probs
    )


@pytest.mark.parametrize("n_ids, width", [(16, 3), (31, 4), (256, 5), (4096, 4)])
def test_softmax_is_normalized_at_any_tree_depth_before_and_after_training(
    n_ids, width
):
    model = AttentionModel(
        np.ones(n_ids), ModelConfig(width=width, context=2, stride=1)
    )
    inputs = np.tile([1, 2], (n_ids, 1))
    targets = np.arange(n_ids)[:, None]
    assert np.exp(model.evaluate(inputs, targets)) == pytest.approx(1 / n_ids, rel=1e-5)
    model.learn(np.tile([1, 2, 3], 2000), np.array([6000]))
    probs = np.exp(model.evaluate(inputs, targets))
    assert probs.sum() == pytest.approx(1, rel=1e-5) and probs.argmax() == 3


def test_scores_are_independent_of_batch_boundaries(network):
    tokens, lengths = random_token_sequences(9000, 0, 5000)
    windows = network.windows(tokens, lengths)
    unbatched_scores = np.bincount(
        windows.texts, network.evaluate(windows.inputs, windows.targets)
    )
    assert network.log10_probabilities(tokens, lengths) == pytest.approx(
        unbatched_scores / np.log(10)
    )


def test_overlapping_windows_predict_each_token_once(network):
    tokens, lengths = random_token_sequences(9, 0, 4, 3)
    windows = network.windows(tokens, lengths)
    for text_index, text_tokens in enumerate(np.split(tokens, np.cumsum(lengths)[:-1])):
        targets = windows.targets[windows.texts == text_index]
        assert targets[targets >= 0].tolist() == [*text_tokens, network.end]
    assert windows.inputs[1].tolist() == tokens[1:7].tolist()
    standalone_scores = network.log10_probabilities(tokens[-3:], lengths[-1:])
    assert network.log10_probabilities(tokens, lengths)[-1] == pytest.approx(
        standalone_scores[0]
    )


def test_attention_learns_context_beyond_previous_token():
    # Each text alternates between two tokens, so only the second-to-last token predicts the next.
    pairs = np.random.default_rng(0).integers(0, 8, (6000, 2))
    tokens = np.tile(pairs, 16).ravel()
    lengths = np.full(len(pairs), 32)
    model = AttentionModel(
        np.append(np.bincount(tokens), len(lengths)), ModelConfig(batch_windows=32)
    )
    model.learn(tokens[3200:], lengths[100:])
    assert model.log10_probabilities(tokens[:3200], lengths[:100]).mean() / 33 > -0.3


def reference_baseline_scores(training_rows, rows):
    counts = Counter(
        token for row in training_rows for token in [*tokenize(row[1]), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        token_counts = [counts[token] for token in [*tokenize(row[1]), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield row[0], len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), base_score


@pytest.mark.parametrize("n_training", [0, 30])
def test_baseline_matches_reference_with_small_lexicon_and_edge_cases(
    spark, at_scale, n_training
):
    rows = [
        *EDGE_CASE_DOCS,
        *((i, f"The {generate_text(i, 40)} the") for i in range(40)),
        (50, generate_text(0, 50_000)),
    ]
    training_rows = rows[:n_training]
    model = fit_language_model(
        documents(spark, training_rows), jobs.subwords(), lexicon_words=50
    )
    scores = model.score(documents(spark, rows))
    assert_rows(
        scores.select(BASELINE_COLUMNS), reference_baseline_scores(training_rows, rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores.collect())
    assert model.score(documents(spark, [])).collect() == []


def test_job_fits_on_training_folds_and_beats_subword_unigram_baseline(
    spark, sample_dir
):
    rows = table_rows(sample_dir, "documents", "doc_id", "text")
    held_out_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 == 1]
    training_rows = list(set(rows) - set(held_out_rows))
    scores = jobs.lm_scoring(spark, sample_dir)
    assert_rows(
        scores.select(BASELINE_COLUMNS), reference_baseline_scores(training_rows, rows)
    )
    assert_rows(
        scores.where("held_out").select("doc_id"), [row[:1] for row in held_out_rows]
    )

    tokenizer = jobs.subwords()
    training_tokens, held_out_tokens = (
        tokenizer.encode(
            (" " + b" ".join(tokenize(text)).decode() for _, text in split),
            add_end=True,
        )[0]
        for split in (training_rows, held_out_rows)
    )
    counts = np.bincount(training_tokens, minlength=tokenizer.end + 1) + 0.5
    unigram_score = np.log10(counts / counts.sum())[held_out_tokens].sum()
    assert (
        scores.where("held_out").selectExpr("sum(score)").first()[0]
        > 0.85 * unigram_score
    )
