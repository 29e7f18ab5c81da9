"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., KDD 2013).

Features are hashed unigrams, bigrams and 1-skip bigrams. They are binary, so a toxic term has the
same weight regardless of text length. L1 regularisation keeps the model sparse, and scoring takes
a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from loanloom.llm.arrays import (
    find_equal_runs,
    lookup_sorted,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from loanloom.llm.batches import iter_slices, apply_text_udf
from loanloom.llm.words import hash_words, letters_only
from loanloom.operators.frames import aggregate, union_all
from loanloom.sources.scratch import materialize

# Wide enough to make hash collisions with model features negligible, even for very long texts.
_HASH_BITS = 40
_PAIR_DISTANCES = (1, 2)
_FILTER_BITS = 20
_SCORING_BYTES = 1 << 20


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Per-weight learning rate: alpha / (beta + sqrt(sum(gradient^2)))."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    batch_rows: int = 16
    epochs: int = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of non-zero weights sorted by feature hash, built by :func:`fit_toxicity`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the toxicity probability. Nulls and texts with no letters use only the bias."""
        return apply_text_udf(self._score, "DOUBLE", text_col, _SCORING_BYTES)

    def _score(self, texts: pa.Array) -> np.ndarray:
        features, rows = _extract_features(texts)
        # Most features have no weight, so prefilter them cheaply by hash prefix.
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        shift = _HASH_BITS - _FILTER_BITS
        prefix_filter[self.features >> shift] = True
        candidates = np.flatnonzero(prefix_filter[features >> shift])
        found, indices = lookup_sorted(self.features, features[candidates])
        row_idx, weight_idx = np.divmod(
            np.unique(rows[candidates[found]] << 32 | indices), 1 << 32
        )
        return _sigmoid(
            self.bias + np.bincount(row_idx, self.weights[weight_idx], len(texts))
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.where(model.score() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a ``labels.toxic`` classifier on the full text of a bounded sample of documents.

    Documents are sampled by a hash of ``doc_id``, up to ``max_bytes`` of text and ``max_rows``
    rows. Toxic texts are rare, so each class gets half the row limit and the bias is corrected for
    the resampling. Labels other than 0 and 1, or with a null id, are ignored. An id with both
    labels is treated as toxic. With no labels, all texts get the same low score.
    """
    valid_labels = labels.selectExpr("doc_id", "try_cast(toxic AS INT) AS toxic").where(
        "toxic IN (0, 1)"
    )
    doc_labels = aggregate(valid_labels, ["doc_id"], toxic="max(toxic) = 1")
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    true_prior = _prior_log_odds(
        *matched_labels.selectExpr("count_if(toxic)", "count(*)").first()
    )

    sample = _sample_labelled_docs(docs, matched_labels, max_rows, max_bytes)
    is_toxic = sample["toxic"].to_numpy()
    sample_prior = _prior_log_odds(is_toxic.sum(), len(is_toxic))
    features, n_features, columns = _build_design_matrix(
        sample["text"].combine_chunks()
    )
    values = _log_count_ratios(columns, np.repeat(is_toxic, n_features), len(features))
    weights, bias = _train_ftrl(
        n_features, columns, values, is_toxic, sample_prior, config
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero], (weights * values)[nonzero], bias - sample_prior + true_prior
    )


def _prior_log_odds(n_toxic: int, n_rows: int) -> float:
    """Return the prior log odds of toxicity, smoothed to give odds of 1:9 with no labels."""
    return np.log((n_toxic + 1) / (n_rows - n_toxic + 9))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sampled_labels = union_all(
        labels.where(class_filter).orderBy(xxhash64("doc_id")).limit(max_rows // 2)
        for class_filter in ("toxic", "NOT toxic")
    )
    texts = docs.selectExpr("doc_id", "coalesce(make_valid_utf8(text), '') AS text")
    sample_df = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .selectExpr("text", "toxic", "xxhash64(doc_id, text) AS draw")
        .where(f"octet_length(text) <= {max_bytes}")
        .orderBy("draw")
        .limit(max_rows)
    )
    cumulative_bytes = "sum(octet_length(text)) OVER (ORDER BY draw ROWS UNBOUNDED PRECEDING) AS so_far"
    return (
        sample_df.selectExpr("text", "toxic", cumulative_bytes)
        .where(f"so_far <= {max_bytes}")
        .toArrow()
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every feature occurrence."""
    word_hashes, n_words = hash_words(letters_only(texts))
    row_idx = parent_indices(n_words)
    hashes, rows = [word_hashes], [row_idx]
    for distance in _PAIR_DISTANCES:
        same_row = row_idx[distance:] == row_idx[:-distance]
        hashes.append(
            mix64(
                word_hashes[:-distance] * (2 * distance + 1) + word_hashes[distance:]
            )[same_row]
        )
        rows.append(row_idx[distance:][same_row])
    return (np.concatenate(hashes) >> (64 - _HASH_BITS)).view(np.int64), np.concatenate(
        rows
    )


def _build_design_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse binary matrix of the features that occur in at least two texts.

    Returns the sorted feature hashes, the feature count per text, and the column indices.
    """
    mask = (1 << _HASH_BITS) - 1
    chunks = [np.zeros(0, np.int64)]
    for row_slice in iter_slices(texts):
        hashes, rows = _extract_features(texts[row_slice])
        entries = np.sort((rows + row_slice.start) << _HASH_BITS | hashes)
        chunks.append(entries[find_equal_runs(entries)[0]])

    def find_shared_features(prefix: int) -> np.ndarray:
        bucket = [
            entries[(entries & mask) >> (_HASH_BITS - 3) == prefix] & mask
            for entries in chunks
        ]
        hashes, counts = np.unique(np.concatenate(bucket), return_counts=True)
        return hashes[counts > 1]

    # Process one of eight hash buckets at a time to avoid a full copy of the entries in memory.
    features = np.concatenate([find_shared_features(prefix) for prefix in range(8)])
    n_features = np.zeros(len(texts), np.int64)
    columns = []
    for entries in chunks:
        found, col_idx = lookup_sorted(features, entries & mask)
        n_features += np.bincount(entries[found] >> _HASH_BITS, minlength=len(texts))
        columns.append(col_idx.astype(np.int32))
    return features, n_features, np.concatenate(columns)


def _log_count_ratios(
    columns: np.ndarray, is_toxic: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute each feature's log-count ratio between toxic and clean texts.

    Using the ratios as feature values (Wang and Manning, ACL 2012) lets a rare toxic term outweigh
    many common words after a few examples. They are shrunk towards zero by two standard errors to
    suppress features that correlate with a class by chance.
    """
    toxic_fraction = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    toxic_counts = np.bincount(columns[is_toxic], minlength=n_columns)
    clean_counts = np.bincount(columns, minlength=n_columns) - toxic_counts
    ratios = np.log(
        (toxic_counts / toxic_fraction + 1) / (clean_counts / (1 - toxic_fraction) + 1)
    )
    std_errors = np.sqrt(1 / (toxic_counts + 1) + 1 / (clean_counts + 1))
    return np.sign(ratios) * np.maximum(np.abs(ratios) - 2 * std_errors, 0)


def _train_ftrl(n_features, columns, values, is_toxic, prior, config: FtrlConfig):
    """Train with mini-batch FTRL-proximal and return the weights and bias."""
    is_nonzero = (values != 0)[columns]
    offsets = np.searchsorted(np.flatnonzero(is_nonzero), sizes_to_offsets(n_features))
    n_features = np.diff(offsets)
    columns = columns[is_nonzero]
    linear_acc = np.zeros(len(values))
    squared_acc = np.zeros(len(values))
    bias, bias_squared_acc = prior, 0.0

    def compute_weights(indices):
        shrunk = np.sign(linear_acc[indices]) * np.maximum(
            np.abs(linear_acc[indices]) - config.l1, 0
        )
        return -shrunk / (
            (config.beta + np.sqrt(squared_acc[indices])) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        order = rng.permutation(len(is_toxic))
        for start in range(0, len(order), config.batch_rows):
            batch = order[start : start + config.batch_rows]
            batch_columns = columns[concat_ranges(offsets[batch], n_features[batch])]
            row_idx = parent_indices(n_features[batch])
            indices, col_idx = np.unique(batch_columns, return_inverse=True)
            weights = compute_weights(indices)
            margins = bias + np.bincount(
                row_idx, (weights * values[indices])[col_idx], len(batch)
            )
            errors = _sigmoid(margins) - is_toxic[batch]

            gradient = (
                np.bincount(col_idx, errors[row_idx], len(indices)) * values[indices]
            )
            new_squared_acc = squared_acc[indices] + gradient**2
            sigma = (
                np.sqrt(new_squared_acc) - np.sqrt(squared_acc[indices])
            ) / config.alpha
            linear_acc[indices] += gradient - sigma * weights
            squared_acc[indices] = new_squared_acc
            bias_squared_acc += errors.sum() ** 2
            bias -= (
                config.alpha * errors.sum() / (config.beta + np.sqrt(bias_squared_acc))
            )
    return compute_weights(slice(None)), bias


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
