"""Language identification with word-level backoff (Jauhiainen et al., VarDial 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the mean score of its known character n-grams, using the longest length with a match.
The predicted language of a text is the one with the highest sum of word scores.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from loanloom.llm.arrays import (
    RangeHasher,
    lookup_sorted,
    sizes_to_offsets,
    concat_ranges,
)
from loanloom.llm.batches import byte_view, map_texts, apply_text_udf
from loanloom.llm.rows import releasing_shuffles
from loanloom.llm.words import count_words, letters_only, split_words
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

UNDETERMINED = "und"

# Sentinel n-gram length that marks whole-word features.
_WORD = 0
_SCORING_BYTES = 2 << 20


class _NgramHasher:
    """Hashes words and their character n-grams, padding each word with a space on both sides."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
        data, self._offsets = byte_view(padded)
        self._hasher = RangeHasher(data)
        self._characters = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        self._first_character = np.searchsorted(self._characters, self._offsets)

    def features(
        self, indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' feature hashes for ``length``, and the word index of each."""
        if length == _WORD:
            # Invert the hash so that a short word does not collide with the n-gram that spans it.
            return (
                ~self._hasher.hashes(
                    self._offsets[indices], self._offsets[indices + 1]
                ),
                indices,
            )
        n_grams = np.maximum(np.diff(self._first_character)[indices] - length + 1, 0)
        starts = concat_ranges(self._first_character[indices], n_grams)
        hashes = self._hasher.hashes(
            self._characters[starts], self._characters[starts + length]
        )
        return hashes, np.repeat(indices, n_grams)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A sparse feature-by-language matrix, built by :func:`fit_language_identifier`.

    Each entry is a gain: the feature's log10 frequency in a language minus the unseen baseline.
    """

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    entry_offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, text: str = "text") -> Column:
        """Return a struct of ``lang`` and ``score``, its probability among the trained languages.

        Ties go to the language that sorts first. Null texts and texts without letters get ``und``
        with score 0, as do all texts if the model is empty.
        """
        return_type = "STRUCT<lang STRING, score DOUBLE>"
        return apply_text_udf(self._predict, return_type, text, _SCORING_BYTES)

    def _predict(self, texts: pa.Array) -> pa.Array:
        words, n_words = split_words(letters_only(texts))
        words = words.dictionary_encode()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and len(words):
            nonempty = np.flatnonzero(n_words)
            starts = sizes_to_offsets(n_words)[nonempty]
            word_ids = words.indices.to_numpy()
            gains = self._word_gains(words.dictionary)
            sums = np.array(
                [np.add.reduceat(row.take(word_ids), starts) for row in gains]
            )
            labels[nonempty] = np.array(self.languages, object)[sums.argmax(axis=0)]
            scores[nonempty] = 1 / (10 ** (sums - sums.max(axis=0))).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels), pa.array(scores)], ["lang", "score"]
        )

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        hasher = _NgramHasher(words)
        gains = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for length in (_WORD, *range(self.longest_ngram, 0, -1)):
            hashes, word_ids = hasher.features(unmatched, length)
            found, feature_ids = lookup_sorted(self.features, hashes)
            n_known = np.bincount(word_ids[found], minlength=len(words))
            n_entries = (
                self.entry_offsets[feature_ids + 1] - self.entry_offsets[feature_ids]
            )
            entries = concat_ranges(self.entry_offsets[feature_ids], n_entries)
            word_ids = np.repeat(word_ids[found], n_entries)
            flat_idx = self.entry_languages[entries] * np.int64(len(words)) + word_ids
            np.add.at(
                gains.reshape(-1),
                flat_idx,
                self.entry_gains[entries] / n_known[word_ids],
            )
            unmatched = unmatched[n_known[unmatched] == 0]
        return gains


def fit_language_identifier(
    docs: DataFrame,
    longest_ngram: int = 4,
    max_entries: int = 2_000_000,
    unseen_log10: float = -7.0,
) -> LanguageIdentifier:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    Frequencies are exact over these rows. The model is broadcast, so it is capped at
    ``max_entries``, split evenly across languages and n-gram lengths and filled with the most
    frequent features. Rarer words back off to their n-grams.
    """
    labelled = docs.dropna(subset=["lang", "text"]).selectExpr(
        "CAST(lang AS STRING) AS lang", "make_valid_utf8(text) AS text"
    )
    words = count_words(labelled, ["lang"], letters_only).withColumnRenamed(
        "word", "text"
    )
    schema = "lang STRING, length INT, feature BIGINT, n BIGINT"
    features = map_texts(words, partial(_count_features, longest_ngram), schema)
    with releasing_shuffles(docs.sparkSession):
        counts = materialize(
            aggregate(features, ["lang", "length", "feature"], n="sum(n)")
        )
    n_languages = counts.select("lang").distinct().count()
    pruned = _top_features(
        counts, max_entries // max(1, n_languages * (longest_ngram + 1))
    )
    entries = pruned.selectExpr(
        "feature", "lang", f"log10(n / total) - ({unseen_log10}) AS gain"
    )
    return _build_identifier(entries.where("gain > 0").toArrow(), longest_ngram)


def _count_features(longest_ngram: int, words: pa.RecordBatch):
    hasher = _NgramHasher(words["text"])
    languages = words["lang"].dictionary_encode()
    tables = []
    for length in range(longest_ngram + 1):
        hashes, rows = hasher.features(np.arange(len(words)), length)
        columns = (
            languages.take(rows),
            np.full(len(rows), length),
            hashes.view(np.int64),
        )
        tables.append(
            pa.table([*columns, words["n"].take(rows)], ["lang", "length", "hash", "n"])
        )
    groups = pa.concat_tables(tables).group_by(
        ["lang", "length", "hash"], use_threads=False
    )
    return groups.aggregate([("n", "sum")]).columns


def _top_features(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` top features per language and length, with the unpruned ``total``.

    The cutoff comes from a histogram of the counts, which avoids sorting the features.
    """
    keys = ["lang", "length"]
    histogram = with_columns(
        aggregate(counts, [*keys, "n"], n_features="count(*)"),
        rank="sum(n_features) OVER (PARTITION BY lang, length ORDER BY n DESC)",
    )
    cutoffs = aggregate(
        histogram,
        keys,
        least_n=f"min(IF(rank <= {limit}, n, NULL))",
        total="sum(n * n_features)",
        _rows="sum(n_features)",
    )
    return (
        LookupTable(cutoffs, keys)
        .attach(counts, spread_by="feature")
        .where("n >= least_n")
    )


def _build_identifier(entries: pa.Table, longest_ngram: int) -> LanguageIdentifier:
    languages = entries["lang"].unique().sort()
    hashes = entries["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    features, n_entries = np.unique(hashes, return_counts=True)
    return LanguageIdentifier(
        languages.to_pylist(),
        longest_ngram,
        features,
        sizes_to_offsets(n_entries),
        pc.index_in(entries["lang"], languages).to_numpy()[order],
        entries["gain"].to_numpy().astype(np.float32)[order],
    )
