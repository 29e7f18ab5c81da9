"""Document scoring with a self-attention model and a unigram baseline.

Words are counted over all training texts. Counts and subword ids of frequent words are broadcast
in a size-limited lexicon; counts of the remaining words are looked up with a join.
Training is data-parallel: each task runs gradient steps on its partition, and Spark averages the
replicas after each of a few phases. Together the phases cover every training token once.
"""

from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from loanloom.functions.sql import identifier_list
from loanloom.llm.arrays import sizes_to_offsets, parent_indices
from loanloom.llm.attention import AttentionModel, ModelConfig
from loanloom.llm.batches import (
    batch_builder,
    binary_array,
    broadcast,
    byte_view,
    map_texts,
    slice_batches,
    iter_slices,
)
from loanloom.llm.rows import TEXT_BYTES, releasing_shuffles
from loanloom.llm.subwords import SubwordTokenizer
from loanloom.llm.words import WordSpans, map_word_counts
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

_SLICE_BYTES = 4 << 20
_MAX_LEXICON_WORD_LENGTH = 48
# A rare word can only be a hot key if it occurs more than this many times in some slice.
_CROWDED_REPEATS = 8
_SLOTS_PER_WORD = 4
# Odd multipliers with well-mixed bits, one for each half of a word's key.
_KEY_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# Spark sorts numbers much faster than bytes, so join on a hash and compare the words afterwards.
_WORD_KEY = "xxhash64(word)"
# Phase boundaries in sixteenths of the data. Replicas diverge fastest early in training.
_PHASE_BOUNDS = (0, 1, 4, 16)


def _encode_packed_ids(tokenizer: SubwordTokenizer, words: pa.Array) -> pa.Array:
    ids, n_ids = tokenizer.encode_words(np.asarray(words).tolist())
    return binary_array(ids, n_ids * ids.itemsize)


def _unpack_ids(
    tokenizer: SubwordTokenizer, packed: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(packed)
    return data.view(tokenizer.dtype), offsets // tokenizer.dtype.itemsize


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash each key to a slot index below ``n_slots``, which must be a power of two."""
    hashes = keys[:, 0] * _KEY_FACTORS[0]
    hashes += keys[:, 1] * _KEY_FACTORS[1]
    hashes >>= 65 - n_slots.bit_length()
    return hashes.view(np.int64)


@dataclass(frozen=True)
class _TokenizedTexts:
    """Texts encoded as word ids. Lexicon ids come first, then those of distinct ``rare`` words."""

    n_words: np.ndarray
    numbers: np.ndarray
    rare: pa.Array


@dataclass(frozen=True)
class _Lexicon:
    """The frequent words, with their counts and packed subword ids.

    Words stored in the ``slots`` hash table come first and are matched by their ``keys``. The
    overflow words in ``others`` follow: they are too long for a key or collide with a more
    frequent word. ``log_counts`` holds log10(count + 0.5), plus a trailing zero for all rare words.
    """

    subwords: SubwordTokenizer
    slots: np.ndarray
    keys: np.ndarray
    others: pa.Array
    log_counts: np.ndarray
    ids: pa.Array

    def read(self, texts: pa.Array) -> _TokenizedTexts:
        """Tokenize texts into word ids, in chunks that fit in the CPU cache."""
        chunks = [self._look_up(texts[text_slice]) for text_slice in iter_slices(texts)]
        n_words, word_ids, misses = zip(*chunks)
        word_ids = np.concatenate(word_ids, dtype=np.intp)
        n_overflow = len(self.others)
        rest = pa.concat_arrays([self.others, *misses]).dictionary_encode()
        word_ids[word_ids < 0] = rest.indices.to_numpy()[n_overflow:] + (
            len(self.ids) - n_overflow
        )
        return _TokenizedTexts(
            np.concatenate(n_words), word_ids, rest.dictionary[n_overflow:]
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return word counts per text, word ids (-1 on a hash table miss) and the missed words."""
        spans = WordSpans(texts)
        keys = spans.keys()
        word_ids = self.slots.take(_hash_to_slots(keys, len(self.slots)))
        mismatch = self.keys.take(word_ids, axis=0) != keys
        misses = np.flatnonzero(mismatch[:, 0] | mismatch[:, 1])
        word_ids[misses] = -1
        return spans.n_words, word_ids, spans.words(misses)

    def encode(self, texts: _TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subword ids and the subword count per text."""
        packed_ids = pa.concat_arrays(
            [self.ids, _encode_packed_ids(self.subwords, texts.rare)]
        )
        ids, offsets = _unpack_ids(self.subwords, packed_ids.take(texts.numbers))
        return ids, np.diff(offsets[sizes_to_offsets(texts.n_words)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its training word counts; see :func:`fit_language_model`."""

    network: AttentionModel
    lexicon: Broadcast[_Lexicon]
    rare_words: LookupTable
    n_texts: int
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score each document with the network and the unigram baseline.

        Returns the ``keep`` columns, n_tokens, n_known, train_tokens, base_score, score and
        n_subwords. ``score`` is the network's log10 probability of the text's full subword
        sequence. ``base_score`` is the unigram log10 probability of its tokens with add-0.5
        smoothing. Tokens are the words plus an end-of-text token, which is the only token of a
        null or empty text. Duplicate rows get the same scores.
        """
        texts = docs.selectExpr(
            f"struct({identifier_list(keep)}) AS kept", f"{TEXT_BYTES} AS text"
        )
        schema = (
            f"kept {texts.schema['kept'].dataType.simpleString()}, n_words BIGINT, "
            "frequent_sum DOUBLE, rare ARRAY<BINARY>, crowded ARRAY<BINARY>, n_rare BIGINT, "
            "n_subwords BIGINT, score DOUBLE"
        )
        normalizer = self.n_tokens + (self.n_distinct + 1) / 2
        network = broadcast(docs.sparkSession, self.network)
        score_batch = partial(_score_texts, self.lexicon, network, normalizer)
        scored = map_texts(texts, score_batch, schema, _SLICE_BYTES)
        scored = materialize(with_columns(scored, row="monotonically_increasing_id()"))
        rare, hot_candidates = (
            with_columns(
                scored.selectExpr("row", f"explode({column}) AS word"), key=_WORD_KEY
            )
            for column in ("rare", "crowded")
        )
        rare_stats = aggregate(
            self.rare_words.attach(rare, "row", "inner", hot_candidates),
            ["row"],
            found_sum=f"sum(log10((n + 0.5D) / {normalizer}D)) FILTER (WHERE word = counted)",
            n_found="count_if(word = counted)",
        )
        n_unseen_sql = "(n_rare - coalesce(n_found, 0))"
        rare_score_sql = (
            f"coalesce(found_sum, 0) + {n_unseen_sql} * log10(0.5D / {normalizer}D)"
        )
        end_score_sql = f"log10({self.n_texts + 0.5}D / {normalizer}D)"
        return scored.join(rare_stats, "row", "left").selectExpr(
            "kept.*",
            "n_words + 1 AS n_tokens",
            f"n_words + {min(self.n_texts, 1)} - {n_unseen_sql} AS n_known",
            f"{self.n_tokens}L AS train_tokens",
            f"frequent_sum + {rare_score_sql} + {end_score_sql} AS base_score",
            "score",
            "n_subwords",
        )


def fit_language_model(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    lexicon_words: int = 500_000,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row.

    Null texts are treated as empty, and an empty DataFrame is valid input. ``lexicon_words`` limits
    the broadcast size without affecting results. As with any data-parallel training, the weights
    depend slightly on how the rows are partitioned.
    """
    texts = docs.selectExpr(f"{TEXT_BYTES} AS text")
    with releasing_shuffles(docs.sparkSession):
        words = _encode_words(texts, tokenizer)
    n_texts = texts.count()
    n_words, n_distinct = words.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    is_frequent = _frequent_word_condition(words, lexicon_words)
    lexicon = broadcast(
        docs.sparkSession, _build_lexicon(words.where(is_frequent).toArrow(), tokenizer)
    )

    network = AttentionModel(
        np.append(_count_subwords(words, tokenizer), n_texts), config
    )
    for epoch in range(epochs):
        bucket = expr(f"pmod(hash({epoch}, text), {_PHASE_BOUNDS[-1]})")
        for start, stop in pairwise(_PHASE_BOUNDS):
            _train(texts.where(bucket.isin(*range(start, stop))), lexicon, network)
    rare = words.where(f"NOT ({is_frequent})")
    rare_words = LookupTable(
        rare.selectExpr(f"{_WORD_KEY} AS key", "word AS counted", "n"), ["key"]
    )
    return LanguageModel(
        network,
        lexicon,
        rare_words,
        n_texts,
        n_words + n_texts,
        n_distinct + min(n_texts, 1),
    )


def _encode_words(texts: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    broadcast_tokenizer = broadcast(texts.sparkSession, tokenizer)

    def encode(words, counts):
        return words, counts, _encode_packed_ids(broadcast_tokenizer.value, words)

    return materialize(
        map_word_counts(texts, encode, "word BINARY, n BIGINT, ids BINARY")
    )


def _frequent_word_condition(words: DataFrame, limit: int) -> str:
    """Build a SQL predicate matching up to ``limit`` of the most frequent words, if short enough."""
    histogram = (
        aggregate(words, ["n"], n_words="count(*)").orderBy(desc("n")).limit(limit)
    )
    counts, n_words = (column.to_numpy() for column in histogram.toArrow().columns)
    min_count = counts[np.cumsum(n_words) <= limit].min(initial=np.iinfo(np.int64).max)
    return f"n >= {min_count} AND length(word) <= {_MAX_LEXICON_WORD_LENGTH}"


def _build_lexicon(frequent: pa.Table, tokenizer: SubwordTokenizer) -> _Lexicon:
    frequent = frequent.sort_by([("n", "descending")])
    words, ids = (
        frequent[c].combine_chunks().cast(pa.large_binary()) for c in ("word", "ids")
    )
    keys = WordSpans(words).keys()
    n_slots = _SLOTS_PER_WORD << len(words).bit_length()
    short = np.flatnonzero(keys[:, 0])
    indexed = np.sort(
        short[np.unique(_hash_to_slots(keys[short], n_slots), return_index=True)[1]]
    )
    overflow = np.delete(np.arange(len(words)), indexed)
    # Empty slots point to a sentinel key that matches no word.
    slots = np.full(n_slots, len(indexed), np.int32)
    slots[_hash_to_slots(keys[indexed], n_slots)] = np.arange(len(indexed))
    keys = np.vstack([keys[indexed], np.array([0, 1], np.uint64)])
    order = np.concatenate([indexed, overflow])
    log_counts = np.append(np.log10(frequent["n"].to_numpy()[order] + 0.5), 0)
    return _Lexicon(
        tokenizer, slots, keys, words.take(overflow), log_counts, ids.take(order)
    )


def _count_subwords(words: DataFrame, tokenizer: SubwordTokenizer) -> np.ndarray:
    def count(batch):
        ids, offsets = _unpack_ids(tokenizer, batch["text"])
        counts = np.bincount(ids, np.repeat(batch["n"].to_numpy(), np.diff(offsets)))
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_texts(
        words.selectExpr("ids AS text", "n"), count, "id INT, n DOUBLE"
    )
    totals = aggregate(partial_counts, ["id"], n="sum(n)").toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), tokenizer.end)


def _train(
    texts: DataFrame, shared: Broadcast[_Lexicon], network: AttentionModel
) -> None:
    """Train one replica per partition and apply the averaged updates to ``network`` in place.

    Each weight row is averaged over the replicas that updated it, weighted by their token counts.
    """
    delta_cols = [f"change_{column}" for column in range(network.shape.width + 1)]
    schema = ", ".join(
        ["row INT", "n BIGINT", *(f"{name} FLOAT" for name in delta_cols)]
    )
    build_batch = batch_builder(schema)

    def train_replica(batches):
        lexicon = shared.value
        replica = deepcopy(network)
        n_tokens = 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens, sizes = lexicon.encode(lexicon.read(batch["text"]))
            replica.learn(tokens, sizes)
            n_tokens += len(tokens) + len(sizes)
        rows = np.flatnonzero(replica.squares != network.squares)
        weight_deltas = (replica.weights[rows] - network.weights[rows]).T
        square_deltas = (replica.squares - network.squares)[rows]
        yield build_batch(
            [rows, np.full(len(rows), n_tokens), *weight_deltas, square_deltas]
        )

    mean_exprs = {name: f"sum(double({name}) * n) / sum(n)" for name in delta_cols}
    updates = aggregate(
        texts.mapInArrow(train_replica, schema), ["row"], **mean_exprs
    ).toArrow()
    rows, *weight_deltas, square_deltas = (
        column.to_numpy() for column in updates.columns
    )
    network.weights[rows] += np.transpose(weight_deltas)
    network.squares[rows] += square_deltas


def _score_texts(
    shared: Broadcast[_Lexicon],
    network: Broadcast[AttentionModel],
    whole: float,
    batch: pa.RecordBatch,
):
    lexicon = shared.value
    texts = lexicon.read(batch["text"])
    rare_positions = np.flatnonzero(texts.numbers >= len(lexicon.ids))
    rare_ids = texts.numbers[rare_positions] - len(lexicon.ids)
    rare_offsets = rare_positions.searchsorted(sizes_to_offsets(texts.n_words))
    n_rare = np.diff(rare_offsets)
    hot_positions = np.flatnonzero(np.bincount(rare_ids)[rare_ids] > _CROWDED_REPEATS)
    hot_offsets = hot_positions.searchsorted(rare_offsets)
    log_counts = lexicon.log_counts.take(texts.numbers, mode="clip")
    log_sums = np.bincount(parent_indices(texts.n_words), log_counts, len(batch))
    tokens, sizes = lexicon.encode(texts)
    return (
        batch["kept"],
        texts.n_words,
        log_sums - (texts.n_words - n_rare) * np.log10(whole),
        pa.ListArray.from_arrays(rare_offsets, texts.rare.take(rare_ids)),
        pa.ListArray.from_arrays(hot_offsets, texts.rare.take(rare_ids[hot_positions])),
        n_rare,
        sizes + 1,
        network.value.log10_probabilities(tokens, sizes),
    )
