"""Word tokenisation, hashing and counting.

A word is a sequence of bytes delimited by ASCII whitespace. Only ASCII letters are lowercased.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanloom.llm.arrays import (
    RangeHasher,
    find_equal_runs,
    sizes_to_offsets,
    parent_indices,
)
from loanloom.llm.batches import (
    batch_builder,
    binary_array,
    byte_view,
    map_texts,
    slice_batches,
    iter_slices,
)
from loanloom.operators.frames import aggregate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches everything except letters, single spaces and combining marks that follow a letter.
_NOT_LETTERS = r"[^\pL\pM ]\PL*|(?:^| )\pM+"
_COUNTING_BYTES = 8 << 20
_MERGING_BYTES = 1 << 20
_N_BUCKETS = 4096
# A slice is smaller than 4 GB, so its word counts fit in uint32.
_SLICE_COUNT_DTYPE = "<u4"

KEY_BYTES = 16
# Key byte masks, indexed by word length. The last row is for words longer than KEY_BYTES.
_KEY_MASKS = np.pad(np.tri(KEY_BYTES, dtype=np.uint8) * 255, [(1, 1), (0, 0)])


class WordSpans:
    """Byte offsets of each word in ``data``, and the word count per text."""

    def __init__(self, texts: pa.Array):
        # Pad each text with spaces on both sides to delimit words and keep key reads in bounds.
        empty, padding = (
            pa.scalar(b" " * n, pa.large_binary()) for n in (0, KEY_BYTES)
        )
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()), empty, padding
        )
        self.data, offsets = byte_view(pc.ascii_lower(padded.view(pa.large_string())))
        in_word = (self.data != ord(" ")) & (self.data - ord("\t") >= 5)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._edges += 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.n_words = np.diff(self._edges.searchsorted(offsets)) // 2

    def words(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges[1:]), buffers
        )
        return words_and_gaps.take(2 * indices)

    def keys(self) -> np.ndarray:
        """Pack each word into two uint64 values, or zeros if it exceeds :data:`KEY_BYTES` bytes."""
        n_windows = max(len(self.data) - KEY_BYTES + 1, 0)
        windows = np.ndarray(n_windows, f"V{KEY_BYTES}", self.data, strides=(1,))
        keys = windows[self.starts].view(np.uint8).reshape(-1, KEY_BYTES)
        # Words can contain NUL bytes but not spaces, so swap them to keep zero padding unambiguous.
        keys ^= ord(" ")
        keys &= _KEY_MASKS.take(self.ends - self.starts, axis=0, mode="clip")
        return keys.view(np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count per text."""
    spans = WordSpans(texts)
    return spans.words(np.arange(len(spans.starts))), spans.n_words


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise like :func:`split_words`, but return a 64-bit hash for each word."""
    spans = WordSpans(texts)
    return RangeHasher(spans.data).hashes(spans.starts, spans.ends), spans.n_words


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase valid UTF-8 texts and replace everything except Unicode letters with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NOT_LETTERS, " ")


def count_words(
    texts: DataFrame,
    group_cols: Sequence[str] = (),
    preprocess: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> DataFrame:
    """Count words per group, returning ``group_cols``, the binary ``word`` and its count ``n``.

    ``text`` must not be null. Each slice is aggregated map-side, so frequent words do not become
    hot keys in the shuffle.
    """

    def count_batch(batch):
        words, n_words = split_words(preprocess(batch["text"]))
        keys = {
            name: batch[name].dictionary_encode().take(parent_indices(n_words))
            for name in group_cols
        }
        # Arrow's group-by is three times as fast with 32-bit offsets as with 64-bit offsets.
        keys["word"] = words.cast(pa.binary())
        groups = pa.table(keys).group_by(list(keys), use_threads=False)
        return groups.aggregate([([], "count_all")]).columns

    fields = [f"{name} {dict(texts.dtypes)[name]}" for name in group_cols] + [
        "word BINARY",
        "n BIGINT",
    ]
    partial_counts = map_texts(texts, count_batch, ", ".join(fields), _COUNTING_BYTES)
    return aggregate(partial_counts, [*group_cols, "word"], n="sum(n)")


def map_word_counts(
    texts: DataFrame, kernel: Callable[[pa.Array, pa.Array], Sequence], schema: str
) -> DataFrame:
    """Apply a kernel to batches of the distinct words in ``text`` and their total counts.

    Scales to vocabularies of millions of words. Each slice's counts are shuffled as one row per
    hash bucket rather than per word, and a task holds only the totals for one bucket and one slice.
    """
    build_batch = batch_builder(schema)
    packed_df = map_texts(
        texts, _pack_word_counts, "bucket INT, text BINARY, n BINARY", _COUNTING_BYTES
    )
    partitioned_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        lambda batches: (
            build_batch(kernel(*totals)) for totals in _merge_word_counts(batches)
        ),
        schema,
    )


def _pack_word_counts(batch: pa.RecordBatch) -> Sequence:
    """Pack each hash bucket's distinct words (space-separated) and their counts into one row."""
    texts = batch["text"]
    words = [
        split_words(texts[row_slice])[0].cast(pa.binary())
        for row_slice in iter_slices(texts)
    ]
    groups = pa.table(dict(word=pa.chunked_array(words))).group_by(
        "word", use_threads=False
    )
    words, counts = (
        c.combine_chunks() for c in groups.aggregate([([], "count_all")]).columns
    )
    data, offsets = byte_view(words)
    buckets = (RangeHasher(data).hashes(offsets[:-1], offsets[1:]) % _N_BUCKETS).astype(
        np.uint16
    )
    order = buckets.argsort(kind="stable")
    starts, sizes = find_equal_runs(buckets[order])
    packed_words = pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), words.take(order)), b" "
    )
    counts = counts.to_numpy()[order].astype(_SLICE_COUNT_DTYPE)
    return (
        buckets[order[starts]],
        packed_words,
        binary_array(counts, sizes * counts.itemsize),
    )


def _merge_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield distinct words and their totals from bucket-sorted :func:`_pack_word_counts` output."""
    schema = pa.schema(dict(word=pa.binary(), n=pa.int64(), bucket=pa.int32()))
    pending = schema.empty_table()
    for batch in slice_batches(batches, _MERGING_BYTES):
        (words, n_words), buckets = (
            split_words(batch["text"]),
            batch["bucket"].to_numpy(),
        )
        counts = byte_view(batch["n"])[0].view(_SLICE_COUNT_DTYPE).astype(np.int64)
        batch_counts = pa.table([words, counts, buckets.repeat(n_words)], schema=schema)
        groups = pa.concat_tables([pending, batch_counts]).group_by(
            "word", use_threads=False
        )
        totals = groups.aggregate([("n", "sum"), ("bucket", "max")]).rename_columns(
            schema.names
        )
        # Buffer the last bucket, since it may continue in the next slice.
        in_last_bucket = totals["bucket"].to_numpy() == buckets[-1]
        pending = totals.filter(in_last_bucket)
        yield from _words_and_counts(totals.filter(~in_last_bucket))
    yield from _words_and_counts(pending)


def _words_and_counts(totals: pa.Table) -> Iterator[list[pa.Array]]:
    if len(totals):
        yield [totals[name].combine_chunks() for name in ("word", "n")]
