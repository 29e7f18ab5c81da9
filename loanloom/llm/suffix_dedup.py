"""Exact substring deduplication with sharded suffix arrays.

A window is a substring of ``window`` bytes. Its anchor is its minimizer: the substring of a fixed,
shorter length with the smallest hash, so equal windows have equal anchors. Consecutive windows
usually share an anchor and are shuffled together as one piece of text.

1. Shuffle only the anchors. A window whose anchor occurs once is unique.
2. Shuffle the pieces of the remaining windows by anchor, deduplicated and weighted by their count.
   If too many distinct pieces share an anchor, split them again using longer anchors. The longest
   anchor is the window itself, so every group ends up small.
3. Sort the suffixes in each block of groups. A window is unique if no other has the same rank.

Only unique windows are joined back, and each belongs to one row, so no join has a hot key. Hashes
only determine partitioning; equality is always checked on the bytes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.arrays import (
    RangeHasher,
    find_equal_runs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_true_runs,
)
from loanloom.llm.batches import binary_array, byte_view, map_groups, map_texts
from loanloom.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    TEXT_BYTES,
    select_with_row_key,
    releasing_shuffles,
)
from loanloom.llm.suffix_sort import rank_suffixes
from loanloom.operators.frames import aggregate, union_all, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

WINDOW_BYTES = 200
BLOCK_PIECES = 1024

_SLICE_BYTES = 1 << 18
_RUNS_SCHEMA = f"{ROW_KEY_SCHEMA}, start INT, stop INT"
_ANCHORS_SCHEMA = f"{_RUNS_SCHEMA}, anchor BIGINT, weight BIGINT"
_PIECES_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, start INT, weight BIGINT, anchor BIGINT, text BINARY"
)
_FIRST_LOCATION_AGGS = {name: f"first({name})" for name in [*ROW_KEY, "start"]}


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Return each row's doc_id, n_bytes, ``spans`` (start, stop) to remove and ``kept`` bytes.

    A byte is removed if it falls in a window that also occurs elsewhere, in the same text or in
    another. All occurrences are removed, so duplicate rows lose their entire text unless it is
    shorter than a window. Null text is treated as empty, and ids may be null or duplicated. Each
    task sorts about ``block_pieces`` pieces at a time.
    """
    ranges_df = _with_kept_ranges(docs.select("doc_id", "text"), window, block_pieces)
    return ranges_df.selectExpr(
        "document.doc_id",
        "CAST(length(bytes) AS BIGINT) AS n_bytes",
        f"{_complement_ranges('kept.start', 'kept.stop', 'length(bytes)')} AS spans",
        f"CAST({_concat_kept_ranges('r.start', 'r.stop')} AS BINARY) AS kept",
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    A multi-byte character that partially overlaps a span is removed entirely. Null text stays null.
    """

    def align_to_char(offset: str, step: int) -> str:
        is_first_byte = "substring(bytes, i + 1, 1) NOT BETWEEN X'80' AND X'BF'"
        candidates = f"sequence({offset}, greatest({offset} + {3 * step}, 0))"
        return f"coalesce(get(filter({candidates}, i -> {is_first_byte}), 0), {offset})"

    text_sql = _concat_kept_ranges(
        align_to_char("r.start", 1), align_to_char("r.stop", -1)
    )
    deduped_df = with_columns(
        _with_kept_ranges(docs, window, block_pieces),
        cut=f"nvl2(document.text, {text_sql}, NULL)",
    )
    return deduped_df.select(
        deduped_df.document.withField("text", deduped_df.cut).alias("d")
    ).select("d.*")


def _complement_ranges(starts: str, stops: str, end: str) -> str:
    """Build SQL for the complement of the sorted ranges between 0 and ``end``."""
    to_range = "(a, b) -> (a AS start, b AS stop)"
    gaps = f"zip_with(array(0) || {stops}, {starts} || array({end}), {to_range})"
    return f"filter({gaps}, gap -> gap.start < gap.stop)"


def _concat_kept_ranges(start: str, stop: str) -> str:
    """Build SQL that concatenates ``bytes[start:stop]`` of each kept range ``r`` into a string."""
    slice_sql = f"CAST(substring(bytes, {start} + 1, {stop} - {start}) AS STRING)"
    return f"array_join(transform(kept, r -> {slice_sql}), '')"


def _with_kept_ranges(docs: DataFrame, window: int, block_pieces: int) -> DataFrame:
    """Return each ``document`` struct with its text as ``bytes`` and its ``kept`` byte ranges."""
    texts = select_with_row_key(docs, f"{TEXT_BYTES} AS text").where(
        f"length(text) >= {window}"
    )
    with releasing_shuffles(docs.sparkSession):
        unique_runs = _find_unique_windows(texts, window, block_pieces)
    joined_df = _with_runs(
        select_with_row_key(docs, "struct(*) AS document"), unique_runs
    ).selectExpr("*", "CAST(coalesce(document.text, '') AS BINARY) AS bytes")
    # The duplicate window preceding a run of unique windows overlaps the start of that run.
    start = f"IF(a = 0, 0, a + {window - 1}) AS start"
    stop = f"IF(b + {window - 1} = length(bytes), length(bytes), b) AS stop"
    kept_ranges = f"filter(zip_with(starts, stops, (a, b) -> ({start}, {stop})), r -> r.start < r.stop)"
    full_range = "array((0 AS start, length(bytes) AS stop))"
    return with_columns(
        joined_df, kept=f"IF(length(bytes) < {window}, {full_range}, {kept_ranges})"
    )


def _find_unique_windows(texts: DataFrame, window: int, block_pieces: int) -> DataFrame:
    """Return the ``starts`` and ``stops`` of unique-window runs for each text that has any."""
    anchor_lengths = sorted({max(1, window // 4), window - window // 10, window})
    n_windows = f"length(text) - {window - 1}"

    segments = _extract_segments(
        texts, f"array((0 AS start, {n_windows} AS stop))", window
    )
    list_anchors = partial(_list_anchors, window, anchor_lengths[0])
    anchors = map_texts(segments, list_anchors, _ANCHORS_SCHEMA, _SLICE_BYTES)
    anchor_counts = aggregate(
        anchors,
        ["anchor"],
        weight="sum(weight)",
        stop="first(stop)",
        **_FIRST_LOCATION_AGGS,
    )
    known_unique = _merge_runs(anchor_counts.where("weight = 1"))

    candidates = _extract_segments(
        _with_runs(texts, known_unique),
        _complement_ranges("starts", "stops", n_windows),
        window,
    )
    small_groups, n_pieces = [], 1
    for anchor_length in anchor_lengths:
        raw_pieces = map_texts(
            candidates,
            partial(_cut_pieces, window, anchor_length),
            _PIECES_SCHEMA,
            _SLICE_BYTES,
        )
        pieces = materialize(
            aggregate(
                raw_pieces,
                ["anchor", "text"],
                weight="sum(weight)",
                **_FIRST_LOCATION_AGGS,
            )
        )
        n_pieces += pieces.count()
        group_sizes = aggregate(pieces, ["anchor"], _rows="count(*)", is_crowded="TRUE")
        hot_anchors = LookupTable(
            group_sizes.where(f"_rows > {block_pieces}"), ["anchor"]
        )
        if hot_anchors.is_empty or anchor_length == window:
            small_groups.append(pieces)
            break
        flagged_df = hot_anchors.attach(pieces, spread_by="text")
        small_groups.append(flagged_df.where("is_crowded IS NULL").drop("is_crowded"))
        candidates = flagged_df.where("is_crowded")

    block_sql = f"pmod(xxhash64(anchor), {math.ceil(n_pieces / block_pieces)})"
    blocks = with_columns(union_all(small_groups), block=block_sql)
    verified_runs = map_groups(
        blocks, ["block"], partial(_find_unique_in_block, window), _RUNS_SCHEMA
    )
    runs = known_unique.selectExpr(
        *ROW_KEY, "inline(arrays_zip(starts, stops)) AS (start, stop)"
    )
    return _merge_runs(runs.unionByName(verified_runs))


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Collect each text's runs, merging adjacent runs by dropping their shared boundary."""
    starts = "collect_list(start)"
    stops = "collect_list(stop)"
    return materialize(
        aggregate(
            runs.select(*ROW_KEY, "start", "stop").repartition(*ROW_KEY),
            ROW_KEY,
            starts=f"sort_array(array_except({starts}, {stops}))",
            stops=f"sort_array(array_except({stops}, {starts}))",
        )
    )


def _with_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    # A hash join builds on the few runs and streams the texts, which a sort-merge join would sort.
    df = df.join(runs.hint("shuffle_hash"), ROW_KEY, "left")
    return with_columns(
        df, starts="coalesce(starts, array())", stops="coalesce(stops, array())"
    )


def _extract_segments(texts: DataFrame, runs_sql: str, window: int) -> DataFrame:
    """Split the text of each run of windows into bounded segments with a start and weight."""
    segment_sql = f"substring(text, start + 1, least(run.stop - start, {_SLICE_BYTES}) + {window - 1})"
    return (
        texts.selectExpr(*ROW_KEY, "text", f"explode({runs_sql}) AS run")
        .selectExpr(
            "*", f"explode(sequence(run.start, run.stop - 1, {_SLICE_BYTES})) AS start"
        )
        .selectExpr(*ROW_KEY, "start", "1L AS weight", f"{segment_sql} AS text")
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
):
    """Find runs of consecutive windows that share an anchor.

    Return each run's text index, start, size, anchor hash and number of anchor positions.
    """
    hashes = RangeHasher(data).rolling(anchor_length)
    # Pack the position into the low 32 bits so that the minimum also locates the leftmost anchor.
    positions = np.arange(len(hashes), dtype=np.uint64)
    anchor_pos = _sliding_min(
        hashes >> 32 << 32 | positions, window - anchor_length + 1
    ).astype(np.uint32)

    stops = offsets[1:] - window + 1
    starts = np.union1d(find_equal_runs(anchor_pos)[0], offsets[:-1])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < stops[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    anchors = hashes[anchor_pos[starts]]

    first_idx, n_positions = find_equal_runs(text_idx, anchors)
    starts = starts[first_idx]
    text_idx = text_idx[first_idx]
    sizes = np.minimum(np.append(starts[1:], len(data)), stops[text_idx]) - starts
    return text_idx, starts, sizes, anchors[first_idx], n_positions


def _locate_in_documents(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    positions: np.ndarray,
):
    """Map byte positions in a batch of segments to row keys and document offsets."""
    starts = batch["start"].to_numpy()[text_idx] + positions - offsets[text_idx]
    return batch.select(ROW_KEY).take(text_idx).columns, starts


def _list_anchors(window: int, anchor_length: int, stretches: pa.RecordBatch):
    data, offsets = byte_view(stretches["text"])
    text_idx, positions, sizes, anchors, n_positions = _anchor_runs(
        data, offsets, window, anchor_length
    )
    key_cols, starts = _locate_in_documents(stretches, offsets, text_idx, positions)
    return *key_cols, starts, starts + sizes, anchors, n_positions


def _cut_pieces(window: int, anchor_length: int, stretches: pa.RecordBatch):
    data, offsets = byte_view(stretches["text"])
    text_idx, positions, sizes, anchors, _ = _anchor_runs(
        data, offsets, window, anchor_length
    )
    # Periodic text has the same anchor throughout, so split long runs further.
    n_parts = -(-sizes // window)
    run_idx = parent_indices(n_parts)
    part_offsets = concat_ranges(0, n_parts) * window
    positions = positions[run_idx] + part_offsets
    lengths = np.minimum(sizes[run_idx] - part_offsets, window) + window - 1
    key_cols, starts = _locate_in_documents(
        stretches, offsets, text_idx[run_idx], positions
    )
    pieces = binary_array(data[concat_ranges(positions, lengths)], lengths)
    return (
        *key_cols,
        starts,
        stretches["weight"].take(text_idx[run_idx]),
        anchors[run_idx],
        pieces,
    )


def _find_unique_in_block(window: int, pieces: pa.RecordBatch):
    data, offsets = byte_view(pieces["text"])
    n_windows = np.diff(offsets) - window + 1
    piece_idx = parent_indices(n_windows)
    suffixes = concat_ranges(offsets[:-1], n_windows)
    groups = pieces["anchor"].dictionary_encode().indices.to_numpy().astype(np.int64)
    ranks = rank_suffixes(data, suffixes, groups[piece_idx], window)
    occurrences = np.bincount(ranks, pieces["weight"].to_numpy()[piece_idx])[ranks]
    run_starts, run_stops, _ = find_true_runs(
        occurrences == 1, sizes_to_offsets(n_windows)
    )
    key_cols, starts = _locate_in_documents(
        pieces, offsets, piece_idx[run_starts], suffixes[run_starts]
    )
    return *key_cols, starts, starts + run_stops - run_starts
