"""Best-fit packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split. The chunks are hash-partitioned
into pools of bounded size, and each pool is packed with best-fit decreasing: a chunk goes into the
open sequence with the tightest fit, or else into a new sequence whose length has the lowest cost
per token. Finally, each sequence is resized to the cheapest length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from loanloom.llm.batches import binary_array, map_groups, apply_text_udf
from loanloom.llm.rows import ROW_KEY, select_with_row_key
from loanloom.llm.subwords import SubwordTokenizer
from loanloom.operators.frames import aggregate
from loanloom.operators.ordered import ordered_groups, running_sum
from loanloom.sources.scratch import materialize

_PLACEMENT_SCHEMA = (
    "row BIGINT, doc_id BIGINT, doc_offset BIGINT, n_tokens BIGINT, "
    "sequence_id BIGINT, sequence_offset BIGINT, capacity BIGINT"
)


def transformer_cost(capacity: int) -> float:
    """Estimate a sequence's training cost in tokens: fixed overhead, length and attention."""
    return 128 + capacity + capacity**2 / 24_576


@dataclass(frozen=True)
class Packer:
    """Bin packer configured with allowed sequence lengths, a cost function and chunks per pool."""

    capacities: Sequence[int] = (512, 1024, 2048, 4096)
    cost: Callable[[int], float] = transformer_cost
    pool_pieces: int = 8192

    def __post_init__(self):
        if not self.capacities or min(self.capacities) < 1:
            raise ValueError(
                "Capacities must be positive, and there must be at least one"
            )

    def best_fit(self, sizes: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
        """Pack chunks in order; return their sequence ids and offsets, and sequence capacities."""
        sequence_ids = []
        offsets = []
        used_tokens = []
        free_slots = []
        remaining_tokens = sum(sizes)
        for size in sizes:
            best_slot = bisect_left(free_slots, (size, 0))
            if best_slot < len(free_slots):
                free_space, sequence_id = free_slots.pop(best_slot)
            else:
                free_space = self._cheapest(size, remaining_tokens)
                sequence_id = len(used_tokens)
                used_tokens.append(0)
            sequence_ids.append(sequence_id)
            offsets.append(used_tokens[sequence_id])
            used_tokens[sequence_id] += size
            remaining_tokens -= size
            if free_space > size:
                insort(free_slots, (free_space - size, sequence_id))
        return (
            sequence_ids,
            offsets,
            [self._cheapest(size, size) for size in used_tokens],
        )

    def _cheapest(self, min_capacity: int, available_tokens: int) -> int:
        """Return the capacity of at least ``min_capacity`` that costs least per usable token."""
        candidates = (
            capacity for capacity in sorted(self.capacities) if capacity >= min_capacity
        )
        return min(
            candidates,
            key=lambda capacity: self.cost(capacity) / min(capacity, available_tokens),
        )

    def _pack_pool(self, pool: pa.RecordBatch):
        pool = pool.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        local_ids, offsets, capacities = map(
            np.array, self.best_fit(pool["n_tokens"].to_pylist())
        )
        global_ids = (pool["pool"][0].as_py() << 32) + local_ids
        chunks = pool.select(["row", "doc_id", "doc_offset", "n_tokens"])
        return *chunks.columns, global_ids, offsets, capacities[local_ids]


def plan_packing(
    docs: DataFrame, tokenizer: SubwordTokenizer, packer: Packer = Packer()
) -> DataFrame:
    """Assign each document chunk to a sequence, shuffling only token counts.

    Columns: doc_id, doc_offset, n_tokens, sequence_id, sequence_offset and capacity. Every row is
    packed, including those with duplicate or null ids, and gets an end token appended. Null or
    empty text yields only the end token. Ties are broken by a hash, so the plan does not depend on
    the partitioning.
    """
    n_tokens = apply_text_udf(
        lambda texts: tokenizer.encode(texts.to_pylist(), add_end=True)[1],
        "BIGINT",
        "text",
    )
    return _assign_to_sequences(
        _assign_row_ids(docs, n_tokens.alias("n_tokens")), packer
    ).drop("row")


def pack_documents(
    docs: DataFrame, tokenizer: SubwordTokenizer, packer: Packer = Packer()
) -> DataFrame:
    """Build the sequences described by :func:`plan_packing`, ready for padding and training.

    Columns: sequence_id, capacity, n_tokens, the doc_ids, doc_offsets and lengths of the chunks in
    order, and ``tokens``, the token ids serialized as ``tokenizer.dtype``.
    """
    itemsize = tokenizer.dtype.itemsize

    def encode(texts):
        ids, n_tokens = tokenizer.encode(texts.to_pylist(), add_end=True)
        return binary_array(ids, n_tokens * itemsize)

    encoded = _assign_row_ids(
        docs, apply_text_udf(encode, "BINARY", "text").alias("tokens")
    )
    token_counts = encoded.selectExpr(
        "*", f"length(tokens) DIV {itemsize} AS n_tokens"
    ).drop("tokens")
    placements = _assign_to_sequences(materialize(token_counts), packer)
    chunks = encoded.select("row", "tokens").join(
        placements.hint("shuffle_hash"), "row"
    )
    tokens_sql = f"substring(tokens, doc_offset * {itemsize} + 1, n_tokens * {itemsize}) AS tokens"
    chunk_sql = (
        f"struct(sequence_offset, doc_id, doc_offset, n_tokens, {tokens_sql}) AS piece"
    )
    sequences = aggregate(
        chunks.selectExpr("sequence_id", "capacity", chunk_sql).repartition(
            "sequence_id"
        ),
        ["sequence_id", "capacity"],
        n_tokens="sum(piece.n_tokens)",
        pieces="sort_array(collect_list(piece))",
    )
    return sequences.selectExpr(
        "* EXCEPT (pieces)",
        "pieces.doc_id AS doc_ids",
        "pieces.doc_offset AS doc_offsets",
        "pieces.n_tokens AS lengths",
        "aggregate(pieces.tokens, X'', (joined, next) -> concat(joined, next)) AS tokens",
    )


def _assign_row_ids(docs: DataFrame, value_col: Column) -> DataFrame:
    keyed_df = select_with_row_key(
        docs, "CAST(doc_id AS BIGINT)", "text", "monotonically_increasing_id() AS row"
    )
    return materialize(keyed_df.select(*ROW_KEY, "doc_id", "row", value_col))


def _assign_to_sequences(token_counts: DataFrame, packer: Packer) -> DataFrame:
    max_capacity = max(packer.capacities)
    n_chunks = token_counts.selectExpr(
        f"coalesce(sum(ceil(n_tokens / {max_capacity})), 1)"
    ).first()[0]
    # Salt duplicate rows with a copy number to spread them across pools.
    salted_df = (
        ordered_groups(token_counts, ROW_KEY, ["row"]).add(copy=running_sum("1")).rows()
    )
    chunks = salted_df.selectExpr(
        "*", f"explode(sequence(0L, n_tokens - 1, {max_capacity})) AS doc_offset"
    ).selectExpr(
        "row",
        "doc_id",
        "doc_offset",
        f"least(n_tokens - doc_offset, {max_capacity}) AS n_tokens",
        "xxhash64(id_hash, text_hash, copy, doc_offset) AS draw",
        f"pmod(draw, {math.ceil(n_chunks / packer.pool_pieces)}) AS pool",
    )
    return map_groups(chunks, ["pool"], packer._pack_pool, _PLACEMENT_SCHEMA)
