"""Find near-duplicate embeddings with an exact, tiled similarity join along the principal axes.

Identical vectors are deduplicated into one node. Each label's nodes are range-sorted along the
first axis and split into blocks, and two blocks are compared only if they are close enough on that
axis. Each tile of pairs accumulates partial dot products, starting with the leading axes. The
remaining axes contribute at most the product of the suffix norms, so a vector is pruned once none
of its pairs can reach the threshold. The remaining candidates are verified on the original vectors.

There are no false negatives, whichever axes are used. The trade-off is that vectors with no
dominant direction still take time quadratic in the number of vectors per label.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.functions.sql import literal
from loanloom.llm.batches import map_groups
from loanloom.llm.rows import assign_component_ids
from loanloom.llm.vectors import (
    is_valid_embedding,
    to_scaled_matrix,
    row_norms,
    principal_axes,
    sample_unit_vectors,
    infer_dimension,
)
from loanloom.operators.components import connected_components
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.ordered import ordered_table, running_sum
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

_TILE_ROWS = 512
# Tolerance for the pruning bounds, far larger than their floating-point rounding error.
_MARGIN = 1e-9
_KEY = ["vector_hash", "vector_check"]


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    block_rows: int = 4096,
    sample_rows: int = 10_000,
) -> DataFrame:
    """Cluster similar embeddings, returning vec_id, n_links, component_id and kept for each row.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``
    values is at least ``threshold``; duplicate rows are linked like any others. ``component_id`` is
    the smallest id in the connected component. A row has no links if its label is null or its
    vector is null, zero, non-finite or not of the inferred dimension. A row with a null id is kept
    only if all ids in its component are null. The principal axes are estimated from at most
    ``sample_rows`` vectors.
    """
    dimension = infer_dimension(embeddings)
    hashed_df = embeddings.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF(label IS NOT NULL AND {is_valid_embedding(dimension)}, xxhash64(label, embedding), NULL) "
        "AS vector_hash",
        "xxhash64(embedding, label) AS vector_check",
    )
    valid_df = hashed_df.where("vector_hash IS NOT NULL")
    _, axes = principal_axes(sample_unit_vectors(valid_df, dimension, sample_rows))
    nodes = _sort_by_projection(valid_df, axes[:, 0], block_rows)
    candidates = nodes.join(
        _candidate_block_pairs(nodes, threshold), ["label", "block"]
    )
    links = materialize(
        map_groups(
            candidates.select(
                "label", "low", "high", "block", "node", "_rows", "embedding"
            ),
            ["label", "low", "high"],
            _BlockComparator(axes, threshold).link_blocks,
            "node BIGINT, root BIGINT, n_links BIGINT",
        )
    )
    degrees = aggregate(links, ["node"], n_links="sum(n_links)")
    node_stats = nodes.join(degrees, "node", "left").selectExpr(
        *_KEY,
        "node",
        "first_id",
        "_rows",
        "coalesce(n_links, 0) + _rows - 1 AS n_links",
    )
    node_components = assign_component_ids(
        node_stats, connected_components(links.select("node", "root"))
    )
    return (
        LookupTable(node_components, _KEY)
        .attach(hashed_df.select("vec_id", *_KEY), spread_by="vec_id")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "CAST(coalesce(component_id, vec_id) AS BIGINT) AS component_id",
            "vec_id <=> coalesce(component_id, vec_id) AS kept",
        )
    )


def _sort_by_projection(
    valid_df: DataFrame, axis: np.ndarray, block_rows: int
) -> DataFrame:
    """Deduplicate vectors and number them by label, then by ``lead``, their axis projection."""
    distinct_df = aggregate(
        valid_df,
        ["label", "embedding", *_KEY],
        first_id="min(vec_id)",
        _rows="count(*)",
    )
    sum_template = "aggregate({}, 0D, (total, x) -> total + x)"
    dot_product = sum_template.format(
        f"zip_with(scaled, {literal(axis.tolist())}, (x, y) -> x * y)"
    )
    projected_df = (
        distinct_df.selectExpr(
            "*", "greatest(array_max(embedding), -array_min(embedding)) AS peak"
        )
        .selectExpr("*", "transform(embedding, x -> x / peak) AS scaled")
        .selectExpr(
            "*",
            f"{dot_product} / sqrt({sum_template.format('transform(scaled, x -> x * x)')}) AS lead",
        )
        .drop("peak", "scaled")
    )
    numbered_df = (
        ordered_table(projected_df, ["label", "lead", *_KEY])
        .add(node=running_sum("1"))
        .rows()
    )
    return materialize(with_columns(numbered_df, block=f"node DIV {block_rows}"))


def _candidate_block_pairs(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each label's candidate block pairs (``low``, ``high``), one row per member block."""
    max_distance = math.sqrt(max(2 - 2 * threshold, 0) + _MARGIN)
    band_width = max(max_distance, 0.01)
    blocks = materialize(
        aggregate(nodes, ["label", "block"], first="min(lead)", last="max(lead)")
    )
    low_blocks = blocks.selectExpr(
        "label",
        "block AS low",
        "last",
        f"explode(sequence(floor(first / {band_width}D), floor(last / {band_width}D) + 1)) AS band",
    )
    high_blocks = blocks.selectExpr(
        "label", "block AS high", "first", f"floor(first / {band_width}D) AS band"
    )
    return (
        low_blocks.join(high_blocks, ["label", "band"])
        .where(f"low <= high AND first - last <= {max_distance}D")
        .selectExpr(
            "label", "low", "high", "explode(array_distinct(array(low, high))) AS block"
        )
    )


@dataclass(frozen=True)
class _BlockComparator:
    axes: np.ndarray
    threshold: float

    def link_blocks(self, batch: pa.RecordBatch):
        """Find links within one block or between two.

        Return each linked node, its union-find root and the number of rows it links to.
        """
        batch = batch.sort_by("node")
        nodes = batch["node"].to_numpy()
        row_counts = batch["_rows"].to_numpy()
        n_low = int(np.sum(batch["block"].to_numpy() == batch["low"][0].as_py()))
        vectors = to_scaled_matrix(batch["embedding"], len(self.axes))
        norms = row_norms(vectors)
        rotated = (vectors / norms[:, None]) @ self.axes
        suffix_norms = np.sqrt(np.cumsum(rotated[:, ::-1] ** 2, axis=1))[:, ::-1]

        n_links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for a, b in _iter_tiles(n_low, len(batch)):
            a, b = self._survivors(rotated, suffix_norms, a, b)
            similarities = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
            linked = (similarities >= self.threshold) & (a[:, None] < b)
            n_links[a] += linked @ row_counts[b]
            n_links[b] += row_counts[a] @ linked
            idx_a, idx_b = np.nonzero(linked)
            roots = _union_roots(roots, a[idx_a], b[idx_b])
        linked = np.flatnonzero(n_links)
        return nodes[linked], nodes[roots[linked]], n_links[linked]

    def _survivors(self, rotated, suffix_norms, a: np.ndarray, b: np.ndarray):
        """Prune a tile to the rows and columns in which some pair may still reach the threshold."""
        dot_products = np.zeros((len(a), len(b)))
        start = 0
        for stop in sorted({len(self.axes) // divisor for divisor in (4, 2)} - {0}):
            dot_products += rotated[a, start:stop] @ rotated[b, start:stop].T
            upper_bounds = dot_products + np.outer(
                suffix_norms[a, stop], suffix_norms[b, stop]
            )
            is_candidate = (upper_bounds >= self.threshold - _MARGIN) & (a[:, None] < b)
            mask_a = is_candidate.any(axis=1)
            mask_b = is_candidate.any(axis=0)
            a = a[mask_a]
            b = b[mask_b]
            dot_products = dot_products[mask_a][:, mask_b]
            start = stop
            if not len(a):
                break
        return a, b


def _iter_tiles(n_low: int, n_rows: int):
    """Yield row indices for each tile between two blocks, or in the upper triangle of one block."""
    for row_start in range(0, n_low, _TILE_ROWS):
        rows = np.arange(row_start, min(row_start + _TILE_ROWS, n_low))
        for col_start in range(
            row_start if n_low == n_rows else n_low, n_rows, _TILE_ROWS
        ):
            yield rows, np.arange(col_start, min(col_start + _TILE_ROWS, n_rows))


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return the union-find root of every row."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
