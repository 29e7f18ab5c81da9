"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

1. Collapse exact duplicates into one node.
2. Count the half keys and pair only the shared ones into LSH table keys.
3. Pick the most representative node of each bucket as its pivot. Buckets with the same pivot form
   a cell, so a pair that collides in many tables is compared in only a few cells.
4. Verify each cell in blocks of bounded size, replicating the pivot to every block.
5. If a cell has multiple blocks and still spans multiple components, compare across blocks the
   nodes that could still match another component.

A candidate pair is skipped only if its nodes are already connected or cannot be similar. Pairs are
never materialized: each block returns only a spanning forest of its edges.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.arrays import find_equal_runs, sizes_to_offsets
from loanloom.llm.batches import list_array, map_groups, map_texts
from loanloom.llm.minhash import MinHash
from loanloom.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    TEXT_BYTES,
    join_documents,
    select_with_row_key,
    assign_component_ids,
    releasing_shuffles,
)
from loanloom.operators.components import connected_components, relabel_components
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

BLOCK_SHINGLES = 250_000

# Fixed per-node overhead, added to the shingle count when sizing blocks.
_NODE_LOAD = 64
_TEXT_KEY = ["text_hash", "signature"]


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group near duplicates, returning doc_id, n_shingles, component_id and kept for each row.

    ``component_id`` is the smallest id in the row's connected component. Null texts and texts
    without words never match. Matching uses only the text, regardless of duplicate ids. A row with
    a null id is kept only if every id in its group is null.
    """
    return _assign_components(docs, minhash, block_shingles).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all columns, breaking ties by hash.

    Rows without words are deduplicated only when both id and text are equal.
    """
    kept = _assign_components(docs, minhash, block_shingles).where("kept")
    canonical = aggregate(
        kept.where("n_shingles > 0"), ["component"], key="min((id_hash, text_hash))"
    )
    blank_keys = kept.where("n_shingles = 0").select(ROW_KEY).distinct()
    return join_documents(canonical.select("key.*").union(blank_keys), docs).select(
        "document.*"
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    texts = select_with_row_key(docs, "CAST(doc_id AS BIGINT)", f"{TEXT_BYTES} AS text")
    with releasing_shuffles(docs.sparkSession):
        signatures = _compute_signatures(texts, minhash)
        nodes = _distinct_texts(signatures)
        members = _cell_members(nodes, texts, block_shingles)
        components = _link_within_blocks(members, minhash, block_shingles)
        components = _link_across_blocks(members, components, minhash, block_shingles)
        labels = assign_component_ids(
            nodes.select(*_TEXT_KEY, "node", "first_id", "_rows"), components
        )
        rows = LookupTable(labels, _TEXT_KEY).attach(
            signatures.drop("halves"), spread_by="id_hash"
        )
    rows = with_columns(rows, component_id="coalesce(component_id, doc_id)")
    return with_columns(rows, kept="doc_id <=> component_id")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batch(batch):
        shingles, sizes = minhash.shingle_sets(batch["text"])
        halves = minhash.half_keys(shingles, sizes)
        key_lists = list_array(halves.ravel(), [halves.shape[1]] * len(halves))
        return *batch.select([*ROW_KEY, "doc_id"]).columns, sizes, key_lists

    schema = f"{ROW_KEY_SCHEMA}, doc_id BIGINT, n_shingles BIGINT, halves ARRAY<BIGINT>"
    return materialize(
        with_columns(map_texts(texts, hash_batch, schema), signature="xxhash64(halves)")
    )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    distinct = aggregate(
        signatures.where("n_shingles > 0"),
        [*_TEXT_KEY, "n_shingles", "halves"],
        id_hash="min(id_hash)",
        first_id="min(doc_id)",
        _rows="count(*)",
    )
    return materialize(with_columns(distinct, node="monotonically_increasing_id()"))


def _lsh_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Return node, bucket and ``rank``, which increases as more nodes share the node's half keys."""
    halves = nodes.selectExpr(
        "node", "signature & 65535 AS tie", "explode(halves) AS half"
    )
    counts = aggregate(halves, ["half"], _rows="count(*)", n_sharing="count(*)")
    shared = LookupTable(counts.where("_rows > 1"), ["half"]).attach(
        halves, "node", "inner"
    )
    halves_by_node = aggregate(
        shared,
        ["node"],
        rank="sum(n_sharing) * 65536 + max(tie)",
        lefts="collect_list(half) FILTER (WHERE half % 2 = 0)",
        rights="collect_list(half) FILTER (WHERE half % 2 <> 0)",
    )
    return (
        materialize(halves_by_node.where("size(lefts) * size(rights) > 0"))
        .selectExpr("node", "rank", "rights", "explode(lefts) AS left_half")
        .selectExpr("node", "rank", "left_half", "explode(rights) AS right_half")
        .selectExpr("node", "rank", "xxhash64(left_half, right_half) AS bucket")
    )


def _cell_members(nodes: DataFrame, texts: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per cell member: cell (the pivot node), n_blocks, node, n_shingles, text."""
    entries = _lsh_bucket_keys(nodes)
    buckets = aggregate(
        entries, ["bucket"], cell="max_by(node, rank)", _rows="count(*)"
    )
    colliding = LookupTable(buckets.where("_rows > 1"), ["bucket"]).attach(
        entries, "node", "inner"
    )
    candidates = aggregate(
        colliding.select("node", "cell").distinct(),
        ["node"],
        cells="collect_list(cell)",
    )
    candidate_keys = candidates.join(
        nodes.select("node", "n_shingles", *ROW_KEY), "node"
    )
    joined = texts.join(candidate_keys.hint("shuffle_hash"), ROW_KEY).dropDuplicates(
        ["node"]
    )
    members = materialize(
        joined.select("node", "n_shingles", "text", "cells")
    ).selectExpr("explode(cells) AS cell", "node", "n_shingles", "text")
    n_blocks = _n_blocks("TRUE", block_shingles)
    cells = aggregate(members, ["cell"], n_blocks=n_blocks, _rows="count(*)")
    large_cells = LookupTable(cells.where("n_blocks > 1"), ["cell"])
    return with_columns(
        large_cells.attach(members, "node"), n_blocks="coalesce(n_blocks, 1)"
    )


def _n_blocks(condition: str, block_shingles: int) -> str:
    load = f"sum(IF({condition}, n_shingles + {_NODE_LOAD}, 0))"
    return f"least(ceil({load} / {block_shingles}), count_if({condition}))"


def _link_within_blocks(
    members: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    blocks = "IF(node = cell, sequence(0L, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    tiles = members.selectExpr("*", f"explode({blocks}) AS block").selectExpr(
        "xxhash64(cell, block) AS tile",
        "node AS label",
        "node = cell AS leads",
        "n_shingles",
        "text",
    )
    return connected_components(_verify_candidates(tiles, minhash, block_shingles))


def _link_across_blocks(
    members: DataFrame, components: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Merge components that are connected by edges between different blocks of a cell."""
    large_cell_members = members.where("n_blocks > 1")
    if large_cell_members.isEmpty():
        return components
    labelled = large_cell_members.join(components, "node", "left").selectExpr(
        "cell", "node", "n_shingles", "text", "coalesce(component, node) AS label"
    )
    tiles = _build_cross_block_tiles(
        _filter_linkable_members(materialize(labelled), minhash), block_shingles
    )
    merged = connected_components(_verify_candidates(tiles, minhash, block_shingles))
    return materialize(relabel_components(components, merged).union(merged).distinct())


def _filter_linkable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the members that share enough shingles with other components to possibly match one.

    This resolves the common causes of oversized cells in linear time: texts that only share a
    passage, and heavily edited copies.
    """

    def list_shingles(batch):
        return (
            batch["node"],
            batch["label"],
            list_array(*minhash.shingle_sets(batch["text"])),
        )

    texts = members.select("node", "label", "text").distinct()
    sets = map_texts(
        texts, list_shingles, "node BIGINT, label BIGINT, shingles ARRAY<BIGINT>"
    )
    shingles = materialize(sets).selectExpr(
        "node", "label", "explode(shingles) AS shingle"
    )
    stats = aggregate(
        shingles, ["shingle"], bridges="min(label) < max(label)", _rows="count(*)"
    )
    shared = LookupTable(stats.where("bridges"), ["shingle"]).attach(
        shingles, "node", "inner"
    )
    cells = aggregate(
        members,
        ["cell"],
        smallest="min(n_shingles)",
        main="max(IF(node = cell, label, NULL))",
        _rows="count(*)",
    )
    can_match = f"{100 + minhash.percent} * n_bridging >= {minhash.percent} * (n_shingles + other)"
    return materialize(
        LookupTable(cells, ["cell"])
        .attach(members, "node")
        .join(aggregate(shared, ["node"], n_bridging="count(*)"), "node")
        .selectExpr(
            "*", "greatest(smallest, n_bridging) AS other", "label = main AS leads"
        )
        .where(can_match)
    )


def _build_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing each block outside the pivot's component with every block of its cell."""
    cells = aggregate(
        members,
        ["cell"],
        n_stray=_n_blocks("NOT leads", block_shingles),
        n_main=_n_blocks("leads", block_shingles),
        is_open="min(label) < max(label)",
        _rows="count(*)",
    )
    block = "IF(leads, n_stray + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_stray))"
    return (
        LookupTable(cells.where("is_open"), ["cell"])
        .attach(members, "node", "inner")
        .selectExpr("*", f"{block} AS block")
        .selectExpr(
            "*", "explode(sequence(0L, n_stray + IF(leads, 0, n_main) - 1)) AS partner"
        )
        .selectExpr(
            "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
            "label",
            "leads",
            "n_shingles",
            "text",
        )
    )


def _verify_candidates(
    tiles: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Compare texts within each tile and return edges between labels. Small tiles are bundled."""
    load = tiles.selectExpr(f"coalesce(sum(n_shingles + {_NODE_LOAD}), 1)").first()[0]
    bundled = with_columns(
        tiles, bundle=f"pmod(tile, {math.ceil(load / block_shingles)})"
    )
    return map_groups(
        bundled, ["bundle"], partial(_verify_bundle, minhash), "a BIGINT, b BIGINT"
    )


def _verify_bundle(minhash: MinHash, rows: pa.RecordBatch):
    rows = rows.sort_by([("tile", "ascending"), ("leads", "descending")])
    shingles, sizes = minhash.shingle_sets(rows["text"])
    offsets = sizes_to_offsets(sizes)
    labels = rows["label"].to_numpy()
    merged = labels.copy()
    for start, size in zip(*find_equal_runs(rows["tile"].to_numpy())):
        tile = slice(start, start + size)
        hashes = shingles[offsets[start] : offsets[start + size]]
        merged[tile] = minhash.merge_similar(hashes, sizes[tile], labels[tile])
    return labels[merged != labels], merged[merged != labels]
