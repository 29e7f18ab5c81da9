"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Vectors are encoded as binary codes and hash-partitioned into shards of bounded size. Queries are
grouped into blocks and run against every shard. Within a shard, a query probes codes by increasing
Hamming distance and reranks the candidates on the original vectors. It stops at the radius beyond
which a vector is unlikely to beat its k-th best match. The radius adapts to each query, so recall
needs no dataset-specific tuning; the speedup does depend on how much closer the neighbours are
than the other vectors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loanloom.llm.batches import map_groups
from loanloom.llm.multi_index import CODE_BITS, BinaryCoder, MultiIndex
from loanloom.llm.vectors import (
    is_valid_embedding,
    to_scaled_matrix,
    row_norms,
    sample_unit_vectors,
    normalise_rows,
    infer_dimension,
)
from loanloom.operators.frames import aggregate, with_columns
from loanloom.sources.scratch import materialize


@dataclass(frozen=True)
class VectorIndex:
    """A fitted coder and materialized (vec_id, embedding, code) rows; see :func:`build_index`."""

    coder: BinaryCoder
    rows: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        deviations: float = 1.5,
        shard_rows: int = 16_384,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` as query_id, rank, vec_id and exact cosine ``score``.

        Queries use the same schema and validation as the indexed rows. A query never matches its
        own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
        returned. The search radius is ``deviations`` standard deviations above the expected Hamming
        distance of the k-th neighbour; increase it for higher recall.
        """
        queries = _encode_embeddings(queries, self.coder)
        n_shards = max(1, math.ceil(self.rows.count() / shard_rows))
        n_blocks = max(1, math.ceil(queries.count() / block_queries))
        bucket_sql = "pmod(hash(vec_id), {})"
        fanout_sql = "explode(sequence(0, {} - 1))"
        index_df = with_columns(
            self.rows,
            shard=bucket_sql.format(n_shards),
            block=fanout_sql.format(n_blocks),
            asks="FALSE",
        )
        query_df = with_columns(
            queries,
            shard=fanout_sql.format(n_shards),
            block=bucket_sql.format(n_blocks),
            asks="TRUE",
        )
        # Each (shard, block) pair is small but CPU-heavy, so give it a partition that Spark will
        # not coalesce.
        search_df = with_columns(
            index_df.unionByName(query_df), meeting=f"block * {n_shards} + shard"
        )
        candidates = map_groups(
            search_df.repartitionById(n_shards * n_blocks, "meeting"),
            ["meeting"],
            partial(_search_shard, self.coder, k, deviations),
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank_sql, "vec_id", "score").where(
            f"rank <= {k}"
        )


def build_index(embeddings: DataFrame, sample_rows: int = 10_000) -> VectorIndex:
    """Fit the coder on at most ``sample_rows`` vectors and index every valid row.

    Rows are dropped if the id is null or the vector is null, zero, non-finite or does not match the
    inferred dimension. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    dimension = infer_dimension(embeddings)
    sample = sample_unit_vectors(
        embeddings.where(is_valid_embedding(dimension)), dimension, sample_rows
    )
    coder = BinaryCoder.fit(sample)
    return VectorIndex(coder, _encode_embeddings(embeddings, coder))


def _encode_embeddings(embeddings: DataFrame, coder: BinaryCoder) -> DataFrame:
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.array(
            coder.encode(
                normalise_rows(to_scaled_matrix(vectors, len(coder.mean)))
            ).view(np.int64)
        )

    valid_df = embeddings.where(
        f"vec_id IS NOT NULL AND {is_valid_embedding(len(coder.mean))}"
    )
    deduped_df = aggregate(valid_df, ["vec_id"], embedding="min(embedding)")
    return materialize(
        deduped_df.withColumn("code", arrow_udf(encode, "BIGINT")("embedding"))
    )


def _columns(rows: pa.RecordBatch, dimension: int):
    codes = rows["code"].to_numpy().view(np.uint64)
    return (
        rows["vec_id"].to_numpy(),
        to_scaled_matrix(rows["embedding"], dimension),
        codes,
    )


def _search_shard(coder: BinaryCoder, k: int, deviations: float, rows: pa.RecordBatch):
    ids, vectors, codes = _columns(
        rows.filter(pc.invert(rows["asks"])), len(coder.mean)
    )
    index = MultiIndex(codes)
    norms = row_norms(vectors)
    query_ids, queries, query_codes = _columns(
        rows.filter(rows["asks"]), len(coder.mean)
    )
    results = [(ids[:0], ids[:0], norms[:0])]
    for query_id, query, query_norm, code in zip(
        query_ids, queries, row_norms(queries), query_codes
    ):
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        max_radius = CODE_BITS
        for radius, candidates in enumerate(index.rings(int(code))):
            candidates = candidates[ids[candidates] != query_id]
            if len(candidates):
                # Sum row by row so that identical vectors get exactly the same score.
                cosines = (vectors[candidates] * query).sum(axis=1) / (
                    norms[candidates] * query_norm
                )
                top_ids = np.append(top_ids, ids[candidates])
                scores = np.append(scores, cosines)
                top_k = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[top_k], scores[top_k]
                if len(top_ids) == k:
                    max_radius = coder.radius(
                        query / query_norm, scores[-1], deviations
                    )
            if radius >= max_radius:
                break
        results.append((np.full(len(top_ids), query_id), top_ids, scores))
    return list(map(np.concatenate, zip(*results)))
