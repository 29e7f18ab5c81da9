"""Join results back to rows with null or duplicate ids, regardless of their other columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.frames import aggregate
from loanloom.operators.skew import LookupTable

TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"

# A non-null 128-bit join key. Unlike a text-only hash, it spreads duplicate texts across tasks.
ROW_KEY = ["id_hash", "text_hash"]
ROW_KEY_SCHEMA = "id_hash BIGINT, text_hash BIGINT"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_row_key(
    docs: DataFrame, *expressions: str, identity: str = "doc_id"
) -> DataFrame:
    """Select each document's :data:`ROW_KEY`, followed by the given SQL expressions."""
    key_exprs = f"xxhash64({identity}) AS id_hash", "xxhash64(text) AS text_hash"
    return docs.selectExpr(*key_exprs, *expressions)


def join_documents(
    selected_df: DataFrame, docs: DataFrame, identity: str = "doc_id"
) -> DataFrame:
    """Join each selected row to one document by row key, adding it as the ``document`` struct."""
    deduped_df = select_with_row_key(
        docs, "struct(*) AS document", identity=identity
    ).dropDuplicates(ROW_KEY)
    return deduped_df.join(selected_df, ROW_KEY)


def assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component`` and ``component_id``, the component's minimum ``first_id``."""
    labelled = nodes.join(components, "node", "left").selectExpr(
        *nodes.columns, "coalesce(component, node) AS component"
    )
    connected_nodes = nodes.join(components, "node")
    component_ids = aggregate(
        connected_nodes, ["component"], smallest="min(first_id)", _rows="count(*)"
    )
    joined_df = LookupTable(component_ids, ["component"]).attach(
        labelled, spread_by="node"
    )
    return joined_df.selectExpr(
        *labelled.columns, "coalesce(smallest, first_id) AS component_id"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each step's shuffle files once its result is materialized."""
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")
