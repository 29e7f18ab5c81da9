"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its minimum-rank neighbour, until no edges remain. Each
ranking is used for two iterations, enough to contract a star of any size. The first ranking is by
id and resolves most graphs. Later rankings are random, so that even a single long chain shrinks
by a constant fraction.
"""

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate
from loanloom.operators.skew import LookupTable
from loanloom.sources.scratch import materialize

_ITERATIONS_PER_RANKING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node id connected to it.

    ``edges`` holds pairs of bigint ids. Nodes that have only self-loops are omitted.
    """
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    contractions = []
    while not edges.isEmpty():
        contraction = LookupTable(
            _min_rank_neighbours(edges, len(contractions) // _ITERATIONS_PER_RANKING),
            ["node"],
        )
        contractions.append(contraction.table.toDF("node", "component"))
        edges = _deduplicate_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, contraction), contraction
            )
        )
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        labels = relabel_components(contraction, labels)
    labels = materialize(labels)
    if len(contractions) <= _ITERATIONS_PER_RANKING:
        return labels
    min_node_ids = aggregate(
        labels, ["component"], lowest="min(node)", _rows="count(*)"
    )
    return materialize(relabel_components(labels, min_node_ids))


def relabel_components(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel components using a mapping whose first two columns are the old and new label."""
    label_mapping = label_mapping.toDF(
        "component", "renamed", *label_mapping.columns[2:]
    )
    joined = LookupTable(label_mapping, ["component"]).attach(labels, spread_by="node")
    return joined.selectExpr("node", "coalesce(renamed, component) AS component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_expr(node: str) -> str:
        return f"xxhash64({seed}, {node})" if seed else node

    min_rank_endpoint = f"IF({rank_expr('a')} <= {rank_expr('b')}, a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_rank_endpoint} AS offer"
    )
    return aggregate(
        candidates,
        ["node"],
        target=f"min_by(offer, {rank_expr('offer')})",
        _rows="count(*)",
    )


def _relabel_and_reverse_edges(edges: DataFrame, contraction: LookupTable) -> DataFrame:
    """Replace each edge's first endpoint with the node it merges into, then reverse the edge."""
    joined = contraction.attach(
        edges.toDF("node", "other"), spread_by="other", how="inner"
    )
    return joined.selectExpr("other AS a", "target AS b")
