"""Skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from loanloom.operators import ordered, skew
from loanloom.operators.components import connected_components
from loanloom.operators.skew import LookupTable, hot_row_marker
from loanloom.plans.keys import linked_applicant_groups
from tests.helpers import (
    assert_rows,
    make_rows_with_ids,
    get_executed_plan,
    settings,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    """Return unordered rows with tied times: a third have key 1 and a third have a null key."""
    return spark.range(0, 3000, 1, 3).selectExpr(
        "id * 1237 % 3000 AS row_id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE 2 + id % 200 END AS key",
        "IF(id % 5 = 0, NULL, id % 4) AS time",
        "IF(id % 7 < 3, NULL, id * 31 % 1000) AS value",
    )


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(params=["listed", "in a table"])
def hot_groups(request, at_scale, monkeypatch):
    if request.param == "in a table":
        monkeypatch.setattr(skew, "_LISTED_HOT_GROUPS", 0)


def test_only_oversized_groups_are_marked_hot(skewed, hot_groups):
    hot_rows = hot_row_marker(skewed, ["key"])(skewed).where("_hot")
    assert_rows(hot_rows.groupBy("key").count(), [(1, 1000), (None, 1000)])
    assert hot_row_marker(skewed, ["row_id"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_windows_match_native_window_functions(skewed, hot_groups, keys):
    groups = ordered.ordered_groups(skewed, keys, ["time", "row_id"])
    assert groups.blocks.groupBy("_block").count().agg(F.max("count")).first()[0] < 1000
    # The filter empties entire blocks, so window state must propagate across them.
    predicate = "time IS NULL OR time IN (0, 3)"
    actual = groups.where(predicate).add(
        a=ordered.running_sum("coalesce(value, 0)"),
        b=ordered.running_min("value"),
        c=ordered.group_sum("value"),
        d=ordered.lag_value("value"),
        e=ordered.lead_value("value"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    window = f"OVER ({partition_clause} ORDER BY time, row_id)"
    expected = skewed.where(predicate).selectExpr(
        "*",
        f"sum(coalesce(value, 0)) {window}",
        f"min(value) {window}",
        f"sum(value) OVER ({partition_clause})",
        f"lag(value) {window}",
        f"lead(value) {window}",
    )
    assert_rows(actual.rows(), expected.collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_lookup_join_salts_hot_keys(spark, skewed, hot_groups, how):
    table = spark.range(100).selectExpr("id AS key", "id * 2 AS doubled")
    joined = LookupTable(table, ["key"]).attach(skewed, spread_by="row_id", how=how)
    assert "Broadcast" not in get_executed_plan(joined)
    assert largest_partition_share(joined) < 1 / 3
    assert_rows(joined, skewed.join(table, "key", how).select(joined.columns).collect())


def test_lookup_broadcast_depends_on_in_memory_size(spark, skewed):
    def is_broadcast(text_length):
        table = spark.range(1000).selectExpr(
            "id AS key", f"repeat('a', {text_length}) AS text"
        )
        return "Broadcast" in get_executed_plan(
            LookupTable(table, ["key"]).attach(skewed, spread_by="row_id")
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert is_broadcast(10)
        assert not is_broadcast(10_000)


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(labels.items())


def test_connected_components_of_chain_star_and_cycle_graphs(spark, at_scale):
    ids = random.Random(3).sample(range(-(10**15), 10**15), 150)
    edges = [*zip(ids[:60], ids[1:61]), *((ids[70], leaf) for leaf in ids[71:130])]
    edges += [(ids[140], ids[141]), (ids[141], ids[142]), (ids[142], ids[140])] * 2
    df = spark.createDataFrame([*edges, (5, 5), (6, None)], "a LONG, b LONG")
    assert_rows(connected_components(df), reference_connected_components(edges))


def test_long_chain_of_shared_credits_forms_one_component(spark, tiny_dir, tmp_path):
    bureau = make_rows_with_ids(
        "sk_id_bureau sk_id_curr", [(i // 2, (i + 1) // 2) for i in range(1000)]
    )
    write_tables(
        tmp_path, tiny_dir, bureau=bureau, application_train=[], application_test=[]
    )
    groups = linked_applicant_groups(spark, str(tmp_path))
    assert_rows(groups.select("sk_id_curr", "group_id"), [(i, 0) for i in range(501)])
