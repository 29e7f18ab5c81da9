"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in one task. Here that applies only to non-skewed groups. Hot
groups are range-partitioned into consecutive blocks, the window runs within each block, and one
summary row per block carries the result across block boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from loanloom.functions.sql import identifier_list, quoted
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.skew import hot_row_marker
from loanloom.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value``, defined by three SQL templates.

    ``summary`` aggregates a block, ``carry`` is a window over a group's block summaries, and
    ``result`` combines that carry, which may be null, with a window over the block's own rows.
    """

    value: str
    summary: str
    carry: str
    result: str


def running_sum(expr: str) -> WindowFunction:
    """Sum ``expr``, which must not be null, up to and including the current row."""
    return WindowFunction(
        expr,
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} " + _PRECEDING_FRAME + ")",
        result="sum({value}) OVER ({window} "
        + _CUMULATIVE_FRAME
        + ") + coalesce({carry}, 0)",
    )


def running_min(expr: str) -> WindowFunction:
    """Take the minimum non-null ``expr`` up to and including the current row."""
    return WindowFunction(
        expr,
        summary="min({value})",
        carry="min({summary}) OVER ({window} " + _PRECEDING_FRAME + ")",
        result="least(min({value}) OVER ({window} " + _CUMULATIVE_FRAME + "), {carry})",
    )


def group_sum(expr: str) -> WindowFunction:
    """Sum ``expr`` over the whole group."""
    return WindowFunction(
        expr,
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} " + _UNBOUNDED_FRAME + ")",
        result="coalesce({carry}, sum({value}) OVER ({window} "
        + _UNBOUNDED_FRAME
        + "))",
    )


def lag_value(expr: str) -> WindowFunction:
    """Take ``expr`` from the previous row, or null for a group's first row."""
    return WindowFunction(
        expr,
        summary="max_by({value}, struct({order}))",
        carry="lag({summary}) OVER ({window})",
        result="lag({value}, 1, {carry}) OVER ({window})",
    )


def lead_value(expr: str) -> WindowFunction:
    """Take ``expr`` from the next row, or null for a group's last row."""
    return WindowFunction(
        expr,
        summary="min_by({value}, struct({order}))",
        carry="lead({summary}) OVER ({window})",
        result="lead({value}, 1, {carry}) OVER ({window})",
    )


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"PARTITION BY {identifier_list(keys)} " if keys else ""
    ) + f"ORDER BY {identifier_list(order_by)}"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Created by :func:`ordered_groups`."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None

    def add(self, **functions: WindowFunction) -> "OrderedGroups":
        """Append one column per window function."""
        window = _window_spec(self.keys, self.order)
        window_exprs = {
            name: func.result.format(value=func.value, window=window, carry="NULL")
            for name, func in functions.items()
        }
        blocks = None if self.blocks is None else self._across_blocks(functions)
        return replace(
            self, ordinary=with_columns(self.ordinary, **window_exprs), blocks=blocks
        )

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by ``condition``. Later window functions see only the remaining rows."""
        blocks = None if self.blocks is None else self.blocks.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), blocks=blocks)

    def rows(self) -> DataFrame:
        """Return the rows of all groups as one DataFrame."""
        if self.blocks is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocks.drop(_BLOCK_COLUMN))

    def _across_blocks(self, functions: dict[str, WindowFunction]) -> DataFrame:
        block_keys = [*self.keys, _BLOCK_COLUMN]
        summary_exprs = {}
        carry_exprs = {}
        result_exprs = {}
        for name, func in functions.items():
            carry_column = f"_carry_{name}"
            summary_exprs[carry_column] = func.summary.format(
                value=func.value, order=identifier_list(self.order)
            )
            carry_exprs[carry_column] = func.carry.format(
                summary=carry_column, window=_window_spec(self.keys, [_BLOCK_COLUMN])
            )
            result_exprs[name] = func.result.format(
                value=func.value,
                window=_window_spec(block_keys, self.order),
                carry=carry_column,
            )
        carry_df = with_columns(
            aggregate(self.blocks, block_keys, **summary_exprs), **carry_exprs
        ).selectExpr(f"struct({identifier_list(block_keys)}) AS _piece", *carry_exprs)
        join_condition = " AND ".join(
            f"{quoted(name)} <=> _piece.{quoted(name)}" for name in block_keys
        )
        # Safe to broadcast at any scale: at most one row per shuffle partition plus one per hot group.
        joined = self.blocks.join(broadcast(carry_df), F.expr(join_condition))
        n_blocks = int(joined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Hash partitioning on block id would put several blocks in some tasks and none in others.
        repartitioned = joined.repartitionById(n_blocks, _BLOCK_COLUMN)
        return with_columns(repartitioned, **result_exprs).drop("_piece", *carry_exprs)


def ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Prepare ``df`` for window functions, sorted by ``order_by`` ascending with nulls first.

    Without keys the whole table is one group. ``df`` is read more than once, so materialize it
    first if it is expensive to compute.
    """
    mark_hot_rows = hot_row_marker(df, keys)
    if mark_hot_rows is None:
        return OrderedGroups(keys, order_by, df, None)
    ordinary_df, hot_df = (
        mark_hot_rows(df).where(condition).drop("_hot")
        for condition in ("NOT _hot", "_hot")
    )
    return OrderedGroups(
        keys, order_by, ordinary_df, _assign_range_blocks(hot_df, [*keys, *order_by])
    )


def ordered_table(df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
    """Treat a table known to be large as one group, and split it into blocks without counting it."""
    return OrderedGroups([], order_by, df.limit(0), _assign_range_blocks(df, order_by))


def _assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(*map(quoted, order_by))
    # Range bounds are sampled, so the block ids must be materialized before they are reused.
    return materialize(partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id()))
