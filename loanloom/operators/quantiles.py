"""Exact quantiles of whole columns, without sorting or shuffling their values.

Spark's ``percentile`` gathers every distinct value of a column in one task. Here the executors
build a histogram instead, and each subsequent scan refines the buckets that contain a target
position. Only those buckets are collected: at most two rows per column and quantile. Millions of
rows typically take two scans and billions take three, for all columns at once.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

from pyspark.sql import DataFrame, Row

from loanloom.functions.columns import existing_columns
from loanloom.functions.sql import literal
from loanloom.operators.frames import (
    aggregate,
    lookup_by_slot,
    melt_numbers,
    with_columns,
)

# The first scan uses 64 log-scale buckets per power of two. Doubles span 2,100 powers of two, which
# bounds the histogram size. The offset separates the signs, and zero maps to the null bucket.
_COARSE_BUCKET = "signum(value) * floor((log2(abs(value)) + 1100) * 64)"
# Number of buckets in each later scan, divided among the ranges being refined.
ZOOM_BUCKETS = 1 << 18
_MIN_BUCKETS_PER_RANGE = 16


@dataclass
class OrderStatistics:
    """A column's value count and its values at selected zero-based positions in sort order."""

    n_values: int
    at: dict[int, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Quantiles:
    """A column's value count and one quantile per requested probability."""

    n_values: int
    values: tuple[float, ...]


@dataclass(frozen=True)
class _ValueRange:
    """A column's values from ``low`` to ``high``; ``wanted`` holds target offsets in the range."""

    column: str
    low: float
    high: float
    first_position: int
    n_values: int
    wanted: list[int]


def _find_target_buckets(
    values: DataFrame, group_expr: str, bucket: str, target_positions: str
) -> list[Row]:
    """Build a histogram per group and collect the buckets that contain a target position."""
    bucketed = values.selectExpr(
        f"{group_expr} AS slot", f"{bucket} AS bucket", "value"
    )
    histogram = with_columns(
        aggregate(
            bucketed,
            ["slot", "bucket"],
            low="min(value)",
            high="max(value)",
            n="count(*)",
        ),
        before="sum(n) OVER (PARTITION BY slot ORDER BY low) - n",
        total="sum(n) OVER (PARTITION BY slot)",
    )
    offsets = (
        f"filter(transform({target_positions}, p -> p - before), p -> p >= 0 AND p < n)"
    )
    return with_columns(histogram, offsets=offsets).where("size(offsets) > 0").collect()


def _refine_ranges(df: DataFrame, ranges: list[_ValueRange]) -> list[Row]:
    """Split the ranges into equal-width buckets and collect those containing a target position.

    Small ranges use one bucket per distinct value.
    """
    n_buckets = max(_MIN_BUCKETS_PER_RANGE, ZOOM_BUCKETS // len(ranges))
    ranges_by_column = defaultdict(list)
    for range_id, value_range in enumerate(ranges):
        width = (
            (value_range.high - value_range.low) / n_buckets
            if value_range.n_values > n_buckets
            else 0.0
        )
        ranges_by_column[value_range.column].append(
            (range_id, value_range.low, value_range.high, width)
        )
    # A column's ranges are disjoint, so one CASE expression tests them all without duplicating rows.
    range_type = "STRUCT<number INT, low DOUBLE, high DOUBLE, width DOUBLE>"
    range_exprs = [
        lookup_by_slot(list(nth_ranges), range_type)
        for nth_ranges in zip_longest(*ranges_by_column.values())
    ]
    cases = " ".join(
        f"WHEN value >= {r}.low AND value <= {r}.high THEN {r}" for r in range_exprs
    )
    values_in_range = (
        melt_numbers(df, ranges_by_column)
        .selectExpr("value", f"CASE {cases} END AS span")
        .where("span IS NOT NULL")
        .select("value", "span.*")
    )
    bucket = "IF(width = 0, value, floor((value - low) / width))"
    target_positions = lookup_by_slot(
        [value_range.wanted for value_range in ranges], "ARRAY<BIGINT>"
    )
    return _find_target_buckets(values_in_range, "number", bucket, target_positions)


def order_statistics(
    df: DataFrame, columns: Iterable[str], probabilities: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Return each column's sorted values at the quantiles' :func:`interpolation_positions`.

    Null and NaN are ignored; missing or empty columns are omitted. ``df`` is scanned repeatedly.
    """
    columns = existing_columns(df, columns)
    statistics, pending_ranges = {}, []

    def resolve_bucket(column: str, first_position: int, bucket: Row) -> None:
        """Record targets known from the bucket's bounds; queue it for refinement if any remain."""
        unresolved_offsets = []
        for offset in bucket.offsets:
            if offset in (0, bucket.n - 1) or bucket.low == bucket.high:
                statistics[column].at[first_position + offset] = (
                    bucket.high if offset else bucket.low
                )
            else:
                unresolved_offsets.append(offset)
        if unresolved_offsets:
            pending_ranges.append(
                _ValueRange(
                    column,
                    bucket.low,
                    bucket.high,
                    first_position,
                    bucket.n,
                    unresolved_offsets,
                )
            )

    values = melt_numbers(df, columns).where("value IS NOT NULL")
    positions = [
        f"{literal(float(probability))} * (total - 1)" for probability in probabilities
    ]
    target_positions = ", ".join(
        f"floor({position}), ceil({position})" for position in positions
    )
    coarse_buckets = _find_target_buckets(
        values, "slot", _COARSE_BUCKET, f"array({target_positions})"
    )
    for bucket in sorted(coarse_buckets, key=lambda row: row.slot):
        statistics.setdefault(columns[bucket.slot], OrderStatistics(bucket.total))
        resolve_bucket(columns[bucket.slot], bucket.before, bucket)
    while pending_ranges:
        current_ranges, pending_ranges = pending_ranges, []
        for bucket in _refine_ranges(df, current_ranges):
            value_range = current_ranges[bucket.slot]
            resolve_bucket(
                value_range.column, value_range.first_position + bucket.before, bucket
            )
    return statistics


def interpolation_positions(probabilities: Iterable[float], n_values: int) -> list[int]:
    """Return the positions in the sorted values between which the quantiles are interpolated."""
    positions = [probability * (n_values - 1) for probability in probabilities]
    return [*map(math.floor, positions), *map(math.ceil, positions)]


def interpolate(
    values_by_position: Mapping[int, float], probability: float, n_values: int
) -> float:
    """Linearly interpolate the quantile at sorted position ``probability * (n_values - 1)``."""
    position = probability * (n_values - 1)
    lower = values_by_position[math.floor(position)]
    upper = values_by_position[math.ceil(position)]
    return lower + (upper - lower) * (position - math.floor(position))


def exact_quantiles(
    df: DataFrame, columns: Iterable[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact, linearly interpolated quantiles for each non-empty column."""
    statistics = order_statistics(df, columns, probabilities)
    return {
        name: Quantiles(
            s.n_values, tuple(interpolate(s.at, p, s.n_values) for p in probabilities)
        )
        for name, s in statistics.items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Iterable[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0005,
) -> dict[str, Quantiles]:
    """Estimate quantiles in a single scan, with a relative rank error of at most ``rank_error``."""
    columns = existing_columns(df, columns)
    values = melt_numbers(df, columns).where("value IS NOT NULL")
    accuracy = math.ceil(1 / rank_error)
    percentile_expr = (
        f"percentile_approx(value, {literal(list(probabilities))}, {accuracy})"
    )
    rows = aggregate(values, ["slot"], n="count(*)", found=percentile_expr).collect()
    return {
        columns[row.slot]: Quantiles(row.n, tuple(row.found)) for row in sorted(rows)
    }


QuantileMethod = Callable[
    [DataFrame, Iterable[str], Sequence[float]], dict[str, Quantiles]
]
