"""Interquartile range (IQR) outliers: values strictly below Q1 - k * IQR or above Q3 + k * IQR."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.columns import numeric_columns
from loanloom.functions.sql import any_of, literal, quoted
from loanloom.operators.frames import (
    lookup_by_slot,
    constant_table,
    melt_numbers,
    aggregate_per_column,
)
from loanloom.operators.quantiles import (
    QuantileMethod,
    exact_quantiles,
    interpolate,
    interpolation_positions,
)
from loanloom.operators.ranking import rank_values
from loanloom.sources.scratch import materialize

IQR_MULTIPLIER = 1.5
QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and the outlier bounds (Tukey fences) derived from them."""

    n_values: int
    q1: float
    q3: float
    multiplier: float = IQR_MULTIPLIER

    @property
    def has_spread(self) -> bool:
        """False if the IQR is 0, in which case no value counts as an outlier."""
        return self.q3 > self.q1

    @property
    def low(self) -> float:
        return self.q1 - self.multiplier * (self.q3 - self.q1)

    @property
    def high(self) -> float:
        return self.q3 + self.multiplier * (self.q3 - self.q1)


def fit_fences(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    multiplier: float = IQR_MULTIPLIER,
    method: QuantileMethod = exact_quantiles,
) -> dict[str, Fences]:
    """Compute the fences of each non-empty column. Defaults to all numeric columns."""
    quartiles = method(
        df, numeric_columns(df) if columns is None else columns, QUARTILES
    )
    return {
        name: Fences(q.n_values, *q.values, multiplier) for name, q in quartiles.items()
    }


def outlier_bounds(
    fences: Mapping[str, Fences], columns: Iterable[str]
) -> tuple[str, str]:
    """Return SQL expressions for the lower and upper bound of a melted value.

    Both are null for columns with no fences or an IQR of 0.
    """
    slot_fences = [
        fences[c] if c in fences and fences[c].has_spread else None for c in columns
    ]
    lower_bounds = [f and f.low for f in slot_fences]
    upper_bounds = [f and f.high for f in slot_fences]
    return lookup_by_slot(lower_bounds, "DOUBLE"), lookup_by_slot(
        upper_bounds, "DOUBLE"
    )


def fence_report(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Report each column's n_values, q1, q3, low_fence, high_fence and outlier count per side."""
    low, high = outlier_bounds(fences, fences)
    fence_stats = lookup_by_slot(
        [(f.n_values, f.q1, f.q3, f.low, f.high) for f in fences.values()],
        "STRUCT<n_values BIGINT, q1 DOUBLE, q3 DOUBLE, low_fence DOUBLE, high_fence DOUBLE>",
    )
    counts = aggregate_per_column(
        melt_numbers(df, fences),
        fences,
        fitted=fence_stats,
        n_below=f"count_if(value < {low})",
        n_above=f"count_if(value > {high})",
    )
    return counts.selectExpr("column_name", "fitted.*", "n_below", "n_above")


def outlier_values(
    df: DataFrame, fences: Mapping[str, Fences], keep: Sequence[str]
) -> DataFrame:
    """Return one row per outlier: ``keep``, column_name, value, side and the fence it crossed."""
    low, high = outlier_bounds(fences, fences)
    return (
        melt_numbers(df, fences, keep)
        .where(f"value < {low} OR value > {high}")
        .selectExpr(
            *map(quoted, keep),
            "column_name",
            "value",
            f"IF(value < {low}, 'low', 'high') AS side",
            f"IF(value < {low}, {low}, {high}) AS fence",
        )
    )


def trim_outliers_iteratively(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Trim and refit the fences until no outliers remain, reporting one row per non-empty column.

    Values are ranked once. A column's remaining values are always a contiguous range of that
    ranking, so each iteration looks up only a few rows of the materialized, sorted table.
    """
    values = melt_numbers(df, columns).select("slot", "value")
    ranked = materialize(rank_values(values, ["slot"], "value"))
    value_counts = {
        row.slot: row.n_values for row in ranked.where("first_position = 0").collect()
    }
    active_ranges = {slot: range(n_values) for slot, n_values in value_counts.items()}
    report_rows, n_iterations = [], 0
    while active_ranges:
        n_iterations += 1
        fences = _fit_range_fences(ranked, active_ranges, multiplier)
        inlier_ranges = _positions_within_fences(
            ranked, {slot: f for slot, f in fences.items() if f.has_spread}
        )
        for slot, previous in list(active_ranges.items()):
            inliers = inlier_ranges.get(slot, previous)
            active_ranges[slot] = range(
                max(previous.start, inliers.start), min(previous.stop, inliers.stop)
            )
            if active_ranges[slot] == previous:
                n_kept, f = len(active_ranges.pop(slot)), fences[slot]
                report_rows.append(
                    (
                        columns[slot],
                        n_iterations,
                        f.low,
                        f.high,
                        n_kept,
                        value_counts[slot] - n_kept,
                    )
                )
    schema = (
        "column_name STRING, n_rounds BIGINT, low_fence DOUBLE, high_fence DOUBLE,"
        " n_kept BIGINT, n_removed BIGINT"
    )
    return constant_table(df.sparkSession, schema, report_rows)


def _fit_range_fences(
    ranked: DataFrame, position_ranges: dict[int, range], multiplier: float
) -> dict[int, Fences]:
    contains_quartile = any_of(
        f"slot = {slot} AND first_position <= {positions[i]} AND last_position >= {positions[i]}"
        for slot, positions in position_ranges.items()
        for i in interpolation_positions(QUARTILES, len(positions))
    )
    quartile_rows = ranked.where(contains_quartile).collect()
    fences = {}
    for slot, positions in position_ranges.items():
        values_by_position = {
            i: row.value
            for i in interpolation_positions(QUARTILES, len(positions))
            for row in quartile_rows
            if row.slot == slot
            and row.first_position <= positions[i] <= row.last_position
        }
        q1, q3 = (
            interpolate(values_by_position, probability, len(positions))
            for probability in QUARTILES
        )
        fences[slot] = Fences(len(positions), q1, q3, multiplier)
    return fences


def _positions_within_fences(
    ranked: DataFrame, fences: dict[int, Fences]
) -> dict[int, range]:
    """Return each column's range of positions within its fences, collecting only boundary rows."""

    def boundary_condition(fence: float) -> str:
        return f"value <= {literal(fence)} AND next_value >= {literal(fence)}"

    is_boundary = any_of(
        f"slot = {slot} AND ({boundary_condition(f.low)} OR {boundary_condition(f.high)})"
        for slot, f in fences.items()
    )
    boundary_rows = ranked.where(is_boundary).collect()
    position_ranges = {}
    for slot, f in fences.items():
        slot_rows = [row for row in boundary_rows if row.slot == slot]
        start = max(
            (row.last_position + 1 for row in slot_rows if row.value < f.low), default=0
        )
        position_ranges[slot] = range(
            start, max(row.last_position + 1 for row in slot_rows)
        )
    return position_ranges
