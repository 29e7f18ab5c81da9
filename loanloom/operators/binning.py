"""Binning: exact deciles for numeric columns, and one bin per distinct value for string columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.operators.frames import (
    aggregate,
    lookup_by_slot,
    melt_numbers,
    melt_strings,
    with_columns,
)
from loanloom.operators.quantiles import order_statistics

DecileCuts = Mapping[str, list[float]]

_N_CUTS = 9


def fit_decile_cuts(df: DataFrame, columns: Sequence[str]) -> DecileCuts:
    """Compute nine decile cut points per column.

    A value exceeds the k-th cut point if at least k/10 of the values are below it, so nine
    comparisons replace a global rank. Columns with no values get infinite cut points.
    """
    cuts = {name: [float("inf")] * _N_CUTS for name in columns}
    deciles = range(1, _N_CUTS + 1)
    for name, stats in order_statistics(df, columns, [k / 10 for k in deciles]).items():
        # The last value in decile k is always one of the two values bracketing quantile k/10.
        cuts[name] = [stats.at[(k * stats.n_values - 1) // 10] for k in deciles]
    return cuts


def melt_into_deciles(
    df: DataFrame, cuts: DecileCuts, keep: Sequence[str] = ()
) -> DataFrame:
    """Melt the columns in ``cuts`` and add ``bin`` (0-9). Ties share a bin; nulls stay null."""
    melted_df = with_columns(
        melt_numbers(df, cuts, keep),
        _cuts=lookup_by_slot(list(cuts.values()), "ARRAY<DOUBLE>"),
    )
    n_cuts_below = " + ".join(f"int(value > _cuts[{i}])" for i in range(_N_CUTS))
    return with_columns(melted_df, bin=n_cuts_below).drop("_cuts")


def summarise_bins(
    df: DataFrame,
    cuts: DecileCuts,
    string_cols: Iterable[str],
    keep: Sequence[str],
    /,
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate the ``keep`` columns by column_name and ``bin``; missing values form one bin."""
    deciles = aggregate(
        melt_into_deciles(df, cuts, keep), ["column_name", "bin"], **agg_exprs
    )
    categories = aggregate(
        melt_strings(df, string_cols, keep), ["column_name", "value"], **agg_exprs
    )
    return with_columns(deciles, bin="string(bin)").unionByName(
        categories.withColumnRenamed("value", "bin")
    )
