"""Exact rank statistics per group. Ties are aggregated into counts before sorting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql import literal, quoted
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.ordered import (
    lead_value,
    group_sum,
    ordered_groups,
    running_sum,
)
from loanloom.sources.scratch import materialize


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Rank a numeric column within each group, returning one row per distinct non-null value.

    Adds first_position and last_position (zero-based), the group's n_values, and next_value, which
    is infinity for the highest value.
    """
    counts = materialize(
        aggregate(df.dropna(subset=[column]), [*keys, column], _ties="count(*)")
    )
    ranked = ordered_groups(counts, keys, [column]).add(
        _through=running_sum("_ties"),
        n_values=group_sum("_ties"),
        _next=lead_value(quoted(column)),
    )
    return ranked.rows().selectExpr(
        *map(quoted, [*keys, column]),
        "_through - _ties AS first_position",
        "_through - 1 AS last_position",
        "n_values",
        "coalesce(_next, double('inf')) AS next_value",
    )


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles and n_values per group.

    Scales to any number of groups of any size.
    """

    def value_at(index: str) -> str:
        contains_index = f"first_position <= {index} AND {index} <= last_position"
        return f"max({quoted(column)}) FILTER (WHERE {contains_index})"

    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = f"({literal(probability)} * (n_values - 1))"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
    return aggregate(
        rank_values(df, keys, column), [*keys, "n_values"], **quantile_exprs
    )


def discrimination_metrics(
    df: DataFrame, keys: Sequence[str], score_column: str, label_column: str
) -> DataFrame:
    """Measure how well ``score_column`` ranks rows with label 1 above rows with label 0, per group.

    Returns n_positive, n_negative, the exact area under the ROC curve (auc, ties count half) and
    the Kolmogorov-Smirnov statistic (ks). Both metrics are null unless both labels occur.
    """
    counts = aggregate(
        df.dropna(subset=[score_column]),
        [*keys, score_column],
        _pos=f"count_if({quoted(label_column)} = 1)",
        _neg=f"count_if({quoted(label_column)} = 0)",
    )
    cumulative_counts = ordered_groups(materialize(counts), keys, [score_column]).add(
        _pos_through=running_sum("_pos"),
        _neg_through=running_sum("_neg"),
        n_positive=group_sum("_pos"),
        n_negative=group_sum("_neg"),
    )
    metric_terms = with_columns(
        cumulative_counts.rows(),
        _pairs_won="try_divide(_pos, n_positive) * try_divide(_neg_through - _neg / 2, n_negative)",
        _gap="abs(try_divide(_pos_through, n_positive) - try_divide(_neg_through, n_negative))",
    )
    return aggregate(
        metric_terms,
        [*keys, "n_positive", "n_negative"],
        auc="sum(_pairs_won)",
        ks="max(_gap)",
    )
