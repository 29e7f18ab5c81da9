"""Pairwise Pearson correlations between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.sql import quoted
from loanloom.operators.frames import constant_table
from loanloom.operators.scaling import fit_scales


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_a, column_b, n_rows and correlation for each pair of null-free ``columns``.

    Uses one distributed matrix product instead of a quadratic number of aggregates. Columns are
    standardised first to avoid precision loss on very small or very large values. The correlation
    is null if either column is constant.
    """
    scales = fit_scales(df, {name: quoted(name) for name in columns})
    non_constant_columns = [name for name in sorted(scales) if scales[name].varies]
    correlations = {}
    if len(non_constant_columns) > 1:
        scaled_exprs = ", ".join(
            scales[name].standardise(quoted(name)) for name in non_constant_columns
        )
        vectors = df.select(
            array_to_vector(expr(f"array({scaled_exprs})")).alias("cells")
        )
        matrix = Correlation.corr(vectors, "cells").first()[0]
        pairs = combinations(enumerate(non_constant_columns), 2)
        correlations = {(a, b): float(matrix[i, j]) for (i, a), (j, b) in pairs}
    n_rows = max((scale.n_values for scale in scales.values()), default=0)
    return constant_table(
        df.sparkSession,
        "column_a STRING, column_b STRING, n_rows BIGINT, correlation DOUBLE",
        (
            (a, b, n_rows, correlations.get((a, b)))
            for a, b in combinations(sorted(columns), 2)
        ),
    )
