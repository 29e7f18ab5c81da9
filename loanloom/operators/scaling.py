"""Feature standardisation to mean 0 and standard deviation 1."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions.sql import literal
from loanloom.operators.frames import aggregate, melt


@dataclass(frozen=True)
class Scale:
    """A feature's mean and sample standard deviation, which is None for fewer than two values."""

    n_values: int
    mean: float
    std_dev: float | None

    @property
    def varies(self) -> bool:
        return bool(self.std_dev)

    def standardise(self, expr: str) -> str:
        """Return a SQL expression for the z-score of ``expr``, or 0 for a constant feature."""
        if not self.varies:
            return "0D"
        return f"(({expr}) - {literal(self.mean)}) / {literal(self.std_dev)}"


def fit_scales(df: DataFrame, features: Mapping[str, str]) -> dict[str, Scale]:
    """Fit a scale for each named SQL expression that has a non-null value, in a single scan."""
    values = melt(
        df, {name: f"double({expr})" for name, expr in features.items()}, "DOUBLE"
    )
    rows = aggregate(
        values.where("value IS NOT NULL"),
        ["slot"],
        n="count(*)",
        mean="avg(value)",
        std_dev="IF(count(*) > 1 AND min(value) = max(value), 0, stddev_samp(value))",
    ).collect()
    names = list(features)
    return {
        names[row.slot]: Scale(row.n, row.mean, row.std_dev) for row in sorted(rows)
    }
