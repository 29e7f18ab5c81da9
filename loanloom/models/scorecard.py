"""A logistic default-risk model, stored as plain parameters and scored as one SQL expression."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import literal
from loanloom.operators.cleaning import Caps
from loanloom.operators.frames import with_columns
from loanloom.operators.scaling import Scale, fit_scales
from loanloom.plans.cleaning import clean_application_values
from loanloom.recipe import APPLICANT, IS_LABELLED, LABEL
from loanloom.sources.files import DocumentLog
from loanloom.sources.scratch import materialize

# feature name -> SQL expression over a cleaned application
Features = Mapping[str, str]

# Training minimises: mean log loss + L2_PENALTY * sum of squared weights.
L2_PENALTY = 0.005


@dataclass(frozen=True)
class Term:
    """A feature with its scaling parameters and standardised coefficient."""

    feature: str
    expression: str
    scale: Scale
    weight: float

    @property
    def contribution(self) -> str:
        """SQL for the feature's log-odds contribution, relative to the average applicant."""
        return f"{literal(self.weight)} * {self.scale.standardise(self.expression)}"


@dataclass(frozen=True)
class Scorecard:
    """All parameters needed for scoring. ``intercept`` is None unless training saw both classes."""

    caps: Caps
    terms: list[Term]
    intercept: float | None

    def prepare(self, applications: DataFrame) -> DataFrame:
        """Apply the training-time cleaning to raw applications, leaving ids unchanged."""
        return clean_application_values(applications, self.caps, unfilled=[APPLICANT])

    def score(self, applications: DataFrame) -> DataFrame:
        """Clean raw applications (batch or streaming) and add their ``probability`` of default."""
        log_odds = " + ".join(
            [literal(self.intercept), *(t.contribution for t in self.terms)]
        )
        return with_columns(
            self.prepare(applications), probability=f"1 / (1 + exp(-({log_odds})))"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the latest version in ``model_dir``."""
        DocumentLog(spark, model_dir).append(asdict(self))

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "Scorecard | None":
        """Load the latest model from ``model_dir``, or return None if none exists."""
        saved = DocumentLog(spark, model_dir).latest()
        if saved is None:
            return None
        terms = [
            Term(**term | {"scale": Scale(**term["scale"])}) for term in saved["terms"]
        ]
        return Scorecard(saved["caps"], terms, saved["intercept"])


def standardised_vector(features: Features, scales: Mapping[str, Scale]) -> Column:
    """Assemble the standardised features into a Spark ML ``features`` vector."""
    feature_exprs = ", ".join(
        scales[name].standardise(expr) for name, expr in features.items()
    )
    return array_to_vector(F.expr(f"array({feature_exprs})")).alias("features")


def fit_scorecard(
    applicants: DataFrame,
    caps: Caps,
    features: Features,
    penalty: float = L2_PENALTY,
    tolerance: float = 1e-6,
) -> Scorecard:
    """Fit a scorecard on the labelled rows of raw applications, with one row per applicant.

    Each iteration scans the data, so increase ``tolerance`` when exact weights are not needed.
    """
    cleaned_df = clean_application_values(applicants.where(IS_LABELLED), caps)
    inputs = {f"x{i}": f"double({expr})" for i, expr in enumerate(features.values())}
    train_df = materialize(
        with_columns(cleaned_df, **inputs).selectExpr(LABEL, *inputs)
    )
    feature_cols = {name: name for name in inputs}
    scales = fit_scales(train_df, feature_cols | {LABEL: LABEL})
    if LABEL not in scales or not scales[LABEL].varies:
        return Scorecard(caps, [], None)
    # Spark's L2 penalty is regParam / 2 times the sum of squared weights.
    estimator = LogisticRegression(labelCol=LABEL, regParam=2 * penalty, tol=tolerance)
    model = estimator.fit(
        train_df.select(LABEL, standardised_vector(feature_cols, scales))
    )
    terms = [
        Term(feature, expr, scales[name], float(weight))
        for (feature, expr), name, weight in zip(
            features.items(), inputs, model.coefficients
        )
    ]
    return Scorecard(caps, terms, model.intercept)
