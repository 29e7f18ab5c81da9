"""Default-risk model training and application scoring."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from loanloom import recipe
from loanloom.functions.columns import ROW_ID
from loanloom.functions.sql import literal
from loanloom.models.features import APPLICATION_FEATURES, MAIN_FEATURES, source_column
from loanloom.models.scorecard import Features, Scorecard, fit_scorecard
from loanloom.operators.frames import constant_table, union_reports
from loanloom.plans.cleaning import deduplicate_applications, fit_amount_caps
from loanloom.recipe import APPLICANT, LABEL, TRAIN
from loanloom.sources.files import join_path
from loanloom.sources.scratch import resolve_work_folder
from loanloom.sources.tables import read_table, read_tables, write_table

MODEL = "model"
SCORES_TABLE = "default_scores"


def train_and_save(
    train_df: DataFrame, features: Features, model_dir: str
) -> Scorecard:
    """Fit and save caps and a model from the raw training table, then return the reloaded model."""
    spark = train_df.sparkSession
    model = fit_scorecard(
        deduplicate_applications(train_df), fit_amount_caps(train_df), features
    )
    model.save(spark, model_dir)
    return Scorecard.load(spark, model_dir)


def load_or_train_model(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Scorecard:
    """Load the model shared by jobs in ``work_dir``, or train and save one if none exists."""
    model_dir = resolve_work_folder(spark, work_dir, MODEL)
    return Scorecard.load(spark, model_dir) or train_and_save(
        read_table(spark, data_dir, TRAIN), MAIN_FEATURES, model_dir
    )


def default_model_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save an interpretable logistic model and return its standardised coefficients."""
    train_df = read_table(spark, data_dir, TRAIN)
    model = train_and_save(
        train_df, MAIN_FEATURES, resolve_work_folder(spark, work_dir, MODEL)
    )
    rows = [(t.feature, t.scale.mean, t.scale.std_dev, t.weight) for t in model.terms]
    if model.intercept is not None:
        rows.append(("intercept", None, None, model.intercept))
    schema = "feature STRING, mean_value DOUBLE, std_dev DOUBLE, weight DOUBLE"
    return constant_table(spark, schema, rows)


def _fit_and_score(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[Scorecard, DataFrame]:
    tables = read_tables(spark, data_dir, recipe.APPLICATION_TABLES)
    model = train_and_save(
        tables[TRAIN], APPLICATION_FEATURES, join_path(output_dir, MODEL)
    )
    return model, model.score(
        union_reports(tables, lambda _, df: deduplicate_applications(df))
    )


def default_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on the labelled applications and write each applicant's probability of default."""
    output_dir = resolve_work_folder(spark, work_dir, "scores")
    _, scored_df = _fit_and_score(spark, data_dir, output_dir)
    scores = scored_df.selectExpr("table_name", ROW_ID, APPLICANT, LABEL, "probability")
    return write_table(scores, output_dir, SCORES_TABLE)


def default_score_reasons(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_reasons: int = 3
) -> DataFrame:
    """Return the columns that increase each application's risk most, ranked by contribution.

    ``log_odds_added`` is the column's exact contribution to the difference in log odds between this
    applicant and the average training applicant. An application with no positive contributions
    gets a single row with a null reason.
    """
    model, scored_df = _fit_and_score(
        spark, data_dir, resolve_work_folder(spark, work_dir, "reasons")
    )
    contributions = defaultdict(list)
    for term in model.terms:
        contributions[source_column(term.feature)].append(term.contribution)
    structs = ", ".join(
        f"struct({' + '.join(t)}, {literal(c)})" for c, t in contributions.items()
    )
    ranked = f"sort_array(CAST(array({structs}) AS ARRAY<STRUCT<added DOUBLE, name STRING>>), FALSE)"
    top_reasons = f"filter(slice({ranked}, 1, {n_reasons}), part -> part.added > 0)"
    return scored_df.selectExpr(
        "*", f"posexplode_outer({top_reasons}) AS (i, reason)"
    ).selectExpr(
        "table_name",
        ROW_ID,
        APPLICANT,
        "probability",
        "i + 1L AS place",
        "reason.name AS column_name",
        "reason.added AS log_odds_added",
    )
