"""K-means segmentation of applicants by income, loan, age and employment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from loanloom import recipe
from loanloom.functions.columns import ROW_ID
from loanloom.models.scorecard import standardised_vector
from loanloom.operators.frames import aggregate
from loanloom.operators.scaling import fit_scales
from loanloom.plans.cleaning import clean_applications, fit_amount_caps
from loanloom.recipe import LABEL, TRAIN
from loanloom.session import map_concurrently
from loanloom.sources.scratch import materialize
from loanloom.sources.tables import read_table

SEGMENT_COLUMNS = (*recipe.CAPPED_AMOUNTS, "days_birth", "days_employed")


def applicant_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8, n_starts: int = 3
) -> DataFrame:
    """Return each cleaned applicant's k-means segment and standardised distance to its centroid.

    A single run can converge to a poor local optimum, so the lowest-cost of ``n_starts`` runs is
    used. The label is not a feature; it is passed through to compare risk between segments.
    """
    train_df = read_table(spark, data_dir, TRAIN)
    cleaned_df = clean_applications(train_df, fit_amount_caps(train_df))
    applicants = materialize(cleaned_df.selectExpr(ROW_ID, LABEL, *SEGMENT_COLUMNS))
    features = {name: name for name in SEGMENT_COLUMNS}
    scales = fit_scales(applicants, features)
    if not any(scale.varies for scale in scales.values()):
        return applicants.selectExpr(ROW_ID, LABEL, "1L AS segment", "0D AS distance")

    vectors = applicants.select(ROW_ID, LABEL, standardised_vector(features, scales))
    models_by_seed = map_concurrently(
        spark,
        range(n_starts),
        lambda seed: KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.02).fit(
            vectors
        ),
    )
    best_model = min(
        models_by_seed.values(), key=lambda model: model.summary.trainingCost
    )
    clustered_df = best_model.transform(vectors).withColumn(
        "point", vector_to_array("features")
    )
    dims = range(len(features))
    centroids = aggregate(
        clustered_df,
        ["prediction"],
        centre=f"array({', '.join(f'avg(point[{i}])' for i in dims)})",
    )
    squared_distance = " + ".join(f"pow(point[{i}] - centre[{i}], 2)" for i in dims)
    return clustered_df.join(broadcast(centroids), "prediction").selectExpr(
        ROW_ID,
        LABEL,
        "prediction + 1L AS segment",
        f"sqrt({squared_distance}) AS distance",
    )
