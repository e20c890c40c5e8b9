"""Small models based on athlete height and weight, fitted with Spark on the full silver tables."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.measures import is_plausible
from lakeflume.functions.medals import won_medal
from lakeflume.operators.cleaning import refine, drop_null_rows
from lakeflume.operators.joins import preaggregated_join, lookup_join
from lakeflume.plans.athletes import cast_measures, filter_plausible_athletes
from lakeflume.schemas import MEASURES
from lakeflume.scratch import materialize

SEXES = ("female", "male")
# Hold out one in five athletes from training to measure the model's error.
HOLDOUT_MODULUS = 5
MIN_ROWS_PER_FIT = 30
TYPICAL_BMI = 22

FIRST_SCORED_YEAR = 2012
CATEGORICAL_FEATURES = ("sport", "sex", "country_noc", "is_team_sport")
_ENTRY_FEATURES = ("sport", "country_noc", "is_team_sport")
_NUM_HASHED_FEATURES = 1 << 13


def predict_weights(athletes: DataFrame) -> DataFrame:
    """Predict the weight of every athlete with a plausible height, using linear regression per sex.

    ``data_split`` is ``train``, ``test`` (held out) or ``missing`` (no plausible weight).
    """
    weight = F.when(is_plausible("weight"), F.col("weight"))
    split = (
        F.when(weight.isNull(), "missing")
        .when(F.col("athlete_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    dataset = (
        cast_measures(drop_null_rows(athletes, ["athlete_id"]))
        .filter(is_plausible("height"))
        .select(
            "athlete_id",
            "sex",
            "height",
            weight.alias("weight"),
            split.alias("data_split"),
        )
    )
    dataset = materialize(dataset, "weights")
    prediction = _fit_weight_regression(dataset.filter(F.col("data_split") == "train"))
    return dataset.withColumn("predicted_weight", prediction)


def _fit_weight_regression(training_set: DataFrame) -> Column:
    """Fit least-squares regressions in one aggregation and return the prediction expression.

    A sex that is unknown or has too few rows falls back to the model fitted on all rows.
    """
    height = F.col("height")

    def build_regression_expr(name: str, weight: Column) -> Column:
        slope = F.zeroifnull(F.regr_slope(weight, height))
        intercept = F.regr_avgy(weight, height) - slope * F.regr_avgx(weight, height)
        return F.struct(F.count(weight), slope, intercept).alias(name)

    per_sex_exprs = (
        build_regression_expr(sex, F.when(F.col("sex") == sex, F.col("weight")))
        for sex in SEXES
    )
    models = training_set.agg(
        build_regression_expr("all", F.col("weight")), *per_sex_exprs
    ).first()

    row_count, slope, intercept = models["all"]
    prediction = (
        intercept + slope * height if row_count else TYPICAL_BMI * (height / 100) ** 2
    )
    for sex in SEXES:
        row_count, slope, intercept = models[sex]
        if row_count >= MIN_ROWS_PER_FIT:
            per_sex_prediction = intercept + slope * height
            prediction = F.when(F.col("sex") == sex, per_sex_prediction).otherwise(
                prediction
            )
    return prediction


def predict_medal_probabilities(
    athletes: DataFrame, results: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train a logistic regression on entries before ``first_scored_year`` and score the later ones.

    Categorical features are hashed, so the model has a fixed size and handles unseen and null
    values. Expects silver athletes and raw results.
    """
    entries = refine(results).select(
        "result_id",
        "athlete_id",
        "edition_year",
        *_ENTRY_FEATURES,
        won_medal().alias("won_medal"),
    )
    athlete_features = filter_plausible_athletes(athletes).select(
        "athlete_id", "sex", *MEASURES
    )
    athlete_features = materialize(athlete_features, "bodies")
    is_training = F.col("edition_year") < first_scored_year

    training_set = materialize(
        _build_weighted_training_set(entries.filter(is_training), athlete_features),
        "training-cases",
    )
    columns = [
        "result_id",
        "athlete_id",
        "edition_year",
        *CATEGORICAL_FEATURES,
        *MEASURES,
        "won_medal",
    ]
    scoring_set = lookup_join(
        entries.filter(~is_training),
        athlete_features,
        ["athlete_id"],
        typical=lambda: results.filter(~is_training),
    ).select(*columns)

    medal_rate = training_set.agg(F.avg("label")).first()[0]
    if medal_rate in (None, 0, 1):
        # Training requires both classes, so fall back to a constant probability.
        default_probability = 0.5 if medal_rate is None else medal_rate
        return scoring_set.withColumn("medal_probability", F.lit(default_probability))
    estimator = LogisticRegression(
        weightCol="pairs", maxIter=15, regParam=0.001, tol=1e-4
    )
    predictions = estimator.fit(_with_features(training_set)).transform(
        _with_features(scoring_set)
    )
    probability = vector_to_array(F.col("probability"))[1].alias("medal_probability")
    return predictions.select(*columns, probability)


def _build_weighted_training_set(
    entries: DataFrame, athlete_features: DataFrame
) -> DataFrame:
    """Count ``pairs`` per combination of features and ``label``, for use as sample weights."""
    outcomes = entries.select("athlete_id", *_ENTRY_FEATURES, "won_medal")
    return (
        preaggregated_join(outcomes, athlete_features, "athlete_id")
        .groupBy(
            *CATEGORICAL_FEATURES,
            *MEASURES,
            F.col("won_medal").cast("double").alias("label"),
        )
        .agg(F.sum("repeats").alias("pairs"))
    )


def _with_features(df: DataFrame) -> DataFrame:
    # Typical height, weight and medal rate vary within a sport by sex and team or individual event.
    feature_crosses = {
        f"sport_by_{name}": F.concat_ws("/", "sport", name)
        for name in ("sex", "is_team_sport")
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*CATEGORICAL_FEATURES, *feature_crosses, *MEASURES],
        outputCol="features",
    )
    return hasher.transform(df.withColumns(feature_crosses))


def cluster_body_types(
    athletes: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each plausible row to the nearest of ``num_clusters`` k-means centroids.

    The model is fitted on distinct (height, weight) points, weighted by row count. Clusters are
    numbered by ascending centroid height.
    """
    dataset = materialize(
        filter_plausible_athletes(athletes).select("athlete_id", *MEASURES), "bodies"
    )
    points = dataset.groupBy(*MEASURES).agg(F.count("*").alias("rows"))
    if dataset.isEmpty():
        centroids = [(0.0, 0.0)]
    else:
        features = points.select(
            array_to_vector(F.array(*MEASURES)).alias("features"), "rows"
        )
        model = KMeans(
            k=num_clusters, weightCol="rows", seed=seed, maxIter=15, tol=0.1
        ).fit(features)
        centroids = sorted(
            {tuple(centroid.tolist()) for centroid in model.clusterCenters()}
        )
    candidates = (
        F.struct(
            F.hypot(F.col("height") - height, F.col("weight") - weight).alias(
                "distance"
            ),
            F.lit(cluster_no).alias("cluster_no"),
            F.lit(height).alias("centre_height"),
            F.lit(weight).alias("centre_weight"),
        )
        for cluster_no, (height, weight) in enumerate(centroids, 1)
    )
    assignments = dataset.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assignments.select(*dataset.columns, "nearest.*").drop("distance")
