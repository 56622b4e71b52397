"""Models that predict missing damage labels, storm ratings and life expectancies.

Each job holds out a fifth of the labelled rows by id and scores them along with the unlabelled rows, so
accuracy can be evaluated directly from the job's output.
"""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    col,
    concat_ws,
    get,
    lit,
    log1p,
    substring,
    when,
    zeroifnull,
)

from tractwise.functions.text import terms
from tractwise.jobs import job
from tractwise.plans.buildings import current_buildings
from tractwise.plans.life import current_life_expectancy
from tractwise.plans.risk import tract_profiles
from tractwise.plans.storm_analysis import ef_number
from tractwise.plans.storms import current_points
from tractwise.storage.folders import materialize

# Fallback predictions for when the training set is empty.
UNINFORMED_PROBABILITY = 0.5
UNINFORMED_RATING = "EF0"
UNINFORMED_YEARS = 78.0


@job
def damage_classifier(
    spark: SparkSession, data_dir: str, merged_dir: str | None = None
) -> DataFrame:
    """Predict the probability that a building is damaged, using logistic regression on its size and surroundings."""
    shares = [
        _clip(name, 1) for name in ("damage_pct_10m", "damage_pct_20m", "unknown_pct")
    ]
    features = [*shares, _log_transform("shape_area"), _log_transform("shape_length")]
    is_training = col("damaged").isin(0, 1) & (col("id") % 5 != 0)
    training, scored = _split_and_impute(
        current_buildings(spark, data_dir, merged_dir),
        ["id", "damaged"],
        features,
        is_training,
    )
    if training.isEmpty():
        probability = lit(UNINFORMED_PROBABILITY)
    else:
        estimator = LogisticRegression(
            labelCol="damaged", family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
        )
        scored = estimator.fit(training).transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select(
        "id",
        "damaged",
        probability.alias("probability"),
        (probability >= 0.5).cast("int").alias("predicted"),
    )


@job
def life_expectancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tract life expectancy, using ridge regression on population, income, employment and poverty."""
    tracts = tract_profiles(spark, data_dir).join(
        current_life_expectancy(spark, data_dir), "geo_id", "left"
    )
    features = [
        _log_transform("population"),
        _log_transform("median_income"),
        _clip("pct_employed", 100),
        _clip("pct_poor", 100),
    ]
    is_training = col("life_expectancy").isNotNull() & ~_is_held_out("geo_id")
    training, scored = _split_and_impute(
        tracts, ["geo_id", "life_expectancy"], features, is_training
    )
    if training.isEmpty():
        scored = scored.withColumn("prediction", lit(UNINFORMED_YEARS))
    else:
        estimator = LinearRegression(
            labelCol="life_expectancy", solver="normal", regParam=0.01
        )
        scored = estimator.fit(training).transform(scored)
    return scored.select(
        "geo_id",
        "life_expectancy",
        col("prediction").alias("predicted_years", metadata={}),
    )


@job
def storm_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a point's storm rating, using naive Bayes on its tokenized damage description and comments."""
    tokens = array_distinct(terms(concat_ws(" ", "degree_of_damage", "comments")))
    is_training = ef_number().isNotNull() & ~_is_held_out("point_id")
    points = current_points(spark, data_dir).select(
        "point_id", "ef_rating", tokens.alias("words"), is_training.alias("trains")
    )
    points = HashingTF(
        inputCol="words", outputCol="features", numFeatures=1 << 14
    ).transform(materialize(points))
    training = points.where("trains")
    scored = points.where(~col("trains"))
    ratings = sorted(
        row.ef_rating for row in training.select("ef_rating").distinct().collect()
    )
    if ratings:
        labelled = training.withColumn(
            "label", array_position(lit(ratings), col("ef_rating")) - 1
        )
        scored = NaiveBayes(smoothing=0.01).fit(labelled).transform(scored)
        predicted = get(lit(ratings), col("prediction").cast("int"))
    else:
        predicted = lit(UNINFORMED_RATING)
    return scored.select("point_id", "ef_rating", predicted.alias("predicted_rating"))


def _split_and_impute(
    df: DataFrame,
    passthrough_cols: list[str],
    features: list[Column],
    is_training: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return training and scoring sets with a ``features`` vector, imputing missing values with the training mean."""
    feature_cols = [f"input_{i}" for i in range(len(features))]
    df = materialize(
        df.select(*passthrough_cols, is_training.eqNullSafe(True), *features).toDF(
            *passthrough_cols, "trains", *feature_cols
        )
    )
    means = (
        df.where("trains")
        .agg(*(zeroifnull(avg(name)) for name in feature_cols))
        .first()
    )
    df = df.fillna(dict(zip(feature_cols, means))).withColumn(
        "features", array_to_vector(array(*feature_cols))
    )
    return df.where("trains"), df.where(~col("trains"))


def _is_held_out(id_col: str) -> Column:
    return substring(id_col, -1, 1).isin("0", "5")


def _clip(col_name: str, upper_bound: float) -> Column:
    value = col(col_name).cast("double")
    return when(value < 0, 0).when(value > upper_bound, upper_bound).otherwise(value)


def _log_transform(col_name: str) -> Column:
    return log1p(when(col(col_name) >= 0, col(col_name)))
