"""Estimate an ad's fair price from earlier ads.

The baseline is the median price of the ad's vehicle model. A robust regression over hashed features then predicts the
log ratio of the price to that baseline. Feature values unseen in training have no weight, so predictions for such ads
fall back towards the baseline.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.dates import utc_date
from lotwatch.functions.offers import mileage_km
from lotwatch.functions.text import normalize_name, or_default
from lotwatch.models.features import indicator, is_used, get_initial_offers
from lotwatch.operators.groups import has_hot_group
from lotwatch.operators.joins import null_safe_join
from lotwatch.operators.medians import build_histogram, compute_medians
from lotwatch.sources.storage import materialize

NUM_HASHED_FEATURES = 1 << 16
MAX_ITERATIONS = 20
REG_PARAM = 1e-5

# Huber loss via iteratively reweighted least squares: an outlier with a residual above this threshold, such as a
# price mistyped by a factor of ten, has no more influence than one at the threshold.
HUBER_DELTA = 0.15
REWEIGHTING_ITERATIONS = 2

FEATURES = (
    "model",
    "model_trim",
    "model_modification",
    "seller",
    "site",
    "availability",
    "used",
    "age",
    "distance",
)


def _build_features() -> dict[str, Column]:
    age_decades = (F.year(utc_date("captured_at")) - F.col("year")) / 10
    return {
        "model": F.col("mark_model"),
        "model_trim": F.concat_ws("|", "mark_model", "complectation"),
        "model_modification": F.concat_ws("|", "mark_model", "modification"),
        "seller": normalize_name("dealer"),
        "site": F.col("source"),
        "availability": F.col("in_stock"),
        "used": indicator(is_used()),
        "age": F.least(F.greatest(age_decades, F.lit(0.0)), F.lit(5.0)),
        "distance": F.log1p(or_default(mileage_km("condition"), 0) / 100_000),
    }


def _with_baseline(ads: DataFrame) -> DataFrame:
    """Add the vehicle model's median training price, falling back to the overall median (keyed by a null model)."""
    training_ads = ads.filter("is_early").withColumn(
        "model", F.explode(F.array("model", F.lit(None)))
    )
    histogram = materialize(build_histogram(training_ads, ["model"], "price"))
    medians = materialize(
        compute_medians(
            histogram,
            ["model"],
            "baseline_price",
            split=has_hot_group(histogram, ["model"]),
        )
    )
    overall_median = (
        medians.filter(F.col("model").isNull()).select("baseline_price").scalar()
    )
    joined = null_safe_join(ads, medians.drop("weight"), ["model"], "left")
    return joined.withColumn(
        "baseline_price", F.coalesce("baseline_price", overall_median)
    )


def prepare_datasets(sightings: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split ads into a training set, first seen before the cutoff, and a scoring set of the later ads."""
    with_features = get_initial_offers(sightings, cutoff).withColumns(_build_features())
    ads = _with_baseline(
        materialize(with_features.select("link", "price", "is_early", *FEATURES))
    )
    ads = materialize(
        ads.withColumn("log_ratio", F.log(F.col("price") / F.col("baseline_price")))
    )
    return ads.filter(F.col("is_early")), ads.filter(~F.col("is_early"))


def train(training_ads: DataFrame) -> PipelineModel | None:
    """Fit the regression on all the training ads, or return None if there are none."""
    if training_ads.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="log_ratio",
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        regParam=REG_PARAM,
        standardization=False,
    )
    pipeline = Pipeline(stages=[hasher, regression.setWeightCol("weight")])
    weight = HUBER_DELTA / F.greatest(
        F.abs(F.col("log_ratio") - F.col("prediction")), F.lit(HUBER_DELTA)
    )
    predictions = training_ads.withColumn("prediction", F.lit(0.0))
    for _ in range(REWEIGHTING_ITERATIONS):
        model = pipeline.fit(
            predictions.select(*training_ads.columns, weight.alias("weight"))
        )
        predictions = model.transform(training_ads)
    return model


def score(ads: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Compute each ad's ``fair_price`` and the ratio of its price to it. Return no rows if ``model`` is None."""
    predictions = (
        model.transform(ads)
        if model
        else ads.limit(0).withColumn("prediction", F.lit(0.0))
    )
    with_fair_price = predictions.withColumn(
        "fair_price", F.col("baseline_price") * F.exp("prediction")
    )
    return with_fair_price.selectExpr(
        "link",
        "price",
        "baseline_price",
        "fair_price",
        "price / fair_price AS price_ratio",
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the median relative error of the model and of the baseline."""

    def median_relative_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col) / F.col("price") - 1), 0.5
        )

    return scored.agg(
        F.count("*").alias("ads"),
        median_relative_error("fair_price").alias("model_error"),
        median_relative_error("baseline_price").alias("baseline_error"),
    )
