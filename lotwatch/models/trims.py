"""Impute missing trims from price, using the median price of each trim within a model and modification."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.models.features import indicator, get_initial_offers
from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import fan_out, null_safe_join
from lotwatch.sources.storage import materialize

# Prices within a trim are assumed to follow a Student's t-distribution with this relative scale and these degrees
# of freedom. Its heavy tails favour the most common trim when a price is far from every trim's median.
PRICE_SCALE = 0.03
DEGREES_OF_FREEDOM = 3


def prepare(sightings: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split ads into a training set (known trim, seen before the cutoff) and all remaining ads."""
    ads = materialize(
        get_initial_offers(sightings, cutoff).selectExpr(
            "link",
            "mark_model",
            "modification",
            "nullif(complectation, '') AS known_trim",
            "ln(coalesce(full_price, price)) AS log_price",
            "is_early AND complectation <> '' AS is_training",
        )
    )
    return ads.filter("is_training"), ads.filter("NOT is_training")


def train(training: DataFrame) -> DataFrame:
    """Compute each trim's ad count and median log price, per modification and model-wide (null modification)."""
    trim_keys = ["mark_model", "known_trim"]
    return (
        training.groupingSets(
            [[*trim_keys, "modification"], trim_keys], *trim_keys, "modification"
        )
        .agg(
            F.count("*").alias("ads"),
            F.percentile_approx("log_price", 0.5).alias("level"),
        )
        .withColumnRenamed("known_trim", "trim")
    )


def score(ads: DataFrame, trim_stats: DataFrame) -> DataFrame:
    """Predict the most likely trim for each ad of a known vehicle model, with its most common trim as a baseline."""
    join_keys = ["mark_model", "modification"]
    known_groups = (
        trim_stats.select(*join_keys)
        .distinct()
        .withColumn("known_modification", F.col("modification"))
    )
    keyed_ads = null_safe_join(ads, known_groups, join_keys, "left").withColumn(
        "modification", F.col("known_modification")
    )
    deviation = (F.col("log_price") - F.col("level")) / PRICE_SCALE
    log_posterior = F.log("ads") - (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(
        deviation * deviation / DEGREES_OF_FREEDOM
    )
    candidates = fan_out(keyed_ads, trim_stats, join_keys, nulls_match=True)
    predictions = first_per_group(candidates, ["link"], [log_posterior.desc(), "trim"])
    baseline = first_per_group(
        trim_stats.filter("modification IS NULL"),
        ["mark_model"],
        [F.desc("ads"), "trim"],
    )
    return null_safe_join(
        predictions,
        baseline.selectExpr("mark_model", "trim AS baseline_trim"),
        ["mark_model"],
    ).selectExpr(
        "link", "mark_model", "known_trim", "baseline_trim", "trim AS predicted_trim"
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute model and baseline accuracy on ads with a known trim."""
    return scored.filter(F.col("known_trim").isNotNull()).agg(
        F.count("*").alias("ads"),
        F.avg(indicator(F.expr("predicted_trim = known_trim"))).alias("model_accuracy"),
        F.avg(indicator(F.expr("baseline_trim = known_trim"))).alias(
            "baseline_accuracy"
        ),
    )
