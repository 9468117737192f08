"""Cluster dealers by sales behaviour, using k-means on standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import has_named_dealer, is_in_stock
from lotwatch.functions.text import or_default
from lotwatch.models.features import indicator
from lotwatch.operators.feed import latest_per_link
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import PREMIUM

FEATURES = ("discount_share", "stock_share", "premium_share", "mean_photos")
MIN_ADS = 5
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)


def build_dealer_features(sightings: DataFrame) -> DataFrame:
    """Compute features for each named dealer with at least ``MIN_ADS`` ads, using each ad's latest sighting."""
    return (
        latest_per_link(sightings)
        .filter(has_named_dealer())
        .groupBy("dealer")
        .agg(
            F.count("*").alias("ads"),
            F.avg(indicator(F.col("price") < F.col("full_price"))).alias(
                "discount_share"
            ),
            F.avg(indicator(is_in_stock())).alias("stock_share"),
            F.avg(indicator(F.col("services").contains(PREMIUM))).alias(
                "premium_share"
            ),
            F.avg(or_default("photos", 0)).alias("mean_photos"),
        )
        .filter(F.col("ads") >= MIN_ADS)
    )


def assign_segments(dealer_features: DataFrame) -> DataFrame:
    """Add each dealer's zero-based cluster ID as ``segment``."""
    dealers = materialize(dealer_features)
    if dealers.isEmpty():
        return dealers.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        dealers
    )
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    # The block solver fails when there are fewer distinct dealers than segments.
    models = [
        KMeans(k=NUM_SEGMENTS, seed=seed, solver="row", predictionCol="segment").fit(
            scaled
        )
        for seed in SEEDS
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).drop("raw", "features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the dealer count and mean feature values for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("dealers"), *means)
