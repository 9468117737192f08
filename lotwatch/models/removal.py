"""Predict which ads will be removed by the next scrape, using logistic regression on point-in-time features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.analytics.history import SEARCH_AD_KEYS
from lotwatch.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from lotwatch.functions.offers import has_named_dealer, is_in_stock
from lotwatch.functions.text import or_default
from lotwatch.models.features import indicator, is_used
from lotwatch.operators.feed import OfferFeed
from lotwatch.operators.groups import (
    following,
    with_window_columns,
    row_number,
    running_max,
    with_aggregates,
)
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import PREMIUM, SCRAPE_VARIANT

MAX_ITERATIONS = 20
REG_PARAM = 1e-3


def _build_features() -> dict[str, Column]:
    """Build the feature columns. They use no data from after the sighting's scrape, except the next scrape's time."""
    features = {
        "log_hours_to_next": F.log1p(
            micros_between("captured_at", "next_at") / MICROS_PER_HOUR
        ),
        "is_new_ad": indicator(F.col("times_seen") == 1),
        "against_rivals": F.tanh(10 * (F.log("price") - F.col("usual_log_price"))),
        "was_cut": indicator(F.col("price") < F.col("highest_price")),
        "has_discount": indicator(F.col("price") < F.col("full_price")),
        "is_in_stock": indicator(is_in_stock()),
        "is_used": indicator(is_used()),
        "is_premium": indicator(F.col("services").contains(PREMIUM)),
        "is_from_dealer": indicator(has_named_dealer()),
        "log_photos": F.log1p("photos"),
    }
    return {name: or_default(feature, 0.0) for name, feature in features.items()}


def prepare(feed: OfferFeed, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Label sightings with ``gone`` and split into training (outcome before cutoff) and test (captured from cutoff on)."""
    sightings = feed.sightings(feed.timeline)
    with_avg_price = with_aggregates(
        sightings,
        SCRAPE_VARIANT,
        split=feed.hot_scrape,
        usual_log_price=F.avg(F.log("price")),
    )
    window_cols = {
        "times_seen": row_number(),
        "highest_price": running_max("price"),
        "after": following("scrape_no"),
    }
    with_history = with_window_columns(
        with_avg_price,
        SEARCH_AD_KEYS,
        ["scrape_no"],
        split=feed.hot_search,
        **window_cols
    )
    is_removed = ~F.col("after.scrape_no").eqNullSafe(F.col("scrape_no") + 1)
    features = [feature.alias(name) for name, feature in _build_features().items()]
    examples = materialize(
        with_history.filter(F.col("next_at").isNotNull()).select(
            "scrape_id",
            "link",
            "captured_at",
            "next_at",
            is_removed.alias("gone"),
            *features
        )
    )
    return examples.filter(utc_date("next_at") < F.lit(cutoff)), examples.filter(
        utc_date("captured_at") >= F.lit(cutoff)
    )


def train(training: DataFrame) -> PipelineModel | None:
    """Fit the model, or return None if the training data doesn't contain both classes."""
    if training.select("gone").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(_build_features()), outputCol="features")
    regression = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=REG_PARAM)
    return Pipeline(stages=[assembler, regression]).fit(
        training.withColumn("label", indicator(F.col("gone")))
    )


def score(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each example's removal ``probability``. The result is empty if there is no model."""
    output_cols = ["scrape_id", "link", "gone"]
    if model is None:
        return examples.limit(0).select(*output_cols, F.lit(0.0).alias("probability"))
    return model.transform(examples).select(
        *output_cols, vector_to_array("probability")[1].alias("probability")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve and the predicted and actual removal rates."""
    labelled = scored.withColumn("label", indicator(F.col("gone")))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if scored.isEmpty() else evaluator.evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("cases"),
        F.avg("label").alias("gone_share"),
        F.avg("probability").alias("predicted_share"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
