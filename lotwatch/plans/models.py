"""Model training, persistence and scoring jobs."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.analytics.history import last_capture_day, active_ads
from lotwatch.models import (
    catalogue,
    fair_price,
    matching,
    price_factors,
    removal,
    segments,
    trims,
)
from lotwatch.plans.inputs import RUN_DATE, TRAIN_CUTOFF, load_offer_feed
from lotwatch.sources.journal import publish
from lotwatch.sources.storage import (
    materialize,
    resolve_output_folder,
    generate_unique_name,
)
from lotwatch.vocabulary import VARIANT


def _save_and_reload(
    model: PipelineModel | None, output: str
) -> tuple[PipelineModel | None, str | None]:
    """Save a model to a unique directory and reload it, so that scoring verifies the saved artifact."""
    if model is None:
        return None, None
    model_path = f"{output}/model-{generate_unique_name()}"
    model.save(model_path)
    return PipelineModel.load(model_path), model_path


def _publish_metrics(metrics: DataFrame, model_path: str | None, output: str) -> None:
    """Publish evaluation metrics with the model path, so the latest version points to the latest model."""
    publish(
        metrics.withColumn("model_path", F.lit(model_path).cast("string")),
        f"{output}/quality",
    )


def fair_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Train a fair price model on ads before the cutoff and score later ads with the saved model."""
    output = resolve_output_folder(spark, output)
    train_df, test_df = fair_price.prepare_datasets(
        load_offer_feed(spark, data_dir).sightings(), train_before
    )
    model, model_path = _save_and_reload(fair_price.train(train_df), output)
    scored = fair_price.score(test_df, model)
    _publish_metrics(fair_price.evaluate(scored), model_path, output)
    return scored


def ad_removal_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Predict which ads will be removed by the next scrape, as a proxy for sales."""
    output = resolve_output_folder(spark, output)
    train_df, test_df = removal.prepare(load_offer_feed(spark, data_dir), train_before)
    model, model_path = _save_and_reload(removal.train(train_df), output)
    scored = materialize(removal.score(test_df, model))
    _publish_metrics(removal.quality(scored), model_path, output)
    return scored


def trim_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before: date = TRAIN_CUTOFF,
) -> DataFrame:
    """Impute missing trims so that the affected ads can be compared with the correct variant."""
    output = resolve_output_folder(spark, output)
    train_df, scoring_df = trims.prepare(
        load_offer_feed(spark, data_dir).sightings(), train_before
    )
    scored = materialize(
        trims.score(scoring_df, publish(trims.train(train_df), f"{output}/model"))
    )
    publish(trims.quality(scored), f"{output}/quality")
    return scored


def dealer_segments(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Segment dealers by discount, stock, paid promotion and photo features."""
    segmented = segments.assign_segments(
        segments.build_dealer_features(load_offer_feed(spark, data_dir).sightings())
    )
    publish(
        segments.describe_segments(segmented),
        f"{resolve_output_folder(spark, output)}/segments",
    )
    return segmented


def dealer_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dealer's price level, controlling for its variant mix."""
    return price_factors.fit_dealer_price_levels(
        load_offer_feed(spark, data_dir).sightings()
    )


def depreciation_fit(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit used vehicle depreciation by age and mileage for each vehicle model."""
    return price_factors.fit_depreciation(
        load_offer_feed(spark, data_dir).sightings(), run_date.year
    )


def cross_source_vehicle_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ad a ``vehicle_id``, shared by ads for the same vehicle across the two sources."""
    return matching.match_ads(load_offer_feed(spark, data_dir).sightings()).select(
        "link",
        "source",
        "vehicle_id",
        "matched_link",
        "matched_by",
        "region",
        "dealer",
        *VARIANT,
        "list_price",
    )


def dealer_vehicle_stock(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Count each dealer's ads and stock on ``day`` (default: latest), deduplicating vehicles across sources."""
    feed = load_offer_feed(spark, data_dir)
    listed_ads = active_ads(feed, day or last_capture_day(feed))
    return matching.count_vehicle_stock(
        listed_ads, matching.match_ads(feed.sightings())
    )


def variant_catalogue_learning(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Learn and write a canonical variant catalogue from each source's model, trim and modification spellings."""
    matched = matching.match_ads(
        load_offer_feed(spark, data_dir).sightings(),
        spellings=catalogue.collect_spellings(),
    )
    variant_catalogue = catalogue.learn_catalogue(
        matched.select("link", F.inline("spellings")), matched
    )
    return publish(
        variant_catalogue, f"{resolve_output_folder(spark, output)}/catalogue"
    )
