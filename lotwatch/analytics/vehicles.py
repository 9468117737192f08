"""Discount statistics and relisted vehicle detection based on full ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.extraction.details import DISCOUNT_LABELS
from lotwatch.operators.groups import first_per_group


def _get_latest_per_link(ads: DataFrame) -> DataFrame:
    return first_per_group(ads, ["link"], [F.desc("page_id")])


def discount_terms(full_ads: DataFrame) -> DataFrame:
    """Aggregate ad counts and discount sizes, both absolute and as a share of price, per model and discount type."""
    ads = _get_latest_per_link(full_ads.filter(F.col("mark").isNotNull()))
    discount = F.when(F.col("amount") > 0, F.col("amount"))
    return (
        ads.unpivot(["mark", "model", "price"], list(DISCOUNT_LABELS), "kind", "amount")
        .groupBy("mark", "model", "kind")
        .agg(
            F.count("*").alias("ads"),
            F.count(discount).alias("offering"),
            F.avg(discount).alias("mean_amount"),
            F.max(discount).alias("max_amount"),
            F.avg(F.when(F.col("price") > 0, discount / F.col("price"))).alias(
                "mean_share"
            ),
        )
    )


def relisted_vins(full_ads: DataFrame) -> DataFrame:
    """Return unmasked VINs listed under multiple links, with the first and last link, price range and price change."""
    ads_with_vin = full_ads.filter(F.trim("vin").rlike(r"^[A-Za-z0-9]{17}\z"))
    listing = F.struct("fetched_at", "page_id", "link", "price")
    first, last = F.min(listing), F.max(listing)
    return (
        _get_latest_per_link(ads_with_vin)
        .groupBy(F.upper(F.trim("vin")).alias("vin"))
        .agg(
            F.count("*").alias("links"),
            first["link"].alias("first_link"),
            last["link"].alias("last_link"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.try_subtract(last["price"], first["price"]).alias("price_change"),
        )
        .filter(F.col("links") > 1)
    )
