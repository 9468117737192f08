"""Multiplicative effects on price, fitted by least squares from aggregated sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import (
    fingerprint,
    has_complete_variant,
    has_named_dealer,
    is_priced,
    mileage_km,
)
from lotwatch.operators.feed import latest_per_link
from lotwatch.operators.joins import broadcast_if_small, measure_size_bytes
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import VARIANT

LEVEL_ITERATIONS = 10

OLDEST_YEAR = 1990
DISTANCE_UNIT_KM = 10_000
MIN_USED_ADS = 10

# The sums in the collinearity check are exact, so rounding error only affects the last few bits.
COLLINEARITY_TOLERANCE = 1e-15


def fit_dealer_price_levels(sightings: DataFrame) -> DataFrame:
    """Estimate each dealer's ``price_factor``, controlling for variant mix; 1.03 means 3% more expensive.

    Variant and dealer effects on log price are fitted alternately, on one aggregated row per dealer and variant.
    """
    ads = latest_per_link(sightings.filter(is_priced())).filter(
        has_complete_variant() & has_named_dealer()
    )
    group_sums = materialize(
        ads.groupBy("dealer", fingerprint(*VARIANT).alias("variant")).agg(
            F.count("*").alias("ads"), F.sum(F.log("price")).alias("log_sum")
        )
    )
    dealers = materialize(
        group_sums.groupBy("dealer").agg(
            F.sum("ads").alias("ads"), F.count("*").alias("variants")
        )
    )
    size_bytes = {
        key: measure_size_bytes(group_sums.select(key).distinct(), key)
        for key in ("dealer", "variant")
    }

    def refit(key: str, other_key: str, other_effects: DataFrame) -> DataFrame:
        with_effects = group_sums.join(
            broadcast_if_small(other_effects, size_bytes[other_key]), other_key
        )
        return with_effects.groupBy(key).agg(
            F.expr("sum(log_sum - ads * effect) / sum(ads)").alias("effect")
        )

    effects = dealers.select("dealer", F.lit(0.0).alias("effect"))
    for _ in range(LEVEL_ITERATIONS):
        effects = materialize(
            refit("dealer", "variant", refit("variant", "dealer", effects))
        )
    return dealers.join(
        effects.select("dealer", F.exp("effect").alias("price_factor")), "dealer"
    )


def _exact_comoment(left: str, right: str) -> Column:
    """Return the covariance of two integer columns times the squared row count, exact until the final cast."""
    decimal_type = "decimal(28,0)"
    products = F.count("*") * F.sum((F.col(left) * F.col(right)).cast(decimal_type))
    return (
        products
        - F.sum(F.col(left).cast(decimal_type)) * F.sum(F.col(right).cast(decimal_type))
    ).cast("double")


def fit_depreciation(sightings: DataFrame, current_year: int) -> DataFrame:
    """Estimate each model's price when new and its depreciation factors per year and per 10,000 km.

    All three are null when age and mileage are collinear, for example when all vehicles are the same age.
    """
    used_ads = (
        latest_per_link(sightings.filter(is_priced()))
        .filter(
            F.col("mark_model").isNotNull()
            & F.col("year").between(OLDEST_YEAR, current_year)
        )
        .select(
            "mark_model",
            (current_year - F.col("year")).cast("long").alias("age"),
            mileage_km("condition").alias("km"),
            F.log("price").alias("y"),
        )
        .filter(F.col("km").isNotNull())
    )
    n_squared = F.pow(F.count("*"), 2)
    moments = used_ads.groupBy("mark_model").agg(
        F.count("*").alias("ads"),
        *[F.avg(name).alias(f"mean_{name}") for name in ("age", "km", "y")],
        _exact_comoment("age", "age").alias("age_age"),
        _exact_comoment("age", "km").alias("age_km"),
        _exact_comoment("km", "km").alias("km_km"),
        (n_squared * F.covar_pop("age", "y")).alias("age_y"),
        (n_squared * F.covar_pop("km", "y")).alias("km_y"),
    )
    determinant = F.expr("age_age * km_km - age_km * age_km")
    safe_determinant = F.when(
        determinant > COLLINEARITY_TOLERANCE * F.expr("age_age * km_km"), determinant
    )
    age_coef = F.expr("km_km * age_y - age_km * km_y") / safe_determinant
    km_coef = F.expr("age_age * km_y - age_km * age_y") / safe_determinant
    return moments.filter(F.col("ads") >= MIN_USED_ADS).select(
        "mark_model",
        "ads",
        F.exp(
            F.col("mean_y") - age_coef * F.col("mean_age") - km_coef * F.col("mean_km")
        ).alias("new_price"),
        F.exp(age_coef).alias("year_factor"),
        F.exp(km_coef * DISTANCE_UNIT_KM).alias("distance_factor"),
    )
