"""Build a canonical catalogue of variants from the sites' differing spellings.

Spellings that differ only in case, whitespace or word order share a normalised key. Unrelated wordings, such as an
engine on one site and a load volume on the other, are linked through vehicles matched across the sites: each match
counts as a vote that its two wordings are equivalent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.offers import fingerprint
from lotwatch.functions.spelling import model_family, modification_key, words_key
from lotwatch.operators.groups import first_per_group
from lotwatch.operators.joins import null_safe_join
from lotwatch.sources.storage import materialize
from lotwatch.vocabulary import SOURCE_A, SOURCE_B

# The normalisation function and catalogue column for each field of a spelling.
KEY_FUNCTIONS = {
    "mark_model": words_key,
    "complectation": words_key,
    "modification": modification_key,
}
CATALOGUE_COLUMNS = {
    "mark_model": "catalogue_model",
    "complectation": "catalogue_trim",
    "modification": "catalogue_modification",
}
SPELLING_KEY = ("source", *KEY_FUNCTIONS)
TERM_KEY = ("family", "field", "term")

# Minimum number and fraction of a source B term's matches that must agree before it is mapped.
MIN_VOTES = 2
MIN_AGREEMENT = 0.75


def collect_spellings() -> Column:
    """Aggregate an ad's sightings into its distinct spellings, the only part of them the catalogue needs."""
    return F.collect_set(F.struct(*SPELLING_KEY))


def _explode_terms() -> Column:
    """Explode each spelling into three rows, each with a ``field``, its raw ``wording`` and its normalised ``term``."""
    terms = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("wording"),
            key_fn(field).alias("term"),
        )
        for field, key_fn in KEY_FUNCTIONS.items()
    ]
    return F.inline(F.array(*terms))


def _learn_term_mappings(matched: DataFrame) -> DataFrame:
    """Map source B terms to their source A equivalents (``meaning``) by majority vote over matched vehicles."""
    matched_terms = matched.filter("matched_link IS NOT NULL").select(
        "vehicle_id", "family", "source", _explode_terms()
    )
    pairs = matched_terms.groupBy("vehicle_id", "family", "field").agg(
        F.max(F.when(F.col("source") == SOURCE_B, F.col("term"))).alias("term"),
        F.max(F.when(F.col("source") == SOURCE_A, F.col("term"))).alias("meaning"),
    )
    vote_counts = (
        pairs.filter("term <> '' AND meaning <> ''")
        .groupBy(*TERM_KEY, "meaning")
        .agg(F.count("*").alias("votes"))
    )
    top_candidates = vote_counts.groupBy(*TERM_KEY).agg(
        F.max(F.struct("votes", "meaning")).alias("best"),
        F.sum("votes").alias("all_votes"),
    )
    has_enough_votes = F.col("best.votes") >= F.greatest(
        F.lit(MIN_VOTES), MIN_AGREEMENT * F.col("all_votes")
    )
    return (
        top_candidates.filter(has_enough_votes)
        .select(*TERM_KEY, "best.meaning")
        .filter("meaning <> term")
    )


def learn_catalogue(sightings: DataFrame, matched: DataFrame) -> DataFrame:
    """Map every spelling used by a site to a ``variant_id`` and that variant's canonical wording.

    A spelling without a trim is a separate variant; ``modification_id`` is the join key to variants that have one.
    ``is_learned`` flags spellings resolved through matched vehicles rather than by text normalisation alone.
    """
    spellings = (
        sightings.filter("mark_model IS NOT NULL AND modification IS NOT NULL")
        .groupBy(*SPELLING_KEY)
        .agg(F.countDistinct("link").alias("ads"))
    )
    terms = materialize(
        spellings.select(
            "*", model_family("mark_model").alias("family"), _explode_terms()
        )
    )
    wording_counts = terms.groupBy(*TERM_KEY, "wording").agg(F.sum("ads").alias("uses"))
    canonical_wordings = first_per_group(
        wording_counts, TERM_KEY, [F.desc("uses"), "wording"]
    ).selectExpr(*TERM_KEY, "trim(wording) AS entry")
    mapped_terms = null_safe_join(
        terms, _learn_term_mappings(matched), TERM_KEY, "left"
    ).withColumn("term", F.coalesce("meaning", "term"))
    catalogue = (
        null_safe_join(mapped_terms, canonical_wordings, TERM_KEY, "left")
        .withColumn("entry", F.coalesce("entry", "term"))
        .groupBy(*SPELLING_KEY, "ads")
        .agg(
            *[
                F.max(F.when(F.col("field") == field, F.col("entry"))).alias(name)
                for field, name in CATALOGUE_COLUMNS.items()
            ],
            F.bool_or(F.col("meaning").isNotNull()).alias("is_learned"),
        )
    )
    modification_id = fingerprint(
        CATALOGUE_COLUMNS["mark_model"], CATALOGUE_COLUMNS["modification"]
    )
    return catalogue.withColumns(
        {
            "modification_id": modification_id,
            "variant_id": fingerprint(*CATALOGUE_COLUMNS.values()),
        }
    )
