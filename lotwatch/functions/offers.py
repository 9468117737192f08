"""Row-level Column expressions for parsing, filtering and formatting offers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.text import extract_digits, first_match, replace
from lotwatch.vocabulary import IN_STOCK, IN_TRANSIT, NO, TO_ORDER, YES


def plausible_price(text: Column | str) -> Column:
    """Parse a price from 10,000 to 999,999,999, otherwise null. This excludes bait prices and concatenated price ranges."""
    five_to_nine_significant_digits = r"^(?=.{1,18}\z)0*[1-9][0-9]{4,8}\z"
    return first_match(extract_digits(text), five_to_nine_significant_digits).cast(
        "long"
    )


def has_complete_variant() -> Column:
    """Return whether model, modification and year are all non-null. The trim level may be missing."""
    return F.expr(
        "mark_model IS NOT NULL AND modification IS NOT NULL AND year IS NOT NULL"
    )


def has_named_dealer() -> Column:
    """Return whether the seller has a name; private sellers have none."""
    return F.expr("dealer IS NOT NULL AND dealer <> ''")


def is_priced() -> Column:
    """Return whether the row has a plausible (non-null) price."""
    return F.col("price").isNotNull()


def is_client() -> Column:
    """Return whether the row's dealer is the task's client; false if either name is null."""
    return F.expr("coalesce(dealer = dealer_name, false)")


def is_in_stock() -> Column:
    """Return whether the vehicle is in stock."""
    return F.col("in_stock") == IN_STOCK


def is_for_order() -> Column:
    """Return whether the vehicle is in transit or must be ordered."""
    return F.col("in_stock").isin(IN_TRANSIT, TO_ORDER)


def mileage_km(condition: Column | str) -> Column:
    """Parse a used vehicle's mileage in kilometres; null for new vehicles and for engine hours."""
    return first_match(condition, r"^[0-9]{1,7}(?= км\z)").cast("long")


def format_yes_no(condition: Column) -> Column:
    """Format a boolean as the yes/no label used in reports."""
    return F.when(condition, YES).otherwise(NO)


def format_modification(*parts: Column) -> Column:
    """Concatenate the parts in the lowercase, slash-separated format used by both sites; null if any part is null."""
    separated = [item for part in parts for item in (F.lit("/"), part)][1:]
    return F.lower(replace(F.concat(*separated), "/", " / "))


def price_flag(difference: Column) -> Column:
    """Return 'cheaper' or 'dearer' based on the sign of the difference from the client's price; null if there is none."""
    return F.when(difference < 0, "cheaper").when(difference > 0, "dearer")


def fingerprint(*columns: str) -> Column:
    """Hash the given columns into a deterministic, fixed-width ID."""
    return F.md5(F.to_json(F.struct(*columns)))
