"""Normalize vehicle descriptions into keys that match across the two sites."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.text import first_match, pieces

# The generation suffix of a model name, such as "II" or "II Рестайлинг".
GENERATION_PATTERN = r" [IVX]+(?: Рестайлинг.*)?\z"

# Body style and gearbox terms used by the sites.
BODY_STYLES = "седан|хэтчбек|лифтбек|универсал|внедорожник|купе|кабриолет|минивэн|пикап|фургон|самосвал|тягач"
GEARBOXES = "механика|автомат|робот|вариатор"


def words_key(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing whitespace to single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"[\s\h]+", " ")))


def model_family(mark_model: Column | str) -> Column:
    """Return the normalized make and model without the generation, which source B often omits."""
    return words_key(F.regexp_replace(mark_model, GENERATION_PATTERN, ""))


def modification_key(modification: Column | str) -> Column:
    """Build a key from a modification's parts, ignoring case, whitespace and order.

    For electric motors, one site lists kilowatts while the other lists a displacement of 0, so both are dropped.
    """
    parts = pieces(F.regexp_replace(F.lower(modification), r"[\s\h]+", ""), "/")
    return F.array_join(
        F.sort_array(F.filter(parts, lambda part: ~part.rlike(r"^(0|[0-9]+квт)?\z"))),
        "/",
    )


def horsepower(modification: Column | str) -> Column:
    """Extract the engine's horsepower from the modification, or null if absent."""
    return first_match(modification, r"(?<![0-9])[0-9]{1,4}(?= ?л\.с\.)").cast("int")


def engine_litres(modification: Column | str) -> Column:
    """Extract the engine displacement in litres from the modification, or null if absent."""
    return first_match(
        modification, r"(?<![0-9.])[0-9]{1,2}(?:\.[0-9])?(?= ?л(?![.\p{L}]))"
    ).cast("double")


def body_style(modification: Column | str) -> Column:
    """Extract the body style from the modification, or null if absent."""
    return first_match(F.lower(modification), BODY_STYLES)


def gearbox(modification: Column | str) -> Column:
    """Extract the gearbox type from the modification, or null if absent."""
    return first_match(F.lower(modification), GEARBOXES)
