"""Format-preserving pseudonymisation of personal data (PII).

A value that passes its format's validation is replaced by another valid value of that format, chosen by a keyed
permutation. The mapping is one-to-one and consistent across documents, and needs no lookup table or shuffle.
Anyone with the key can restore the original values.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotwatch.llm import arrays, date_styles
from lotwatch.llm.alphabets import (
    COMBINING_MARKS,
    UNSPACED_SCRIPT_RANGES,
    Alphabets,
    has_other_case,
)
from lotwatch.llm.corpus import select_id_and_text
from lotwatch.llm.feistel import DIGITS, FeistelCipher, character_classes

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
ALPHANUMERIC = Alphabets()
HEXADECIMAL = character_classes(string.digits, "abcdef", "ABCDEF")
BASE_32 = character_classes(string.ascii_uppercase, "234567", "0189")

SECRET_LABEL = r"""(?i:api[_-]?key|passwd|password|secret|token)["']? ?[=:] ?["']?"""
SECRET_TERMINATORS = rf"""\s"'`<>«»“”{UNSPACED_SCRIPT_RANGES}"""
SECRET_VALUE = rf"(?=[^{SECRET_TERMINATORS}=:0-9]*[0-9])[^{SECRET_TERMINATORS}]{{7,}}[^{SECRET_TERMINATORS}.,;:)\]}}。，]"
# A letter or digit that would make an adjacent value part of a longer word.
WORD_CHAR = rf"[^\W_{UNSPACED_SCRIPT_RANGES}]"
LOCAL_PART_CHAR = rf"(?:[^\W{UNSPACED_SCRIPT_RANGES}]|[.%+-]|(?![{UNSPACED_SCRIPT_RANGES}])[{COMBINING_MARKS}])"
EMAIL_LOCAL_PART = rf"(?<!{LOCAL_PART_CHAR}){LOCAL_PART_CHAR}+|(?<![{UNSPACED_SCRIPT_RANGES}])[{UNSPACED_SCRIPT_RANGES}]+"
TRUNK_PHONE = r"8[ -]?(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}"
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}

# Regex for each PII type. If several match at the same position, the first one listed takes precedence.
PII_PATTERNS = {
    "email": rf"(?:{EMAIL_LOCAL_PART})@(?:[\w{COMBINING_MARKS}-]+\.)+(?:[A-Za-z]{{2,}}|(?:[^\W\d_]|[{COMBINING_MARKS}]){{2,}})",
    "access_key": r"A[KS]IA[A-Z0-9]{16}",
    "secret": SECRET_LABEL + SECRET_VALUE,
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "phone": "|".join(
        [
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}",
            r"\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}",
            TRUNK_PHONE,
        ]
    ),
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "date": date_styles.DATE_PATTERN,
    "ipv4": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "ipv6": r"[23][0-9a-fA-F]{3}(?:::?[0-9a-fA-F]{1,4}){1,7}",
}
ANY_PII_PATTERN = "|".join(
    f"(?P<{pii_type}>{pattern})" for pii_type, pattern in PII_PATTERNS.items()
)
CANDIDATE_PATTERN = re.compile(
    rf"(?<!{WORD_CHAR})(?<![0-9]\.)(?:{ANY_PII_PATTERN})(?:(?!{WORD_CHAR}|\.[0-9])|(?=T[0-9]{{2}}:))"
)
# Every PII match contains one of these, so texts without any can skip the full search.
PREFILTER_PATTERN = "[0-9@]|A[KS]IA"

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
REWRITE_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(SPAN_TYPE))])


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _permute_card(value: str, permute: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    if not _passes_luhn(value):
        return None
    body = value[0] + permute.text(value[1:-1], DIGITS, f"card {value[0]}")
    return next(
        body + check_digit
        for check_digit in string.digits
        if _passes_luhn(body + check_digit)
    )


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in f"{account}{country}00"
        if character != " "
    )
    return f"{98 - int(number) % 97:02}"


def _extract_iban(value: str) -> str:
    """Return the valid IBAN at the start of a match, or ''. The country's IBAN length excludes any trailing amount."""
    length = IBAN_LENGTHS.get(value[:2], len(value))
    end = length + (length - 1) // 4
    candidates = [value[:end], value] if value[end : end + 1] == " " else [value]
    return next(
        (
            iban
            for iban in candidates
            if iban[2:4] == _compute_iban_check_digits(iban[:2], iban[4:])
        ),
        "",
    )


def _permute_iban(value: str, permute: FeistelCipher) -> str | None:
    def build_iban(account: str) -> str:
        return value[:2] + _compute_iban_check_digits(value[:2], account) + account

    def get_parsed_length(account: str) -> int:
        return len(_extract_iban(build_iban(account)))

    iban = _extract_iban(value)
    return (
        build_iban(
            permute.text(iban[4:], ALPHANUMERIC, f"iban {value[:2]}", get_parsed_length)
        )
        if iban
        else None
    )


def _is_valid_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_ssn(value: str, permute: FeistelCipher) -> str | None:
    return (
        permute.text(value, DIGITS, "ssn", _is_valid_ssn)
        if _is_valid_ssn(value)
        else None
    )


def _permute_phone(value: str, permute: FeistelCipher) -> str:
    """Permute a phone number, preserving the start of the country code so it maps the same with or without ``+1``."""
    prefix = (
        value[0]
        if re.fullmatch(TRUNK_PHONE, value)
        else re.match(r"\+[17]|\+[0-9]{1,2}|", value)[0]
    )
    return prefix + permute.text(
        value[len(prefix) :],
        DIGITS,
        "phone",
        lambda number: _extract_digits(number)[0] < "2",
    )


def _permute_date(value: str, permute: FeistelCipher) -> str | None:
    """Permute a date, skipping results that don't round-trip in its format: 25/12/2020 never becomes 03/04/1950."""
    parsed = date_styles.read(value)
    if not parsed or not FIRST_DAY <= parsed[0] <= LAST_DAY:
        return None
    day, style = parsed

    def round_trips(day_offset: int) -> bool:
        candidate = FIRST_DAY + timedelta(day_offset)
        return date_styles.read(date_styles.spell(candidate, style)) == (
            candidate,
            style,
        )

    day_offset = permute.number(
        (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date", round_trips
    )
    return date_styles.spell(FIRST_DAY + timedelta(day_offset), style)


def _permute_ipv4(value: str, permute: FeistelCipher) -> str | None:
    try:
        address = ipaddress.IPv4Address(value)
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(permute.number(int(address), 2**32, "ipv4")))


def _permute_ipv6(value: str, permute: FeistelCipher) -> str | None:
    """Permute an IPv6 address, preserving the first digit, which marks it as global."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return value[0] + permute.text(value[1:], HEXADECIMAL, f"ipv6 {value[0]}")


def _permute_email(value: str, permute: FeistelCipher) -> str:
    """Permute an email address case-insensitively, preserving its top-level domain and capitalisation."""
    name, dot, tld = value.rpartition(".")
    lowercased = "".join(
        character.lower() if has_other_case(character) else character
        for character in name
    )
    permuted = permute.text(lowercased, ALPHANUMERIC, f"email {tld.lower()}")
    return (
        "".join(
            new if old == lower else new.upper()
            for old, lower, new in zip(name, lowercased, permuted)
        )
        + dot
        + tld
    )


def _permute_access_key(value: str, permute: FeistelCipher) -> str:
    return value[:4] + permute.text(value[4:], BASE_32, "access key")


def _is_hexadecimal(value: str) -> bool:
    return all(character in HEXADECIMAL for character in value)


def _permute_secret(value: str, permute: FeistelCipher) -> str:
    label = re.match(SECRET_LABEL, value)[0]
    secret = value[len(label) :]
    classes = HEXADECIMAL if _is_hexadecimal(secret) else ALPHANUMERIC
    return label + permute.text(secret, classes, "secret", _is_hexadecimal)


# Each handler returns the pseudonym, or None if the value fails validation for its PII type.
PII_HANDLERS: dict[str, Callable[[str, FeistelCipher], str | None]] = {
    "email": _permute_email,
    "access_key": _permute_access_key,
    "secret": _permute_secret,
    "iban": _permute_iban,
    "phone": _permute_phone,
    "card": _permute_card,
    "ssn": _permute_ssn,
    "date": _permute_date,
    "ipv4": _permute_ipv4,
    "ipv6": _permute_ipv6,
}


def _rewrite_text(text: str, permute: FeistelCipher) -> tuple[str, list[tuple]]:
    chunks = []
    spans = []
    last_end = 0
    output_length = 0
    search_pos = 0
    while match := CANDIDATE_PATTERN.search(text, search_pos):
        replacement = PII_HANDLERS[match.lastgroup](match[0], permute)
        if replacement is None:
            search_pos = match.start() + 1
            continue
        chunks += [text[last_end : match.start()], replacement]
        start = output_length + match.start() - last_end
        output_length = start + len(replacement)
        last_end = search_pos = (
            match.start() + len(replacement)
            if match.lastgroup == "iban"
            else match.end()
        )
        spans.append((match.lastgroup, start, output_length))
    return "".join([*chunks, text[last_end:]]), spans


def _rewrite_documents(documents: DataFrame, permute: FeistelCipher) -> DataFrame:
    def rewrite_slice(texts: pa.Array) -> pa.Array:
        prefilter_results = zip(
            texts, pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        )
        return pa.array(
            [
                _rewrite_text(text.as_py(), permute) if matched else None
                for text, matched in prefilter_results
            ],
            REWRITE_RESULT_TYPE,
        )

    @F.arrow_udf(from_arrow_type(REWRITE_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [rewrite_slice(text_slice) for text_slice in arrays.iter_text_slices(texts)]
        )

    rewritten = select_id_and_text(documents).withColumn("new", rewrite("text"))
    return rewritten.selectExpr(
        "doc_id",
        "coalesce(new.text, text) AS text",
        "coalesce(new.spans, array()) AS spans",
    )


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, pseudonymised ``text`` and ``spans`` (PII type and code point offsets in the new text).

    Replaces card numbers that pass the Luhn check, IBANs with valid check digits, issuable US social security numbers,
    IPv4 and global IPv6 addresses, dates from 1900 to 2099 (numeric or with an English month name), phone numbers,
    email addresses in any script, cloud access keys, and labelled passwords or tokens of eight or more characters with
    a digit. Matches that fail validation are left unchanged. As with any random permutation, a value maps to itself
    with probability 1/N, where N is the number of values in its format.

    Rows are processed independently, with or without an id. Null text becomes an empty string.
    """
    return _rewrite_documents(documents, FeistelCipher(key))


def restore(documents: DataFrame, key: bytes) -> DataFrame:
    """Undo ``pseudonymise`` with the same key. The result has the same columns."""
    return _rewrite_documents(documents, FeistelCipher(key, inverse=True))
