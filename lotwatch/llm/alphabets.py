"""Substitution alphabets for pseudonymization, grouping characters by script, Unicode category and case."""

import re
import string
import sys
import unicodedata
from collections import defaultdict

from lotwatch.llm.feistel import character_classes

# ASCII, Western accented Latin and Russian letters have separate alphabets so that their pseudonyms look familiar.
COMMON_LETTERS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
# For use in regex character classes: combining marks, and scripts whose words can be adjacent to a value without
# whitespace (Thai and Lao, kana and Chinese characters, Hangul).
COMBINING_MARKS = "".join(
    char
    for char in map(chr, range(0x10000))
    if unicodedata.category(char) in ("Mn", "Mc")
)
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af"
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]")


def has_other_case(character: str) -> bool:
    """Check whether a letter has a reversible, single-character mapping to the opposite case."""
    swapped = character.swapcase()
    return (
        len(swapped) == 1 and swapped != character and swapped.swapcase() == character
    )


def _alphabet_key(character: str) -> tuple:
    """Return the grouping key that determines a character's alphabet.

    Characters present in Unicode 3.2 are grouped separately, so newer characters do not change their alphabets.
    """
    has_case_pair = has_other_case(character)
    lowered = character.lower() if has_case_pair else character
    script = unicodedata.name(lowered, "").partition(" ")[0]
    in_ucd_3_2 = unicodedata.ucd_3_2_0.category(lowered) != "Cn"
    case = has_case_pair, lowered == character
    return (
        script,
        unicodedata.category(lowered),
        *case,
        in_ucd_3_2,
        bool(UNSPACED_CHARACTER.match(character)),
    )


class Alphabets(dict):
    """Mapping from each letter, digit and combining mark to its alphabet. Less common scripts are loaded lazily."""

    def __init__(self):
        super().__init__(
            character_classes(
                string.digits, *COMMON_LETTERS, *map(str.upper, COMMON_LETTERS)
            )
        )
        self.is_complete = False

    def __contains__(self, character: str) -> bool:
        if not (self.is_complete or character.isascii() or self.get(character)):
            chars_by_key = defaultdict(list)
            for candidate in [
                *filter(str.isalnum, map(chr, range(sys.maxunicode))),
                *COMBINING_MARKS,
            ]:
                if not self.get(candidate):
                    chars_by_key[_alphabet_key(candidate)].append(candidate)
            self.update(character_classes(*map("".join, chars_by_key.values())))
            self.is_complete = True
        return self.get(character) is not None
