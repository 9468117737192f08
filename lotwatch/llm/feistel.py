"""Keyed permutations of arbitrary integer ranges, and format-preserving encryption of strings.

The construction is a balanced Feistel network with cycle walking, as in Black and Rogaway, "Ciphers with Arbitrary
Finite Domains". It is intended for pseudonymization and is not a certified implementation of a standard such as FF1.
"""

import hashlib
import math
import string
from collections.abc import Callable, Mapping, Sequence

ROUNDS = 10
MIN_KEY_BYTES = 16
BLOCK_CHARACTERS = 1024


def character_classes(*alphabets: str) -> dict[str, str]:
    """Map each character to the alphabet its replacement is drawn from. The alphabets must be disjoint."""
    return {character: alphabet for alphabet in alphabets for character in alphabet}


DIGITS = character_classes(string.digits)


class FeistelCipher:
    """A family of permutations determined by a secret key. Set ``inverse`` to decrypt."""

    def __init__(self, key: bytes, *, inverse: bool = False):
        if len(key) < MIN_KEY_BYTES:
            raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes.")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the allowed integers below ``domain_size``.

        ``value`` must itself be one of those integers. Each tweak selects a different permutation.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        prefix = self._key + f"{tweak}:{domain_size:x}".encode()
        n_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(b"%b:%d:%x" % (prefix, round_idx, half)).digest(
                    n_bytes
                ),
                "big",
            )

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size and is_allowed(value):
                return value

    def text(
        self,
        value: str,
        classes: Mapping[str, Sequence[str]],
        tweak: str,
        invariant: Callable[[str], object] = len,
    ) -> str:
        """Encrypt or decrypt a string, preserving each position's character class and the result of ``invariant``.

        Characters without a class pass through and don't affect the others, so differently formatted copies of a value
        map consistently. Very long strings are processed in blocks, each preserving the invariant, to keep the running
        time linear.
        """
        if len(value) > BLOCK_CHARACTERS:
            blocks = {
                offset: value[offset : offset + BLOCK_CHARACTERS]
                for offset in range(0, len(value), BLOCK_CHARACTERS)
            }
            return "".join(
                self.text(block, classes, f"{tweak} {offset}", invariant)
                for offset, block in blocks.items()
            )
        positions = [
            (pos, classes[character])
            for pos, character in enumerate(value)
            if character in classes
        ]
        rank, domain_size = 0, 1
        for pos, alphabet in reversed(positions):
            rank, domain_size = rank * len(alphabet) + alphabet.index(
                value[pos]
            ), domain_size * len(alphabet)

        def unrank(rank: int) -> str:
            characters = list(value)
            for pos, alphabet in positions:
                rank, digit = divmod(rank, len(alphabet))
                characters[pos] = alphabet[digit]
            return "".join(characters)

        return unrank(
            self.number(
                rank,
                domain_size,
                tweak,
                lambda candidate: invariant(unrank(candidate)) == invariant(value),
            )
        )
