"""Checksum validation for credentials and account numbers, used to rule out false positives."""

import hashlib
import string
import zlib
from functools import reduce

# Base58 is the Base62 alphabet without four visually ambiguous characters.
BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58_ALPHABET = "".join(digit for digit in BASE62_ALPHABET if digit not in "0IOl")


def crc_token(token: str) -> bool:
    """Validate a GitHub or npm token, whose last six characters are the Base62-encoded CRC-32 of its random part."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62_ALPHABET)


def luhn(card: str) -> bool:
    """Validate a payment card number with the Luhn (mod 10) algorithm."""
    digits = [int(character) for character in reversed(card) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban(account: str) -> bool:
    """Validate an IBAN: move the first four characters to the end, map letters to 10-35 and check that mod 97 is 1."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def base58_check(key: str) -> bool:
    """Validate an extended wallet key: a 78-byte payload followed by the first four bytes of its double SHA-256."""
    data = _decode_base_n(key, BASE58_ALPHABET).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
