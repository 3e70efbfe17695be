"""Checksum and format validators that tell credentials and account numbers from random strings."""

import base64
import hashlib
import json
import string
import zlib
from functools import reduce

# Alphabets of three public encodings, and the Bech32 checksum generator coefficients.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), text, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check that the part after the first ``_`` is a payload plus its six-digit base62 CRC-32."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def passes_luhn(number: str) -> bool:
    """Validate the Luhn check digit of a payment card number, ignoring separators."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the mod-97 check digits of an IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def passes_base58check(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    raw = value.to_bytes(
        (value.bit_length() + 7) // 8 + len(key) - len(key.lstrip("1"))
    )
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def passes_bech32(key: str) -> bool:
    """Validate the Bech32 checksum in the last six characters."""
    prefix, _, data = key.lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    checksum = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient if top_bits >> bit & 1 else 0
    return checksum == 1


def has_jose_header(token: str) -> bool:
    """Check that the header segment of a JWT decodes to JSON containing ``alg``."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False
