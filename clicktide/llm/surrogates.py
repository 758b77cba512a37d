"""Keyed surrogates for PII that preserve its type, format, script and gender."""

import hashlib
import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence

from clicktide.llm.entities import FAMILY_NAME, iban_remainder, luhn_checksum
from clicktide.llm.names import UNKNOWN, Script, detect_script

# After this many collisions, the original format is considered exhausted and surrogates get longer.
FORMAT_PRESERVING_ATTEMPTS = 12


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded by a key and a message, and unpredictable without the key."""

    def __init__(self, key: bytes, *message: object):
        self._state = hmac.digest(key, repr(message).encode(), "sha256")

    def pick[T](self, options: Sequence[T]) -> T:
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a candidate surrogate for a normalized entity value. Each ``attempt`` produces a new candidate."""
    rng = _KeyedRandom(key, kind, value, attempt)
    if kind.endswith("_name"):
        return _name(key, rng, kind, value, attempt)
    if kind == "email":
        address_prefix, _, tld = value.rpartition(".")
        return (
            f"{_randomize_characters(rng, 'x' * (attempt // 2) + address_prefix)}.{tld}"
        )
    if kind == "ipv6":
        prefix, *groups = value.split(":")
        groups = (
            f"{rng.pick(range(1, 2**16)):x}" if group else ""
            for group in (["0"] * 7 if attempt else groups)
        )
        return str(ipaddress.IPv6Address(":".join([prefix or "0", *groups])))

    extra_digits = _randomize_characters(
        rng, "0" * max(attempt - FORMAT_PRESERVING_ATTEMPTS, 0)
    )
    if kind == "ipv4":
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
        octets = (
            rng.pick(range(1, 255) if attempt else ranges_by_width[len(octet)])
            for octet in value.split(".")
        )
        return ".".join(map(str, octets)) + extra_digits
    if kind == "street":
        return (
            rng.pick("123456789") + extra_digits + _randomize_characters(rng, value[1:])
        )
    if kind == "card":
        payload = value[0] + _randomize_characters(rng, value[1:-1]) + extra_digits
        return f"{payload}{(luhn_checksum(value) - luhn_checksum(payload + '0')) % 10}"
    if kind == "iban":
        account = _randomize_characters(rng, value[4:].lower()).upper() + extra_digits
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    return rng.pick("234578") + _randomize_characters(rng, value[1:]) + extra_digits


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a surrogate to match the case or separators of the original text."""
    if kind in ("phone", "card", "ssn", "iban"):
        replacements = iter(surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in original
        ) + "".join(replacements)
    if kind == "street":
        return surrogate.title()
    if original.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if original[0].isupper() else surrogate


def _randomize_characters(rng: _KeyedRandom, value: str) -> str:
    """Replace each digit with a random digit and each lowercase letter with a random letter of the same script."""
    return "".join(rng.pick(_similar_characters(char)) for char in value)


def _similar_characters(char: str) -> Sequence[str]:
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    if script := detect_script(char):
        return script.vowels if char in script.vowels else script.consonants
    block_start = ord(char) & ~0x3F
    block_chars = map(chr, range(block_start, block_start + 0x40))
    return [
        candidate
        for candidate in block_chars
        if unicodedata.category(candidate) == unicodedata.category(char)
    ]


def _name(key: bytes, rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    script = detect_script(value[0])
    if not script:
        return _randomize_characters(rng, value + value[-1] * attempt)
    if kind == FAMILY_NAME:
        suffixes = (
            suffix
            for group in script.family_endings.values()
            for suffix in group
            if value.endswith(suffix)
        )
        suffix = next(suffixes, script.family_endings[UNKNOWN][0])
        linking_consonant = (
            "" if suffix[0] in script.consonants else rng.pick(script.consonants)
        )
        return _generate_stem(rng, script, attempt) + linking_consonant + suffix

    gender = kind.removesuffix("_name")
    known_names = script.given_names.get(gender, [])
    if value in known_names and not attempt:
        # Map each name to the next in a keyed cyclic permutation, so known names never collide or map to themselves.
        cycle = sorted(
            known_names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        return cycle[(cycle.index(value) + 1) % len(cycle)]
    return _generate_stem(rng, script, attempt) + script.given_endings[gender]


def _generate_stem(rng: _KeyedRandom, script: Script, attempt: int) -> str:
    return "".join(
        rng.pick(script.consonants) + rng.pick(script.vowels)
        for _ in range(2 + attempt)
    )
