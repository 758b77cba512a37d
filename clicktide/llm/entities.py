"""Detect personally identifiable information (PII) in a single text."""

import ipaddress
import re
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from clicktide.llm.names import GENDERS, INTRODUCTIONS, PARTICLES, TITLES, UNKNOWN

FAMILY_NAME = "family_name"

_MIN_IBAN_LENGTH = 15

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_COUNTRY_CODE = r"\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
_STREET_SUFFIXES = r"(?:Street|Road|Avenue|Lane|Boulevard|Terrace)\b|(?:Rd|Ave|Blvd)\."

# Patterns for structured PII, in order of precedence. Capture group 1 is the span to replace.
_ENTITY_PATTERNS = [
    ("email", r"(?<![\w.%+-])([\w.%+-]++@[\w-]++(?:\.[\w-]+)*\.[^\W\d_]{2,})"),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ("ipv4", rf"(?<![\w+])(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])"),
    ("ipv6", r"(?<![\w:])([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])"),
    (
        "phone",
        rf"(?<![\w+]){_COUNTRY_CODE}(\(?[0-9](?:[ .()-]{{0,2}}[0-9]){{6,11}}?)(?!\w|[.-][0-9]| [0-9]{{2,4}}\b)",
    ),
    ("card", r"(?<!\w)(?<![0-9]\.)([0-9]{13,19})\b"),
    (
        "card",
        r"\b([0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
    ),
    ("phone", r"(?<!\w)((?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})\b"),
    ("ssn", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"),
    (
        "street",
        rf"(?<![\w.-])([1-9][0-9]{{0,4}}(?: [A-Z][a-z]+){{1,3}}?) (?:{_STREET_SUFFIXES})",
    ),
]
_MATCHERS = [(kind, re.compile(pattern)) for kind, pattern in _ENTITY_PATTERNS]
_STRUCTURED_PREFILTER = (
    r"@|[0-9][ .()-]{0,2}[0-9][ .()-]{0,2}[0-9]|[0-9A-Fa-f]{4}::?[0-9A-Fa-f]"
)

_NAME_PREFIX = "|".join(
    [*TITLES, *map(str.capitalize, GENDERS), *map(str.upper, GENDERS)]
)
_NAME_PART = r"(?:[OD]['’])?[^\W\d_]{2,}"
_NAME_SEPARATOR = rf" (?:[A-Z]\. )?(?:(?:{'|'.join(PARTICLES)}) )?"
_NAME_WORD = rf"{_NAME_PART}(?:-{_NAME_PART})?\b"
_NAME = re.compile(
    rf"\b(?=[^\Wa-z])({_NAME_PREFIX})(\.?)(?={_NAME_SEPARATOR}({_NAME_WORD})(?:{_NAME_SEPARATOR}({_NAME_WORD}))?)"
)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTIONS)})"
_INTRODUCED_NAME = re.compile(
    rf"\b{_INTRODUCTION} ({_NAME_WORD})" + f"(?:{_NAME_SEPARATOR}({_NAME_WORD}))?" * 2
)
_ANY_NAME_PART = re.compile(rf"\b{_NAME_PART}\b")

# Arrow-compatible prefilter. Texts that do not match contain no detectable PII.
PREFILTER_PATTERN = rf"{_STRUCTURED_PREFILTER}|{_STREET_SUFFIXES}|(?:{_NAME_PREFIX}|{_INTRODUCTION})\.?{_NAME_SEPARATOR}\p{{Lu}}"


class Mention(NamedTuple):
    """An entity span in code points. ``value`` is normalized, so it does not depend on formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Find email, IP and street addresses, IBANs, card, phone and social security numbers, and person names.

    A name is a known given name, title or introductory phrase followed by capitalised words, optionally separated by
    particles such as "van". Other capitalised occurrences of its words, including each half of a hyphenated name,
    are also reported. Mentions never overlap.
    """
    mentions = []
    for kind, matcher in _MATCHERS:
        fragments, position = [], 0
        for match in matcher.finditer(text):
            start = match.start(1)
            raw_value = _longest_iban_prefix(match[1]) if kind == "iban" else match[1]
            if value := _normalize_value(kind, raw_value):
                fragments += [text[position:start], "\0" * len(raw_value)]
                position = start + len(raw_value)
                mentions.append(Mention(start, position, kind, value))
        # Mask matched spans so that later patterns cannot overlap or extend into them.
        text = "".join([*fragments, text[position:]])

    if kind_by_word := dict(_find_name_words(text)):
        for match in _ANY_NAME_PART.finditer(text):
            if match[0][0].isupper() and (value := match[0].lower()) in kind_by_word:
                mentions.append(Mention(*match.span(), kind_by_word[value], value))
    return sorted(mentions)


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Compute the ISO 7064 mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _longest_iban_prefix(candidate: str) -> str:
    """Drop trailing groups until the IBAN is valid, since a following word such as "BIC" can match as a group."""
    while len(compact := candidate.replace(" ", "")) >= _MIN_IBAN_LENGTH:
        if iban_remainder(compact) == 1:
            return candidate
        candidate = candidate.rpartition(" ")[0]
    return ""


def _normalize_value(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a structured value, or None if it fails validation for its kind."""
    if kind in ("email", "street"):
        return raw_value.lower()
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    normalized = "".join(filter(str.isalnum, raw_value))
    # Accept 16-digit numbers even if the checksum fails, since a mistyped card number still exposes the real one.
    return (
        None
        if kind == "card" and len(normalized) != 16 and luhn_checksum(normalized)
        else normalized
    )


def _find_name_words(text: str) -> Iterator[tuple[str, str]]:
    """Yield (lowercase word, kind) pairs for full names and for names following an introduction or title."""
    for match in _INTRODUCED_NAME.finditer(text):
        words = list(
            takewhile(
                lambda word: word and word[0].isupper() and word not in TITLES,
                match.groups(),
            )
        )
        if len(words) == 1:
            yield from _tag_given_names(words, UNKNOWN)
        elif words:
            yield from _tag_full_name(words, UNKNOWN)
    for match in _NAME.finditer(text):
        prefix, dot, second, third = match.groups()
        if not second[0].isupper() or second == prefix or dot and prefix not in TITLES:
            continue
        gender = TITLES.get(prefix) or GENDERS.get(prefix.lower())
        words = [second] if prefix in TITLES else [prefix, second]
        if (
            third
            and third[0].isupper()
            and (prefix in TITLES or second.lower() in GENDERS)
        ):
            words.append(third)
        yield from _tag_full_name(words, gender)


def _tag_full_name(words: list[str], gender: str) -> list[tuple[str, str]]:
    return [
        *_tag_given_names(words[:-1], gender),
        *((part, FAMILY_NAME) for part in _split_name_parts(words[-1])),
    ]


def _tag_given_names(words: list[str], gender: str) -> list[tuple[str, str]]:
    return [
        (part, f"{GENDERS.get(part, gender)}_name")
        for word in words
        for part in _split_name_parts(word)
    ]


def _split_name_parts(word: str) -> list[str]:
    """Return a word's capitalised parts in lowercase: both parts of "Smith-Jones", only the first of "Jones-owned"."""
    return [part.lower() for part in word.split("-") if part[0].isupper()]
