"""Detect secrets, including multi-part credentials.

Strong patterns are distinctive enough to always be reported. A username, short password, high-entropy string or
host is harmless on its own. These weak candidates are matched with an interval join, scoped to one paragraph or
configuration section, and are reported only when a complementary candidate is nearby.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktide.llm.frames import map_text_column

MAX_PAIR_DISTANCE = 256

_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""

# Patterns reported without supporting context. Assigned values must be at least six characters long.
STRONG_PATTERNS = {
    "assign": rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_MIN_VALUE_LENGTH = 6

# Patterns for weak candidates. The last matched capture group holds the candidate. If two candidates overlap, the
# pattern listed first takes precedence.
_USER_KEYS = r"user(?:_?name|[_ ]?id)?|login|uid|(?:client|app|account|tenant|key)_?s?id|account(?:_?name)?"
_PASSWORD_KEYS = r"pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|secret|access|account|private)_?key"
_HOST_KEYS = r"host(?:name)?|server|endpoint"
_KEY_START = r"(?:\b|_)"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
WEAK_PATTERNS = {
    "user": rf"{_KEY_START}(?i:{_USER_KEYS}){_ASSIGNMENT}([\w.@-]+)|://([\w.%-]+):[^\s@/]+@|\b(ASIA[A-Z0-9]{{16}})\b",
    "password": rf"""{_KEY_START}(?i:{_PASSWORD_KEYS}){_ASSIGNMENT}([^\s"',;&]{{3,}})|://[\w.%-]*:([^\s@/]+)@""",
    "endpoint": (
        rf"://(?:[^\s@/]*@)?({_HOST})|{_KEY_START}(?i:{_HOST_KEYS}){_ASSIGNMENT}(?!\w+://)({_HOST})"
        r"|\b([0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{1,5})\b"
    ),
    "random": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
KINDS = (*STRONG_PATTERNS, *WEAK_PATTERNS)

_MATCHERS = {
    kind: re.compile(pattern, re.ASCII)
    for kind, pattern in (STRONG_PATTERNS | WEAK_PATTERNS).items()
}
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n|^\[[^\[\]\n]+\]", re.MULTILINE)
_PLACEHOLDER = re.compile(r"[$%<{]|(.)\1+$|(?i:none|null|true|false)$")
_MIN_BITS_PER_CHARACTER = 3.7

# Texts that match none of these patterns have nothing to report. Arrow filters them out much faster than Python.
_PREFILTER_PATTERN = "|".join(
    [*STRONG_PATTERNS.values(), WEAK_PATTERNS["user"], WEAK_PATTERNS["password"]]
)


class _Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    scope: int


def find_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add a ``secrets`` column of spans detected in the full ``text``, sorted by start and then ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``linked`` flag that is set if
    a complementary candidate in the same scope is within ``max_distance`` characters. Passwords need an identifier
    or endpoint, high-entropy strings need an identifier, and identifiers and endpoints need a reported secret.

    Null or empty texts have no spans. Rows are processed independently. An existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> dict:
        spans = [[]] * len(texts)
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            spans[text_idx] = _scan(texts[text_idx].as_py(), max_distance)
        return {"secrets": spans}

    return map_text_column(
        docs,
        "text",
        scan_batch,
        "secrets array<struct<kind: string, start: long, end: long, linked: boolean>>",
    )


def _scan(text: str, max_distance: int) -> list[tuple]:
    candidates = sorted(
        _find_candidates(text), key=lambda span: (span.start, KINDS.index(span.kind))
    )

    def filter_by_kind(*kinds: str) -> list[_Candidate]:
        return [span for span in candidates if span.kind in kinds]

    identifiers = filter_by_kind("access", "user")
    endpoints = filter_by_kind("endpoint")
    strong_secrets = filter_by_kind("assign", "hex")
    linked = _filter_by_proximity(
        filter_by_kind("assign", "hex", "password"),
        identifiers + endpoints,
        max_distance,
    )
    linked |= _filter_by_proximity(filter_by_kind("random"), identifiers, max_distance)
    linked |= _filter_by_proximity(
        identifiers + endpoints, [*strong_secrets, *linked], max_distance
    )
    reported = (
        span for span in candidates if span.kind in STRONG_PATTERNS or span in linked
    )
    return [(span.kind, span.start, span.end, span in linked) for span in reported]


def _find_candidates(text: str) -> Iterator[_Candidate]:
    scope_boundaries = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    matched_mask = bytearray(len(text))
    for kind, matcher in _MATCHERS.items():
        for match in matcher.finditer(text):
            start, end = match.span(0 if kind in STRONG_PATTERNS else match.lastindex)
            is_eligible = (
                kind in STRONG_PATTERNS or matched_mask.find(1, start, end) < 0
            )
            if is_eligible and _is_plausible(kind, match[match.lastindex or 0]):
                matched_mask[start:end] = b"\1" * (end - start)
                yield _Candidate(
                    kind, start, end, bisect_right(scope_boundaries, start)
                )


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "assign":
        return len(value) >= _MIN_VALUE_LENGTH
    if kind == "password":
        return not _PLACEHOLDER.match(value)
    if kind == "random":
        entropy_bits = sum(
            count * math.log2(len(value) / count) for count in Counter(value).values()
        )
        has_all_char_classes = all(
            any(map(predicate, value))
            for predicate in (str.islower, str.isupper, str.isdigit)
        )
        return has_all_char_classes and entropy_bits >= _MIN_BITS_PER_CHARACTER * len(
            value
        )
    return True


def _filter_by_proximity(
    candidates: Sequence[_Candidate], anchors: Sequence[_Candidate], max_distance: int
) -> set[_Candidate]:
    """Return candidates within ``max_distance`` of an anchor in the same scope, using a sorted interval semi-join."""
    starts = sorted((anchor.scope, anchor.start) for anchor in anchors)
    ends = sorted((anchor.scope, anchor.end) for anchor in anchors)

    def any_between(
        points: list[tuple[int, int]], scope: int, low: int, high: int
    ) -> bool:
        return bisect_left(points, (scope, low)) < bisect_right(points, (scope, high))

    return {
        span
        for span in candidates
        if any_between(ends, span.scope, span.start - max_distance, span.start)
        or any_between(starts, span.scope, span.end, span.end + max_distance)
    }
