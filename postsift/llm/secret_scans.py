"""Secret scanning that links the parts of a credential: an identifier, a secret and an endpoint.

Strong signatures are reported wherever they match. Weak signatures, such as usernames, hosts and
high-entropy strings, are common in harmless text. They are reported only if an interval join finds a
complementary part nearby in the same scope (a paragraph or a section of a configuration file).
Scopes never span documents, so the join runs locally on each document and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postsift.llm.frames import unique_column_name, with_struct_fields
from postsift.operators.columns import with_column_once

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_PARTS = {
    IDENTIFIER: (SECRET,),
    ENDPOINT: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
}
MAX_PAIR_DISTANCE = 200
_SCOPE_BREAK = r"\n[ \t\r]*(?:\n|\[[^\[\]\n]+\][ \t\r]*(?=\n))"
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "part": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "partner_start": pa.int64(),
            "match_start": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class Signature:
    """A regex that detects one part of a credential. It must be valid in both Python and RE2.

    The value is the last capture group, or the full match if there are no groups. Matches are leftmost and
    non-overlapping. Values below ``min_length`` or ``min_entropy`` (in bits per character) are dropped.
    """

    kind: str
    part: str
    pattern: str
    is_strong: bool = True
    min_length: int = 1
    min_entropy: float = 0.0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=@!#$%^*~-]+)"
BASE_SIGNATURES = (
    Signature(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Signature("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Signature("hex", SECRET, r"[0-9a-f]{24,}"),
)
SIGNATURES = (
    *BASE_SIGNATURES,
    Signature(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\r\n]*([A-Za-z0-9+/=\r\n]{40,})",
    ),
    Signature("url_password", SECRET, r"://[\w.%+-]*:([\w.%+!$*~=-]+)@"),
    Signature("web_token", SECRET, r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Signature(
        "vendor_token",
        SECRET,
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Signature(
        "authorization",
        SECRET,
        rf"(?i)authorization{_ASSIGNMENT}(?:basic|bearer) ([\w+/.=~-]{{12,}})",
    ),
    Signature(
        "short_secret",
        SECRET,
        rf"(?i)(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd?|pin|key){_ASSIGNMENT}{_VALUE}",
        False,
        4,
    ),
    Signature(
        "random_string", SECRET, r"[A-Za-z0-9+/]{32,}={0,2}", False, min_entropy=4.3
    ),
    Signature(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:user(?:_?name|[_ ]?id)?|uid|login|account(?:_?name)?){_ASSIGNMENT}{_VALUE}",
        False,
    ),
    Signature(
        "client_id",
        IDENTIFIER,
        rf"(?i)(?:client|app|key|account|tenant)_?s?id{_ASSIGNMENT}{_VALUE}",
        False,
        4,
    ),
    Signature("url_user", IDENTIFIER, r"://([\w.%+-]+):[\w.%+!$*~=-]+@", False),
    Signature(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint|url){_ASSIGNMENT}([\w.:/-]+)",
        False,
        4,
    ),
    Signature(
        "service",
        ENDPOINT,
        r"\b(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|ldaps?|smtps?)"
        r"://(?:[\w.%+!$*~=:-]*@)?([\w.-]+(?::[0-9]+)?)",
        False,
    ),
)


class _Candidate(NamedTuple):
    start: int
    rank: int
    end: int
    scope: int
    signature: Signature
    match_start: int


def scan_secrets(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Add a ``findings`` array with each finding's ``kind``, ``part``, ``start`` and exclusive ``end``.

    Offsets are in code points and cover only the value. ``match_start`` is the start of the full match,
    such as the key name before a value. ``partner_start`` is the start of the nearest non-overlapping
    complementary part within ``max_distance`` code points in the same scope, if there is one.

    Findings are sorted by start, then by signature order. Null and empty texts have no findings. Each row
    is scanned independently and in full, regardless of id or length, so duplicate rows are preserved and
    empty input gives an empty result.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        findings = [
            _scan_text(text, signatures, max_distance) if text else []
            for text in _prefilter_texts(texts, signatures)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    return with_struct_fields(docs, F.struct(find_secrets("text").alias("findings")))


def redact_secrets(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    max_distance: int = MAX_PAIR_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that ``scan_secrets`` finds in ``text`` with a placeholder such as ``<secret>``.

    For redacted rows, ``length_column`` is set to the new text length. All other rows are returned unchanged.
    """

    def redact(text: str) -> str | None:
        segments, cursor = [], 0
        for _, part, start, end, *_ in _scan_text(text, signatures, max_distance):
            if start >= cursor:
                segments += [text[cursor:start], f"<{part}>"]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]]) if segments else None

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in _prefilter_texts(texts, signatures)],
            pa.string(),
        )

    temp_column = unique_column_name(docs, "_redacted")
    updates = {"text": F.coalesce(temp_column, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(temp_column), length_column)
    return (
        with_column_once(docs, temp_column, redact_batch("text"))
        .withColumns(updates)
        .drop(temp_column)
    )


def _prefilter_texts(
    texts: pa.Array, signatures: Sequence[Signature]
) -> list[str | None]:
    """Return the texts, with None for those that have no strong match and no secret for a weak match to pair with."""
    triggers = [
        signature
        for signature in signatures
        if signature.is_strong or signature.part == SECRET
    ]
    has_match = reduce(
        pc.or_,
        (pc.match_substring_regex(texts, signature.pattern) for signature in triggers),
        False,
    )
    return pc.if_else(has_match, texts, None).to_pylist()


def _scan_text(
    text: str, signatures: Sequence[Signature], max_distance: int
) -> list[tuple]:
    candidates = sorted(_find_candidates(text, signatures))
    partner_starts = {}
    for part, complementary_parts in COMPLEMENTARY_PARTS.items():
        part_candidates = [
            candidate for candidate in candidates if candidate.signature.part == part
        ]
        partners = [
            candidate
            for candidate in candidates
            if candidate.signature.part in complementary_parts
        ]
        partner_starts.update(
            _find_nearest_partners(part_candidates, partners, max_distance)
        )
    return [
        (
            match.signature.kind,
            match.signature.part,
            match.start,
            match.end,
            partner_starts.get(match),
            match.match_start,
        )
        for match in candidates
        if match.signature.is_strong or match in partner_starts
    ]


def _find_candidates(
    text: str, signatures: Sequence[Signature]
) -> Iterator[_Candidate]:
    scope_breaks = [match.start() for match in re.finditer(_SCOPE_BREAK, text)]
    for rank, signature in enumerate(signatures):
        for match in re.finditer(signature.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if (
                end - start >= signature.min_length
                and _entropy(text[start:end]) >= signature.min_entropy
            ):
                yield _Candidate(
                    start,
                    rank,
                    end,
                    bisect_left(scope_breaks, start),
                    signature,
                    match.start(),
                )


def _find_nearest_partners(
    candidates: list[_Candidate], partners: list[_Candidate], max_distance: int
) -> Iterator[tuple[_Candidate, int]]:
    """Interval-join candidates to their nearest partner within ``max_distance``. Checking the nearest on each side suffices."""
    partners_by_end = sorted(partners, key=attrgetter("end"))
    for candidate in candidates:
        left = bisect_right(partners_by_end, candidate.start, key=attrgetter("end"))
        right = bisect_left(partners, candidate.end, key=attrgetter("start"))
        gaps = [
            (
                max(candidate.start - partner.end, partner.start - candidate.end),
                partner.start,
            )
            for partner in [
                *partners_by_end[max(left - 1, 0) : left],
                *partners[right : right + 1],
            ]
            if partner.scope == candidate.scope
        ]
        if gaps and min(gaps)[0] <= max_distance:
            yield candidate, min(gaps)[1]


def _entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)
