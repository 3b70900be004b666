"""License detection using prioritized signature rules.

Text is normalized to lowercase words, so line breaks, comment markers and punctuation are ignored.
A single Aho-Corasick pass prefilters the rules by keyword, and a rule's regular expression runs only if
one of its keywords occurs. Overlapping detections are resolved by priority and containment. Each document
is scanned within its input partition, with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postsift.llm.frames import with_struct_fields
from postsift.llm.license_rules import RULES, Rule
from postsift.models.resident import WorkerCachedLoader

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DETECTION_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class _Match(NamedTuple):
    start: int
    end: int
    rule: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document for licenses, adding ``n_words``, ``detections``, ``licenses`` and ``score`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each detection has zero-based word
    offsets ``start`` and ``end`` (exclusive), a ``rule`` index, a ``label`` and a ``confidence``. It is
    ``suppressed`` if it overlaps an unsuppressed detection of higher priority or is contained in one of equal
    priority; for identical spans, the earlier rule takes precedence. ``licenses`` holds the sorted, distinct
    labels of the unsuppressed detections, and ``score`` is their maximum confidence, or 0 if there are none.

    Null and empty texts have no words. Each row is scanned independently and in full, regardless of its id
    or length, so duplicate rows are preserved and empty input produces an empty result.
    """
    scanner = WorkerCachedLoader(lambda: Scanner(rules))

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def match_signatures(texts: pa.Array) -> pa.Array:
        scan = scanner.get().scan
        return pa.array(
            [scan(text.as_py() or b"") for text in texts.cast(pa.large_binary())],
            _SCAN_RESULT_TYPE,
        )

    accepted = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    summary = {
        "licenses": distinct_labels(accepted),
        "score": F.coalesce(F.array_max(accepted.confidence), F.lit(0.0)),
    }
    return with_struct_fields(docs, match_signatures("text")).withColumns(summary)


def distinct_labels(detections: Column) -> Column:
    return F.sort_array(F.array_distinct(detections.label))


class Scanner:
    """Matches rule patterns against text, using an Aho-Corasick keyword automaton as a prefilter."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords.split("|"):
                rules_by_keyword[f" {keyword}"].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_indices))
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of UTF-8 text and its detections, sorted by span."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = (
            sorted(self._matches(f" {b' '.join(words).decode(errors='replace')} "))
            if self._rules
            else []
        )
        accepted = set(self._standing(matches))
        rules = (self._rules[m.rule] for m in matches)
        detections = [
            (*m, rule.label, rule.confidence, m not in accepted)
            for m, rule in zip(matches, rules)
        ]
        return len(words), detections

    def _matches(self, normalized: str) -> Iterator[_Match]:
        for rule_index in set().union(
            *{rule_indices for _, rule_indices in self._keywords.iter(normalized)}
        ):
            word_pos = char_pos = 0
            for match in self._patterns[rule_index].finditer(normalized):
                word_pos = word_pos + normalized.count(" ", char_pos, match.start())
                char_pos = match.start()
                yield _Match(word_pos, word_pos + match[0].count(" "), rule_index)

    def _standing(self, matches: list[_Match]) -> Iterator[_Match]:
        """Yield unsuppressed matches, resolving overlaps greedily by descending priority, then length.

        Tracks the priority and maximum end offset of the accepted matches covering each word position.
        """
        priority_at, max_end_at = {}, defaultdict(int)
        for match in sorted(
            matches,
            key=lambda m: (-self._rules[m.rule].priority, m.start - m.end, m.rule),
        ):
            priority, span = self._rules[match.rule].priority, range(
                match.start, match.end
            )
            if max_end_at[match.start] < match.end and all(
                priority_at.get(pos, priority) == priority for pos in span
            ):
                for pos in span:
                    priority_at[pos], max_end_at[pos] = priority, max(
                        max_end_at[pos], match.end
                    )
                yield match
