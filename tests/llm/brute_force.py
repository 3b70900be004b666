"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import regex

from tests.llm.samples import ASCII_LOWER, split_words


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)


def quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(word_ngrams(words, 3))
    repeated = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def find_duplicate_word_positions(rows, n):
    """Return, for each row, the word positions covered by n-grams that occur more than once in the corpus."""
    ngrams_by_row = [word_ngrams(split_words(text), n) for _, text in rows]
    counts = Counter(ngram for ngrams in ngrams_by_row for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        for ngrams in ngrams_by_row
    ]


def kept_text(text, positions):
    return " ".join(
        word for pos, word in enumerate(split_words(text)) if pos not in positions
    )


def shingles(text, shingle_size):
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(word_ngrams(words, min(shingle_size, len(words))) if words else ())


def links(shingle_sets, threshold_pct):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def classes(rows, shingle_size, threshold_pct):
    """Cluster near-duplicates and return ``(doc_id, shingle_count, cluster_id, cluster_size)`` for each row."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j, _ in links(shingle_sets, threshold_pct):
        if j not in clusters[i]:
            merged = clusters[i] | clusters[j]
            for index in merged:
                clusters[index] = merged
    return [
        (
            doc_id,
            len(doc_shingles),
            min_non_null(rows[index][0] for index in cluster),
            len(cluster),
        )
        for (doc_id, _), doc_shingles, cluster in zip(rows, shingle_sets, clusters)
    ]


def find_overlaps(text, items, window=13, substitutions=2, min_words=8):
    def tokenize(value):
        return regex.findall(r"[\p{L}\p{Nd}]+", (value or "").lower())

    doc_tokens = tokenize(text)
    positions = defaultdict(list)
    overlaps = []
    for doc_pos, word in enumerate(doc_tokens):
        positions[word].append(doc_pos)
    for item_id, item_text in set(items):
        item_tokens = tokenize(item_text)
        width, max_mismatches = (
            (window, substitutions)
            if len(item_tokens) >= window
            else (len(item_tokens), 0)
        )
        matches_by_shift = Counter(
            doc_pos - pos
            for pos, word in enumerate(item_tokens)
            for doc_pos in positions.get(word, ())
        )
        for shift in (
            shift
            for shift, count in matches_by_shift.items()
            if count >= max(width - max_mismatches, min_words)
        ):
            mismatches = {
                pos: doc_tokens[pos + shift] != item_tokens[pos]
                for pos in range(
                    max(0, -shift), min(len(item_tokens), len(doc_tokens) - shift)
                )
            }
            match_starts = [
                pos
                for pos in mismatches
                if pos + width - 1 in mismatches
                and sum(mismatches[pos + i] for i in range(width)) <= max_mismatches
            ]
            if match_starts:
                span = range(match_starts[0], match_starts[-1] + width)
                overlaps.append(
                    (
                        match_starts[0] + shift,
                        item_id,
                        match_starts[0],
                        len(span),
                        sum(mismatches[pos] for pos in span),
                    )
                )
    return Counter(overlaps)


def url_verdict(url, rules, default="allow"):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
    valid_rules = [
        (verdict, domain.translate(ASCII_LOWER), prefix or "")
        for verdict, domain, prefix in rules
        if verdict and domain
    ]
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in valid_rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


def expected_archive_records(pages, min_revisit_bytes=0):
    ids_by_html = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_html[html or ""].append(page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min_non_null(ids_by_html[html or ""])
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def scan_license_phrases(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (start, phrases[phrase])
        for n in (2, 3)
        for start, ngram in enumerate(word_ngrams(words, n))
        if (phrase := " ".join(ngram)) in phrases
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def scan_base_secrets(text):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = Counter(rank for _, rank, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span for _, _, span in spans)),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
