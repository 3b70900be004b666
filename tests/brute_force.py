"""Brute-force reference implementations for results that SQL cannot express, using standard library parsers."""

import csv
import io
import math
import re
from datetime import date
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.odd_tables import BLOCK_CLASSES, LINK_CLASSES, WRAPPER_CLASSES


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attributes):
        if tag == "p":
            self.handle_endtag("p")
        element = SubElement(
            self.open[-1],
            tag,
            {name: value or "" for name, value in reversed(attributes)},
        )
        if tag == "br":
            element.text = "\n"
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, text):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = text


def _parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def _find_descendants(element, classes):
    return [
        node
        for node in element.findall(".//*")
        if set(classes.split()) <= set(node.get("class", "").split())
    ]


def _join_text(fragments):
    return " ".join(filter(None, map(str.strip, fragments)))


def wrappers(html):
    """Yield ``(pos, href, spans)`` for each post wrapper."""
    for pos, wrapper in enumerate(
        _find_descendants(_parse_html(html), WRAPPER_CLASSES)
    ):
        block_spans = {
            span
            for block in _find_descendants(wrapper, BLOCK_CLASSES)
            for span in block.findall(".//span")
        }
        spans = tuple(
            "".join(span.itertext())
            for span in wrapper.iter("span")
            if span in block_spans
        )
        links = _find_descendants(wrapper, LINK_CLASSES)
        yield pos, links[0].get("href") if links else None, spans


def posts(html):
    """Return ``(pos, id, text)`` for each wrapper with non-empty text."""
    parsed_posts = [
        (pos, href and href.rpartition("/")[2], _join_text(spans[::2]))
        for pos, href, spans in wrappers(html)
    ]
    return [post for post in parsed_posts if post[2]]


def parse_articles(html):
    """Return ``(pos, text)`` for each article with non-empty text."""
    texts = [
        _join_text("".join(p.itertext()) for p in article.iter("p"))
        for article in _parse_html(html).iter("article")
    ]
    return [(pos, text) for pos, text in enumerate(texts) if text]


def parse_file_date(file_path):
    match = re.fullmatch(r"[^/]*/posts_(\d{4}-\d\d-\d\d)\.csv", file_path)
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


def parse_csv_rows(content):
    return [row for row in csv.reader(io.StringIO(content, newline="")) if row]


def parse_file_records(files):
    """Yield ``(file_path, run_date, record)`` for each record, skipping files with invalid names."""
    for file_path, content in files:
        header, *rows = parse_csv_rows(content) or [None]
        for row in rows if parse_file_date(file_path) else []:
            yield file_path, parse_file_date(file_path), dict(
                zip(header, row + [None] * len(header))
            )


def validate_file(file_path, content):
    """Return ``(status, record_count)`` for a daily file."""
    if not parse_file_date(file_path):
        return "bad_name", None
    header, *rows = parse_csv_rows(content) or [None]
    if header is None:
        return "empty", 0
    if not {"id", "text"} <= set(header):
        return "bad_header", len(rows)
    if not content.endswith("\n") or parse_csv_rows(content + "end")[-1] != ["end"]:
        return "cut_off", len(rows)
    return "ragged" if any(len(row) != len(header) for row in rows) else "ok", len(rows)


def distance_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point_a), map(math.radians, point_b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def components(nodes, has_edge):
    """Yield the connected components of a graph, using pairwise comparison to find edges."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbors
            component += neighbors
        yield component
