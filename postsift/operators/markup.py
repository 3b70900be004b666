"""Parse post wrappers from an HTML page. ``pages.py`` runs this on executors and does the rest in Spark.

Stored pages are not well-formed, so Spark's XML functions cannot parse them. Each page is scanned
in a single pass, without building a DOM tree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from html.entities import html5

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
# Capture groups: preceding text, script or style tag name, end tag slash, tag name, attributes.
# The tag name is empty for comments, scripts, styles, declarations and a tag truncated by the end of the page.
_MARKUP_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?/]))*+)
    (?: <(script|style)(?=[\s/>]) .*? (?:</\2(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>
      | <!(?=--) .*? (?:-->|\Z)
      | <[!?/][^>]*+>?
      | .* )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In attributes, only decode complete entity names not followed by "=", so "&region=" in a URL is preserved.
_CHAR_REF_RE = re.compile(
    r"&(#[0-9a-z]+;?|[0-9a-z]++(?:;|(?!=)))", re.ASCII | re.IGNORECASE
)
_CLASS_NAME_RE = re.compile(r"\S+", re.ASCII)
# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_CACHE_SIZE = 4096


@dataclass(frozen=True)
class Selector:
    """Matches elements that have the tag, if one is given, and all the space-separated classes."""

    tag: str = ""
    classes: str = ""

    def matches(self, tag: str, classes: set[str]) -> bool:
        return self.tag.lower() in ("", tag) and classes.issuperset(
            self.classes.split()
        )


@dataclass(frozen=True)
class Layout:
    """Selectors that locate posts in a site's HTML.

    Each ``wrapper`` is one post. Its text comes from the ``piece`` elements inside its ``block``
    elements, or anywhere inside it if ``block`` is unset. Every ``step``-th piece is used, which skips
    duplicates on sites that nest one piece in another. The first ``link`` provides the post id.
    """

    wrapper: Selector
    piece: Selector
    block: Selector | None = None
    link: Selector | None = None
    step: int = 1

    def roles(self, tag: str, class_list: str) -> tuple[bool, ...]:
        """Return an element's ``(is_wrapper, is_piece, is_block, is_link)`` flags."""
        classes = set(_CLASS_NAME_RE.findall(class_list))
        selectors = (self.wrapper, self.piece, self.block, self.link)
        return tuple(
            selector is not None and selector.matches(tag, classes)
            for selector in selectors
        )


def make_wrapper_parser(layout: Layout) -> Callable[[str | None], list[dict]]:
    """Build a parser that returns a page's wrappers in document order, each with ``href`` and ``spans``."""
    # Cache selector matches, since sites heavily repeat start tags, or at least class lists.
    get_class_roles = lru_cache(_TAG_CACHE_SIZE)(layout.roles)

    @lru_cache(_TAG_CACHE_SIZE)
    def get_roles(tag: str, attributes: str) -> tuple[bool, ...]:
        return get_class_roles(tag, _get_attribute(attributes, "class") or "")

    return lambda html: _PageParser(
        get_roles, needs_block=layout.block is not None
    ).run(html or "")


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == attribute_name:
            return _CHAR_REF_RE.sub(_resolve_char_ref, "".join(value))
    return None


def _resolve_char_ref(reference: re.Match) -> str:
    return (
        _safe_unescape(reference[0])
        if reference[1][0] == "#"
        else html5.get(reference[1], reference[0])
    )


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return text


@dataclass(slots=True)
class _TextSpan:
    """A range of the page's text chunks. If ``end`` is None, it extends to the end of the page."""

    start: int
    end: int | None = None


@dataclass(slots=True)
class _Wrapper:
    pieces: list[_TextSpan] = field(default_factory=list)
    link_attributes: str | None = None


@dataclass(slots=True)
class _Element:
    """An open element, the wrappers enclosing its content (``around``) and those with an open block (``taking``)."""

    tag: str
    piece: _TextSpan | None
    around: tuple[_Wrapper, ...]
    taking: tuple[_Wrapper, ...]
    wrapper_depth: int


class _PageParser:
    """A single-pass HTML parser that tracks open elements on a stack."""

    def __init__(self, roles: Callable, needs_block: bool):
        self.roles = roles
        self.needs_block = needs_block
        self.chunks: list[str] = []
        self.wrappers: list[_Wrapper] = []
        self.stack = [_Element("", None, (), (), 0)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        # Track a <p> piece outside the stack, since its wrapper is the only ancestor whose end tag closes it.
        self.paragraph: _TextSpan | None = None
        self.paragraph_wrapper_depth = 0

    def run(self, html: str) -> list[dict]:
        for text, _, is_end_tag, tag, attributes in _MARKUP_RE.findall(html):
            if text:
                self.chunks.append(_safe_unescape(text))
            tag = tag.lower()
            if tag == "p":
                self.end_paragraph()
                self.close(tag, lowest=self.stack[-1].wrapper_depth)
            elif is_end_tag:
                self.close(tag)
            if tag and not is_end_tag:
                self.open(tag, attributes)
        return [
            {
                "href": _get_attribute(wrapper.link_attributes or "", "href"),
                "spans": [
                    "".join(self.chunks[piece.start : piece.end])
                    for piece in wrapper.pieces
                ],
            }
            for wrapper in self.wrappers
        ]

    def open(self, tag: str, attributes: str) -> None:
        is_wrapper, is_piece, is_block, is_link = self.roles(tag, attributes)
        parent, depth = self.stack[-1], len(self.stack)
        element = _Element(
            tag, None, parent.around, parent.taking, parent.wrapper_depth
        )
        if is_piece:
            piece = _TextSpan(len(self.chunks))
            for wrapper in parent.taking if self.needs_block else parent.around:
                wrapper.pieces.append(piece)
            if tag == "p":
                self.paragraph, self.paragraph_wrapper_depth = (
                    piece,
                    parent.wrapper_depth,
                )
            else:
                element.piece = piece
        if is_link:
            for wrapper in parent.around:
                if wrapper.link_attributes is None:
                    wrapper.link_attributes = attributes
        if is_block:
            element.taking = parent.around
        if is_wrapper:
            self.wrappers.append(_Wrapper())
            element.around, element.wrapper_depth = (
                *parent.around,
                self.wrappers[-1],
            ), depth
        if tag == "br":
            self.chunks.append("\n")
        self.stack.append(element)
        self.depths[tag].append(depth)
        if tag in _VOID_TAGS:
            self.close(tag)

    def close(self, tag: str, lowest: int = 0) -> None:
        """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored."""
        depths = self.depths[tag]
        if not depths or depths[-1] < lowest:
            return
        depth = depths[-1]
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.depths[element.tag].pop()
            if element.piece:
                element.piece.end = len(self.chunks)
        if depth <= self.paragraph_wrapper_depth:
            self.end_paragraph()

    def end_paragraph(self) -> None:
        if self.paragraph:
            self.paragraph.end = len(self.chunks)
        self.paragraph, self.paragraph_wrapper_depth = None, 0
