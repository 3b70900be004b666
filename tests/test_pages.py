"""Tests for page extraction and the crawl job. The malformed HTML is synthetic."""

import time
from collections import Counter, defaultdict
from datetime import date
from urllib.parse import parse_qs, urlsplit

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsift.functions.urls import extract_post_id
from postsift.jobs.crawl import CrawlCounts, crawl
from postsift.operators.classify import filter_positive_posts
from postsift.operators.markup import Layout, Selector, make_wrapper_parser
from postsift.operators.pages import (
    ARTICLES_LAYOUT,
    SEARCH_RESULTS_LAYOUT,
    assemble_text,
    extract_posts,
)
from postsift.plans import pages
from postsift.plans.inputs import Inputs
from postsift.sources.daily_csv import DailyCsv
from tests import brute_force
from tests.helpers import assert_rows, may_timestamp, make_df, read_table, collect_rows
from tests.odd_tables import BLOCK_CLASSES, LINK_CLASSES, WRAPPER_CLASSES, post_markup

POST_OPENING_TAGS = f'<div class="{WRAPPER_CLASSES}"><div class="{BLOCK_CLASSES}">'
FRAGMENTS = [
    POST_OPENING_TAGS,
    f"<div class='{WRAPPER_CLASSES} {BLOCK_CLASSES}'>",
    f'<SPAN CLASS="{BLOCK_CLASSES}">',
    '<span class="xw3\txw2\nxw1">',
    '<div class="xw1 xw2 XW3 xw33">',
    f'<a class="{LINK_CLASSES}" href="/p/1?a=1&amp;b=2">',
    f'<a title="a > b" href=/p/2 class="{LINK_CLASSES}" href="/p/3">',
    f'<img class="{LINK_CLASSES}">',
    f"<!-- {POST_OPENING_TAGS} -->",
    f"<script>if (1<2) '{POST_OPENING_TAGS}</span>'</script>",
    "<style>span{}</STYLE >",
    *"<span> <span> </span> </div> </a> </b> <b> <br> <br/>".split(),
    "text",
    " 1 < 2 ",
    "&amp;lt; &#233;&nbsp;",
]


def extract_spans(html, layout=SEARCH_RESULTS_LAYOUT):
    return [wrapper["spans"] for wrapper in make_wrapper_parser(layout)(html)]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_malformed_html_parsing_matches_reference_parser(html):
    wrappers = make_wrapper_parser(SEARCH_RESULTS_LAYOUT)(html)
    actual = [
        (pos, wrapper["href"], tuple(wrapper["spans"]))
        for pos, wrapper in enumerate(wrappers)
    ]
    assert actual == list(brute_force.wrappers(html))


@pytest.mark.parametrize(
    "tail",
    ["", "<sp", '<span class="x', "</spa", "<!-- <span>b</span>", "<script><span>b"],
)
def test_parser_handles_truncated_html(tail):
    assert extract_spans(f"{POST_OPENING_TAGS}<span>a{tail}") == [["a"]]


def test_parser_handles_oversized_numeric_character_reference():
    assert extract_spans(f"&#{'9' * 5000};{POST_OPENING_TAGS}<span>a") == [["a"]]


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "</i>", "<i>", "<script>", "<p>", "<a b = "]
)
def test_long_malformed_html_is_parsed_in_linear_time(junk):
    start = time.perf_counter()
    extract_spans(POST_OPENING_TAGS + junk * 100_000 + ">")
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize(
    ("html", "pieces"),
    [
        ("<p>out<article>in<p>a<b>b<p>c</p>d</article><p>e", [["ab", "c"]]),
        ("<article><b><p>a</b>b</p></article>", [["ab"]]),
        ("<article><p>a</article>b", [["a"]]),
        ("<article><p>a<article><p>b</p></article><p>c", [["a", "b", "c"], ["b"]]),
        ('<article><p>a<script>"</p>"</script>b<br>c', [["ab\nc"]]),
    ],
)
def test_parser_detects_paragraph_boundaries(html, pieces):
    assert extract_spans(html, ARTICLES_LAYOUT) == pieces


def test_spans_are_counted_before_empty_ones_are_dropped(spark):
    cases = [
        ([" a\x1f", "a", "\u3000", "x", "b\nc", "b"], "a b\nc"),
        ([], ""),
        (["", "x"], ""),
    ]
    spans = make_df(spark, "spans array<string>, text string", cases)
    assert collect_rows(spans.select(assemble_text(spans.spans, 2))) == [
        (text,) for _, text in cases
    ]


def test_post_id_is_extracted_after_last_slash(spark):
    cases = [
        ("/@u/post/AB", "AB"),
        ("/@u/post/AB/", ""),
        ("/p/AB?x=1", "AB?x=1"),
        ("AB", "AB"),
        (None, None),
    ]
    links = make_df(spark, "href string, id string", cases)
    assert collect_rows(links.select("href", extract_post_id(links.href))) == cases


def test_extract_posts_supports_custom_layout(spark):
    layout = Layout(
        Selector("li", "post"), piece=Selector(classes="line"), link=Selector("a")
    )
    html = '<li class="post"><a href="/1"><i class="line">a</i></a><b class="line">b</b></li><p class="post">c'
    assert collect_rows(
        extract_posts(make_df(spark, "html string", [(html,)]), layout)
    ) == [(0, "1", "a b")]


def test_wrappers_posts_and_files_match_reference_parser(spark, each_dir):
    page_rows = [
        (page_id, fetched_at.date(), html)
        for page_id, _, fetched_at, html in read_table(each_dir, "search_pages")
    ]
    wrappers = [
        (page_id, *wrapper)
        for page_id, _, html in page_rows
        for wrapper in brute_force.wrappers(html)
    ]
    posts = [
        (page_id, pos, day, *post)
        for page_id, day, html in page_rows
        for pos, *post in brute_force.posts(html)
    ]
    assert_rows(pages.page_wrappers(spark, each_dir), wrappers)
    assert_rows(pages.extract_posts(spark, each_dir), posts)
    assert_rows(
        pages.crawl_to_daily_files(spark, each_dir),
        [(day, post_id or "", text) for _, _, day, post_id, text in posts],
    )


def test_articles_match_reference_parser(spark, each_dir):
    page_rows = read_table(each_dir, "pages")
    expected = [
        (page_id, *article)
        for page_id, _, html in page_rows
        for article in brute_force.parse_articles(html)
    ]
    assert_rows(pages.extract_articles(spark, each_dir), expected)


def test_page_yield(spark, each_dir):
    expected = []
    for page_id, _, fetched_at, html in read_table(each_dir, "search_pages"):
        wrapper_count, ids = len(list(brute_force.wrappers(html))), [
            post_id for _, post_id, _ in brute_force.posts(html)
        ]
        status_checks = {
            "no_html": html,
            "no_wrappers": wrapper_count,
            "no_text": ids,
            "no_links": any(ids),
            "ok": False,
        }
        status = next(status for status, value in status_checks.items() if not value)
        expected.append(
            (
                page_id,
                fetched_at.date(),
                wrapper_count,
                len(ids),
                sum(not post_id for post_id in ids),
                status,
            )
        )
    assert_rows(pages.page_yield(spark, each_dir), expected)


def test_search_term_yield(spark, each_dir):
    page_counts = Counter()
    posts_by_term = defaultdict(list)
    for _, url, _, html in read_table(each_dir, "search_pages"):
        term = (
            parse_qs(urlsplit(url).query, keep_blank_values=True)
            .get("q", [""])[0]
            .lower()
        )
        page_counts[term] += 1
        posts_by_term[term] += [
            (post_id, text) for _, post_id, text in brute_force.posts(html)
        ]
    texts = make_df(
        spark,
        "text string",
        [(text,) for posts in posts_by_term.values() for _, text in posts],
    )
    positive_texts = {
        text
        for text, _ in collect_rows(
            filter_positive_posts(texts, Inputs(spark, each_dir).live_model())
        )
    }
    positive_ids_by_term = {
        term: {post_id for post_id, text in posts if post_id and text in positive_texts}
        for term, posts in posts_by_term.items()
    }
    term_count_by_id = Counter(
        post_id for post_ids in positive_ids_by_term.values() for post_id in post_ids
    )

    def make_expected_row(term):
        ids = {post_id for post_id, _ in posts_by_term[term] if post_id}
        exclusive_count = sum(
            term_count_by_id[post_id] == 1 for post_id in positive_ids_by_term[term]
        )
        return (
            term,
            page_counts[term],
            len(posts_by_term[term]),
            len(ids),
            len(positive_ids_by_term[term]),
            exclusive_count,
        )

    assert_rows(
        pages.search_term_yield(spark, each_dir), map(make_expected_row, posts_by_term)
    )


def test_crawl_overwrites_only_its_date_partition(spark, tmp_path):
    def make_pages(*days_and_html):
        return make_df(
            spark,
            "search_pages",
            [(0, "", may_timestamp(day), html) for day, html in days_and_html],
        )

    output_dir = str(tmp_path)
    daily_csv = DailyCsv(spark, str(tmp_path))
    first_batch = make_pages(
        (1, post_markup("a", "one") + post_markup("b", " ")),
        (2, post_markup(None, "two")),
        (2, None),
    )
    assert crawl(first_batch, output_dir) == CrawlCounts(wrappers=3, posts=2)
    original_files = sorted((tmp_path / "run_date=2025-05-01").iterdir())

    second_batch = make_pages(
        (1, post_markup("x", "ignored")), (2, post_markup("c", 'say "three", twice'))
    )
    assert crawl(second_batch, output_dir, date(2025, 5, 2)) == CrawlCounts(
        wrappers=1, posts=1
    )
    assert sorted((tmp_path / "run_date=2025-05-01").iterdir()) == original_files
    assert [file.read_text() for file in tmp_path.glob("*-02/*.csv")] == [
        'id,text\nc,"say ""three"", twice"\n'
    ]

    assert crawl(make_pages((2, "<p>Sign in")), output_dir) == CrawlCounts(
        wrappers=0, posts=0
    )
    assert collect_rows(daily_csv.read()) == [(date(2025, 5, 1), "a", "one")]


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("AB?x=1&region=us&copy=2&notes", "AB?x=1&region=us&copy=2&notes"),
        ("a&amp;b&#38;c&reg;&reg-&no;", "a&b&c®®-&no;"),
    ],
)
def test_href_entity_decoding_matches_browsers(written, meant):
    (wrapper,) = make_wrapper_parser(SEARCH_RESULTS_LAYOUT)(
        post_markup(written, "text")
    )
    assert wrapper["href"].endswith(f"/{meant}")
