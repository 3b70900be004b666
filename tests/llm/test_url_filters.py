import random

import pytest

from postsift.llm import queries
from postsift.llm.url_filters import apply_url_rules, create_rule_table
from tests.helpers import assert_rows, make_df, read_table
from tests.llm.brute_force import url_verdict
from tests.llm.samples import (
    assert_extra_columns_preserved,
    records,
    with_extra_columns,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/x?a=/b#c",
    "http://www.example.com/EN/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:8080/en/",
    "http://example.com./en/",
    "http://example.com?/en/",
    "http://a.net/es",
    "http://ÄÖ.net/es/\n😀",
    "x?y=http://a..net/fr/ftp://example.com/en/",
    "http://" + "a." * 5000 + "net/es/" + "b" * 100_000,
]


def assert_matches_brute_force(spark, urls, rules, **options):
    rows = [(i % 50 or None, url) for i, url in enumerate(urls)]
    pages_df = with_extra_columns(
        make_df(spark, "page_id bigint, url string", rows), "HOST", "verdict", "entry"
    )
    rules_df = with_extra_columns(
        make_df(spark, "verdict string, host string, path string", rules)
    )
    actual = records(apply_url_rules(pages_df, rules_df, "review", **options))
    assert_extra_columns_preserved(actual)
    assert_rows(
        [
            tuple(row[name] for name in ("page_id", "host", "path", "rule", "verdict"))
            for row in actual
        ],
        [(page_id, *url_verdict(url, rules, "review")) for page_id, url in rows],
    )


def test_handles_edge_case_urls_and_rules(spark, either_join):
    edge_case_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "net", "/"),
        ("block", "COM", None),
        ("allow", "net", "/es/"),
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_URLS * 2, [*queries.URL_RULES, *edge_case_rules]
    )


@pytest.mark.parametrize("rules_per_range", [10_000, 10])
def test_handles_many_nested_rules_and_host_skew(spark, rules_per_range):
    rng = random.Random(5)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length):
        return "/" + "".join(rng.choices("ab/.😀", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(4))
        for _ in range(300)
    ]
    urls = [
        f"https://{generate_host(4) if i % 3 else 'a.b.a'}{generate_path(7)}"
        for i in range(1500)
    ]
    assert_matches_brute_force(spark, urls, rules, rules_per_range=rules_per_range)


def test_handles_empty_tables(spark):
    pages_df = make_df(spark, "url string", [("http://a.com/",)])
    assert_rows(
        apply_url_rules(pages_df, create_rule_table(spark, [])),
        [("http://a.com/", "a.com", "/", None, "allow")],
    )
    assert (
        apply_url_rules(
            pages_df.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (page_id, *url_verdict(url, queries.URL_RULES))
        for page_id, url, _ in read_table(data_dir, "pages")
    ]
    assert {row[3] for row in expected} >= {
        None,
        "com/",
        "example.com/en/",
        "net/es/",
        "net/fr/",
    }
    assert_rows(queries.url_filters(spark, data_dir), expected)
