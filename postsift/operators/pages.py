"""Extract posts from stored pages. Only ``compute_search_term_yield`` causes a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import null_if_empty, is_non_empty, strip
from postsift.functions.times import utc_date
from postsift.functions.urls import extract_post_id, extract_search_term
from postsift.operators.classify import Classifier, classify
from postsift.operators.columns import with_column_once
from postsift.operators.markup import Layout, Selector, make_wrapper_parser
from postsift.sources.storage import materialize


def _numbered_class_selector(prefix: str, count: int) -> Selector:
    return Selector(
        classes=" ".join(f"{prefix}{number}" for number in range(1, count + 1))
    )


# Search result pages wrap each line of a post in two nested spans, so step=2 skips the duplicates.
SEARCH_RESULTS_LAYOUT = Layout(
    wrapper=_numbered_class_selector("xw", 3),
    block=_numbered_class_selector("xt", 7),
    link=_numbered_class_selector("xk", 31),
    piece=Selector("span"),
    step=2,
)
ARTICLES_LAYOUT = Layout(wrapper=Selector("article"), piece=Selector("p"))

_WRAPPERS_ARROW_TYPE = pa.list_(
    pa.struct([("href", pa.string()), ("spans", pa.list_(pa.string()))])
)


def parse_wrappers(html: Column, layout: Layout) -> Column:
    """Parse a page into an array of post wrappers. Null HTML yields an empty array."""

    @F.arrow_udf("array<struct<href: string, spans: array<string>>>")
    def find_wrappers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse_page = make_wrapper_parser(layout)
        for batch in batches:
            yield pa.array(
                [parse_page(page.as_py()) for page in batch], _WRAPPERS_ARROW_TYPE
            )

    return find_wrappers(html)


def assemble_text(spans: Column, step: int) -> Column:
    """Take every ``step``-th span, strip it, drop the empty ones and join the rest with a space."""
    selected_spans = F.filter(spans, lambda _, index: index % step == 0)
    return F.array_join(F.array_remove(F.transform(selected_spans, strip), ""), " ")


def find_wrappers(
    pages: DataFrame, layout: Layout = SEARCH_RESULTS_LAYOUT, keep_empty: bool = False
) -> DataFrame:
    """Explode pages into one row per wrapper, dropping ``html`` and appending ``pos``, ``href`` and ``spans``.

    With ``keep_empty``, a page without wrappers yields one row with nulls in these three columns.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    page_columns = pages.drop("html").columns
    exploded = pages.select(
        *page_columns,
        explode(parse_wrappers(F.col("html"), layout)).alias("pos", "wrapper"),
    )
    return exploded.select(*page_columns, "pos", "wrapper.*")


def assemble_posts(wrappers: DataFrame, step: int) -> DataFrame:
    """Replace ``href`` and ``spans`` with ``id`` and ``text``. The text may be empty."""
    with_ids = wrappers.withColumn("id", extract_post_id(F.col("href")))
    return with_column_once(with_ids, "text", assemble_text(F.col("spans"), step)).drop(
        "href", "spans"
    )


def extract_posts(
    pages: DataFrame, layout: Layout = SEARCH_RESULTS_LAYOUT
) -> DataFrame:
    """Return one row per wrapper with non-empty text. A post without a link has a null ``id``."""
    return assemble_posts(find_wrappers(pages, layout), layout.step).filter(
        F.col("text") != ""
    )


def page_yield(pages: DataFrame, layout: Layout = SEARCH_RESULTS_LAYOUT) -> DataFrame:
    """Count wrappers and posts per page. ``status`` identifies the first extraction step with no results."""
    wrappers = F.col("found")
    posts = F.filter(
        wrappers, lambda wrapper: assemble_text(wrapper.spans, layout.step) != ""
    )
    parsed = pages.withColumn("found", parse_wrappers(F.col("html"), layout))
    parsed = with_column_once(
        parsed, "ids", F.transform(posts, lambda wrapper: extract_post_id(wrapper.href))
    )
    page_counts = parsed.select(
        "page_id",
        utc_date(F.col("fetched_at")).alias("run_date"),
        F.size(wrappers).cast("bigint").alias("wrappers"),
        F.size("ids").cast("bigint").alias("posts"),
        F.size(F.filter("ids", lambda post_id: ~is_non_empty(post_id)))
        .cast("bigint")
        .alias("posts_without_id"),
        is_non_empty(F.col("html")).alias("has_html"),
    )
    status = (
        F.when(~F.col("has_html"), "no_html")
        .when(F.col("wrappers") == 0, "no_wrappers")
        .when(F.col("posts") == 0, "no_text")
        .when(F.col("posts_without_id") == F.col("posts"), "no_links")
        .otherwise("ok")
    )
    return page_counts.withColumn("status", status).drop("has_html")


def compute_search_term_yield(
    pages: DataFrame, classifier: Classifier, layout: Layout = SEARCH_RESULTS_LAYOUT
) -> DataFrame:
    """Count each search term's pages, posts, positive posts and positive posts found by no other term."""
    search_pages = pages.select(
        extract_search_term(F.col("url")).alias("search_term"), "html"
    )
    term_posts = materialize(
        classify(extract_posts(search_pages, layout), classifier)
        .groupBy("search_term", null_if_empty(F.col("id")).alias("id"))
        .agg(
            F.count("*").alias("sightings"),
            F.bool_or(F.col("prediction") == 1).alias("positive"),
        )
    )
    has_id = F.col("id").isNotNull()
    post_counts = term_posts.select(
        "search_term",
        "sightings",
        has_id.cast("int").alias("posts"),
        (has_id & F.col("positive")).cast("int").alias("positive_posts"),
    )
    exclusive_counts = (
        term_posts.filter(has_id & F.col("positive"))
        .groupBy("id")
        .agg(
            F.min("search_term").alias("search_term"),
            F.count("*").alias("exclusive_posts"),
        )
        .filter(F.col("exclusive_posts") == 1)
        .drop("id")
    )
    count_columns = ("pages", "sightings", "posts", "positive_posts", "exclusive_posts")
    return (
        search_pages.select("search_term", F.lit(1).alias("pages"))
        .unionByName(post_counts, allowMissingColumns=True)
        .unionByName(exclusive_counts, allowMissingColumns=True)
        .groupBy("search_term")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )
