"""Queries over stored pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.times import utc_date
from postsift.jobs.crawl import crawl
from postsift.operators import pages
from postsift.plans.inputs import Inputs
from postsift.sources.daily_csv import DailyCsv
from postsift.sources.storage import new_folder_path


def page_wrappers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post wrapper element on the search result pages, with its link and span texts."""
    return pages.find_wrappers(
        Inputs(spark, data_dir).pages().select("page_id", "html")
    )


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, text and crawl date of every post on the search result pages."""
    posts = pages.extract_posts(Inputs(spark, data_dir).pages())
    return posts.select(
        "page_id", "pos", utc_date(F.col("fetched_at")).alias("run_date"), "id", "text"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article paragraphs from general web pages, using the post extractor with the article layout."""
    articles = pages.extract_posts(
        Inputs(spark, data_dir).pages("pages"), pages.ARTICLES_LAYOUT
    )
    return articles.select("page_id", "pos", "text")


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wrappers and posts per page to detect changes in the site's markup."""
    return pages.page_yield(Inputs(spark, data_dir).pages())


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yield of each search term to decide which terms are worth crawling."""
    data = Inputs(spark, data_dir)
    return pages.compute_search_term_yield(data.pages(), data.live_model())


def crawl_to_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all pages into daily CSV files, rerun the latest day, and read the files back."""
    data = Inputs(spark, data_dir)
    stored_pages = data.pages()
    output_dir = new_folder_path(spark, "daily-files")
    crawl(stored_pages, output_dir)
    if date_range := data.days("search_pages", "fetched_at"):
        crawl(stored_pages, output_dir, date_range.last)
    return DailyCsv(spark, output_dir).read()
