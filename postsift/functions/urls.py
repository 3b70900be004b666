"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_post_id(href: Column) -> Column:
    """Return the text after the last slash of a post URL. Any query string remains part of the id."""
    return F.substring_index(href, "/", -1)


def percent_decode(text: Column) -> Column:
    """Decode UTF-8 percent escapes, preserving plus signs and percent signs that do not start a valid escape."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def extract_search_term(url: Column) -> Column:
    """Return the URL's first ``q`` parameter in lowercase, or the empty string if it is absent.

    ``parse_url`` is not used because it rejects URLs that browsers accept, such as those
    containing spaces.
    """
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    value = F.regexp_extract(query, r"(?:\A|&)q(?:=([^&]*))?(?:&|\z)", 1)
    return F.lower(percent_decode(F.replace(value, F.lit("+"), F.lit(" "))))
