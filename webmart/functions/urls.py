"""Column expressions for parsing page URLs.

Trackers send URLs with spaces and invalid characters that ``parse_url`` rejects, so these
expressions use string functions and regular expressions instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH = r"(?s)://([^/]*)(.*)"


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment so that tagged links normalize to the same page."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def extract_host(page: Column) -> Column:
    """Return the host, or null if the URL has no scheme."""
    return F.when(page.contains("://"), F.regexp_extract(page, _HOST_AND_PATH, 1))


def extract_path(page: Column) -> Column:
    """Return everything after the host, or null if the URL has no scheme."""
    return F.when(page.contains("://"), F.regexp_extract(page, _HOST_AND_PATH, 2))


def extract_section(page: Column) -> Column:
    """Return the host and first path segment, such as ``shop.example/goods``."""
    return F.regexp_extract(page, r"://([^/]*(?:/[^/]*)?)", 1)


def is_product(page: Column) -> Column:
    """Return whether the URL is a product page."""
    return page.contains("/goods/")


def is_home_page(page: Column) -> Column:
    """Return whether the URL is the root of a website."""
    return page.rlike(r"\Ahttps?://[^/]*/\z")


def query_parameter(url: Column, name: str) -> Column:
    """Return the first value of query parameter ``name``, URL-decoded; null if absent or empty.

    A value with invalid percent-encoding is returned unchanged.
    """
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    raw_value = F.regexp_extract(
        query, rf"(?:\A|&){re.escape(name)}(?:=([^&]*)|&|\z)", 1
    )
    return F.when(raw_value != "", F.coalesce(F.try_url_decode(raw_value), raw_value))


def page_fields(path: Column, base_url: Column) -> dict[str, Column]:
    """Build the ``page_location`` and ``page_title`` payload fields from a path and base URL."""
    title = F.translate(F.btrim(path, F.lit("/")), "/", " ")
    return {
        "page_location": F.concat(base_url, path),
        "page_title": F.when(title == "", "home").otherwise(title),
    }
