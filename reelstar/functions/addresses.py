"""Endpoint paths and pagination helpers for the catalogue API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, format_string

# Number of entries on a full listing page.
PAGE_SIZE = 20

# Request paths by feed, without host or API key; %d is the page number, movie id or person id.
PATH_TEMPLATES = {
    "listing": "/discover/movie?language=es&page=%d",
    "detail": "/movie/%d?language=es&append_to_response=credits,watch/providers",
    "person": "/person/%d?language=es",
}


def request_path(feed: str, key_column: str = "request_key") -> Column:
    return format_string(PATH_TEMPLATES[feed], key_column)


def page_count(limit_column: str = "n") -> Column:
    """Return the number of pages needed to reach the entry limit in ``limit_column``."""
    return ceil(col(limit_column) / PAGE_SIZE)
