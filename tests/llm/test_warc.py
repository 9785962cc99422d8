"""Tests for WARC archives: lossless round trips, the file format and selective reads. All pages are synthetic."""

import gzip
import re
from hashlib import sha1

import pytest
from starsieve.llm.queries import archived_pages
from starsieve.llm.queries_sql import ARCHIVED_PAYLOADS
from starsieve.llm.warc import coalesce_ranges

PAGE_SCHEMA = "page_id long, url string, html string"


def test_coalesce_ranges_respects_max_gap_and_max_read():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 200), (200, 210)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=100)) == [
        ranges[:3],
        *([byte_range] for byte_range in ranges[3:]),
    ]
