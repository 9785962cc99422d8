"""Fixtures for building and querying the smallest corpus tables with edge-case rows appended."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
