"""Shared document fixtures for the corpus operator tests. All texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstrata.llm.corpus import read_table
from tests.llm.odd_rows import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return ``EDGE_CASE_ROWS`` as a DataFrame, plus columns that collide with operator column names."""
    df = table("doc_id bigint, text string, source string", EDGE_CASE_ROWS)
    lang = F.lit(None).cast("string")
    n_chars = F.length("text").cast("long")
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return df.withColumns({"lang": lang, "n_chars": n_chars, **conflicting_columns})


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_tables) -> dict[int, str]:
    return dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
