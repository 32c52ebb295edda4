"""Shared corpus fixtures."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.tables import SCHEMAS
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import ODD_TABLES, prose, write_corpus

# Names that collide with the operators' temporary and output columns.
COLLIDING_COLUMNS = (
    "fields fingerprint group digest keeper owner surplus leak terms position tie number count row "
    "address best label Score shard n_dropped decoded n_words verdict"
).split()


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an edge-case warehouse with nulls, ties, duplicates, and empty and very long texts."""
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), ODD_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a warehouse with empty corpus tables."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["generated", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def unruly(spark: SparkSession) -> DataFrame:
    """Return eight documents with null and duplicate IDs, invalid UTF-8 and many extra columns."""
    rows = [
        (None, None, None, None, None),
        (None, prose("no id"), "ka", "a", 1),
        *[(1, prose("twice"), "ka", "a", 1)] * 2,
        (2, prose("one text"), "ka", None, None),
        (2, prose("another"), None, "b", 2),
        (3, "", "ka", "b", 0),
        (4, prose("broken"), "ka", "b", 3),
    ]
    docs = create_small_dataframe(spark, rows, SCHEMAS["documents"]).coalesce(2)
    # Deliberately corrupt the last text with a byte that is never valid in UTF-8.
    invalid_utf8 = F.concat(F.col("text").cast("binary"), F.lit(b"\xff")).cast("string")
    extra_columns = {
        name: F.lit(f"my {name}") for name in [*COLLIDING_COLUMNS, "a.b c"]
    }
    text = F.when(F.col("doc_id") == 4, invalid_utf8).otherwise(F.col("text"))
    return docs.withColumns({"text": text, **extra_columns})
