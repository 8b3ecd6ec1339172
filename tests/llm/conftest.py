from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark: SparkSession):
    """Builds a documents table from texts, with ids from 0."""

    def build(*texts: str | None) -> DataFrame:
        rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return build
