"""Jobs against their plain-SQL statements, run with DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from touchline.operators.reference_sql import reference_queries
from touchline.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("web_events", "ad_spend", "channel_groups"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    found, expected = getattr(jobs, name)(spark, tables), con.sql(reference_queries()[name])
    assert found.columns == expected.columns
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected.fetchall()))
