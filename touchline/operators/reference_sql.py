"""Plain-SQL statements of what queries return, written for DuckDB, to test the Spark jobs with.

Each ``sql/<name>.sql`` file is one SELECT over the raw tables ``web_events``,
``ad_spend`` and ``channel_groups``.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """The statements by the name of their job."""
    files = resources.files("touchline.operators").joinpath("sql").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text() for file in files if file.name.endswith(".sql")}
