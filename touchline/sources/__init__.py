"""Sources and sinks: raw readers with fixed schemas, raw loaders, table IO."""

from touchline.sources.readers import (
    read_ad_spend,
    read_channel_groups,
    read_web_events,
    with_arrival_order,
)
from touchline.sources.tables import read_table, table_path, work_root, write_table

__all__ = [
    "read_ad_spend",
    "read_channel_groups",
    "read_web_events",
    "with_arrival_order",
    "read_table",
    "table_path",
    "work_root",
    "write_table",
]
