"""Readers for warehouse tables and hand-kept trackers, and sinks for reports."""

from ledgerwise.sources.schemas import INPUT_SCHEMAS, TRACKER_COLUMNS
from ledgerwise.sources.sinks import (
    publish_partition,
    read_snapshot,
    write_table,
)
from ledgerwise.sources.tables import (
    Inputs,
    MissingColumnsError,
    conform,
    load_inputs,
    read_table,
    read_tracker,
    read_warehouse,
    require_columns,
)

__all__ = [
    "INPUT_SCHEMAS",
    "Inputs",
    "MissingColumnsError",
    "TRACKER_COLUMNS",
    "conform",
    "load_inputs",
    "publish_partition",
    "read_snapshot",
    "read_table",
    "read_tracker",
    "read_warehouse",
    "require_columns",
    "write_table",
]
