"""Readers for logs, profile exports and stored tables, and writers for results."""

from basketry.sources.event_log import CORE_COLUMNS, event_log_from, read_event_log
from basketry.sources.pairs import read_pair_export, read_pair_files
from basketry.sources.profiles import (
    PRODUCT_LIST_TYPE,
    PROFILE_SCHEMA,
    latest_profiles,
    read_profile_exports,
    read_profile_files,
    read_stored_profiles,
)
from basketry.sources.sinks import (
    DuplicateKeyError,
    duplicate_keys,
    read_campaign_segments,
    read_csv,
    read_json_array,
    unique_on,
    write_campaign_segments,
    write_csv,
    write_json_array,
    write_json_lines,
    write_parquet,
    write_profiles_csv,
    write_summary,
)
from basketry.sources.splits import read_quoted_csv
from basketry.sources.tables import load, table_path

__all__ = [
    "CORE_COLUMNS", "PRODUCT_LIST_TYPE", "PROFILE_SCHEMA", "DuplicateKeyError",
    "duplicate_keys", "event_log_from", "latest_profiles", "load",
    "read_campaign_segments", "read_csv", "read_event_log", "read_json_array",
    "read_pair_export", "read_pair_files", "read_profile_exports", "read_profile_files",
    "read_quoted_csv", "read_stored_profiles", "table_path", "unique_on",
    "write_campaign_segments", "write_csv", "write_json_array", "write_json_lines",
    "write_parquet", "write_profiles_csv", "write_summary",
]
