"""Sources and sinks: the file catalogue, typed line scans and CSV output."""

from touchline.sources.catalog import (
    REQUIRED_COLUMNS,
    typed_fixture_scan,
    typed_match_scan,
    typed_player_scan,
    valid_files,
    validate_sources,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "typed_fixture_scan",
    "typed_match_scan",
    "typed_player_scan",
    "valid_files",
    "validate_sources",
]
