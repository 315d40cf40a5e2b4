"""Sources: stored tables, JSON log lines and song metadata files."""

from tunestar.sources.tables import read_table

__all__ = ["read_table"]
