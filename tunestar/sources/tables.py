"""Reading the input tables of a data folder.

Each input is one Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TABLE = "listen_log"
CATALOG_TABLE = "song_catalog"
LOG_LINES_TABLE = "log_json"
SONG_FILES_TABLE = "song_files"
JSON_PATHS_TABLE = "json_paths"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read the Parquet table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
