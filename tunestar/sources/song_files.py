"""Parsing song metadata files (one JSON object per file) into staging song rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.numbers import parse_real, parse_whole, truncate_whole_decimal
from tunestar.schemas import STAGING_SONGS
from tunestar.sources.log_lines import parse_bodies
from tunestar.sources.tables import SONG_FILES_TABLE, read_table
from tunestar.sources.versions import folder_store, replace_tables

SONG_INTEGER_COLUMNS = {"num_songs": "smallint", "year": "smallint"}
SONG_REAL_COLUMNS = {"artist_latitude", "artist_longitude"}
SONG_DECIMAL_COLUMNS = {"duration"}


def typed_staging_songs(files: DataFrame) -> DataFrame:
    """Every file with typed values, ``_not_json`` and ``_bad_number`` flags."""
    names = STAGING_SONGS.names
    parsed = parse_bodies(files, names)
    values: list[Column] = []
    ok_all: Column = F.lit(True)
    for name in names:
        raw = F.col("_j").getField(name)
        if name in SONG_INTEGER_COLUMNS:
            value, ok = parse_whole(raw, SONG_INTEGER_COLUMNS[name])
        elif name in SONG_REAL_COLUMNS:
            value, ok = parse_real(raw)
        elif name in SONG_DECIMAL_COLUMNS:
            number, ok = parse_real(raw)
            value = truncate_whole_decimal(number)
            ok = ok & (number.isNull() | value.isNotNull())
        else:
            value, ok = raw, F.lit(True)
        ok_all = ok_all & ok
        values.append(value.alias(name))
    return parsed.select("path", *values, "_not_json", (~F.coalesce(ok_all, F.lit(False))).alias("_bad_number"))


def load_staging_songs(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split song files into (staging songs, quarantine of ``path, reason``)."""
    typed = typed_staging_songs(files)
    good = typed.where(~F.col("_not_json") & ~F.col("_bad_number")).drop("_not_json", "_bad_number")
    quarantine = typed.where(F.col("_not_json") | F.col("_bad_number")).select(
        "path", F.when(F.col("_not_json"), "not_json").otherwise("bad_number").alias("reason")
    )
    return good, quarantine


def load_staging_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the song files of a data folder; the store also keeps the files set aside, with path and reason."""
    good, bad = load_staging_songs(read_table(spark, data_dir, SONG_FILES_TABLE))
    return replace_tables(spark, folder_store(spark, data_dir), {"staging_songs": good, "quarantined_songs": bad})["staging_songs"]


def read_song_files(spark: SparkSession, path: str) -> DataFrame:
    """Read song metadata files under ``path`` (nested folders included) as
    ``path, body`` rows, one per file."""
    return (
        spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
        .select(F.input_file_name().alias("path"), F.trim(F.col("value")).alias("body"))
    )


# Reference SQL (DuckDB) ------------------------------------------------------------

LOAD_STAGING_SONGS_SQL = """
WITH p AS (SELECT path, body FROM (SELECT path, CASE WHEN json_valid(body) THEN body END AS body FROM song_files)
           WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'),
v AS (
  SELECT path,
         json_extract_string(body, '$.num_songs') AS num_songs, json_extract_string(body, '$.artist_id') AS artist_id,
         json_extract_string(body, '$.artist_latitude') AS lat, json_extract_string(body, '$.artist_longitude') AS lon,
         json_extract_string(body, '$.artist_location') AS artist_location,
         json_extract_string(body, '$.artist_name') AS artist_name, json_extract_string(body, '$.song_id') AS song_id,
         json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.duration') AS duration,
         json_extract_string(body, '$.year') AS year
  FROM p),
n AS (
  SELECT *,
         TRY_CAST(NULLIF(num_songs, '') AS DECIMAL(38,8)) AS n_num, TRY_CAST(NULLIF(year, '') AS DECIMAL(38,8)) AS n_year,
         TRY_CAST(NULLIF(lat, '') AS DOUBLE) AS d_lat, TRY_CAST(NULLIF(lon, '') AS DOUBLE) AS d_lon,
         TRY_CAST(NULLIF(duration, '') AS DOUBLE) AS d_dur
  FROM v)
SELECT path, CAST(n_num AS SMALLINT) AS num_songs, artist_id, d_lat AS artist_latitude, d_lon AS artist_longitude,
       artist_location, artist_name, song_id, title, CAST(trunc(d_dur) AS DECIMAL(18,0)) AS duration,
       CAST(n_year AS SMALLINT) AS year
FROM n
WHERE (coalesce(num_songs, '') = '' OR (n_num IS NOT NULL AND n_num = floor(n_num) AND n_num BETWEEN -32768 AND 32767))
  AND (coalesce(year, '') = '' OR (n_year IS NOT NULL AND n_year = floor(n_year) AND n_year BETWEEN -32768 AND 32767))
  AND (coalesce(lat, '') = '' OR d_lat IS NOT NULL) AND (coalesce(lon, '') = '' OR d_lon IS NOT NULL)
  AND (coalesce(duration, '') = '' OR d_dur IS NOT NULL)
"""
