"""Parsing raw JSON log lines into typed staging rows, with a quarantine.

A line is parsed once with ``from_json`` into a struct of text fields (one
per mapped key, raw number text kept), so typing and validation are plain
column expressions inside whole-stage code generation. When a column's value
lies deeper, in an object or a list, the line is parsed into a variant
instead and each path is looked up in it. The key-to-column
mapping is a small configuration table (one row per staging column) read to
the driver; the lines themselves never leave the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions.numbers import is_whole, parse_whole, truncate_whole_decimal
from tunestar.schemas import STAGING_EVENTS
from tunestar.session import checkpoint_dir
from tunestar.sources.tables import JSON_PATHS_TABLE, LOG_LINES_TABLE, read_table
from tunestar.sources.versions import folder_store, replace_tables

_END = "_end_of_body"

# Integer staging columns and their types; every other mapped column is text,
# except length, a whole-second decimal.
INTEGER_COLUMNS = {
    "itemInSession": "smallint",
    "registration": "bigint",
    "session_id": "bigint",
    "status": "smallint",
    "ts": "bigint",
    "user_id": "bigint",
}
DECIMAL_COLUMNS = {"length"}
STAGING_TYPES = {c.name: c.dtype for c in STAGING_EVENTS.columns}

# Text limits checked when validating lines: log key and maximum characters.
LINE_TEXT_LIMITS = [("auth", 10), ("gender", 6), ("level", 6), ("method", 6), ("page", 20)]
# Log keys whose values must be whole numbers.
LINE_NUMBER_KEYS = ["itemInSession", "registration", "sessionId", "status", "ts", "userId"]

_PATH_STEP = re.compile(r"""\.(?P<name>[^.\[\]]+)|\[(?:'(?P<single>[^']*)'|"(?P<double>[^"]*)"|(?P<place>\d+))\]""")

Steps = tuple[str | int, ...]


@dataclass(frozen=True)
class KeyMapping:
    """Staging columns in position order with the steps to the value each one reads: keys, and places in lists from 0."""

    columns: tuple[str, ...]
    steps: tuple[Steps, ...]

    @property
    def nested(self) -> bool:
        return any(len(steps) > 1 or isinstance(steps[0], int) for steps in self.steps)

    @property
    def keys(self) -> tuple[str, ...]:
        """The top-level key of each column, for mappings without deeper values."""
        if self.nested:
            raise ValueError("some columns lie in nested objects or lists")
        return tuple(str(steps[0]) for steps in self.steps)


def steps_from_path(path: str) -> Steps:
    """``$.songs[0].artist`` and ``$['songs'][0]['artist']`` -> ``("songs", 0, "artist")``."""
    text, at, steps = path.strip(), 1, []
    while text.startswith("$") and (step := _PATH_STEP.match(text, at)):
        found = step.groupdict()
        place = found.pop("place")
        steps.append(int(place) if place else next(name for name in found.values() if name is not None))
        at = step.end()
    if not steps or at != len(text):
        raise ValueError(f"unsupported JSON path: {path!r}")
    return tuple(steps)


def read_key_mapping(paths: DataFrame) -> KeyMapping:
    """Collect the mapping table; it has one row per staging column."""
    rows = sorted(paths.select("position", "column_name", "json_path").collect(), key=lambda r: r["position"])
    if len(rows) != len(STAGING_EVENTS.columns):
        raise ValueError(f"expected {len(STAGING_EVENTS.columns)} mapped columns, got {len(rows)}")
    return KeyMapping(tuple(r["column_name"] for r in rows), tuple(steps_from_path(r["json_path"]) for r in rows))


def parse_bodies(lines: DataFrame, keys: list[str], body: str = "body") -> DataFrame:
    """Add ``_j``: the body parsed as a struct of text values, and ``_not_json``.

    A parser stops at the end of the first object. The body is therefore read as the first item
    of an array whose second item is a marker, so text after the object makes the array malformed.
    """
    item = T.StructType([T.StructField(k, T.StringType()) for k in [*dict.fromkeys(keys), _END]])
    marked = F.concat(F.lit("["), F.col(body), F.lit(f',{{"{_END}":"1"}}]'))
    items = F.from_json(marked, T.ArrayType(item), {"allowSingleQuotes": "false"})
    whole = (F.size("_items") == 2) & F.get("_items", F.lit(1)).getField(_END).isNotNull() & F.col(body).rlike(r"^[ \t\r\n]*\{")
    return lines.withColumn("_items", items).withColumns(
        {"_j": F.get("_items", F.lit(0)), "_not_json": ~F.coalesce(whole, F.lit(False))}).drop("_items")


def parse_variants(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v``: the body in a list with an end marker, as a variant, and ``_not_json``."""
    marked = F.concat(F.lit("["), F.col(body), F.lit(f',"{_END}"]'))
    marker, more = [F.try_variant_get(F.col("_v"), f"$[{place}]", "string") for place in (1, 2)]
    whole = (marker == _END) & more.isNull() & F.col(body).rlike(r"^[ \t\r\n]*\{")
    return lines.withColumn("_v", F.try_parse_json(marked)).withColumn("_not_json", ~F.coalesce(whole, F.lit(False)))


def _field(key: str) -> Column:
    return F.col("_j").getField(key)


def _at(steps: Steps) -> Column:
    """The value at ``steps`` as text; null where a step leads nowhere."""
    path = "".join(f"[{step}]" if isinstance(step, int) else f"['{step}']" if "'" not in step else f'["{step}"]' for step in steps)
    return F.try_variant_get(F.col("_v"), f"$[0]{path}", "string")


def typed_staging_events(lines: DataFrame, mapping: KeyMapping) -> DataFrame:
    """Every line with its typed staging values, ``_not_json`` and ``_bad_number``.

    Integer values accept a JSON number or decimal text (exponent form too)
    when whole and in range; empty text is null.
    """
    if mapping.nested:
        parsed, raw_values = parse_variants(lines), [_at(steps) for steps in mapping.steps]
    else:
        parsed, raw_values = parse_bodies(lines, list(mapping.keys)), [_field(key) for key in mapping.keys]
    values: list[Column] = []
    ok_flags: list[Column] = []
    for column, raw in zip(mapping.columns, raw_values):
        if column in INTEGER_COLUMNS:
            value, ok = parse_whole(raw, INTEGER_COLUMNS[column])
            ok_flags.append(ok)
        elif column in DECIMAL_COLUMNS:
            empty = raw.isNull() | (raw == F.lit(""))
            number = truncate_whole_decimal(raw.try_cast("double"))
            ok_flags.append(empty | number.isNotNull())
            value = F.when(~empty, number)
        else:
            value = raw
        values.append(value.cast(STAGING_TYPES[column]).alias(column))
    all_ok = ok_flags[0]
    for flag in ok_flags[1:]:
        all_ok = all_ok & flag
    bad = ~F.coalesce(all_ok, F.lit(False))
    return parsed.select(*values, "file_path", "line_no", "_not_json", bad.alias("_bad_number"))


def load_staging_events(lines: DataFrame, paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split newly arrived log lines into (staging rows, quarantine).

    The quarantine holds ``file_path, line_no, reason`` with reason
    ``not_json`` or ``bad_number``. Repeated lines and resent files are kept.

    ``paths`` may lead into objects and lists. Such a path gives null where a key is missing, a list is
    too short or a plain value stands in the way. With nested paths, a line that names a key twice in one
    object is not JSON, and numbers in text columns are written in their shortest form.
    """
    mapping = read_key_mapping(paths)
    checkpoint_dir(lines.sparkSession)
    # Stored before the split: a filter over parsed values would parse a line anew for each of them.
    typed = typed_staging_events(lines, mapping).checkpoint(eager=True)
    good = typed.where(~F.col("_not_json") & ~F.col("_bad_number")).drop("_not_json", "_bad_number")
    quarantine = typed.where(F.col("_not_json") | F.col("_bad_number")).select(
        "file_path", "line_no", F.when(F.col("_not_json"), "not_json").otherwise("bad_number").alias("reason")
    )
    return good, quarantine


def validate_log_lines(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per line and broken rule: not_json, bad_number, missing_ts,
    missing_user or over_limit. A line that is not JSON gets no other reason."""
    mapping = read_key_mapping(paths)
    keys = list(mapping.keys) + LINE_NUMBER_KEYS + [k for k, _ in LINE_TEXT_LIMITS]
    parsed = parse_bodies(lines, keys)
    number_ok = None
    for key in LINE_NUMBER_KEYS:
        raw = _field(key)
        ok = raw.isNull() | (raw == F.lit("")) | is_whole(raw)
        number_ok = ok if number_ok is None else (number_ok & ok)
    user = _field("userId")
    over = None
    for key, limit in LINE_TEXT_LIMITS:
        hit = F.coalesce(F.char_length(_field(key)) > F.lit(limit), F.lit(False))
        over = hit if over is None else (over | hit)
    reasons = F.when(
        F.col("_not_json"), F.array(F.lit("not_json"))
    ).otherwise(
        F.filter(
            F.array(
                F.when(~number_ok, F.lit("bad_number")),
                F.when(_field("ts").isNull(), F.lit("missing_ts")),
                F.when(
                    (_field("page") == F.lit("NextSong")) & (user.isNull() | (user == F.lit(""))),
                    F.lit("missing_user"),
                ),
                F.when(over, F.lit("over_limit")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return parsed.select("file_path", "line_no", F.explode(reasons).alias("reason"))


def load_staging_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log lines of a data folder; the store also keeps the lines set aside, with file, line and reason."""
    good, bad = load_staging_events(read_table(spark, data_dir, LOG_LINES_TABLE), read_table(spark, data_dir, JSON_PATHS_TABLE))
    return replace_tables(spark, folder_store(spark, data_dir), {"staging_events": good, "quarantined_lines": bad})["staging_events"]


def validate_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_log_lines(read_table(spark, data_dir, LOG_LINES_TABLE), read_table(spark, data_dir, JSON_PATHS_TABLE))


def read_log_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON-lines log files under ``path`` (nested folders included) as
    ``file_path, line_no, body`` rows, the shape of the ``log_json`` table.

    Files are read in splits like any text source, so a very large file is
    spread over many tasks. A line's number is its position within its split
    plus the number of lines in the earlier splits of the same file; the
    per-split counts form a small table (one row per split).
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(
            F.input_file_name().alias("file_path"),
            F.input_file_block_start().alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("body"),
        )
    )
    splits = lines.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(splits.select("file_path", "_block", "_first", "_before"), ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        "body",
    )


# Reference SQL (DuckDB) ------------------------------------------------------------
# The same loading rules over the log lines, with the key mapping of the tables
# written out; a number counts when it is whole and fits its column.

_WHOLE = "(coalesce(r_{c}, '') = '' OR (n_{c} IS NOT NULL AND n_{c} = floor(n_{c}) AND n_{c} BETWEEN {lo} AND {hi}))"

LOAD_STAGING_EVENTS_SQL = f"""
WITH p AS (SELECT file_path, line_no, body FROM (SELECT file_path, line_no, CASE WHEN json_valid(body) THEN body END AS body FROM log_json)
           WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'),
v AS (
  SELECT file_path, line_no,
         json_extract_string(body, '$."artist"') AS r_artist,
         json_extract_string(body, '$."auth"') AS r_auth,
         json_extract_string(body, '$."firstName"') AS r_first_name,
         json_extract_string(body, '$."gender"') AS r_gender,
         json_extract_string(body, '$."itemInSession"') AS r_item,
         json_extract_string(body, '$."lastName"') AS r_last_name,
         json_extract_string(body, '$."length"') AS r_length,
         json_extract_string(body, '$."level"') AS r_level,
         json_extract_string(body, '$."location"') AS r_location,
         json_extract_string(body, '$."method"') AS r_method,
         json_extract_string(body, '$."page"') AS r_page,
         json_extract_string(body, '$."registration"') AS r_registration,
         json_extract_string(body, '$."sessionId"') AS r_session,
         json_extract_string(body, '$."song"') AS r_song,
         json_extract_string(body, '$."status"') AS r_status,
         json_extract_string(body, '$."ts"') AS r_ts,
         json_extract_string(body, '$."userAgent"') AS r_user_agent,
         json_extract_string(body, '$."userId"') AS r_user
  FROM p),
n AS (
  SELECT *,
         TRY_CAST(NULLIF(r_item, '') AS DECIMAL(38,8)) AS n_item,
         TRY_CAST(NULLIF(r_registration, '') AS DECIMAL(38,8)) AS n_registration,
         TRY_CAST(NULLIF(r_session, '') AS DECIMAL(38,8)) AS n_session,
         TRY_CAST(NULLIF(r_status, '') AS DECIMAL(38,8)) AS n_status,
         TRY_CAST(NULLIF(r_ts, '') AS DECIMAL(38,8)) AS n_ts,
         TRY_CAST(NULLIF(r_user, '') AS DECIMAL(38,8)) AS n_user,
         TRY_CAST(NULLIF(r_length, '') AS DOUBLE) AS d_length
  FROM v)
SELECT r_artist AS artist, r_auth AS auth, r_first_name AS first_name, r_gender AS gender,
       CAST(n_item AS SMALLINT) AS itemInSession, r_last_name AS last_name,
       CAST(trunc(d_length) AS DECIMAL(18,0)) AS length, r_level AS level, r_location AS location,
       r_method AS method, r_page AS page, CAST(n_registration AS BIGINT) AS registration,
       CAST(n_session AS BIGINT) AS session_id, r_song AS song, CAST(n_status AS SMALLINT) AS status,
       CAST(n_ts AS BIGINT) AS ts, r_user_agent AS user_agent, CAST(n_user AS BIGINT) AS user_id,
       file_path, line_no
FROM n
WHERE {_WHOLE.format(c="item", lo=-32768, hi=32767)}
  AND {_WHOLE.format(c="status", lo=-32768, hi=32767)}
  AND {_WHOLE.format(c="registration", lo=-(2**63), hi=2**63 - 1)}
  AND {_WHOLE.format(c="session", lo=-(2**63), hi=2**63 - 1)}
  AND {_WHOLE.format(c="ts", lo=-(2**63), hi=2**63 - 1)}
  AND {_WHOLE.format(c="user", lo=-(2**63), hi=2**63 - 1)}
  AND (coalesce(r_length, '') = '' OR d_length IS NOT NULL)
"""

_NUMBER_OK = "(r_{c} IS NULL OR r_{c} = '' OR (TRY_CAST(r_{c} AS DECIMAL(38,8)) IS NOT NULL AND " \
             "TRY_CAST(r_{c} AS DECIMAL(38,8)) = floor(TRY_CAST(r_{c} AS DECIMAL(38,8)))))"

VALIDATE_LOG_LINES_SQL = f"""
WITH p AS (SELECT file_path, line_no,
                  CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok,
                  CASE WHEN json_valid(body) THEN body END AS body
           FROM log_json),
v AS (
  SELECT file_path, line_no,
         json_extract_string(body, '$."itemInSession"') AS r_item,
         json_extract_string(body, '$."registration"') AS r_registration,
         json_extract_string(body, '$."sessionId"') AS r_session,
         json_extract_string(body, '$."status"') AS r_status,
         json_extract_string(body, '$."ts"') AS r_ts,
         json_extract_string(body, '$."userId"') AS r_user,
         json_extract_string(body, '$."page"') AS page,
         json_extract_string(body, '$."auth"') AS auth,
         json_extract_string(body, '$."gender"') AS gender,
         json_extract_string(body, '$."level"') AS level,
         json_extract_string(body, '$."method"') AS method
  FROM p WHERE ok)
SELECT file_path, line_no, 'not_json' AS reason FROM p WHERE NOT ok
UNION ALL
SELECT file_path, line_no, 'bad_number' FROM v
WHERE NOT ({_NUMBER_OK.format(c="item")} AND {_NUMBER_OK.format(c="registration")}
           AND {_NUMBER_OK.format(c="session")} AND {_NUMBER_OK.format(c="status")}
           AND {_NUMBER_OK.format(c="ts")} AND {_NUMBER_OK.format(c="user")})
UNION ALL
SELECT file_path, line_no, 'missing_ts' FROM v WHERE r_ts IS NULL
UNION ALL
SELECT file_path, line_no, 'missing_user' FROM v WHERE page = 'NextSong' AND (r_user IS NULL OR r_user = '')
UNION ALL
SELECT file_path, line_no, 'over_limit' FROM v
WHERE coalesce(length(auth) > 10, false) OR coalesce(length(gender) > 6, false) OR coalesce(length(level) > 6, false)
   OR coalesce(length(method) > 6, false) OR coalesce(length(page) > 20, false)
"""
