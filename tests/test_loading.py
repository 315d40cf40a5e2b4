"""Loaders of raw JSON lines and song files against a plain-Python parser."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir
from tunestar.sources import log_lines, song_files

RANGES = {"smallint": (-32768, 32767), "bigint": (-(2**63), 2**63 - 1)}


def _whole(v, target):
    """(value, ok) for an integer column, mirroring the loading rule."""
    if v is None or v == "":
        return None, True
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        return None, False
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None, False
    if not d.is_finite() or d != d.to_integral_value():
        return None, False
    lo, hi = RANGES[target]
    if not lo <= d <= hi:
        return None, False
    return int(d), True


def _real(v):
    if v is None or v == "":
        return None, True
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        return None, False
    try:
        return float(v), True
    except ValueError:
        return None, False


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _mapping(folder):
    rows = sorted(_table(folder, "json_paths"), key=lambda r: r["position"])
    return [(r["column_name"], re.match(r"^\$\['(.+)'\]$", r["json_path"]).group(1)) for r in rows]


def _parse_object(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def expected_staging_events(folder):
    ints = log_lines.INTEGER_COLUMNS
    good, bad = [], []
    for line in _table(folder, "log_json"):
        obj = _parse_object(line["body"])
        if obj is None:
            bad.append((line["file_path"], line["line_no"], "not_json"))
            continue
        row, ok = [], True
        for column, key in _mapping(folder):
            v = obj.get(key)
            if column in ints:
                value, fine = _whole(v, ints[column])
            elif column == "length":
                num, fine = _real(v)
                value = None if num is None else int(num)
            else:
                value, fine = _text(v), True
            ok &= fine
            row.append(value)
        if ok:
            good.append(tuple(row) + (line["file_path"], line["line_no"]))
        else:
            bad.append((line["file_path"], line["line_no"], "bad_number"))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staging_events_match_python_parser(spark, folder):
    lines = spark.read.parquet(os.path.join(data_dir(folder), "log_json.parquet"))
    paths = spark.read.parquet(os.path.join(data_dir(folder), "json_paths.parquet"))
    good, quarantine = log_lines.load_staging_events(lines, paths)
    exp_good, exp_bad = expected_staging_events(data_dir(folder))
    assert good.columns[-2:] == ["file_path", "line_no"]
    assert_same_rows([tuple(r) for r in good.collect()], exp_good)
    assert_same_rows([tuple(r) for r in quarantine.collect()], exp_bad)


def test_made_up_lines_cover_number_forms(spark):
    # Made-up lines for the test: exponent notation, text numbers, fractions,
    # an unknown key, a missing key and a truncated line.
    keys = dict(_mapping(data_dir("sf0.001")))
    base = {k: None for k in keys.values()}
    bodies = [
        dict(base, userId="39", ts=1769165601859, registration=1.540919166796e12, sessionId=40000, extra=1),
        dict(base, userId="", ts="1769165601859", itemInSession="3"),
        dict(base, userId=39.5, ts=1),
        dict(base, status=70000, ts=1),
    ]
    rows = [("f", i + 1, json.dumps(b)) for i, b in enumerate(bodies)] + [("f", 9, '{"userId": "1", "ts"')]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, body string")
    paths = spark.read.parquet(os.path.join(data_dir("sf0.001"), "json_paths.parquet"))
    good, quarantine = log_lines.load_staging_events(lines, paths)
    got = {r.line_no: r for r in good.collect()}
    assert got[1].user_id == 39 and got[1].registration == 1540919166796 and got[1].session_id == 40000
    assert got[2].user_id is None and got[2].ts == 1769165601859 and got[2].itemInSession == 3
    assert sorted((r.line_no, r.reason) for r in quarantine.collect()) == [
        (3, "bad_number"), (4, "bad_number"), (9, "not_json")]


def expected_staging_songs(folder):
    good, bad = [], []
    for f in _table(folder, "song_files"):
        obj = _parse_object(f["body"])
        if obj is None:
            bad.append((f["path"], "not_json"))
            continue
        row, ok = [], True
        for name in ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                     "artist_name", "song_id", "title", "duration", "year"]:
            v = obj.get(name)
            if name in ("num_songs", "year"):
                value, fine = _whole(v, "smallint")
            elif name in ("artist_latitude", "artist_longitude"):
                value, fine = _real(v)
            elif name == "duration":
                num, fine = _real(v)
                value = None if num is None else int(num)
            else:
                value, fine = _text(v), True
            ok &= fine
            row.append(value)
        if ok:
            good.append((f["path"],) + tuple(row))
        else:
            bad.append((f["path"], "bad_number"))
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_staging_songs_match_python_parser(spark, folder):
    files = spark.read.parquet(os.path.join(data_dir(folder), "song_files.parquet"))
    good, quarantine = song_files.load_staging_songs(files)
    exp_good, exp_bad = expected_staging_songs(data_dir(folder))
    assert_same_rows([tuple(r) for r in good.collect()], exp_good)
    assert_same_rows([tuple(r) for r in quarantine.collect()], exp_bad)


def test_raw_files_are_read_from_nested_folders(spark, scratch_dir):
    nested = os.path.join(scratch_dir, "log_data", "2026", "01")
    os.makedirs(nested)
    with open(os.path.join(nested, "2026-01-01-events.json"), "w") as fh:
        fh.write('{"ts": 1}\n{"ts": 2}\n')
    lines = log_lines.read_log_line_files(spark, os.path.join(scratch_dir, "log_data"))
    got = sorted((r.line_no, r.body) for r in lines.collect())
    assert got == [(1, '{"ts": 1}'), (2, '{"ts": 2}')]


def expected_violations(folder):
    out = []
    limits = dict(log_lines.LINE_TEXT_LIMITS)
    for line in _table(folder, "log_json"):
        key = (line["file_path"], line["line_no"])
        obj = _parse_object(line["body"])
        if obj is None:
            out.append(key + ("not_json",))
            continue
        if not all(_whole(obj.get(k), "bigint")[1] or _decimal_whole(obj.get(k)) for k in log_lines.LINE_NUMBER_KEYS):
            out.append(key + ("bad_number",))
        if obj.get("ts") is None:
            out.append(key + ("missing_ts",))
        if obj.get("page") == "NextSong" and obj.get("userId") in (None, ""):
            out.append(key + ("missing_user",))
        if any(isinstance(obj.get(k), str) and len(obj[k]) > n for k, n in limits.items()):
            out.append(key + ("over_limit",))
    return out


def _decimal_whole(v):
    """Whole numbers out of the bigint range still count as numbers here."""
    if isinstance(v, bool) or not isinstance(v, (int, float, str)) or v == "":
        return False
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return False
    return d.is_finite() and d == d.to_integral_value()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_violations_match_python_rules(spark, folder):
    lines = spark.read.parquet(os.path.join(data_dir(folder), "log_json.parquet"))
    paths = spark.read.parquet(os.path.join(data_dir(folder), "json_paths.parquet"))
    got = log_lines.validate_log_lines(lines, paths)
    assert got.columns == ["file_path", "line_no", "reason"]
    assert_same_rows([tuple(r) for r in got.collect()], expected_violations(data_dir(folder)))


def test_large_raw_files_are_split_and_numbered_exactly(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs", "2026", "02")
    os.makedirs(folder)
    expected = []
    for f in range(2):
        name = os.path.join(folder, f"2026-02-0{f + 1}-events.json")
        with open(name, "w") as fh:
            for i in range(1, 2001):
                body = json.dumps({"ts": i, "file": f, "pad": "x" * (i % 37)})
                fh.write(body + "\n")
                expected.append((f, i, body))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = log_lines.read_log_line_files(spark, os.path.join(scratch_dir, "logs"))
        assert lines.rdd.getNumPartitions() > 2
        got = [(0 if r.file_path.endswith("01-events.json") else 1, r.line_no, r.body) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_loaders_match_reference_sql(spark, folder):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(log_lines.load_staging_events_job(spark, data_dir(folder)), log_lines.LOAD_STAGING_EVENTS_SQL,
                       data_dir(folder))
    assert_matches_sql(song_files.load_staging_songs_job(spark, data_dir(folder)), song_files.LOAD_STAGING_SONGS_SQL,
                       data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_line_violations_match_reference_sql(spark, folder):
    from tests.conftest import assert_matches_sql
    assert_matches_sql(log_lines.validate_log_lines_job(spark, data_dir(folder)), log_lines.VALIDATE_LOG_LINES_SQL,
                       data_dir(folder))
