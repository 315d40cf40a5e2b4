"""Log lines whose values lie in nested objects and lists."""

from __future__ import annotations

import contextlib
import io
import json

import pytest

from tests.conftest import data_dir
from tunestar.schemas import STAGING_EVENTS
from tunestar.sources.log_lines import load_staging_events, steps_from_path
from tunestar.sources.tables import read_table


@pytest.mark.parametrize("path, steps", [
    ("$.a", ("a",)), ("$['a b']", ("a b",)), ('$["it\'s"]', ("it's",)), ("$.a.b", ("a", "b")), ("$.a[0]['c.d']", ("a", 0, "c.d")), ("$[2].x", (2, "x")),
])
def test_paths(path, steps):
    assert steps_from_path(path) == steps


@pytest.mark.parametrize("path", ["a", "$", "$.", "$.a..b", "$.a[x]", "$.a[0", "$['a']b"])
def test_paths_that_are_refused(path):
    with pytest.raises(ValueError):
        steps_from_path(path)


def test_values_from_objects_and_lists(spark):
    given = read_table(spark, data_dir("sf0.001"), "json_paths").toPandas()
    moved = {"first_name": "$['who'].name", "artist": "$.songs[0].artist", "length": "$.songs[1]['length']", "ts": "$.at.ms", "user_id": "$.who.id"}
    given["json_path"] = [moved.get(c, p) for c, p in zip(given["column_name"], given["json_path"])]
    # Made-up log records: complete, branches missing or of another kind, and broken ones.
    bodies = [
        json.dumps({"who": {"name": "Ann", "id": "7"}, "songs": [{"artist": "B"}, {"length": 61.9}], "at": {"ms": 1.76e12}, "page": "Home", "level": "free"}),
        json.dumps({"who": {"NAME": "Ann", "id": 8}, "songs": [], "at": 5}), json.dumps({"who": None, "songs": {"artist": "B"}, "at": {"ms": None}}), "{}",
        json.dumps({"who": {"id": "x"}}), json.dumps({"at": {"ms": 1.5}}), '{"who": {"name": "cut', '{"page": "a"} {"page": "b"}', '{"page": "a"}, "_end_of_body"', "[1]", "7", "", None,
        "{'page': 'a'}",
    ]
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "file_path string, line_no long, body string")
    good, bad = load_staging_events(lines, spark.createDataFrame(given))
    rows = {r.line_no: (r.first_name, r.artist, r.length, r.ts, r.user_id, r.page) for r in good.collect()}
    assert rows == {0: ("Ann", "B", 61, 1_760_000_000_000, 7, "Home"), 1: (None, None, None, None, 8, None), 2: (None,) * 6, 3: (None,) * 6}
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {4: "bad_number", 5: "bad_number"} | {i: "not_json" for i in range(6, len(bodies))}


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("f", 1, '{"page": "Home"}'), ("f", 2, "no json")], "file_path string, line_no long, body string")
    for paths in (["$.page"] * 18, ["$.a[0].page"] * 18):
        columns = [(i, c.name, path) for i, (c, path) in enumerate(zip(STAGING_EVENTS.columns, paths))]
        for part in load_staging_events(lines, spark.createDataFrame(columns, "position int, column_name string, json_path string")):
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                part.explain()
            assert "Filter" in out.getvalue() and "json" not in out.getvalue().replace("not_json", "")
