"""Table lifecycle: create, insert, scan and drop through the Spark catalog."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from tunestar.plans import star
from tunestar.schemas import SONGS, SPECS
from tunestar.sources import catalog_tables as ct


def test_create_insert_scan_drop(spark):
    db = "lifecycle_test"
    ct.drop_tables(spark, db)
    made = ct.create_tables(spark, db)
    assert set(made) == set(SPECS)
    listing = {r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect()}
    assert listing == set(SPECS)
    with pytest.raises(Exception):
        ct.create_tables(spark, db, "analytical")
    songs = star.songs_job(spark, data_dir("sf0.001"))
    ct.insert_select(songs, db, SONGS)
    ct.insert_select(songs, db, SONGS)
    stored = ct.scan_table(spark, db, "songs")
    assert stored.columns == SONGS.names
    assert_same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in songs.collect()] * 2)
    ct.drop_tables(spark, db)
    assert spark.sql(f"SHOW TABLES IN {db}").count() == 0
