"""The whole warehouse job and the partitioned export."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql, assert_same_rows, data_dir
from tunestar.operators.quality import ConstraintViolation
from tunestar.plans import star, warehouse
from tunestar.sources import versions
from tunestar.sources.tables import read_table


def test_etl_row_counts_match_sql_and_rerun_is_identical(spark, scratch_dir):
    folder = data_dir("sf0.01")
    root = os.path.join(scratch_dir, "wh")
    first = warehouse.run_warehouse_etl(spark, folder, root)
    assert_matches_sql(first, warehouse.RUN_WAREHOUSE_ETL_SQL, folder)
    v1 = versions.current_version(spark, root)
    fact1 = [tuple(r) for r in versions.read_current(spark, root, "songplays").collect()]
    warehouse.run_warehouse_etl(spark, folder, root)
    v2 = versions.current_version(spark, root)
    assert v2 > v1
    fact2 = [tuple(r) for r in versions.read_current(spark, root, "songplays").collect()]
    assert_same_rows(fact1, fact2)
    for name in ("users", "songs", "artists", "time"):
        a = spark.read.parquet(versions.version_path(root, v1, name)).collect()
        b = spark.read.parquet(versions.version_path(root, v2, name)).collect()
        assert_same_rows([tuple(r) for r in a], [tuple(r) for r in b])
    plays = spark.read.parquet(versions.version_path(root, v2, "report_total_plays")).first().plays
    assert plays == fact2.__len__()


def test_failed_check_replaces_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    warehouse.run_warehouse_etl(spark, data_dir("sf0.001"), root)
    before = versions.current_version(spark, root)
    # The odd tables hold accounts whose latest action has no names.
    with pytest.raises(ConstraintViolation):
        warehouse.run_warehouse_etl(spark, data_dir("odd"), root)
    assert versions.current_version(spark, root) == before


def test_export_counts_and_round_trip(spark, scratch_dir):
    folder = data_dir("sf0.01")
    root = os.path.join(scratch_dir, "export")
    got = warehouse.export_star_partitioned(spark, folder, root)
    assert_matches_sql(got, warehouse.EXPORT_STAR_PARTITIONED_SQL, folder)
    events, songs = star.load_star_inputs(spark, folder)
    built = star.build_songplays(events, songs)
    back = versions.read_current(spark, root, "songplays").select(*built.columns)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in built.collect()])
    assert read_table(spark, folder, "listen_log").count() > 0


def test_rewriting_the_export_replaces_it(spark, scratch_dir):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "export")
    first = {tuple(r) for r in warehouse.export_star_partitioned(spark, folder, root).collect()}
    second = {tuple(r) for r in warehouse.export_star_partitioned(spark, folder, root).collect()}
    assert first == second
    stored = versions.read_current(spark, root, "time").count()
    assert stored == star.build_time(star.coerce_log(read_table(spark, folder, "listen_log"))).count()
