"""Catalogue quality, match coverage and constraint audits against reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data_dir
from tunestar.plans import catalog as c

CASES = [
    (c.unmatched_song_plays_job, c.UNMATCHED_SONG_PLAYS_SQL),
    (c.match_rate_by_day_job, c.MATCH_RATE_BY_DAY_SQL),
    (c.fuzzy_song_match_job, c.FUZZY_SONG_MATCH_SQL),
    (c.catalog_conflicting_songs_job, c.CATALOG_CONFLICTING_SONGS_SQL),
    (c.artist_attribute_conflicts_job, c.ARTIST_ATTRIBUTE_CONFLICTS_SQL),
    (c.shared_artist_names_job, c.SHARED_ARTIST_NAMES_SQL),
    (c.songs_never_played_job, c.SONGS_NEVER_PLAYED_SQL),
    (c.catalog_by_release_year_job, c.CATALOG_BY_RELEASE_YEAR_SQL),
    (c.check_not_null_job, c.CHECK_NOT_NULL_SQL),
    (c.check_max_length_job, c.CHECK_MAX_LENGTH_SQL),
    (c.check_songs_primary_key_job, c.CHECK_SONGS_PRIMARY_KEY_SQL),
    (c.check_foreign_keys_job, c.CHECK_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))
