"""Further listening insights against their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data_dir
from tunestar.plans import insights as i

CASES = [
    (i.artist_weekly_retention_job, i.ARTIST_WEEKLY_RETENTION_SQL),
    (i.session_length_by_client_family_job, i.SESSION_LENGTH_BY_CLIENT_FAMILY_SQL),
    (i.artist_level_mix_job, i.ARTIST_LEVEL_MIX_SQL),
    (i.plays_by_weekday_hour_and_level_job, i.PLAYS_BY_WEEKDAY_HOUR_AND_LEVEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder))
