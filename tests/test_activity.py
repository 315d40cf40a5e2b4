"""Listener-activity jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, data_dir
from tunestar.plans import activity as a

CASES = [
    (a.daily_active_users_job, a.DAILY_ACTIVE_USERS_SQL),
    (a.session_summary_job, a.SESSION_SUMMARY_SQL),
    (a.sessionize_by_gap_job, a.SESSIONIZE_BY_GAP_SQL),
    (a.upgrade_funnel_job, a.UPGRADE_FUNNEL_SQL),
    (a.level_changes_per_day_job, a.LEVEL_CHANGES_PER_DAY_SQL),
    (a.users_level_history_job, a.USERS_LEVEL_HISTORY_SQL),
    (a.churned_users_job, a.CHURNED_USERS_SQL),
    (a.weekly_retention_cohorts_job, a.WEEKLY_RETENTION_COHORTS_SQL),
    (a.listening_time_per_user_job, a.LISTENING_TIME_PER_USER_SQL),
    (a.error_rate_by_page_job, a.ERROR_RATE_BY_PAGE_SQL),
    (a.first_listens_per_day_job, a.FIRST_LISTENS_PER_DAY_SQL),
    (a.repeat_listens_job, a.REPEAT_LISTENS_SQL),
    (a.new_vs_returning_listeners_job, a.NEW_VS_RETURNING_LISTENERS_SQL),
    (a.plays_by_client_family_job, a.PLAYS_BY_CLIENT_FAMILY_SQL),
    (a.late_rows_report_job, a.LATE_ROWS_REPORT_SQL),
    (a.dedupe_log_events_job, a.DEDUPE_LOG_EVENTS_SQL),
    (a.plays_by_hour_and_weekday_job, a.PLAYS_BY_HOUR_AND_WEEKDAY_SQL),
    (a.plays_by_state_job, a.PLAYS_BY_STATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    assert_matches_sql(job(spark, data_dir(folder)), sql, data_dir(folder), rel_tol=1e-9)
