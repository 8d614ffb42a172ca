"""Every batch job against DuckDB SQL stating its expected result, on a scaled and an odd table set."""

import os

import pytest

from eventfold.plans import accounts, actions, event_logs, logs, profiles, sessions, students, words
from tests.conftest import data_root
from tests.oracle import assert_same_bag, duck

CASES = {
    "action_parse": (actions.parsed_actions, actions.ACTION_PARSE_SQL),
    "action_line_rejects": (actions.action_line_rejects, actions.ACTION_LINE_REJECTS_SQL),
    "action_event_time": (actions.action_event_time, actions.ACTION_EVENT_TIME_SQL),
    "channel_dwell": (actions.channel_dwell, actions.CHANNEL_DWELL_SQL),
    "channel_daily_dwell": (actions.channel_daily_dwell, actions.CHANNEL_DAILY_DWELL_SQL),
    "action_sessions": (actions.action_sessions, actions.ACTION_SESSIONS_SQL),
    "json_decode": (sessions.json_decode, sessions.JSON_DECODE_SQL),
    "session_totals": (sessions.session_totals, sessions.SESSION_TOTALS_SQL),
    "daily_active_users": (event_logs.daily_active_users, event_logs.DAILY_ACTIVE_USERS_SQL),
    "event_logs_dedup": (event_logs.event_logs_dedup, event_logs.EVENT_LOGS_DEDUP_SQL),
    "event_log_sessions": (event_logs.event_log_sessions, event_logs.EVENT_LOG_SESSIONS_SQL),
    "purchase_funnel": (event_logs.purchase_funnel, event_logs.PURCHASE_FUNNEL_SQL),
    "daily_top_keywords": (event_logs.daily_top_keywords, event_logs.DAILY_TOP_KEYWORDS_SQL),
    "user_retention": (event_logs.user_retention, event_logs.USER_RETENTION_SQL),
    "event_info_key_stats": (event_logs.event_info_key_stats, event_logs.EVENT_INFO_KEY_STATS_SQL),
    "event_info_promote": (event_logs.event_info_promote, event_logs.EVENT_INFO_PROMOTE_SQL),
    "event_info_entries": (event_logs.event_info_entries, event_logs.EVENT_INFO_ENTRIES_SQL),
    "log_decode": (logs.log_decode, logs.LOG_DECODE_SQL),
    "log_headers": (logs.log_headers, logs.LOG_HEADERS_SQL),
    "log_records_dedup": (logs.log_records_dedup, logs.LOG_RECORDS_DEDUP_SQL),
    "log_replay": (logs.log_replay, logs.LOG_REPLAY_SQL),
    "log_partition_stats": (logs.log_partition_stats, logs.LOG_PARTITION_STATS_SQL),
    "log_offset_gaps": (logs.log_offset_gaps, logs.LOG_OFFSET_GAPS_SQL),
    "session_event_rejects": (sessions.session_event_rejects, sessions.SESSION_EVENT_REJECTS_SQL),
    "log_malformed_records": (logs.log_malformed_records, logs.LOG_MALFORMED_RECORDS_SQL),
    "log_to_session_totals": (logs.log_to_session_totals, logs.LOG_TO_SESSION_TOTALS_SQL),
    "kv_snapshot": (logs.kv_snapshot, logs.KV_SNAPSHOT_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "flatten_friends": (profiles.flatten_friends, profiles.FLATTEN_FRIENDS_SQL),
    "flatten_friends_outer": (profiles.flatten_friends_outer, profiles.FLATTEN_FRIENDS_OUTER_SQL),
    "friend_stats": (profiles.friend_stats, profiles.FRIEND_STATS_SQL),
    "friend_counts": (profiles.friend_counts, profiles.FRIEND_COUNTS_SQL),
    "score_stats": (students.score_stats, students.SCORE_STATS_SQL),
    "cdc_apply": (accounts.cdc_apply, accounts.CDC_APPLY_SQL),
    "account_history": (accounts.account_history, accounts.ACCOUNT_HISTORY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    job, sql = CASES[name]
    path, con = tables
    assert_same_bag(job(spark, path), con, sql)
