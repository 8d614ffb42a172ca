"""Physical plans: per-row jobs never shuffle, nothing runs in Python, scans read only needed
columns, and grouped jobs combine partially before their shuffle."""

import os
import re

import pytest

from eventfold.plans import accounts, actions, event_logs, logs, people, profiles, sessions, words
from eventfold.sources.tables import read_table
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


PER_ROW = [
    people.select_all_from_stu,
    people.select_columns_from_stu,
    people.stu_to_typed_records,
    actions.parsed_actions,
    actions.action_event_time,
    sessions.json_decode,
    sessions.json_encode,
    logs.log_decode,
    logs.log_headers,
    event_logs.event_info_promote,
    event_logs.event_info_entries,
    event_logs.log_encode,
    profiles.flatten_friends,
    profiles.flatten_friends_outer,
    profiles.friend_counts,
]

GROUPED = [
    words.word_count,
    actions.channel_dwell,
    actions.channel_daily_dwell,
    sessions.session_totals,
    event_logs.daily_active_users,
    event_logs.event_log_sessions,
    event_logs.event_info_key_stats,
    logs.log_partition_stats,
    logs.log_to_session_totals,
    profiles.friend_stats,
    accounts.cdc_apply,
    logs.kv_snapshot,
    logs.log_offset_gaps,
    actions.action_sessions,
]


@pytest.mark.parametrize("job", PER_ROW, ids=lambda j: j.__name__)
def test_per_row_jobs_do_not_shuffle(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


@pytest.mark.parametrize("job", GROUPED, ids=lambda j: j.__name__)
def test_grouped_jobs_combine_before_the_shuffle(spark, tables, job):
    df = _unstored(job, spark, tables) if job in STORED else job(spark, tables)
    plan = plan_of(df)
    assert "EvalPython" not in plan
    assert "partial_" in plan


STORED = {accounts.cdc_apply, logs.kv_snapshot}


def _unstored(job, spark, tables):
    """The fold itself, before its result is written and read back."""
    if job is accounts.cdc_apply:
        return accounts.current_accounts(read_table(spark, tables, "accounts"), read_table(spark, tables, "change_events"))
    return logs.kv_snapshot_table(read_table(spark, tables, "log_records"))


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(event_logs.daily_active_users(spark, tables))
    assert "ReadSchema: struct<guid:bigint,sessionId:string,timeStamp:bigint>" in plan
    plan = plan_of(profiles.friend_stats(spark, tables))
    assert "ReadSchema: struct<uid:bigint,gender:string,friends:array<struct<fid:bigint,name:string>>>" in plan \
        or "ReadSchema: struct<uid:bigint,gender:string,friends" in plan


def test_stu_select_columns_still_checks_every_field(spark, tables):
    plan = plan_of(people.select_columns_from_stu(spark, tables))
    assert "Generate" in plan and plan.lower().count("rlike") >= 2


@pytest.mark.parametrize("job", [logs.log_to_session_totals, event_logs.event_log_sessions], ids=lambda j: j.__name__)
def test_no_payload_or_property_map_is_shuffled(spark, tables, job):
    nodes = plan_of(job(spark, tables)).split("\n\n")
    exchanges = [n for n in nodes if re.match(r"\s*\(\d+\) Exchange", n)]
    assert exchanges and not any(re.search(r"\b(value|eventInfo)#", n) for n in exchanges)


def _quarantine(spark, tables):
    return logs.quarantine(read_table(spark, tables, "log_records"))
