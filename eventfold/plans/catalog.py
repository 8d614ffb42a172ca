"""The batch jobs by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventfold.plans import accounts, actions, event_logs, logs, people, profiles, sessions, students, words

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "select_all_from_stu": people.select_all_from_stu,
    "select_all_from_stu_failfast": people.select_all_from_stu_failfast,
    "scan_stu_by_name": people.scan_stu_by_name,
    "select_columns_from_stu": people.select_columns_from_stu,
    "people_as_name_id_age": people.people_as_name_id_age,
    "stu_with_positional_names": people.stu_with_positional_names,
    "stu_with_declared_schema": people.stu_with_declared_schema,
    "stu_to_typed_records": people.stu_to_typed_records,
    "people_line_rejects": people.people_line_rejects,
    "stu_csv_round_trip": people.stu_csv_round_trip,
    "people_by_user_function": people.people_by_user_function,
    "parsed_actions": actions.parsed_actions,
    "action_line_rejects": actions.action_line_rejects,
    "action_event_time": actions.action_event_time,
    "channel_dwell": actions.channel_dwell,
    "channel_daily_dwell": actions.channel_daily_dwell,
    "action_sessions": actions.action_sessions,
    "json_decode": sessions.json_decode,
    "json_encode": sessions.json_encode,
    "session_totals": sessions.session_totals,
    "session_event_rejects": sessions.session_event_rejects,
    "daily_active_users": event_logs.daily_active_users,
    "event_logs_dedup": event_logs.event_logs_dedup,
    "event_log_sessions": event_logs.event_log_sessions,
    "event_info_key_stats": event_logs.event_info_key_stats,
    "event_info_promote": event_logs.event_info_promote,
    "event_info_entries": event_logs.event_info_entries,
    "log_encode": event_logs.log_encode,
    "log_decode": logs.log_decode,
    "log_headers": logs.log_headers,
    "log_records_dedup": logs.log_records_dedup,
    "log_partition_stats": logs.log_partition_stats,
    "log_offset_gaps": logs.log_offset_gaps,
    "log_malformed_records": logs.log_malformed_records,
    "log_to_session_totals": logs.log_to_session_totals,
    "kv_snapshot": logs.kv_snapshot,
    "word_count": words.word_count,
    "flatten_friends": profiles.flatten_friends,
    "flatten_friends_outer": profiles.flatten_friends_outer,
    "friend_stats": profiles.friend_stats,
    "friend_counts": profiles.friend_counts,
    "score_stats": students.score_stats,
    "cdc_apply": accounts.cdc_apply,
}
