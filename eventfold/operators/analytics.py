"""Grouped summaries of the event feeds.

Each is one or two ``groupBy().agg()`` of built-in aggregates, so Spark
aggregates partially on the map side before each shuffle: a hot key (a crawler user, a
house account, a very common word) is reduced to one row per task before it
is exchanged, and no group is ever collected into one task. Exact distinct
counts go through Spark's distinct-aggregate rewrite, which shuffles on
(group, value) first and so also spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions import text as X
from eventfold.functions.time import epoch_ms_to_timestamp, epoch_ms_to_utc_date


def exact_total(col: str) -> Column:
    """The 64-bit sum of a column whatever the order of its values, or null if the sum itself does not fit."""
    return F.sum(F.col(col).cast("decimal(20,0)")).try_cast("bigint")


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each token split at runs of ASCII white space; case-sensitive."""
    words = lines.select(F.explode(F.split(F.col(col), X.ASCII_SPACE_RUN, -1)).alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def friend_list_size(col: str = "friends"):
    """Number of entries in a friend list, repeated entries included; null list is 0."""
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(F.col(col)))


def friend_stats(users: DataFrame) -> DataFrame:
    """Per gender (compared exactly; null is a group): users, total and most friends, top uid.

    ``top_uid`` is the smallest uid among those with the most friends. Two
    hash aggregations with fixed-width buffers: first per (gender, friend
    count), keeping the smallest uid of each count, then per gender, where
    ``max_by`` takes that uid from the largest count.
    """
    sized = users.select("gender", "uid", friend_list_size().alias("n"))
    per_count = sized.groupBy("gender", "n").agg(
        F.count(F.lit(1)).alias("_users"), F.min("uid").alias("_min_uid")
    )
    return per_count.groupBy("gender").agg(
        F.sum("_users").alias("users"),
        F.sum(F.col("n").cast("bigint") * F.col("_users")).alias("total_friends"),
        F.max("n").alias("most_friends"),
        F.max_by("_min_uid", "n").alias("top_uid"),
    )


def friend_counts(users: DataFrame) -> DataFrame:
    """Per user: friend entries (null list is 0) and distinct non-null friend ids."""
    fids = F.filter(F.transform(F.col("friends"), lambda f: f["fid"]), lambda x: x.isNotNull())
    distinct = F.when(F.col("friends").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(fids)))
    return users.select("uid", friend_list_size().alias("friends"), distinct.alias("distinct_friends"))


def session_totals(events: DataFrame) -> DataFrame:
    """Per (guid, sessionId): events, distinct event ids and total duration (a 64-bit sum)."""
    return events.groupBy("guid", "sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("eventId").alias("distinct_events"),
        F.sum(F.col("eventTime").cast("bigint")).alias("total_duration"),
    )


def channel_dwell(actions: DataFrame) -> DataFrame:
    """Per (channel, eventId), nulls their own groups: actions, distinct users, total stay."""
    return actions.groupBy("channel", "eventId").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("guid").alias("users"),
        exact_total("actionStaylong").alias("total_stay"),
    )


def channel_daily_dwell(actions: DataFrame) -> DataFrame:
    """Per (UTC action date, channel): actions, distinct users, total and mean stay."""
    dated = actions.select(
        epoch_ms_to_utc_date("actionTime").alias("event_date"), "channel", "guid", "actionStaylong"
    )
    agg = dated.groupBy("event_date", "channel").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("guid").alias("users"),
        exact_total("actionStaylong").alias("total_stay"),
    )
    return agg.withColumn("avg_stay", F.col("total_stay").cast("double") / F.col("actions"))


def score_stats(students: DataFrame) -> DataFrame:
    """Per gender (null is a group): students, min, max and mean score."""
    return students.groupBy("gender").agg(
        F.count(F.lit(1)).alias("students"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"),
    )


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Per UTC day: events (repeats included), distinct users, distinct non-null sessions."""
    dated = logs.select(epoch_ms_to_utc_date("timeStamp").alias("event_date"), "guid", "sessionId")
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("guid").alias("users"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def session_span(events: DataFrame) -> DataFrame:
    """Per (guid, sessionId): rows, distinct event ids, first and last time, length in ms (null beyond 64 bits)."""
    agg = events.groupBy("guid", "sessionId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("eventId").alias("distinct_events"),
        F.min("timeStamp").alias("_first"),
        F.max("timeStamp").alias("_last"),
    )
    return agg.select(
        "guid",
        "sessionId",
        "events",
        "distinct_events",
        epoch_ms_to_timestamp("_first").alias("first_ts"),
        epoch_ms_to_timestamp("_last").alias("last_ts"),
        F.try_subtract("_last", "_first").alias("duration_ms"),
    )


def map_key_stats(df: DataFrame, col: str) -> DataFrame:
    """Profile a string map: per key, entries, null values, distinct values, longest value.

    Lengths are in Unicode code points; null when every value is null.
    """
    entries = df.select(F.explode(F.col(col)).alias("info_key", "info_value"))
    return entries.groupBy("info_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("info_value").isNull()).alias("null_values"),
        F.count_distinct("info_value").alias("distinct_values"),
        F.max(F.char_length("info_value")).alias("max_length"),
    )


def top_values_by_day(events: DataFrame, value: Column, time_ms: str, user: str, top: int) -> DataFrame:
    """Per UTC date, the ``top`` values that most users have: event_date, position, value, users, events.

    Values with equally many users share a position and are all kept. Null and
    empty values count nowhere. Every task drops what cannot be among the first
    before a date's values meet.
    """
    dated = events.select(epoch_ms_to_utc_date(time_ms).alias("event_date"), value.alias("value"), user)
    counted = dated.where("event_date is not null and value <> ''").groupBy("event_date", "value").agg(
        F.count_distinct(user).alias("users"), F.count(F.lit(1)).alias("events")
    )
    position = F.rank().over(Window.partitionBy("event_date").orderBy(F.desc("users")))
    ranked = counted.withColumn("position", position).where(F.col("position") <= top)
    return ranked.select("event_date", "position", "value", "users", "events")


def retention(events: DataFrame, user: str, time_ms: str) -> DataFrame:
    """Users by first active UTC date and days since: cohort_date, days_after, users, cohort_users.

    A user's events are reduced to their distinct dates before the shuffle.
    """
    dated = events.select(user, epoch_ms_to_utc_date(time_ms).alias("date")).where("date is not null")
    days = dated.groupBy(user).agg(F.collect_set("date").alias("dates"))
    active = days.select(F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date"))
    counted = active.groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("days_after")).agg(
        F.count(F.lit(1)).alias("users")
    )
    started = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return counted.select("cohort_date", "days_after", "users", started.alias("cohort_users"))
