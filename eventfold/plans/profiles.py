"""User profiles with nested friend lists: flattening and per-gender and per-user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.operators import analytics, nested
from eventfold.sources.tables import read_table

FRIEND_FIELDS = {"fid": "fid", "name": "friend_name"}


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_profiles").withColumnRenamed("name", "user_name")


def flatten_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user and friend entry: uid, gender, user_name, position, fid, friend_name."""
    return nested.flatten_array(
        _profiles(spark, tables_dir), "friends", FRIEND_FIELDS, ["uid", "gender", "user_name"]
    )


def flatten_friends_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As flatten_friends, plus one row with null friend fields for users without friends."""
    return nested.flatten_array(
        _profiles(spark, tables_dir), "friends", FRIEND_FIELDS, ["uid", "gender", "user_name"], keep_empty=True
    )


def friend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender: users, total friends, most friends and the smallest uid having them."""
    return analytics.friend_stats(read_table(spark, tables_dir, "user_profiles"))


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: friend entries and distinct friend ids."""
    return analytics.friend_counts(read_table(spark, tables_dir, "user_profiles"))


# Expected-result SQL (DuckDB).
FLATTEN_FRIENDS_SQL = """
WITH e AS (
  SELECT uid, gender, name AS user_name, unnest(range(len(friends))) AS i, unnest(friends) AS f
  FROM user_profiles
)
SELECT uid, gender, user_name, CAST(i AS INTEGER) AS position, f.fid AS fid, f.name AS friend_name FROM e
"""

FLATTEN_FRIENDS_OUTER_SQL = FLATTEN_FRIENDS_SQL + """
UNION ALL
SELECT uid, gender, name, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
FROM user_profiles WHERE friends IS NULL OR len(friends) = 0
"""

FRIEND_STATS_SQL = """
WITH s AS (SELECT gender, uid, coalesce(len(friends), 0) AS n FROM user_profiles)
SELECT gender, count(*) AS users, CAST(sum(n) AS BIGINT) AS total_friends, CAST(max(n) AS INTEGER) AS most_friends,
       min(uid) FILTER (WHERE n = m) AS top_uid
FROM (SELECT *, max(n) OVER (PARTITION BY gender) AS m FROM s) GROUP BY gender
"""

FRIEND_COUNTS_SQL = """
SELECT uid, CAST(coalesce(len(friends), 0) AS INTEGER) AS friends,
       CAST(coalesce(len(list_distinct(list_filter(list_transform(friends, lambda f: f.fid), lambda x: x IS NOT NULL))), 0)
            AS INTEGER) AS distinct_friends
FROM user_profiles
"""
