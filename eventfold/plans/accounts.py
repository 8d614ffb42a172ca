"""Accounts: folding the change feed into the stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators import changes, history
from eventfold.session import scratch_path
from eventfold.sinks import files
from eventfold.sources.tables import read_table

ACCOUNT_COLUMNS = ["name", "balance", "status"]


def current_accounts(accounts: DataFrame, change_events: DataFrame) -> DataFrame:
    """Live accounts after all changes: the greatest-seq entry per account wins.

    Snapshot rows count as op ``r`` at ``updated_seq``; a change beats a
    snapshot row of equal seq; after-images are full rows (nulls kept); a
    winning delete removes the account. Replayed copies change nothing and
    arrival order does not matter.
    """
    return changes.apply_changes(
        change_events,
        keys=["acct_id"],
        seq="seq",
        op="op",
        columns=ACCOUNT_COLUMNS,
        base=accounts,
        base_seq="updated_seq",
    )


def cdc_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current account table, written and returned as stored."""
    current = current_accounts(
        read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "change_events")
    )
    return files.write_and_read_back(spark, current, scratch_path(spark, "accounts-current"))


def account_versions(accounts: DataFrame, change_events: DataFrame) -> DataFrame:
    """Every version of every account with the span in which it held.

    Versions come from the snapshot, without a time, and from the changes.
    Replayed copies count once, and a change replaces a snapshot row of equal
    seq. ``next_seq`` and ``valid_to`` are those of the account's next entry,
    which may be its deletion; null for the version that still holds.
    """
    entry = ["acct_id", "seq", "_rank", "_time", "_op", *ACCOUNT_COLUMNS]
    none = F.lit(None).cast("timestamp")
    stored = accounts.select("*", F.col("updated_seq").alias("seq"), F.lit(0).alias("_rank"), none.alias("_time"), F.lit("r").alias("_op"))
    changed = change_events.select("*", F.lit(1).alias("_rank"), F.col("commit_ts").alias("_time"), F.col("op").alias("_op"))
    entries = stored.select(entry).unionByName(changed.select(entry))
    once = changes.latest_per_key(entries, ["acct_id", "seq"], ["_rank"], ["_time", "_op", *ACCOUNT_COLUMNS])
    linked = history.with_successor(once, ["acct_id"], "seq", ["_time"])
    return linked.where("_op <> 'd'").select(
        "acct_id",
        "seq",
        F.col("next.seq").alias("next_seq"),
        F.col("_time").alias("valid_from"),
        F.col("next._time").alias("valid_to"),
        *ACCOUNT_COLUMNS,
    )


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full account history, written and returned as stored."""
    versions = account_versions(
        read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "change_events")
    )
    return files.write_and_read_back(spark, versions, scratch_path(spark, "account-history"))


# Expected-result SQL (DuckDB).
CDC_APPLY_SQL = """
WITH feed AS (
  SELECT acct_id, updated_seq AS seq, 0 AS rnk, 'r' AS op, name, balance, status FROM accounts
  UNION ALL
  SELECT acct_id, seq, 1, op, name, balance, status FROM change_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY seq DESC, rnk DESC) AS rn FROM feed
)
SELECT acct_id, name, balance, status, seq AS last_seq FROM ranked WHERE rn = 1 AND op <> 'd'
"""

ACCOUNT_HISTORY_SQL = """
WITH feed AS (
  SELECT acct_id, updated_seq AS seq, 0 AS rnk, NULL AS t, 'r' AS op, name, balance, status FROM accounts
  UNION ALL
  SELECT acct_id, seq, 1, commit_ts, op, name, balance, status FROM change_events
), once AS (
  SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY acct_id, seq ORDER BY rnk DESC) = 1
), linked AS (
  SELECT *, lead(seq) OVER w AS next_seq, lead(t) OVER w AS valid_to FROM once WINDOW w AS (PARTITION BY acct_id ORDER BY seq)
)
SELECT acct_id, seq, next_seq, t AS valid_from, valid_to, name, balance, status FROM linked WHERE op <> 'd'
"""
