"""The message log as stored records: decoding, headers, redeliveries, partition health.

A log position is (topic, partition, offset); redelivered copies of a
position are identical, so de-duplicating by position keeps any copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions import text as X
from eventfold.operators import analytics, changes, gaps, nested
from eventfold.schemas import EVENT_LOG, LOG_RECORD
from eventfold.session import scratch_path
from eventfold.sinks import files
from eventfold.sources.logs import decode_log, malformed, ok_events, replay_records
from eventfold.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records")


def log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded: envelope, sizes, status and the typed event payload."""
    return decode_log(log_records(spark, tables_dir))


def log_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per header of every record: position in the list, key, value as text."""
    rows = nested.flatten_array(
        log_records(spark, tables_dir),
        "headers",
        {"key": "header_key", "value": "_hv"},
        keep=POSITION,
    )
    return rows.select(*POSITION, "position", "header_key", X.utf8_text("_hv").alias("header_value"))


def drop_redelivered(records: DataFrame) -> DataFrame:
    """One record per log position. Redelivered copies of a position are
    identical whole rows, so removing exact repeats keeps exactly one; as a
    grouping on whole rows it needs no per-column aggregate buffers."""
    return records.distinct()


def log_records_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per log position, all columns unchanged."""
    return drop_redelivered(log_records(spark, tables_dir))


def log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log as outbound records, each position once, written out and returned as stored.

    A folder stands in for the log that the records would be sent to.
    """
    once = drop_redelivered(log_records(spark, tables_dir))
    return files.write_and_read_back(spark, replay_records(once), scratch_path(spark, "log-replay"))


def log_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (topic, partition): records, positions, redeliveries, offset range, gaps, null keys,
    tombstones and records without a time.

    Two aggregations, no distinct-count expansion: first per position (how
    many copies, and the flags of that position), then per partition.
    """
    per_pos = log_records(spark, tables_dir).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"),
        F.bool_or(F.col("key").isNull()).alias("null_key"),
        F.bool_or(F.col("value").isNull()).alias("tombstone"),
        F.bool_or(F.unix_millis("timestamp") == F.lit(-1)).alias("no_time"),
    )
    agg = per_pos.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("positions"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("tombstone").alias("tombstones"),
        F.count_if("no_time").alias("no_time"),
    )
    return agg.select(
        "topic",
        "partition",
        "records",
        "positions",
        (F.col("records") - F.col("positions")).alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("positions")).alias("missing"),
        "null_keys",
        "tombstones",
        "no_time",
    )


def log_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition, each run of offsets never delivered between the
    lowest and highest delivered one: gap_start, gap_end, missing."""
    return gaps.sequence_gaps(log_records(spark, tables_dir), ["topic", "partition"], "offset")


def quarantine(records: DataFrame) -> DataFrame:
    """Malformed records once per position: topic, partition, offset, key text and
    raw_value, the value bytes as text with invalid UTF-8 replaced by U+FFFD.

    Copies are removed after decoding, so only malformed payloads are shuffled."""
    columns = [*[F.col(c) for c in POSITION], X.utf8_text("key").alias("key"),
               X.utf8_text_replacing_invalid("value").alias("raw_value")]
    return malformed(records, columns).distinct()


def log_malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of undecodable records, written and returned as stored."""
    table = quarantine(log_records(spark, tables_dir))
    return files.write_and_read_back(spark, table, scratch_path(spark, "log-malformed"))


def log_to_session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (guid, sessionId) of decoded events: events, distinct event ids, first and last time.

    Copies of a position are removed after decoding, on the few columns that
    are summed up, so no payload is shuffled.
    """
    events = ok_events(log_records(spark, tables_dir)).select(*POSITION, "guid", "sessionId", "eventId", "timeStamp")
    span = analytics.session_span(events.distinct())
    return span.select("guid", "sessionId", "events", "distinct_events", "first_ts", "last_ts")


def kv_snapshot_table(records: DataFrame) -> DataFrame:
    """Last-write-wins key/value table: greatest offset per (topic, partition, key) wins,
    a null winning value deletes the key, null keys are dropped."""
    keyed = records.where(F.col("key").isNotNull()).select("topic", "partition", "key", "offset", "value")
    latest = changes.last_write_wins(keyed, ["topic", "partition", "key"], "offset", "value")
    return latest.select(
        "topic",
        "partition",
        X.utf8_text("key").alias("key"),
        X.utf8_text("value").alias("value"),
        "offset",
    )


def kv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value snapshot of the message log, written and returned as stored."""
    table = kv_snapshot_table(log_records(spark, tables_dir))
    return files.write_and_read_back(spark, table, scratch_path(spark, "kv-snapshot"))


# Expected-result SQL (DuckDB). A payload is well formed when it is a JSON object
# whose present fields are JSON null or of their type: guid and timeStamp
# 64-bit integers, sessionId and eventId strings, eventInfo an object of
# string or null values.
LOG_DECODE_CTE = r"""
WITH r AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM log_records
), v AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt ELSE 'null' END AS js FROM r
), j AS (
  SELECT *, json_type(js) = 'OBJECT' AS is_obj FROM v
), t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(js, '$.guid') END AS t_guid,
    CASE WHEN is_obj THEN json_type(js, '$.timeStamp') END AS t_ts,
    CASE WHEN is_obj THEN json_type(js, '$.sessionId') END AS t_sid,
    CASE WHEN is_obj THEN json_type(js, '$.eventId') END AS t_eid,
    CASE WHEN is_obj THEN json_type(js, '$.eventInfo') END AS t_info,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(js, '$.guid') AS BIGINT) END AS guid_v,
    CASE WHEN is_obj THEN TRY_CAST(json_extract_string(js, '$.timeStamp') AS BIGINT) END AS ts_v,
    CASE WHEN is_obj THEN json_extract_string(js, '$.sessionId') END AS sid_v,
    CASE WHEN is_obj THEN json_extract_string(js, '$.eventId') END AS eid_v,
    CASE WHEN is_obj AND json_type(js, '$.eventInfo') = 'OBJECT'
         THEN CAST(json_extract(js, '$.eventInfo') AS MAP(VARCHAR, JSON)) END AS info_m
  FROM j
), c AS (
  SELECT *, coalesce(is_obj
      AND (t_guid IS NULL OR t_guid = 'NULL' OR (t_guid IN ('BIGINT', 'UBIGINT') AND guid_v IS NOT NULL))
      AND (t_ts IS NULL OR t_ts = 'NULL' OR (t_ts IN ('BIGINT', 'UBIGINT') AND ts_v IS NOT NULL))
      AND (t_sid IS NULL OR t_sid IN ('NULL', 'VARCHAR'))
      AND (t_eid IS NULL OR t_eid IN ('NULL', 'VARCHAR'))
      AND (t_info IS NULL OR t_info = 'NULL' OR (t_info = 'OBJECT' AND coalesce(list_bool_and(
            list_transform(map_values(info_m), lambda x: x IS NULL OR json_type(x) IN ('VARCHAR', 'NULL'))), true))),
      false) AS ok
  FROM t
), decoded AS (
  SELECT topic, "partition", "offset",
         CASE WHEN epoch_us("timestamp") <> -1000 THEN make_timestamp(epoch_us("timestamp")) END AS record_time,
         timestampType, decode(key) AS key,
         CAST(coalesce(octet_length(key), -1) AS INTEGER) AS serializedKeySize,
         CAST(coalesce(octet_length(value), -1) AS INTEGER) AS serializedValueSize,
         headers, CAST(NULL AS INTEGER) AS leaderEpoch,
         CASE WHEN value IS NULL THEN 'tombstone' WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
         CASE WHEN ok THEN guid_v END AS guid,
         CASE WHEN ok THEN sid_v END AS sessionId,
         CASE WHEN ok THEN eid_v END AS eventId,
         CASE WHEN ok THEN ts_v END AS timeStamp,
         CASE WHEN ok AND info_m IS NOT NULL THEN map_from_entries(list_transform(map_entries(info_m),
              lambda e: {'key': e.key, 'value': e.value ->> '$'})) END AS eventInfo,
         txt, js, CASE WHEN ok THEN ts_v END AS payload_ts
  FROM c
)
"""

LOG_DECODE_SQL = LOG_DECODE_CTE + "SELECT * EXCLUDE (txt, js, payload_ts) FROM decoded"

LOG_MALFORMED_RECORDS_SQL = LOG_DECODE_CTE + """
SELECT DISTINCT topic, "partition", "offset", key, txt AS raw_value FROM decoded WHERE status = 'malformed'
"""

LOG_TO_SESSION_TOTALS_SQL = LOG_DECODE_CTE + """
, once AS (SELECT DISTINCT topic, "partition", "offset", guid, sessionId, eventId, payload_ts
           FROM decoded WHERE status = 'ok')
SELECT guid, sessionId, count(*) AS events, count(DISTINCT eventId) AS distinct_events,
       epoch_ms(min(payload_ts)) AS first_ts, epoch_ms(max(payload_ts)) AS last_ts
FROM once GROUP BY guid, sessionId
"""

LOG_HEADERS_SQL = """
WITH h AS (
  SELECT topic, "partition", "offset", unnest(range(len(headers))) AS i, unnest(headers) AS h
  FROM log_records
)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS position, h.key AS header_key,
       decode(h.value) AS header_value
FROM h
"""

LOG_RECORDS_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       timestampType, headers
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS rn FROM log_records)
WHERE rn = 1
"""

LOG_REPLAY_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN epoch_ms("timestamp") <> -1 THEN epoch_ms("timestamp") END AS ms FROM ({LOG_RECORDS_DEDUP_SQL})
)
SELECT topic, "partition", key, value,
       list_concat(
         coalesce(headers, []),
         [{{'key': 'source-offset', 'value': encode("offset"::VARCHAR)}}],
         CASE WHEN ms IS NULL THEN [] ELSE [{{'key': 'record-time', 'value': encode(ms::VARCHAR)}}] END
       ) AS headers,
       ms AS "timestamp"
FROM r
"""

LOG_PARTITION_STATS_SQL = """
WITH p AS (
  SELECT topic, "partition", "offset", count(*) AS copies, bool_or(key IS NULL) AS nk,
         bool_or(value IS NULL) AS tb, bool_or(epoch_us("timestamp") = -1000) AS nt
  FROM log_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS records, count(*) AS positions,
       CAST(sum(copies) AS BIGINT) - count(*) AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE nk) AS null_keys, count(*) FILTER (WHERE tb) AS tombstones,
       count(*) FILTER (WHERE nt) AS no_time
FROM p GROUP BY topic, "partition"
"""

LOG_OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

KV_SNAPSHOT_SQL = """
SELECT topic, "partition", decode(key) AS key, decode(value) AS value, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
      FROM log_records WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""


def events_from_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Event logs read back from stored message-log records (the inbound layout).

    Each record is decoded with the log rules; the result holds the five
    payload columns and ``record_time``, the record's own timestamp.
    """
    records = spark.read.schema(LOG_RECORD).parquet(folder)
    return ok_events(records, keep=[], record_time="record_time").select(*EVENT_LOG.names, "record_time")
