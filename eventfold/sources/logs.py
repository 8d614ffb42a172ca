"""Message-log (Kafka-style) records: decoding inbound rows, encoding outbound ones.

The transforms work on the row layout that Spark's Kafka source delivers
(``key, value, topic, partition, offset, timestamp, timestampType,
headers``) and that its sink takes (``topic, partition, key, value,
headers``), so they run unchanged over a live topic, a stored table of
records or files standing in for a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions import json as J
from eventfold.functions import text as X
from eventfold.functions.time import no_time_to_null
from eventfold.operators.rows import select_where
from eventfold.schemas import EVENT_LOG

POSITION = ["topic", "partition", "offset"]
HEADERS = "array<struct<key:string,value:binary>>"


def _payload_status(records: DataFrame, payload_schema) -> tuple[DataFrame, Column, Column, list[Column]]:
    """Parse each value once (a separate projection, so it is not re-parsed per field)."""
    text = F.col("value").cast("string")
    staged = records.select("*", F.when(F.is_valid_utf8(text), J.parse_object(text)).alias("_v"))
    ok, values = J.strict_fields(F.col("_v"), payload_schema)
    status = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    return staged, ok, status, values


def decode_log(records: DataFrame, payload_schema=EVENT_LOG, extra: list[str] | None = None) -> DataFrame:
    """Typed rows from raw records; one row per record, redeliveries kept.

    Envelope fields are kept. The record's ``timestamp`` is named ``record_time``,
    as names that differ only in case from the payload's ``timeStamp`` could not
    be stored; -1 ms ("no time") becomes null;
    key is its UTF-8 text; serialized sizes are byte lengths (-1 for null);
    ``leaderEpoch`` is null (the source does not deliver it). ``status`` is
    ``tombstone`` for a null value, ``ok`` for a UTF-8 JSON object whose
    present fields have their declared types, else ``malformed``; payload
    columns are filled only for ``ok``. ``extra`` input columns are carried
    along at the end.
    """
    staged, _, status, values = _payload_status(records, payload_schema)
    return staged.select(
        "topic",
        "partition",
        "offset",
        no_time_to_null("timestamp").alias("record_time"),
        "timestampType",
        X.utf8_text("key").alias("key"),
        X.byte_length_or_minus_one("key").alias("serializedKeySize"),
        X.byte_length_or_minus_one("value").alias("serializedValueSize"),
        "headers",
        F.lit(None).cast("int").alias("leaderEpoch"),
        status.alias("status"),
        *values,
        *(extra or []),
    )


def decode_events(
    records: DataFrame,
    keep: list[str] | None = None,
    record_time: str | None = None,
    payload_schema=EVENT_LOG,
) -> DataFrame:
    """Status and decoded payload next to chosen envelope columns.

    ``keep`` defaults to the log position (topic, partition, offset). The
    record timestamp is kept only under the name given as ``record_time``
    ("no time" as null), so it cannot clash with a payload field.
    """
    keep = keep if keep is not None else POSITION
    staged, _, status, values = _payload_status(records, payload_schema)
    times = [no_time_to_null("timestamp").alias(record_time)] if record_time else []
    return staged.select(*keep, *times, status.alias("status"), *values)


def ok_events(
    records: DataFrame,
    keep: list[str] | None = None,
    record_time: str | None = None,
    payload_schema=EVENT_LOG,
) -> DataFrame:
    """Only the well-formed records, decoded: ``keep`` columns, ``record_time``
    if named, and the payload. Each payload is parsed once; tombstones and
    malformed records give no row."""
    keep = keep if keep is not None else POSITION
    staged, ok, _, values = _payload_status(records, payload_schema)
    times = [no_time_to_null("timestamp").alias(record_time)] if record_time else []
    return select_where(staged, [*[F.col(c) for c in keep], *times, *values], ok)


def malformed(records: DataFrame, columns: list[Column], payload_schema=EVENT_LOG) -> DataFrame:
    """``columns`` of the records whose value is present but cannot be decoded."""
    staged, ok, _, _ = _payload_status(records, payload_schema)
    return select_where(staged, columns, F.col("value").isNotNull() & ~ok)


def encode_log(
    df: DataFrame,
    topic: str,
    key: str,
    value_columns: list[str],
    timestamp: str | None = None,
    partition: str | None = None,
    headers: str | None = None,
    time_header: str | None = None,
) -> DataFrame:
    """Outbound records: topic, partition, key, JSON value, headers, timestamp (epoch ms).

    ``key`` is a column whose text (decimal digits for a number) becomes the
    UTF-8 key. The value is a JSON object of ``value_columns``; null fields
    are left out and null map values are written as JSON null, so decoding
    with the same types gives the row back. Partition is left to the log
    unless a column is named, and headers are null unless ``headers`` names a
    column of them. A Kafka sink takes no timestamp column; ``time_header``
    names a header that carries the record's time, in decimal digits, as well.
    """
    carried = F.col(headers).cast(HEADERS) if headers else F.lit(None).cast(HEADERS)
    if timestamp and time_header:
        digits = F.col(timestamp).cast("bigint").cast("string").cast("binary")
        stamp = F.array(F.struct(F.lit(time_header).alias("key"), digits.alias("value")))
        stamped = F.concat(F.coalesce(carried, F.array().cast(HEADERS)), stamp)
        carried = F.when(F.col(timestamp).isNull(), carried).otherwise(stamped)
    return df.select(
        F.lit(topic).alias("topic"),
        (F.col(partition).cast("int") if partition else F.lit(None).cast("int")).alias("partition"),
        F.col(key).cast("string").cast("binary").alias("key"),
        J.to_json_text(value_columns).cast("binary").alias("value"),
        carried.alias("headers"),
        (F.col(timestamp).cast("bigint") if timestamp else F.lit(None).cast("bigint")).alias("timestamp"),
    )


def replay_records(records: DataFrame) -> DataFrame:
    """Stored records as outbound ones for the same topic and partition: key, value and headers unchanged.

    A replayed record gets a new offset and, from some sinks, a new time. The
    headers ``source-offset`` and ``record-time`` (epoch ms) therefore follow
    its own, in decimal digits; without a record time the second is left out.
    """
    time = F.unix_millis(no_time_to_null("timestamp"))

    def header(name: str, number: Column) -> Column:
        return F.struct(F.lit(name).alias("key"), number.cast("string").cast("binary").alias("value"))

    own = F.coalesce(F.col("headers").cast(HEADERS), F.array().cast(HEADERS))
    origin = F.array(header("source-offset", F.col("offset")))
    timed = F.when(time.isNull(), F.array().cast(HEADERS)).otherwise(F.array(header("record-time", time)))
    return records.select(
        "topic", "partition", "key", "value", F.concat(own, origin, timed).alias("headers"), time.alias("timestamp")
    )
