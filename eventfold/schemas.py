"""Declared schemas. Readers always get one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# One delimited or JSON text line.
TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])

# A delimited people line with its arrival time.
PEOPLE_LINE = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("ts_ms", T.LongType())]
)

# The parsed people tuple (id, name, age) before any view is put on it.
PEOPLE_TUPLE = T.StructType(
    [
        T.StructField("f0", T.IntegerType()),
        T.StructField("f1", T.StringType()),
        T.StructField("f2", T.IntegerType()),
    ]
)

# A session event decoded from one JSON line; eventTime is a duration in ms.
SESSION_EVENT = T.StructType(
    [
        T.StructField("guid", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("eventId", T.StringType()),
        T.StructField("eventTime", T.IntegerType()),
    ]
)

# A user action parsed from one CSV line; actionTime is epoch ms.
USER_ACTION = T.StructType(
    [
        T.StructField("guid", T.LongType()),
        T.StructField("actionTime", T.LongType()),
        T.StructField("eventId", T.StringType()),
        T.StructField("actionStaylong", T.LongType()),
        T.StructField("channel", T.StringType()),
    ]
)

# An app event log with a free-form property map; timeStamp is epoch ms.
EVENT_LOG = T.StructType(
    [
        T.StructField("guid", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("eventId", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
        T.StructField("eventInfo", T.MapType(T.StringType(), T.StringType())),
    ]
)

FRIEND = T.StructType(
    [T.StructField("fid", T.LongType()), T.StructField("name", T.StringType())]
)

# A user profile with a nested friend list.
USER_PROFILE = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("friends", T.ArrayType(FRIEND)),
    ]
)

STUDENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

HEADER = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)
HEADERS = T.ArrayType(HEADER)

# The row layout a message-log (Kafka-style) source delivers.
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADERS),
    ]
)

# The row layout a message-log sink takes; timestamp is epoch ms.
OUTBOUND_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("headers", HEADERS),
        T.StructField("timestamp", T.LongType()),
    ]
)

ACCOUNT = T.StructType(
    [
        T.StructField("acct_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_seq", T.LongType()),
    ]
)

CHANGE_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("acct_id", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

# Declared schema of every input table, by table name.
TABLES = {
    "people_lines": PEOPLE_LINE,
    "word_lines": TEXT_LINE,
    "action_lines": TEXT_LINE,
    "session_event_lines": TEXT_LINE,
    "event_logs": EVENT_LOG,
    "user_profiles": USER_PROFILE,
    "students": STUDENT,
    "log_records": LOG_RECORD,
    "accounts": ACCOUNT,
    "change_events": CHANGE_EVENT,
}
