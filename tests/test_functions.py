"""Column expressions and parsers on small rows built here, odd cases included."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventfold.functions import text as X
from eventfold.functions.time import epoch_ms_to_timestamp, epoch_ms_to_utc_date
from eventfold.operators import parsing
from eventfold.schemas import EVENT_LOG, LOG_RECORD
from eventfold.sources.logs import decode_events, decode_log, encode_log

# Made up for the test: well-formed, malformed, truncated and junk JSON lines.
SESSION_LINES = [
    ('{"guid":1,"sessionId":"s","eventId":"e01","eventTime":5}', (1, "s", "e01", 5)),
    ('{"eventTime":5,"eventId":"e01","guid":1,"sessionId":"s"}', (1, "s", "e01", 5)),
    (' { "guid" : 2 , "extra": [1, {"a": 2}] } ', (2, None, None, None)),
    ("{}", (None, None, None, None)),
    ('{"guid":1,"sessionId":null}', (1, None, None, None)),
    ('{"guid":1,"EventTime":3}', (1, None, None, None)),
    ('{"guid":-9223372036854775808}', (-9223372036854775808, None, None, None)),
    ('{"eventTime":2147483647}', (None, None, None, 2147483647)),
    ('{"eventTime":"14"}', None),
    ('{"eventTime":4.5}', None),
    ('{"eventTime":1.0}', None),
    ('{"eventTime":1e3}', None),
    ('{"eventTime":2147483648}', None),
    ('{"guid":9223372036854775808}', None),
    ('{"sessionId":12}', None),
    ('{"sessionId":{"a":"b"}}', None),
    ('{"eventId":true}', None),
    ('{"guid":}', None),
    ('{"guid":1', None),
    ("", None),
    ("   ", None),
    ("null", None),
    ("[]", None),
    ("[{}]", None),
    ('"text"', None),
    ("ÿ\u0000garbage", None),
    ('{"guid":1} xyz', None),
    ('{"guid":1}}', None),
    ('{"guid":1} {"guid":2}', None),
    ('{"guid":1}]', None),
    ('{"guid":1},1', None),
    ('{"guid":1,"guid":2}', None),
    ('{"guid":1}\n', (1, None, None, None)),
]


def test_strict_session_event_decoding(spark):
    lines = spark.createDataFrame([(v,) for v, _ in SESSION_LINES], "value string")
    rows = parsing.decode_session_events(lines).collect()
    assert len(rows) == len(SESSION_LINES)
    for (value, want), row in zip(SESSION_LINES, rows):
        if want is None:
            assert tuple(row[:4]) == (None,) * 4 and row.corrupt_record == value, (value, row)
        else:
            assert tuple(row[:4]) == want and row.corrupt_record is None, (value, row)


# Made up for the test: valid and broken CSV action lines.
ACTION_LINES = [
    ("1,1000,click,5,app", (1, 1000, "click", 5, "app")),
    ("1,1000,click,5", (1, 1000, "click", 5, None)),
    ("1,1000,click,5,", (1, 1000, "click", 5, None)),
    ("1,1000,,5,app", (1, 1000, None, 5, "app")),
    ("1,1000,click,-5,APP,extra", (1, 1000, "click", -5, "APP")),
    ("1,1000,click,5, app", (1, 1000, "click", 5, " app")),
    ("+1,-1000,click,+5,h5", (1, -1000, "click", 5, "h5")),
    ("1,1000,click", "too_few_fields"),
    ("", "too_few_fields"),
    ("guid,1000,click,5,app", "bad_number"),
    ("1,1000,click,8.5,app", "bad_number"),
    ("1,1000,click, 5,app", "bad_number"),
    ("1,9223372036854775808,click,5,app", "bad_number"),
    ("1,1000,click,,app", "bad_number"),
]


def test_action_lines(spark):
    lines = spark.createDataFrame([(v,) for v, _ in ACTION_LINES], "value string")
    good = [tuple(r) for r in parsing.parse_actions(lines).collect()]
    bad = {r.value: r.reason for r in parsing.action_rejects(lines).collect()}
    assert len(good) + len(bad) == len(ACTION_LINES)
    for value, want in ACTION_LINES:
        if isinstance(want, str):
            assert bad[value] == want, value
        else:
            assert want in good, value


def test_ascii_white_space_tokens(spark):
    text = "a\tb\x0bc\x0cd\re  f　g h Data data "
    df = spark.createDataFrame([(text,), ("",), ("  \t ",)], "value string")
    tokens = [t for r in df.select(X.ascii_tokens("value").alias("t")).collect() for t in r.t]
    assert tokens == ["a", "b", "c", "d", "e", "f　g h", "Data", "data"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1238598834956,), (-1,), (0,), (86399999,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        dates = [r.d for r in df.select(epoch_ms_to_utc_date("ms").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert dates == [dt.date(2009, 4, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1)]
    ts = df.select(epoch_ms_to_timestamp("ms").alias("t")).first().t
    assert ts == dt.datetime(2009, 4, 1, 15, 13, 54, 956000)


def _records(spark, rows):
    return spark.createDataFrame(rows, LOG_RECORD)


def test_log_decode_statuses_and_envelope(spark):
    t = dt.datetime(2026, 3, 2, 1, 2, 3)
    no_time = dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    hdr = [("trace-id", b"abc"), ("source", None)]
    rows = [
        (b"7", b'{"guid":7,"sessionId":"s","eventId":"view","timeStamp":5,"eventInfo":{"k":"v","n":null}}', "app", 0, 1, t, 0, hdr),
        (b"7", None, "app", 0, 2, t, 1, None),
        (None, b'{"guid":"7"}', "app", 0, 3, no_time, 0, []),
        (b"8", b'{"eventInfo":{"k":1}}', "app", 1, 1, t, 0, None),
        (b"8", b'{"eventInfo":{}}', "app", 1, 2, t, 0, None),
        # made up for the test: a payload whose bytes are not valid UTF-8
        (b"8", b'{"eventId":"\xff"}', "app", 1, 3, t, 0, None),
        (b"8", b"not json", "web", 0, 1, t, 0, None),
    ]
    out = decode_log(_records(spark, rows)).collect()
    assert [r.status for r in out] == ["ok", "tombstone", "malformed", "malformed", "ok", "malformed", "malformed"]
    first = out[0]
    assert (first.guid, first.sessionId, first.eventId, first.timeStamp) == (7, "s", "view", 5)
    assert first.eventInfo == {"k": "v", "n": None}
    assert (first.key, first.serializedKeySize) == ("7", 1)
    assert out[1].serializedValueSize == -1 and out[2].serializedKeySize == -1
    assert out[2].record_time is None and out[0].record_time == t
    assert out[4].eventInfo == {}
    assert all(r.leaderEpoch is None for r in out)
    assert out[3].guid is None and out[3].eventInfo is None


def test_malformed_quarantine_repairs_text(spark):
    from eventfold.plans.logs import quarantine

    t = dt.datetime(2026, 3, 2)
    rows = [
        # made up for the test: invalid UTF-8 bytes, delivered twice
        (b"1", b"bad \xff bytes", "app", 0, 9, t, 0, None),
        (b"1", b"bad \xff bytes", "app", 0, 9, t, 0, None),
        (b"1", None, "app", 0, 10, t, 0, None),
    ]
    out = quarantine(_records(spark, rows)).collect()
    assert [(r.offset, r.raw_value) for r in out] == [(9, "bad � bytes")]


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
event_rows = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1),
        st.none() | text,
        text,
        st.integers(-(2**63), 2**63 - 1),
        st.none() | st.dictionaries(text, st.none() | text, max_size=4),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=10, deadline=None)
@given(rows=event_rows)
def test_encode_then_decode_gives_rows_back(spark, rows):
    logs = spark.createDataFrame(rows, EVENT_LOG)
    encoded = encode_log(logs, "event-logs", "guid", EVENT_LOG.names, timestamp="timeStamp")
    as_inbound = encoded.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.timestamp_millis(F.lit(0)).alias("timestamp"), F.lit(0).alias("timestampType"), "headers",
    )
    decoded = decode_events(as_inbound, keep=[]).select("status", *EVENT_LOG.names).collect()
    assert all(r.status == "ok" for r in decoded)
    got = sorted((tuple(r[1:5]) + (sorted((r[5] or {}).items()) if r[5] is not None else None,) for r in decoded), key=repr)
    want = sorted((r[:4] + (sorted(r[4].items()) if r[4] is not None else None,) for r in rows), key=repr)
    assert got == want


@pytest.mark.parametrize(
    "value,kind,want",
    [("+12", "int", 12), ("-0", "int", 0), ("2147483647", "int", 2147483647), ("2147483648", "int", None),
     ("1_000", "int", None), ("١٢", "int", None), ("12 ", "int", None), ("12\n", "int", None),
     ("9223372036854775807", "bigint", 9223372036854775807), ("", "int", None)],
)
def test_parse_int_strict(spark, value, kind, want):
    got = spark.createDataFrame([(value,)], "v string").select(X.parse_int_strict("v", kind).alias("x")).first().x
    assert got == want


def test_encoded_headers_and_record_time(spark):
    schema = "guid long, ms long, h array<struct<key:string,value:binary>>"
    df = spark.createDataFrame([(1, 5, [("trace", b"x")]), (2, 6, None), (3, None, [("trace", b"y")])], schema)
    out = encode_log(df, "t", "guid", ["guid"], timestamp="ms", headers="h", time_header="ms").collect()
    got = [[(h.key, bytes(h.value)) for h in r.headers] for r in out]
    assert got == [[("trace", b"x"), ("ms", b"5")], [("ms", b"6")], [("trace", b"y")]]
