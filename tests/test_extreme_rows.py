"""One odd but valid row must not stop a job or change the others' results. All rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventfold.functions.json import parse_object
from eventfold.functions.time import epoch_ms_to_timestamp, epoch_ms_to_utc_date
from eventfold.operators.analytics import channel_dwell, score_stats, session_span
from eventfold.plans import logs
from eventfold.sinks.files import read_csv, write_csv


def test_times_beyond_the_calendar_are_null(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (1_772_409_600_000_000_000,), (86_400_000,)], "ms long")
    rows = df.select(epoch_ms_to_timestamp("ms").cast("string").alias("t"), epoch_ms_to_utc_date("ms").cast("string").alias("d")).collect()
    assert [tuple(r) for r in rows] == [(None, None)] * 3 + [("1970-01-02 00:00:00", "1970-01-02")]


def test_overflowing_total_is_null_and_other_groups_stay(spark):
    rows = [("app", "e", 1, 2**62), ("app", "e", 2, 2**62), ("web", "e", 1, 5)]
    df = spark.createDataFrame(rows, "channel string, eventId string, guid long, actionStaylong long")
    assert {r.channel: r.total_stay for r in channel_dwell(df).collect()} == {"app": None, "web": 5}


def test_a_total_that_fits_does_not_depend_on_the_order_of_its_values(spark):
    for values in ((2**62, 2**62, -(2**62)), (2**62, -(2**62), 2**62)):
        df = spark.createDataFrame([("app", "e", 1, v) for v in values], "channel string, eventId string, guid long, actionStaylong long")
        assert channel_dwell(df.coalesce(1)).first().total_stay == 2**62


def test_session_longer_than_64_bits_has_no_length(spark):
    df = spark.createDataFrame([(1, "s", "e", 2**63 - 1), (1, "s", "e", -5), (2, "s", "e", 7)], "guid long, sessionId string, eventId string, timeStamp long")
    assert {r.guid: (r.events, r.duration_ms) for r in session_span(df).collect()} == {1: (2, None), 2: (1, 0)}


def test_csv_gives_back_every_text(spark, tmp_path):
    texts = [None, "", "\x01", "\\N", "\\", "\\n", "a\nb\r\nc", '"', ' "x", ', "\\b\\", "é🎉"]
    df = spark.createDataFrame([(i if i % 2 else None, t) for i, t in enumerate(texts)], "n int, name string")
    write_csv(df, str(tmp_path / "csv"))
    found = read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, df.collect()))


def test_mean_score_is_neither_rounded_nor_bounded(spark):
    df = spark.createDataFrame([("a", 1e-7), ("a", 3e-7), ("b", 1e40)], "gender string, score double")
    found = {r.gender: r.avg_score for r in score_stats(df).collect()}
    assert abs(found["a"] - 2e-7) < 1e-20 and found["b"] == 1e40


def test_text_after_a_json_value_is_never_valid(spark):
    lines = ['{"guid":1},"end-of-line-value"] junk', '{"guid":1},"end-of-line-value"]', '{"guid":1}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(parse_object(F.col("line")).isNotNull()).collect()] == [False, False, True]


def test_decoded_log_can_be_stored(spark, sf0001, tmp_path):
    decoded = logs.log_decode(spark, sf0001)
    decoded.write.parquet(str(tmp_path / "decoded"))
    assert spark.read.parquet(str(tmp_path / "decoded")).columns == decoded.columns
