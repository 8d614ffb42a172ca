import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventfold.plans import people
from tests.oracle import assert_same_bag, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), request.param)
    return path, duck(path)


CASES = [
    (people.select_columns_from_stu, people.STU_SELECT_COLUMNS_SQL),
    (people.people_as_name_id_age, people.STU_SELECT_ALIAS_SQL),
    (people.stu_with_positional_names, people.STU_POSITIONAL_VIEW_SQL),
    (people.stu_to_typed_records, people.STU_TO_TYPED_RECORDS_SQL),
    (people.stu_csv_round_trip, people.STU_CSV_SINK_SQL),
    (people.people_line_rejects, people.PEOPLE_LINE_REJECTS_SQL),
    (people.people_by_user_function, people.PEOPLE_TUPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables, job, sql):
    path, con = tables
    assert_same_bag(job(spark, path), con, sql)


def test_select_all_rows_and_rowtime(spark, tables):
    path, con = tables
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    df = people.select_all_from_stu(spark, path)
    assert df.columns == ["f0", "f1", "f2", "id", "name", "age", "rowtime"]
    assert_same_bag(df.drop("rowtime"), con, people.STU_ROWS_WITHOUT_ROWTIME_SQL)
    lo, hi = df.agg(F.min("rowtime"), F.max("rowtime")).first()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert start <= lo <= hi <= end


def test_table_scan_equals_sql(spark, tables):
    path, con = tables
    df = people.scan_stu_by_name(spark, path)
    assert_same_bag(df.drop("rowtime"), con, people.STU_ROWS_WITHOUT_ROWTIME_SQL)


def test_declared_schema(spark, tables):
    path, con = tables
    df = people.stu_with_declared_schema(spark, path)
    assert df.columns == ["f0", "f1", "f2", "name", "rowtime"]
    assert_same_bag(df.drop("rowtime"), con, people.PEOPLE_PARSE_CTE + "SELECT id, name, age, name FROM parsed")


def test_rejects_plus_rows_equal_lines(spark, tables):
    path, _ = tables
    lines = spark.read.parquet(f"{path}/people_lines.parquet").count()
    good = people.select_all_from_stu(spark, path).count()
    bad = people.people_line_rejects(spark, path).count()
    assert good + bad == lines


# Made up for the test: valid and broken people lines.
EDGE_LINES = [
    ("1,zs,28,extra", (1, "zs", 28)),
    ("1,,28", (1, "", 28)),
    ("+1,zs,-028", (1, "zs", -28)),
    ("1,zs", "too_few_fields"),
    ("1,zs,,", "too_few_fields"),
    ("1,zs,,,", "too_few_fields"),
    ("1,zs, 28", "bad_age"),
    ("1,zs,28.0", "bad_age"),
    ("1,zs,2147483648", "bad_age"),
    ("1,zs,-2147483648", (1, "zs", -2147483648)),
    ('1,"a,b",3', "bad_age"),
    ("1,zs,28\r", "bad_age"),
    ("1,zs,28\n", "bad_age"),
    ("٣,zs,28", "bad_id"),
    ("0x1F,zs,28", "bad_id"),
    ("", "too_few_fields"),
    (",,,", "too_few_fields"),
    ("1;zs;28", "too_few_fields"),
]


def test_edge_lines(spark):
    from eventfold.operators import parsing

    lines = spark.createDataFrame([(v,) for v, _ in EDGE_LINES], "value string")
    good = {r.value: (r.f0, r.f1, r.f2) for r in parsing.parse_people(lines, keep=["value"]).collect()}
    bad = {r.value: r.reason for r in parsing.people_rejects(lines).collect()}
    for value, want in EDGE_LINES:
        got = good.get(value, bad.get(value))
        assert got == want, (value, got, want)


def test_fail_mode_stops_on_first_bad_line(spark):
    from eventfold.operators import parsing

    lines = spark.createDataFrame([("1,a,2",), ("1,a, 2",)], "value string")
    with pytest.raises(Exception, match="invalid people line"):
        parsing.parse_people(lines, mode="fail").select("f0").collect()


def test_user_function_parse_agrees_on_edge_lines(spark):
    from eventfold.operators import udfs

    for value, want in EDGE_LINES:
        got = udfs.parse_person(value)
        assert (got if got is not None else "rejected") == (want if isinstance(want, tuple) else "rejected"), value


def test_failfast_job_stops_on_a_bad_line(spark, tables):
    path, _ = tables
    with pytest.raises(Exception, match="invalid people line"):
        people.select_all_from_stu_failfast(spark, path).collect()


# Made up for the test: arbitrary short lines over the characters that matter to the parse.
line_text = st.text(alphabet=list("0123456789+-,, ab\"\r\n.٣"), max_size=14)


@settings(max_examples=10, deadline=None)
@given(values=st.lists(line_text, min_size=1, max_size=40))
def test_column_parse_agrees_with_python_parse(spark, values):
    from eventfold.operators import parsing, udfs

    lines = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted((r.value, (r.f0, r.f1, r.f2)) for r in parsing.parse_people(lines, keep=["value"]).collect())
    want = sorted((v, udfs.parse_person(v)) for v in values if udfs.parse_person(v) is not None)
    assert got == want
