"""Delimited people lines exposed as view ``stu``, queried by SQL and by name.

The flagship job parses ``id,name,age`` lines strictly, stamps each row with
its ingest time, registers view ``stu`` with the parsed tuple ``f0, f1, f2``
followed by computed columns ``id, name, age`` and ``rowtime`` last, and runs
``select * from stu``. The other jobs here are variations on that view: a
projection, a rename, positional names, a declared schema, a typed record
conversion, a CSV round trip and the quarantine of rejected lines.

Every job is one scan of ``people_lines`` and one projection and filter; none
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.functions.time import epoch_ms_to_timestamp, ingest_time
from eventfold.operators import parsing, udfs, views
from eventfold.schemas import PEOPLE_TUPLE
from eventfold.session import scratch_path
from eventfold.sinks import files
from eventfold.sources.tables import read_table

VIEW = "stu"
SELECT_ALL = "select * from stu"
SELECT_COLUMNS = "select id,name,age from stu"


def _stu_columns() -> dict[str, Column]:
    return {"id": F.col("f0"), "name": F.col("f1"), "age": F.col("f2")}


def stu_view(lines: DataFrame, mode: str = "reject", time_column: str | None = None) -> DataFrame:
    """Parsed tuple, computed ``id, name, age``, then ``rowtime`` last.

    ``rowtime`` is the ingest time, or with ``time_column`` that column's
    epoch milliseconds as a timestamp (the record's own time).
    """
    keep = [time_column] if time_column else []
    parsed = parsing.parse_people(lines, mode, keep=keep)
    view = views.with_computed_columns(parsed, _stu_columns())
    rowtime = epoch_ms_to_timestamp(time_column) if time_column else ingest_time()
    return views.with_rowtime(view, rowtime).drop(*keep)


def register_stu(spark: SparkSession, tables_dir: str, mode: str = "reject") -> DataFrame:
    lines = read_table(spark, tables_dir, "people_lines")
    return views.register_view(stu_view(lines, mode), VIEW)


def select_all_from_stu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``select * from stu``: f0, f1, f2, id, name, age, rowtime; bad lines rejected."""
    register_stu(spark, tables_dir, mode="reject")
    return spark.sql(SELECT_ALL)


def select_all_from_stu_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``select_all_from_stu``, but the first invalid line fails the job."""
    register_stu(spark, tables_dir, mode="fail")
    return spark.sql(SELECT_ALL)


def scan_stu_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same view, read through the catalog by name instead of SQL."""
    register_stu(spark, tables_dir, mode="reject")
    return views.scan_view(spark, VIEW)


def select_columns_from_stu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``select id,name,age from stu``; a bad age still rejects its line."""
    register_stu(spark, tables_dir, mode="reject")
    return spark.sql(SELECT_COLUMNS)


def people_as_name_id_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed tuple reordered and renamed to name, id, age."""
    parsed = parsing.parse_people(read_table(spark, tables_dir, "people_lines"))
    return parsed.select(F.col("f1").alias("name"), F.col("f0").alias("id"), F.col("f2").alias("age"))


def stu_with_positional_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View ``stu`` over the tuple renamed by position to id, name, age; ``select *``."""
    parsed = parsing.parse_people(read_table(spark, tables_dir, "people_lines"))
    views.register_view(views.rename_by_position(parsed, ["id", "name", "age"]), VIEW)
    return spark.sql(SELECT_ALL)


def stu_with_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared physical f0 INT, f1 STRING, f2 INT, then computed name and stored rowtime.

    The declared columns are checked against the parsed data's schema before
    anything is read.
    """
    parsed = parsing.parse_people(read_table(spark, tables_dir, "people_lines"))
    table = views.declare_physical(parsed, PEOPLE_TUPLE)
    table = views.with_computed_columns(table, {"name": F.col("f1")})
    return views.with_rowtime(table, ingest_time())


NAME_ID_AGE_RECORD = T.StructType(
    [
        T.StructField("f0", T.StringType()),
        T.StructField("f1", T.IntegerType()),
        T.StructField("f2", T.IntegerType()),
    ]
)


def stu_to_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (name, id, age) projection turned back into (STRING, INT, INT) records by position."""
    projected = people_as_name_id_age(spark, tables_dir)
    return views.to_typed_records(projected, NAME_ID_AGE_RECORD)


def people_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: lines the strict parse rejects, with value, ts_ms and the first reason.

    The quarantine is written as a table and returned as stored.
    """
    rejects = parsing.people_rejects(read_table(spark, tables_dir, "people_lines"))
    return files.write_and_read_back(spark, rejects, scratch_path(spark, "people-rejects"))


ID_NAME_AGE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)


def stu_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed id, name, age written as CSV with a header, then read back with a declared schema."""
    parsed = parsing.parse_people(read_table(spark, tables_dir, "people_lines"))
    rows = parsed.select(F.col("f0").alias("id"), F.col("f1").alias("name"), F.col("f2").alias("age"))
    path = scratch_path(spark, "stu-csv")
    files.write_csv(rows, path)
    return files.read_csv(spark, path, ID_NAME_AGE)


def people_by_user_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people tuple (f0, f1, f2) from a Python function with a declared result type.

    The typed-map form of the strict parse, for pipelines whose per-line
    logic is a user function; bad lines are dropped. Same rows as the
    column-expression parse, which is the faster path.
    """
    lines = read_table(spark, tables_dir, "people_lines")
    return udfs.typed_map(lines, udfs.parse_person, PEOPLE_TUPLE, ["value"])


# Expected-result SQL (DuckDB) for the strict parse: split on every comma after
# removing trailing commas; fields 0 and 2 are signed ASCII integers in range.
PEOPLE_PARSE_CTE = r"""
WITH split AS (
  SELECT value, ts_ms, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM people_lines
), checked AS (
  SELECT value, ts_ms, len(f) AS n, f[2] AS name,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
  FROM split
), parsed AS (
  SELECT * FROM checked WHERE n >= 3 AND id IS NOT NULL AND age IS NOT NULL
)
"""

STU_SELECT_COLUMNS_SQL = PEOPLE_PARSE_CTE + "SELECT id, name, age FROM parsed"
PEOPLE_TUPLE_SQL = PEOPLE_PARSE_CTE + "SELECT id AS f0, name AS f1, age AS f2 FROM parsed"
STU_SELECT_ALIAS_SQL = PEOPLE_PARSE_CTE + "SELECT name, id, age FROM parsed"
STU_POSITIONAL_VIEW_SQL = PEOPLE_PARSE_CTE + "SELECT id, name, age FROM parsed"
STU_TO_TYPED_RECORDS_SQL = PEOPLE_PARSE_CTE + "SELECT name AS f0, id AS f1, age AS f2 FROM parsed"
STU_CSV_SINK_SQL = PEOPLE_PARSE_CTE + "SELECT id, name, age FROM parsed"
STU_ROWS_WITHOUT_ROWTIME_SQL = (
    PEOPLE_PARSE_CTE + "SELECT id AS f0, name AS f1, age AS f2, id, name, age FROM parsed"
)
PEOPLE_LINE_REJECTS_SQL = PEOPLE_PARSE_CTE + """
SELECT value, ts_ms,
       CASE WHEN n < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id' ELSE 'bad_age' END AS reason
FROM checked WHERE NOT (n >= 3 AND id IS NOT NULL AND age IS NOT NULL)
"""
