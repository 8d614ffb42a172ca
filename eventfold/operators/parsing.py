"""Parse raw text lines into typed rows, with a quarantine for bad lines.

Each parser computes the parsed fields and a ``reason`` (null for a good
line) together, and keeps or quarantines the line on it in the same step
(``select_where``), so a line is split and checked once. The check decides
which rows exist, so column pruning cannot skip it for a column that a
later query does not read.

Modes:

- ``"reject"``: bad lines are dropped from the result; ``rejects`` returns them.
- ``"fail"``: the first bad line stops the job with an error naming it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions import json as J
from eventfold.functions import text as X
from eventfold.operators.rows import select_where
from eventfold.schemas import SESSION_EVENT

def _keep_condition(reason: Column, mode: str, label: str) -> Column:
    if mode == "reject":
        return reason.isNull()
    if mode == "fail":
        bad = F.raise_error(F.concat(F.lit(f"invalid {label} ("), reason, F.lit("): "), F.col("value")))
        return F.when(reason.isNull(), F.lit(True)).otherwise(bad)
    raise ValueError(f"mode must be 'reject' or 'fail', not {mode!r}")


def _rejects(staged: DataFrame, reason: Column, keep: list[str]) -> DataFrame:
    return select_where(staged, [*[F.col(c) for c in keep], reason.alias("reason")], reason.isNotNull())


# --- delimited people lines: "id,name,age" -------------------------------------


def _people_checked(lines: DataFrame) -> tuple[DataFrame, list[Column], Column]:
    """The split line, and the parsed fields followed by the first failing rule."""
    fields = X.split_fields("value", ",", drop_trailing_empty=True)
    staged = lines.select("*", fields.alias("_fields"))
    fs = F.col("_fields")
    id_val = X.parse_int_strict(X.field(fs, 0), "int")
    age_val = X.parse_int_strict(X.field(fs, 2), "int")
    reason = (
        F.when(F.size(fs) < 3, F.lit("too_few_fields"))
        .when(id_val.isNull(), F.lit("bad_id"))
        .when(age_val.isNull(), F.lit("bad_age"))
    )
    return staged, [id_val.alias("f0"), X.field(fs, 1).alias("f1"), age_val.alias("f2")], reason


def parse_people(lines: DataFrame, mode: str = "reject", keep: list[str] | None = None) -> DataFrame:
    """``value`` lines ``id,name,age`` to ``f0 INT, f1 STRING, f2 INT``.

    Split on every comma (quotes mean nothing) and drop trailing empty
    fields; a line needs three fields, and fields 0 and 2 must be optionally
    signed ASCII integers in 32-bit range. Extra fields are ignored and an
    empty name is kept. ``keep`` names input columns to carry along.
    """
    staged, values, reason = _people_checked(lines)
    carried = [F.col(c) for c in (keep or [])]
    return select_where(staged, [*carried, *values], _keep_condition(reason, mode, "people line"))


def people_rejects(lines: DataFrame) -> DataFrame:
    """Lines the people parser rejects, unchanged, with the first reason.

    Reasons: ``too_few_fields``, ``bad_id``, ``bad_age``.
    """
    staged, _, reason = _people_checked(lines)
    return _rejects(staged, reason, list(lines.columns))


# --- CSV user actions: "guid,actionTime,eventId,actionStaylong[,channel]" ---------


def _actions_checked(lines: DataFrame) -> tuple[DataFrame, list[Column], Column]:
    staged = lines.select("*", X.split_fields("value", ",").alias("_fields"))
    fs = F.col("_fields")
    guid = X.parse_int_strict(X.field(fs, 0), "bigint")
    at = X.parse_int_strict(X.field(fs, 1), "bigint")
    stay = X.parse_int_strict(X.field(fs, 3), "bigint")
    reason = F.when(F.size(fs) < 4, F.lit("too_few_fields")).when(
        guid.isNull() | at.isNull() | stay.isNull(), F.lit("bad_number")
    )
    return staged, [
        guid.alias("guid"),
        at.alias("actionTime"),
        X.empty_to_null(X.field(fs, 2)).alias("eventId"),
        stay.alias("actionStaylong"),
        X.empty_to_null(X.field(fs, 4)).alias("channel"),
    ], reason


ACTION_COLUMNS = ["guid", "actionTime", "eventId", "actionStaylong", "channel"]


def parse_actions(lines: DataFrame, mode: str = "reject") -> DataFrame:
    """CSV action lines to typed actions.

    Split on every comma; a line needs four fields, and guid, actionTime and
    actionStaylong must be optionally signed ASCII integers in 64-bit range
    (negative stays are kept). An empty eventId or channel, or a missing
    channel, is null; text keeps its case and spaces. Fields after the fifth
    are ignored.
    """
    staged, values, reason = _actions_checked(lines)
    return select_where(staged, values, _keep_condition(reason, mode, "action line"))


def action_rejects(lines: DataFrame) -> DataFrame:
    """Lines the action parser rejects: ``too_few_fields`` or ``bad_number``."""
    staged, _, reason = _actions_checked(lines)
    return _rejects(staged, reason, ["value"])


def sort_actions(lines: DataFrame) -> DataFrame:
    """Every line once: its action, or its text as ``value`` with the ``reason`` why it is rejected."""
    staged, values, reason = _actions_checked(lines)
    return staged.select(*values, F.when(reason.isNotNull(), F.col("value")).alias("value"), reason.alias("reason"))


# --- JSON session events ------------------------------------------------------


def _session_staged(lines: DataFrame, text_col: str) -> tuple[DataFrame, Column, list[Column]]:
    parsed = lines.select(F.col(text_col).alias("_text"), J.parse_object(F.col(text_col)).alias("_v"))
    ok, values = J.strict_fields(F.col("_v"), SESSION_EVENT)
    return parsed, ok, values


def decode_session_events(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """JSON lines to ``guid, sessionId, eventId, eventTime, corrupt_record``.

    A well-formed line is a JSON object whose present declared fields are
    JSON null or of their type (eventTime a 32-bit JSON integer). Any other
    line gives four nulls and keeps its text whole in ``corrupt_record``.
    """
    parsed, ok, values = _session_staged(lines, text_col)
    return parsed.select(*values, F.when(~ok, F.col("_text")).alias("corrupt_record"))


def sort_session_events(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Every line once: its event, or its text as ``value`` with ``reason`` ``corrupt``."""
    parsed, ok, values = _session_staged(lines, text_col)
    bad = ~F.coalesce(ok, F.lit(False))
    return parsed.select(*values, F.when(bad, F.col("_text")).alias("value"), F.when(bad, F.lit("corrupt")).alias("reason"))


def well_formed_session_events(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Only the well-formed lines, decoded; each line is parsed once."""
    parsed, ok, values = _session_staged(lines, text_col)
    return select_where(parsed, values, ok)


def corrupt_session_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Only the lines that are not well formed, whole, as ``value``."""
    parsed, ok, _ = _session_staged(lines, text_col)
    return select_where(parsed, [F.col("_text").alias("value")], ~ok)


def session_line_rejects(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Lines that are not well-formed session events, unchanged, with the first reason:
    ``not_json``, ``not_object`` or ``bad_<field>`` (guid, sessionId, eventId, eventTime)."""
    parsed = lines.select(F.col(text_col).alias("_text"), J.parse_object(F.col(text_col)).alias("_v"))
    reason = J.first_failure(F.col("_v"), SESSION_EVENT)
    return select_where(parsed, [F.col("_text").alias("value"), reason.alias("reason")], reason.isNotNull())
