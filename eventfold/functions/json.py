"""Strict JSON decoding and JSON encoding with built-in expressions.

``from_json`` is lenient in ways that hide bad payloads: it turns a number or
an object into a string field, and reads a blank line as a row of nulls. Here
a payload is first parsed into a VARIANT (``try_parse_json``), then every
declared field is checked against its JSON type before it is extracted:

- integers must be JSON integers (no quotes, fraction or exponent) in range;
- strings must be JSON strings;
- a string map must be a JSON object whose values are strings or null.

An absent field or a JSON null gives SQL null. Field names are
case-sensitive; unknown fields are ignored. Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _typed(fv: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(is the JSON value acceptable for dtype, the extracted value)."""
    t = _json_type(fv)
    missing = fv.isNull() | (t == F.lit("VOID"))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = F.when(t == F.lit("BIGINT"), F.try_variant_get(fv, "$", dtype.simpleString()))
        return missing | value.isNotNull(), value
    if isinstance(dtype, T.StringType):
        value = F.when(t == F.lit("STRING"), F.variant_get(fv, "$", "string"))
        return missing | (t == F.lit("STRING")), value
    if isinstance(dtype, T.MapType) and isinstance(dtype.valueType, T.StringType):
        entries = F.try_variant_get(fv, "$", "map<string,variant>")
        strings_only = F.forall(
            F.map_values(entries),
            lambda x: F.schema_of_variant(x).isin("STRING", "VOID"),
        )
        is_object = t.startswith("OBJECT<")
        ok = missing | (is_object & strings_only)
        value = F.when(
            is_object & strings_only,
            F.transform_values(entries, lambda k, x: F.variant_get(x, "$", "string")),
        )
        return ok, value
    raise TypeError(f"no strict JSON rule for {dtype.simpleString()}")


# The parser stops after the first complete value and ignores what follows,
# so the text is parsed inside an array that ends with a marker: the result
# is that array only when the text is exactly one JSON value. The marker is a
# hash of the text, so no text can hold its own marker by intent or accident.


def parse_object(text: Column) -> Column:
    """Text to a VARIANT, null unless the text is exactly one valid JSON value
    (surrounding white space allowed; trailing text makes it invalid)."""
    marker = F.hex(F.xxhash64(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))
    single = (F.try_variant_get(wrapped, "$[1]", "string") == marker) & F.variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(single, F.variant_get(wrapped, "$[0]", "variant"))


def strict_fields(v: Column, schema: T.StructType) -> tuple[Column, list[Column]]:
    """Check and extract the declared fields of a parsed JSON value.

    Returns ``(ok, values)``: ``ok`` is a non-null boolean that is true when
    ``v`` is a JSON object whose present declared fields all have their
    declared JSON types; ``values`` are the extracted columns, named as the
    schema's fields and null wherever ``ok`` is false.
    """
    ok = _is_object(v)
    values = []
    for name, f_ok, f_val in _field_checks(v, schema):
        ok = ok & f_ok
        values.append((name, f_val))
    ok = F.coalesce(ok, F.lit(False))
    return ok, [F.when(ok, val).alias(name) for name, val in values]


# Casting to a struct succeeds only for a JSON object (its fields are matched
# by name and may be absent); it is far cheaper than describing the whole
# value's type.
_ANY_OBJECT = "struct<>"


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", _ANY_OBJECT).isNotNull()


def _field_checks(v: Column, schema: T.StructType) -> list[tuple[str, Column, Column]]:
    checks = []
    for f in schema.fields:
        fv = F.variant_get(v, _path(f.name), "variant")
        f_ok, f_val = _typed(fv, f.dataType)
        checks.append((f.name, f_ok, f_val))
    return checks


def first_failure(v: Column, schema: T.StructType) -> Column:
    """Why a parsed payload is rejected, or null when it is well formed.

    ``not_json`` (not valid JSON, including blank text), ``not_object`` (valid
    JSON of another kind), else ``bad_<field>`` for the first declared field
    whose value has the wrong JSON type or is out of range.
    """
    reason = F.when(v.isNull(), F.lit("not_json")).when(~_is_object(v), F.lit("not_object"))
    for name, f_ok, _ in _field_checks(v, schema):
        reason = reason.when(~F.coalesce(f_ok, F.lit(False)), F.lit(f"bad_{name}"))
    return reason


def to_json_text(cols: list[str], ignore_null_fields: bool = True) -> Column:
    """One JSON object per row; null fields are left out unless asked for."""
    opts = {"ignoreNullFields": "true" if ignore_null_fields else "false"}
    return F.to_json(F.struct(*[F.col(c) for c in cols]), opts)
