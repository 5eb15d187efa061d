"""Column expressions that validate and decode JSON transaction payloads.

A payload is accepted when it is valid UTF-8 holding one JSON object whose distinct
keys are exactly the 30 field names (case and characters exact after unescaping;
a repeated key keeps its last value) and whose values are all finite JSON numbers.
The first failing rule gives the reject reason:

* ``not_json``: NULL, invalid UTF-8, unparseable, or not an object;
* ``bad_keys``: the key set differs from the 30 names;
* ``bad_value``: a value is a string, NULL, boolean, NaN or Infinity.

Request bodies are looser: numbers may arrive as strings in JSON number syntax and
extra keys are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.columns import INF
from fraudlens.schema import FIELDS, TX_SCHEMA

_SORTED_FIELDS = sorted(FIELDS)

# JSON number syntax (RFC 8259), used for numbers sent as strings.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Bare NaN / Infinity tokens after a key: not strict JSON, but a producer's float
# encoder emits them. They are swapped for 0 only to read the key set; values are
# read from the original text.
_NON_FINITE_TOKEN = r"(:\s*)[-+]?(NaN|Infinity)"

_STRING_FIELDS = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def payload_text(value: Column) -> Column:
    """Bytes as text; NULL when the bytes are NULL or not valid UTF-8."""
    text = value.cast("string")
    return F.when(value.isNotNull() & F.is_valid_utf8(text), text)


def object_keys(text: Column) -> Column:
    """Keys of a JSON object (repeats kept), NULL when ``text`` is not one object.

    The JSON functions stop at the end of the first object and let single quotes pass.
    So the text must also be one element of an array, and parse with those forbidden.
    """

    def keys(plain: Column) -> Column:
        alone = F.json_array_length(F.concat(F.lit("["), plain, F.lit(",0]"))) == 2
        strict = F.from_json(plain, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
        return F.when(alone & strict, F.json_object_keys(plain))

    return _once(F.regexp_replace(text, _NON_FINITE_TOKEN, "$1 0"), keys)


def keys_exact(keys: Column) -> Column:
    """True when the distinct keys are exactly the 30 field names."""
    expected = F.array(*[F.lit(k) for k in _SORTED_FIELDS])
    return F.coalesce(F.array_sort(F.array_distinct(keys)) == expected, F.lit(False))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def decoded_fields(text: Column) -> Column:
    """The 30 fields of a payload as finite doubles; NULL where a value is not a
    finite JSON number (or the key is absent)."""
    return _once(
        F.from_json(text, TX_SCHEMA), lambda parsed: F.struct(*[_finite(parsed[f]).alias(f) for f in FIELDS])
    )


def parse_payload(value: Column) -> Column:
    """A struct with ``text``, ``is_object``, ``keys_ok``, ``fields`` and ``reason``."""
    read = F.struct(payload_text(value).alias("text"))

    def parts(row: Column) -> Column:
        keyed = F.struct(object_keys(row["text"]).alias("keys"), decoded_fields(row["text"]).alias("fields"))
        return _once(
            keyed,
            lambda found: F.struct(
                row["text"].alias("text"),
                found["keys"].isNotNull().alias("is_object"),
                (found["keys"].isNotNull() & keys_exact(found["keys"])).alias("keys_ok"),
                found["fields"].alias("fields"),
            ),
        )

    return _once(read, parts)


def reject_reason(parsed: Column) -> Column:
    """The first failing rule, or NULL for an accepted payload."""
    all_present = F.lit(True)
    for f in FIELDS:
        all_present = all_present & parsed["fields"][f].isNotNull()
    return (
        F.when(~parsed["is_object"], F.lit("not_json"))
        .when(~parsed["keys_ok"], F.lit("bad_keys"))
        .when(~all_present, F.lit("bad_value"))
    )


def request_field_values(body: Column) -> Column:
    """Each field of a request body as a finite double, accepting numbers sent as
    strings in JSON number syntax; NULL where absent or unusable."""

    def number(text: Column) -> Column:
        return _finite(F.when(text.rlike(JSON_NUMBER), text.cast("double")))

    return _once(F.from_json(body, _STRING_FIELDS), lambda raw: F.struct(*[number(raw[f]).alias(f) for f in FIELDS]))


def request_bad_fields(values: Column) -> Column:
    """Names of fields that are absent or not usable numbers, in canonical order."""
    return F.array_compact(F.array(*[F.when(values[f].isNull(), F.lit(f)) for f in FIELDS]))


def request_tx_uid(body: Column) -> Column:
    """The body's ``tx_uid`` string as given, else NULL.

    Read as JSON text, a string keeps its quotes and other values have none.
    """
    as_text = F.from_json(body, "tx_uid variant")["tx_uid"]
    return F.when(F.schema_of_variant(as_text) == "STRING", F.try_variant_get(as_text, "$", "string"))


def request_record(body: Column) -> Column:
    """A request body as ``is_object``, its field values ``v``, ``bad_fields`` and ``tx_uid``."""
    return _once(
        F.struct(object_keys(body).isNotNull().alias("is_object"), request_field_values(body).alias("v")),
        lambda read: F.struct(
            read["is_object"].alias("is_object"),
            read["v"].alias("v"),
            F.when(read["is_object"], request_bad_fields(read["v"])).alias("bad_fields"),
            request_tx_uid(body).alias("tx_uid"),
        ),
    )
