"""Wire format serialization and parsing: one UTF-8 JSON object per message, keyed by record id.

Parsing is permissive per field but strict about JSON syntax. Field names are case-sensitive. A
missing, null or mistyped field parses as null without affecting other fields; string fields
accept any value as text. Timestamps are ISO-8601 (UTC unless they include an offset) or integer
epoch seconds. A payload that is not exactly one JSON object parses as a null record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import (
    ColumnLike,
    any_of,
    as_column,
    with_columns_evaluated_once,
    present,
)
from milepost.topics import Field, Topic

_FRACTION = "[.SSSSSSSSS][,SSSSSSSSS]"
_TIME = f"HH:mm[:ss{_FRACTION}][XXX][X]"
# Matches the extended format (with a T or space separator) and the basic format.
_ISO_8601 = f"[yyyy-MM-dd['T'{_TIME}][ {_TIME}]][yyyyMMdd'T'HHmm[ss{_FRACTION}][X]]"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    "timestampFormat": _ISO_8601,
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": "_flawed",
}

RECORD_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:milepost:record")


def with_parsed_json(
    df: DataFrame, output_col: str, text: ColumnLike, data_type: str
) -> DataFrame:
    """Parse a JSON string into a struct or map column; null unless it is exactly one JSON object."""
    return with_columns_evaluated_once(
        df.withColumn(output_col, _parse_with_envelope(text, data_type)),
        {output_col: _unwrap_envelope(output_col)},
    )


def with_parsed_record(messages: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Parse the given fields from each message value into a ``record`` struct, using their wire names."""
    return with_parsed_json(messages, "record", "msg_value", _build_struct_ddl(fields))


def with_topic_records(
    messages: DataFrame, fields_by_topic: Mapping[Topic, Iterable[Field]]
) -> DataFrame:
    """Parse messages from multiple topics using a per-topic schema.

    Adds one struct column per topic, named after ``topic.kind`` and null for other topics' rows,
    plus a ``has_wrong_type`` flag for JSON objects with a field type mismatch.
    """
    envelopes = {
        topic.kind: F.when(
            F.col("topic") == topic.name,
            _parse_with_envelope("msg_value", _build_struct_ddl(fields)),
        )
        for topic, fields in fields_by_topic.items()
    }
    has_wrong_type = any_of(
        *(present(_unwrap_envelope(kind), f"{kind}._flawed") for kind in envelopes)
    )
    records = {kind: _unwrap_envelope(kind) for kind in envelopes}
    return with_columns_evaluated_once(messages, envelopes).withColumns(
        {**records, "has_wrong_type": has_wrong_type}
    )


def _build_struct_ddl(fields: Iterable[Field]) -> str:
    fields_ddl = ", ".join(f"`{field.wire}` {field.type}" for field in fields)
    return f"struct<{fields_ddl}>"


def _parse_with_envelope(text: ColumnLike, data_type: str) -> Column:
    """Parse JSON wrapped in an envelope object that ends with a sentinel field.

    ``from_json`` stops after the first value and ignores trailing content. Inside the envelope, trailing
    content only parses if it starts with a comma; inside a single-element array, only if it starts with
    a bracket. Input that passes both checks therefore has no trailing content.
    """
    text = as_column(text).cast("string")
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    envelope = F.when(
        is_single_value, F.concat(F.lit('{"_content":'), text, F.lit(',"_whole":true}'))
    )
    return F.from_json(
        envelope, f"_content {data_type}, _whole boolean, _flawed string", _JSON_OPTIONS
    )


def _unwrap_envelope(envelope_col: str) -> Column:
    return F.when(F.col(f"{envelope_col}._whole"), F.col(f"{envelope_col}._content"))


def record_columns(fields: Iterable[Field]) -> list[Column]:
    """Return the fields of ``record``, aliased to their data lake column names."""
    return [F.col(f"record.{field.wire}").alias(field.column) for field in fields]


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    first_char = F.left(F.coalesce(F.to_json(value), F.lit("null")), F.lit(1))
    # Only objects can be cast to a struct, and the cast is much cheaper than serializing them.
    return (
        F.when(present(value.try_cast("struct<>")), "object")
        .when(first_char == '"', "string")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def serialize_record(values: Mapping[Field, Column]) -> Column:
    """Serialize a record as a JSON object, omitting null fields."""
    record = F.struct(*(value.alias(field.wire) for field, value in values.items()))
    return F.to_json(record, {"ignoreNullFields": "true"})


def name_based_uuid(name: Column) -> Column:
    """Generate a deterministic version 5 UUID from a name, so that task retries emit the same ids."""
    digest = F.sha1(F.concat(F.lit(RECORD_NAMESPACE.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("5"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
