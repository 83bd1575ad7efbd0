"""JSON codec of posts as a feed serializer publishes them.

Encoding builds the value with ``to_json``. Decoding parses each value once
into a ``VARIANT`` and checks every known field's type on it, which tells a
wrong type apart from a missing field (a plain ``from_json`` into string
columns would silently turn numbers into text).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlytics.functions.timefmt import (
    format_created_at,
    format_iso_instant,
    parse_created_at,
    parse_iso_instant,
)

# Type names that schema_of_variant reports for the accepted JSON types.
VARIANT_INTEGER = "BIGINT"
VARIANT_STRING = "STRING"
VARIANT_OBJECT_PREFIX = "OBJECT<"

# Known fields of a JSON post and the type each must have when present.
KNOWN_FIELD_TYPES = {
    "$.id": "integer",
    "$.createdAt": "string",
    "$.receivedAt": "string",
    "$.lang": "string",
    "$.text": "string",
    "$.user": "object",
    "$.user.name": "string",
    "$.user.screenName": "string",
    "$.user.followersCount": "integer",
}

# Reasons for dropping a record, in the order they are tested.
REJECT_REASONS = ("null", "empty", "malformed", "wrong_type", "no_id")


def encode_post(
    post_id: Column,
    created_at: Column,
    received_at: Column,
    lang: Column,
    text: Column,
    screen_name: Column,
    user_name: Column,
    followers_count: Column,
) -> Column:
    """JSON object of one post; null fields are left out."""
    user = F.struct(
        user_name.alias("name"),
        screen_name.alias("screenName"),
        followers_count.alias("followersCount"),
    )
    return F.to_json(
        F.struct(
            post_id.alias("id"),
            format_created_at(created_at).alias("createdAt"),
            format_iso_instant(received_at).alias("receivedAt"),
            lang.alias("lang"),
            text.alias("text"),
            user.alias("user"),
        )
    )


def _end_mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def parse_value(value: Column) -> Column:
    """The record value as the first element of a ``VARIANT`` array; null when it is not valid JSON.

    The parser stops after one JSON value and ignores what follows. So the
    value is parsed inside an array that a mark of its own hash closes: only
    if the value is one complete JSON value is the mark the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), _end_mark(value), F.lit('"]')))


def is_complete(value: Column, parsed: Column) -> Column:
    """Whether nothing but white space follows the first JSON value; null when it did not parse."""
    return F.try_variant_get(parsed, "$[1]", "string") == _end_mark(value)


def _field(parsed: Column, path: str) -> Column:
    return F.variant_get(parsed, _in_array(path), "variant")


def _in_array(path: str) -> str:
    return path.replace("$", "$[0]", 1)


def field_types(parsed: Column) -> dict[str, Column]:
    """JSON type name of every known field of a parsed value, by path.

    A name is null when the field is missing and ``VOID`` when it is JSON
    null. Callers put these in columns of their own, so that each is
    extracted from the variant once per record and the checks below only
    compare short strings.
    """
    return {path: F.schema_of_variant(_field(parsed, path)) for path in KNOWN_FIELD_TYPES}


# A JSON text whose first non-blank character opens an object.
_OBJECT_TEXT = r"^[ \t\r\n]*\{"


def _type_is_wrong(type_name: Column, kind: str) -> Column:
    if kind == "integer":
        ok = type_name == VARIANT_INTEGER
    elif kind == "string":
        ok = type_name == VARIANT_STRING
    else:
        ok = type_name.startswith(VARIANT_OBJECT_PREFIX)
    return type_name.isNotNull() & (type_name != "VOID") & ~ok


def reject_reason(value: Column, complete: Column, types: dict[str, Column]) -> Column:
    """Why a record value fails decoding, or null when it is kept.

    ``complete`` is a column holding ``is_complete`` and ``types`` maps each known path
    to a column holding its type name (see ``field_types``).
    """
    wrong_type = None
    for path, kind in KNOWN_FIELD_TYPES.items():
        check = _type_is_wrong(types[path], kind)
        wrong_type = check if wrong_type is None else (wrong_type | check)
    id_type = types["$.id"]
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value == "", F.lit("empty"))
        .when(~F.coalesce(complete, F.lit(False)) | ~value.rlike(_OBJECT_TEXT), F.lit("malformed"))
        .when(wrong_type, F.lit("wrong_type"))
        .when(id_type.isNull() | (id_type == "VOID"), F.lit("no_id"))
    )


def decoded_post_columns(parsed: Column, fallback_received_at: Column) -> dict[str, Column]:
    """Typed post columns of a parsed value that passed ``reject_reason``.

    ``received_at`` is the value's ``receivedAt`` when readable, else
    ``fallback_received_at`` (the record's publish time). Extraction never
    fails, so the columns are safe to evaluate before the record's reason is
    checked, as the optimizer may order filters either way.
    """

    def field(path: str, kind: str = "string") -> Column:
        return F.try_variant_get(parsed, _in_array(path), kind)

    return {
        "post_id": field("$.id", "bigint"),
        "created_at": parse_created_at(field("$.createdAt")),
        "received_at": F.coalesce(parse_iso_instant(field("$.receivedAt")), fallback_received_at),
        "lang": field("$.lang"),
        "text": field("$.text"),
        "screen_name": field("$.user.screenName"),
        "user_name": field("$.user.name"),
        "followers_count": field("$.user.followersCount", "bigint"),
    }
