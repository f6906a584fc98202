"""JSON record and envelope handling, as column expressions.

Records are read by name against a fixed schema, so a snapshot never needs schema
inference (one pass, splittable input). Every record field is read as text first: a
missing key gives null and a non-string value gives its JSON text; coordinates are then
cast, so a JSON number or a numeric string both become a double.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import COORDINATES, RECORD_FIELDS, RECORD_STRING_FIELDS

CORRUPT = "_corrupt_record"
RECORD_TEXT_SCHEMA = ", ".join(f"`{f}` string" for f in RECORD_FIELDS) + f", `{CORRUPT}` string"
JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_value(text: Column | str) -> Column:
    """The text as a variant if it is exactly one JSON value, else null.

    The parser alone would accept any text after the value. So the value is read as the first
    of two array elements. The second is a hash of the text, which the text can't hold itself.
    """
    mark = F.xxhash64(_c(text))
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, F.lit(1)), "$", "bigint") == mark)
    return F.when(whole, F.get(both, F.lit(0)))


def parse_record(text: Column | str) -> Column:
    """Struct of the sixteen record fields as text, plus the corrupt-record marker."""
    return F.from_json(_c(text), RECORD_TEXT_SCHEMA, JSON_OPTIONS)


def record_is_valid(parsed: Column, text: Column | str) -> Column:
    """A record is valid if it is a JSON object holding a non-null ``id``."""
    return (
        _c(text).isNotNull()
        & parsed.isNotNull()
        & parsed.getField(CORRUPT).isNull()
        & parsed.getField("id").isNotNull()
        & json_value(text).isNotNull()
    )


def invalid_reason(text: Column | str) -> Column:
    """Why a record cannot be promoted: 'not_json', 'not_object' or 'missing_id'."""
    v = json_value(text)
    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
        .otherwise(F.lit("missing_id"))
    )


def record_columns(parsed: Column, valid: Column, trim: bool) -> list[Column]:
    """The typed record fields in ``RECORD_FIELDS`` order; null unless ``valid``.

    With ``trim`` string fields lose leading and trailing U+0020 and an empty country
    becomes null, as the silver job stores them.
    """
    out = []
    for f in RECORD_FIELDS:
        v = parsed.getField(f)
        if f in COORDINATES:
            v = v.try_cast("double")
        elif trim:
            v = F.trim(v)
            if f == "country":
                v = F.when(v != "", v)
        out.append(F.when(valid, v).alias(f))
    return out


def all_fields(text: Column | str) -> Column:
    """Every top-level key of a JSON object with its value as text, read as the record fields are."""
    return F.from_json(_c(text), "map<string,string>", {"allowSingleQuotes": "false"})


def new_field_column(key: str, taken: list[str]) -> str:
    """The column that holds the values of ``key``.

    It is the key itself, unless that isn't a plain lower-case name or is a name in ``taken``. A checksum then tells it
    apart, so that a key has the same column in every batch.
    """
    if re.fullmatch("[a-z_][a-z0-9_]*", key) and key not in taken:
        return key
    return f"{re.sub('[^a-z0-9_]', '_', key.lower())}_{zlib.crc32(key.encode()):08x}"


def page_elements(body: Column | str) -> Column:
    """A page body as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(json_value(body), "$", "array<variant>")


def page_is_end(body: Column | str) -> Column:
    """True when a page body marks the end of paging: ``[]``, empty, or JSON null."""
    b = _c(body)
    stripped = F.regexp_replace(b, r"^[ \t\n\r]+|[ \t\n\r]+\z", "")
    v = json_value(b)
    return (
        b.isNull()
        | (stripped == "")
        | F.coalesce(F.is_variant_null(v), F.lit(False))
        | F.coalesce(F.size(page_elements(b)) == 0, F.lit(False))
    )


__all__ = [
    "CORRUPT", "RECORD_TEXT_SCHEMA", "parse_record", "record_is_valid", "invalid_reason",
    "record_columns", "page_elements", "page_is_end", "json_value", "RECORD_STRING_FIELDS",
]


def to_json_records(df, alias: str = "record"):
    """Each row as one JSON object text, keeping null fields as JSON null."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias(alias))
