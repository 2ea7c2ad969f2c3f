"""JSON payloads: parsing message bodies and landed lines, encoding messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from gaugeflow.rules import READING_FIELDS, READING_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(column: Column | str, schema: StructType = READING_SCHEMA) -> Column:
    """Parse JSON text into a reading struct, permissively.

    Field names match exactly. Text fields take numbers as they are written. A
    value that does not fit its field's type is null while the other fields keep
    their values; missing fields are null and extra fields are ignored. Null or
    empty text gives a null struct; malformed or cut text, top-level arrays and
    anything after the object give a struct of nulls.
    """
    text = _col(column)
    nothing = F.from_json(F.lit("{}"), schema)
    only = F.transform(F.array(sole_element(_quoted_numbers(text, schema), schema)), lambda found: F.coalesce(found, nothing))
    return F.when(text != "", only[0])


def _quoted_numbers(text: Column, schema: StructType) -> Column:
    """The JSON text with the numbers of text fields in quotes: the reader would turn a version 3.10 into 3.1."""
    names = "|".join(f"\\Q{f.name}\\E" for f in schema.fields if isinstance(f.dataType, StringType))
    number = "-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, f'("(?:{names})"\\s*:\\s*)({number})(?=\\s*[,}}])', '$1"$2"')


def sole_element(text: Column, kind: DataType) -> Column:
    """The one JSON object that ``text`` holds; null when it holds anything before or behind it.

    Spark's JSON reader stops after the first value. The text is therefore read
    as the first of two array elements: more text behind the object, a closing
    bracket included, leaves an array of another length or none.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), ArrayType(kind), {"mode": "PERMISSIVE"})
    return F.transform(F.array(elements), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def parse_readings_array(column: Column | str, schema: StructType = READING_SCHEMA) -> Column:
    """Parse one landed line the way the JSON file source reads it.

    An object becomes a one-element array and an array of objects keeps its
    elements; anything else (malformed text, scalars, arrays holding
    non-objects) is null, which the caller turns into a single all-null
    reading, and blank lines are recognised separately by ``is_blank_line``.
    """
    return F.from_json(_col(column), ArrayType(schema), {"mode": "PERMISSIVE"})


def is_blank_line(column: Column | str) -> Column:
    """True for an empty or whitespace-only line (space, tab, CR, LF): no reading."""
    return _col(column).rlike(r"^[ \t\r\n]*$")


def encode_key(column: Column | str = "device_id") -> Column:
    """Message key: the text's UTF-8 bytes, null for a null text."""
    return _col(column).cast("binary")


def encode_body(fields: tuple[str, ...] = READING_FIELDS) -> Column:
    """Message body: the reading's fields as compact UTF-8 JSON; null fields are omitted.

    NaN and infinities are written as bare tokens like other numbers, which
    ``parse_payload`` reads back as the same value.
    """
    text = F.to_json(F.struct(*[F.col(f) for f in fields]))
    return F.regexp_replace(text, '"value":"(NaN|-?Infinity)"', '"value":$1').cast("binary")
