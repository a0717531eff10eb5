"""JSON helpers over Spark's VARIANT type.

Raw records keep every field, so they are parsed once into VARIANT values.  A
key that is absent and a key holding an explicit ``null`` mean different things
to the normalization rules, and only a variant tells them apart:
``variant_get(v, path, 'variant')`` is NULL for an absent key and a variant null
for an explicit one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Second element of the array that a text is parsed in.
_LAST = "end of text"


def parse(text: Column) -> Column:
    """Parse JSON text; NULL when it does not parse, or when more text follows the value.

    The parser stops after the first value, so the text is read as the first
    of two array elements: anything after it breaks or lengthens the array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == _LAST) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as a variant; NULL when the key is absent."""
    return F.try_variant_get(v, _path(key), "variant")


def has_key(v: Column, key: str) -> Column:
    """True when the object has the key, whatever its value (explicit null included)."""
    return F.coalesce(field(v, key).isNotNull(), F.lit(False))


def is_null(value: Column) -> Column:
    """True for a JSON null (not for a missing value)."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def as_object(v: Column) -> Column:
    """The value as MAP<STRING, VARIANT> when it is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The value as ARRAY<VARIANT> when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def kind(value: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    scalar = F.upper(F.schema_of_variant(value))
    return (
        F.when(value.isNull(), F.lit(None))
        .when(is_null(value), F.lit("null"))
        .when(as_object(value).isNotNull(), F.lit("object"))
        .when(as_array(value).isNotNull(), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def text(value: Column) -> Column:
    """A scalar as text: strings unchanged, numbers as their digits; NULL for null or absent."""
    return F.try_variant_get(value, "$", "string")


def text_or_json(value: Column) -> Column:
    """Strings unchanged, anything else as its JSON text; NULL for null or absent."""
    return F.when(is_null(value), F.lit(None)).when(kind(value) == "string", text(value)).otherwise(F.to_json(value))


def id_text(v: Column, key: str = "id") -> Column:
    """The id as text: '' when the key is absent, NULL when it is null."""
    value = field(v, key)
    return F.when(value.isNull(), F.lit("")).when(is_null(value), F.lit(None)).otherwise(text(value))


def given_text(v: Column, key: str) -> Column:
    """A field as text: '' when absent, NULL when null, else its value as text."""
    return id_text(v, key)


INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def integer_id(v: Column, key: str = "id") -> Column:
    """The id as BIGINT when it is a JSON integer or integer text such as "123", else NULL."""
    value = field(v, key)
    as_text = text(value)
    k = kind(value)
    integral = F.upper(F.schema_of_variant(value)).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$")
    return (
        F.when((k == "number") & integral, F.try_variant_get(value, "$", "bigint"))
        .when((k == "string") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def canonical(v: Column) -> Column:
    """JSON text with sorted keys and no spacing; equal for equal parsed values."""
    return F.to_json(v)
