"""Parse individual JSON values. Invalid values become null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

# Strings the feed uses for null. The first is a literal backslash followed by n, not a newline.
NULL_TOKENS = ("\\n", "null", "")

# Sentinel key that marks the end of the input; see ``parse_json_strict``.
_END_SENTINEL = "end-of-text:7c1e59b2f04d"

_KIND_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def as_text(value: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the string unchanged, or null if it is a null token."""
    return when(~value.isin(list(null_tokens)), value)


def as_integer(value: Column, kind: str = "bigint") -> Column:
    """Parse an integer string strictly. A plain cast would also accept ``" +7"``."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(kind))


def as_date(value: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date strictly. A plain cast would also accept a bare year."""
    return when(
        value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value.try_cast("date")
    )


def parse_json_strict(text: Column, kind: str) -> Column:
    """Parse ``text`` as type ``kind``, returning null unless it is exactly one JSON value.

    Fields that do not match ``kind`` become null individually. Spark's parser stops
    after the first value and ignores trailing content, so the text is wrapped in
    an object ending in a sentinel key that the parser must reach.
    """
    wrapped_json = concat(lit('{"values":['), text, lit(f'],"{_END_SENTINEL}":true}}'))
    schema = f"struct<values:array<{kind}>,`{_END_SENTINEL}`:boolean>"
    parsed = array(try_variant_get(try_parse_json(wrapped_json), "$", schema))
    valid = F.filter(parsed, lambda x: x[_END_SENTINEL] & (size(x["values"]) == 1))
    return get(get(valid, 0)["values"], 0)


def kind_of(text: Column) -> Column:
    """Infer the JSON type of ``text`` from its first character.

    Returns ``object``, ``array``, ``string``, ``number``, ``boolean``, ``null`` or ``missing``.
    """
    json_type = when(text.isNull(), "missing")
    for first_char, type_name in _KIND_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(text.startswith(first_char), type_name)
    return json_type.otherwise("number")
