"""Strict JSON inspection and lossless JSON encoding using built-in expressions.

Spark's JSON parsers are too lenient to validate device payloads: ``from_json`` coerces types and
reformats numbers, variants reject duplicate keys, and both ignore trailing text. Only the top level
of a payload matters here, so it is matched against the JSON grammar with regular expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    concat,
    decode,
    encode,
    exists,
    flatten,
    get_json_object,
    is_valid_utf8,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from gaugeway.functions.binding import let
from gaugeway.functions.numbers import is_finite

# RFC 8259 tokens.
WHITESPACE = r"[ \t\n\r]*"
UNESCAPED = r'[^"\\\x00-\x1f]*'
STRING_CONTENT = rf'{UNESCAPED}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){UNESCAPED})*+'
STRING = rf'"{STRING_CONTENT}"'
NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
COLON = rf"{WHITESPACE}:{WHITESPACE}"
LEAF = rf"(?:{STRING}|{NUMBER}|true|false|null|\{{{WHITESPACE}\}}|\[{WHITESPACE}\])"

# Well-formed UTF-8 sequences per RFC 3629, with each byte represented by one character.
UTF8_SEQUENCE = (
    r"[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]"
    r"|(?:\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f])[\x80-\xbf]"
    r"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf]{2}"
)
_NEXT_INVALID_BYTE = rf"\G((?:{UTF8_SEQUENCE})*+)[\x80-\xff]"

_HIGH_SURROGATE = r"u[dD][89abAB].."
_LOW_SURROGATE = r"u[dD][c-fC-F].."
_NEXT_LONE_SURROGATE = rf"\G((?:[^\\]+|\\{_HIGH_SURROGATE}\\{_LOW_SURROGATE}|\\(?!{_HIGH_SURROGATE}|{_LOW_SURROGATE}).)*+)\\u...."


def listed(item: str) -> str:
    """Build a regex for a container's contents: zero or more comma-separated ``item`` matches."""
    return (
        rf"{WHITESPACE}+(?:{item}{WHITESPACE}(?:,{WHITESPACE}+(?![\]}}])|(?=[\]}}])))*+"
    )


_LEAF_MEMBERS = listed(f"{STRING}{COLON}{LEAF}")
FLAT_CONTAINER = rf"(?:\{{{_LEAF_MEMBERS}\}}|\[{listed(LEAF)}\])"

# The container grammar without the bracket-matching rule: comma-separated leaves, each preceded by
# any number of opening brackets and followed by any number of closing brackets.
_KEY = f"{STRING}{COLON}"
_BRACKETED_LEAF = rf"(?:\[{WHITESPACE}+(?!\])|\{{{WHITESPACE}{_KEY})*+{LEAF}{WHITESPACE}(?:[\]}}]{WHITESPACE})*+"
_LEAF_SEQUENCE = (
    rf"\A(?=[\[{{]){_BRACKETED_LEAF}(?:,{WHITESPACE}(?:{_KEY})?+{_BRACKETED_LEAF})*+\z"
)
# A delimiter (bracket or comma) and the text up to the next delimiter.
_SEGMENT = rf'[\[\]{{}},](?:{STRING}|[^"\[\]{{}},]+)*+'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD.

    This differs from ``make_valid_utf8``, which replaces a truncated multi-byte sequence as a whole.
    """
    text = payload.cast("string")
    repaired_latin1 = regexp_replace(
        decode(payload, "ISO-8859-1"), _NEXT_INVALID_BYTE, "$1\xef\xbf\xbd"
    )
    repaired_text = encode(repaired_latin1, "ISO-8859-1").cast("string")
    return when(is_valid_utf8(text), text).otherwise(repaired_text)


def extract_top_level(text: Column) -> Column:
    """Return ``text`` with surrounding whitespace trimmed and nested objects and arrays emptied.

    Returns null unless ``text`` is exactly one well-formed JSON value. Nesting depth is unlimited,
    and deep nesting is not expensive.
    """

    def collapse_nested(trimmed: Column) -> Column:
        segments = regexp_extract_all(trimmed, lit(_SEGMENT), 0)
        collapsed = let(flatten(transform(segments, _parse_brackets)), _top_level_text)
        is_flat = trimmed.rlike(rf"\A(?:{FLAT_CONTAINER}|{LEAF})\z")
        return when(is_flat, trimmed).when(trimmed.rlike(_LEAF_SEQUENCE), collapsed)

    return let(trim(text, lit(" \t\n\r")), collapse_nested)


def _parse_brackets(piece: Column) -> Column:
    """Parse a ``_SEGMENT`` into bracket structs holding the text to emit at depths 1 and 2.

    A comma is treated as closing and reopening an object if a key follows, or an array otherwise.
    Bracket matching then also verifies that the comma is in the right type of container.
    """

    def make_bracket(
        is_opening: bool, is_object: Column, top_text: Column, nested_text: Column
    ) -> Column:
        fields = {
            "opens": lit(is_opening),
            "keyed": is_object,
            "top": top_text,
            "below": nested_text,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    delimiter = piece.substr(1, 1)
    empty = lit("")
    has_key = piece.rlike(rf"\A,{WHITESPACE}{_KEY}")
    comma_brackets = [
        make_bracket(False, has_key, empty, empty),
        make_bracket(True, has_key, piece, empty),
    ]
    return (
        when(delimiter == ",", array(comma_brackets))
        .when(
            delimiter.isin("{", "["),
            array(make_bracket(True, delimiter == "{", piece, delimiter)),
        )
        .otherwise(array(make_bracket(False, delimiter == "}", piece, piece)))
    )


def _top_level_text(brackets: Column) -> Column:
    """Return the top-level text if all ``brackets`` match, otherwise null.

    A bracket's depth is derived from its position and its rank among the opening or the closing
    brackets. When sorted by depth, the n-th opening bracket pairs with the n-th closing bracket.
    """
    indexed = transform(
        brackets, lambda bracket, index: struct(index.alias("at"), bracket.alias("own"))
    )

    def sort_by_depth(is_opening: bool) -> Column:
        def with_depth(entry: Column, rank: Column) -> Column:
            depth = 2 * rank - entry.at + 1 if is_opening else entry.at - 2 * rank
            return struct(
                depth.alias("depth"), entry.at.alias("at"), entry.own.alias("own")
            )

        same_direction = F.filter(indexed, lambda entry: entry.own.opens == is_opening)
        return sort_array(transform(same_direction, with_depth))

    def to_fragment(entry: Column) -> Column:
        text = when(entry.depth == 1, entry.own.top).when(
            entry.depth == 2, entry.own.below
        )
        return struct(entry.at.alias("at"), text.alias("text"))

    def join_fragments(sorted_brackets: Column) -> Column:
        opening = sorted_brackets[0]
        closing = sorted_brackets[1]
        is_balanced = (opening["own"]["keyed"] == closing["own"]["keyed"]) & (
            array_min(closing["depth"]) > 0
        )
        fragments = sort_array(transform(concat(opening, closing), to_fragment))["text"]
        return when(is_balanced, array_join(fragments, ""))

    return let(array(sort_by_depth(True), sort_by_depth(False)), join_fragments)


def json_members(flat_object: Column) -> Column:
    """Parse the members of an ``extract_top_level`` object, preserving order and duplicate keys.

    Each is a struct of ``name``, ``type`` (string, number, boolean, null, object or array) and
    ``text``, which is the unescaped content of a string or the raw token of any other value.
    """

    def parse_member(key: Column, token: Column) -> Column:
        content = unescape_string(substring(token, 2, length(token) - 2))
        text = when(token.startswith('"'), content).otherwise(token)
        json_type = _infer_json_type(token.substr(1, 1))
        return struct(
            unescape_string(key).alias("name"),
            json_type.alias("type"),
            text.alias("text"),
        )

    pattern = lit(rf'"({STRING_CONTENT})"{COLON}({LEAF})')
    keys, tokens = (regexp_extract_all(flat_object, pattern, group) for group in (1, 2))
    return zip_with(keys, tokens, parse_member)


def member_prefixes(flat_json: Column) -> Column:
    """Return each member of an ``extract_top_level`` result up to its value's first character.

    These prefixes are cheap to extract and shared by many payloads, making them a good grouping key.
    """
    return regexp_extract_all(
        flat_json,
        lit(
            rf"\G[{{,]{WHITESPACE}(?=({STRING}{COLON}\S)){STRING}{COLON}{LEAF}{WHITESPACE}"
        ),
        1,
    )


def name_and_type(head: Column) -> Column:
    """Parse the ``name`` and JSON ``type`` from one element of ``member_prefixes``."""
    name = unescape_string(regexp_extract(head, rf'"({STRING_CONTENT})"', 1))
    return struct(
        name.alias("name"), _infer_json_type(head.substr(-1, 1)).alias("type")
    )


def _infer_json_type(first_char: Column) -> Column:
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def unescape_string(content: Column) -> Column:
    """Unescape well-formed ``STRING_CONTENT``, replacing lone surrogates with U+FFFD."""
    sanitized = regexp_replace(content, _NEXT_LONE_SURROGATE, r"$1\\ufffd")
    unescaped = get_json_object(concat(lit('"'), sanitized, lit('"')), "$")
    return when(content.contains("\\"), unescaped).otherwise(content)


def with_sorted_keys(value: Column, data_type: DataType) -> Column:
    """Recursively sort the struct fields and map keys in ``value``."""
    if isinstance(data_type, StructType):
        fields = sorted(data_type.fields, key=lambda field: field.name)
        members = [
            with_sorted_keys(value[f.name], f.dataType).alias(f.name) for f in fields
        ]
        return when(value.isNotNull(), struct(*members))
    if isinstance(data_type, MapType):
        keys = sort_array(map_keys(value))
        items = transform(
            keys, lambda key: with_sorted_keys(value[key], data_type.valueType)
        )
        return map_from_arrays(keys, items)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: with_sorted_keys(item, data_type.elementType)
        )
    return value


def contains_non_finite(value: Column, data_type: DataType) -> Column:
    """Recursively check ``value`` for NaN or infinity, which JSON cannot represent."""
    found = lit(False)
    if isinstance(data_type, StructType):
        found = reduce(
            or_,
            (contains_non_finite(value[f.name], f.dataType) for f in data_type),
            found,
        )
    elif isinstance(data_type, MapType):
        found = contains_non_finite(map_values(value), ArrayType(data_type.valueType))
    elif isinstance(data_type, ArrayType):
        found = exists(
            value, lambda item: contains_non_finite(item, data_type.elementType)
        )
    elif isinstance(data_type, (FloatType, DoubleType)):
        found = ~is_finite(value)
    return found.eqNullSafe(True)
