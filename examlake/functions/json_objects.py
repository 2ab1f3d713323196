"""Strict parsing and lossless serialization of JSON objects whose schema isn't known up front.

The *text* of a member is the decoded content for a string, null for JSON null, and the JSON text for any
other value, with the digits of every number preserved. For duplicate keys, the last value is used.

Each object is parsed once into a map of strings. On its own, that would round-trip decimals through a double
and make ``1`` indistinguishable from ``"1"``. Such tokens are therefore escaped with a marker first: the number
``1.50`` becomes the string ``"<marker>1.50:"``, and the string ``"1"`` becomes ``"<marker>:1"``.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}
# Randomized so that it is very unlikely to collide with input data.
_ESCAPE_MARKER = f"~{secrets.token_hex(8)}"

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_LOSSY_NUMBER = (
    r"(?=-0|-?\d++[.eE]|-?\d{19})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
)
_AMBIGUOUS_START = r'[\[{]|(?:true|false|-?\d++)"|[-\dtruefals]*+\\'
_VALUE_END = r"(?=\s*+[,\]}])"
_SAFE_STRING = (
    rf'"(?!{_AMBIGUOUS_START}){_STRING_CONTENT}"|"{_STRING_CONTENT}"(?=\s*+:)'
)
_SAFE_NUMBER = r"(?!-0)-?\d{1,18}+(?![\d.eE])"
_NEXT_TO_ESCAPE = (
    rf'\G((?:[^"\d-]++|{_SAFE_STRING}|{_SAFE_NUMBER})*+)'
    rf'(?:({_LOSSY_NUMBER})|"({_STRING_CONTENT})"){_VALUE_END}'
)
_ESCAPED_VALUE = rf'"{_ESCAPE_MARKER}([^:]++):"|{_ESCAPE_MARKER}([^:]*+):'
_NOT_A_STRING = rf"\A(?:[\[{{]|{_ESCAPE_MARKER}[^:]|(?:true|false|-?\d++)\z)"
_TYPE_BY_FIRST_CHAR = "map('', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'n', 'null')"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)


def parse_object(text: Column | str) -> Column:
    """Parse ``text`` into a member map for the functions below, or null unless it is exactly one valid JSON object.

    Spark ignores anything after the first JSON value. The text is therefore parsed as the first
    element of an array that ends with a sentinel: trailing text makes the array malformed, and a second
    object shifts the sentinel out of position.
    """
    escaped = regexp_replace(text, _NEXT_TO_ESCAPE, f'$1"{_ESCAPE_MARKER}$2:$3"')
    wrapped = concat(
        lit(f'{{"{_ESCAPE_MARKER}":['), escaped, lit(f',{{"":"{_ESCAPE_MARKER}"}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        objects = parsed[_ESCAPE_MARKER]
        is_valid = isnull(parsed["bad"]) & (get(objects, 1)[""] == _ESCAPE_MARKER)
        return when(is_valid, _deduplicate_keys(get(objects, 0)))

    return _evaluate_once(
        from_json(
            wrapped,
            f"`{_ESCAPE_MARKER}` array<map<string,string>>, bad string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _deduplicate_keys(members: Column) -> Column:
    """Keep only the last value for each key."""
    keys = map_keys(members)
    unique_keys = array_distinct(keys)
    last_values = transform(
        unique_keys, lambda key: get_last_value_by_name(key, keys, map_values(members))
    )
    return when(
        size(unique_keys) < size(keys), map_from_arrays(unique_keys, last_values)
    ).otherwise(members)


def _unescape_value(value: Column) -> Column:
    return when(
        value.contains(_ESCAPE_MARKER), regexp_replace(value, _ESCAPED_VALUE, "$1$2")
    ).otherwise(value)


def get_member_text(members: Column, key: str) -> Column:
    """Return the member text for ``key``, or null if the key is missing."""
    return _unescape_value(members[key])


def has_member(members: Column, key: str) -> Column:
    """Return whether the object contains ``key``, even if its value is null."""
    return map_contains_key(members, key)


def is_string_member(members: Column, key: str) -> Column:
    """Return whether the value for ``key`` is a string, or null if it is null or missing."""
    return ~members[key].rlike(_NOT_A_STRING)


def extract_unknown_members(
    members: Column,
    known_keys: Sequence[str] = (),
    rename: Callable[[Column], Column] = lambda key: key,
) -> Column:
    """Serialize the members not in ``known_keys`` as a JSON object, or return null if there are none."""

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        value_json = when(value.rlike(_NOT_A_STRING), _unescape_value(value)).otherwise(
            _to_json_string(_unescape_value(value))
        )
        return concat(_to_json_string(rename(entry["key"])), lit(":"), value_json)

    unknown_entries = map_entries(
        map_filter(members, lambda key, _: ~key.isin(*known_keys))
    )
    entries_json = array_join(transform(unknown_entries, serialize_entry), ",")
    return _evaluate_once(
        entries_json, lambda text: when(text != "", concat(lit("{"), text, lit("}")))
    )


def _to_json_string(text: Column) -> Column:
    """Serialize a string or null as JSON."""
    return btrim(to_json(array(text)), lit("[]"))


def mask_json_values(text: Column | str) -> Column:
    """Blank all strings and mask all digits in the JSON text, leaving only its structure and types."""
    return regexp_replace(
        regexp_replace(text, f'"{_STRING_CONTENT}"', '""'), r"\d+", "1"
    )


def infer_member_types(masked_json: Column | str) -> Column:
    """Infer the JSON type of each object member, in order, from the output of :func:`mask_json_values`."""

    def infer_type(value: Column) -> Column:
        first_char = substring(coalesce(value, lit("null")), 1, 1)
        return coalesce(
            try_element_at(expr(_TYPE_BY_FIRST_CHAR), first_char), lit("number")
        )

    return transform(
        map_values(from_json(masked_json, "map<string,string>")), infer_type
    )


def get_last_value_by_name(
    name: Column | str, names: Column | str, values: Column | str
) -> Column:
    """Look up the value at the last occurrence of ``name`` in parallel arrays. ``name`` must be present."""
    return element_at(values, -array_position(reverse(names), name).cast("int"))
