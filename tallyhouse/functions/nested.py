"""Extract values from JSON strings with no fixed schema and from arrays of structs.

A path is a sequence of field names and array indexes. A missing path, a JSON null or a type
mismatch returns null.

`variant` is used only to check types, never to read values: Spark 4.1 decodes variant strings with
the JVM's default charset, which corrupts accented text on Java 17 without a UTF-8 locale. Spark's
other JSON readers parse numbers with a fraction or exponent as doubles, which lose precision from
the 17th digit on. These numbers are therefore escaped as marker-prefixed strings before parsing.
"""

from __future__ import annotations

from tallyhouse.functions.sql import literal

STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'fault',"
    " 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
"""Options that make `from_json` populate the `fault` field on invalid JSON or a type mismatch."""
_NUMBER_MARKER = "\ufdd0"
"""A Unicode noncharacter, reserved for internal use by applications."""
_SAFE_TOKENS = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+'
_NUMBER_VALUE_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"
_FLOAT_SUFFIX_PATTERN = r"[.eE][+-]?+\d++\s*+(?:[,}\]]|\z)"
"""Matches a number's trailing fraction or exponent. This pre-check is cheaper than tokenizing."""
_EXPANDABLE_NUMBER_PATTERN = rf"^{_NUMBER_MARKER}-?[\d.]++(?:[eE][+-]?0*\d{{1,4}})?\z"


def _step(segment: str | int) -> str:
    if isinstance(segment, int):
        return f"[{segment}]"
    if "'" not in segment and segment not in ("", "*"):
        return f"['{segment}']"
    if "'" in segment and "." not in segment and "[" not in segment:
        return f".{segment}"
    raise ValueError(f"Spark's JSON paths cannot spell the name {segment!r}")


def _wrap_json(json: str) -> str:
    return f"""concat('[{{"value":', {json}, '}}]')"""


def is_single_value(text: str) -> str:
    """Check that a string that parses as a JSON field value has no extra fields after it."""
    return f"json_array_length(concat('[', {text}, ']')) = 1"


def valid_json(text: str) -> str:
    """Return the string if it is entirely valid JSON, else null. The readers below are laxer."""
    # Spark stops parsing after the first JSON value; wrapping it exposes trailing garbage.
    is_parseable = f"try_parse_json({_wrap_json(text)}) IS NOT NULL"
    return f"if({is_parseable} AND {is_single_value(text)}, {text}, NULL)"


def escape_floats(json: str) -> str:
    """Replace each JSON number that has a fraction or exponent with a marker-prefixed string."""
    pattern = rf"\G({_SAFE_TOKENS})({_NUMBER_VALUE_PATTERN})"
    replacement = f'$1"{_NUMBER_MARKER}$2"'
    escaped = f"regexp_replace({json}, {literal(pattern)}, {literal(replacement)})"
    return f"if({json} RLIKE {literal(_FLOAT_SUFFIX_PATTERN)}, {escaped}, {json})"


def needs_float_escaping(json: str) -> str:
    """Check whether `escape_floats` would change the JSON string, stopping at the first float."""
    pattern = rf"\A{_SAFE_TOKENS}{_NUMBER_VALUE_PATTERN}"
    return f"({json} RLIKE {literal(_FLOAT_SUFFIX_PATTERN)} AND {json} RLIKE {literal(pattern)})"


def has_escaped_floats(text: str) -> str:
    return f"contains({text}, '{_NUMBER_MARKER}')"


def unescape_json_floats(json: str) -> str:
    """Restore the escaped floats in a JSON string to their original form."""
    return f"""regexp_replace({json}, '"{_NUMBER_MARKER}([-+.0-9eE]+)"', '$1')"""


def unescape_value(text: str) -> str:
    """Unescape a string read from float-escaped JSON, formatting a number as a plain decimal.

    Exponents of five or more digits are left as is, since expanding them could exhaust memory.
    """
    return f"""CASE WHEN NOT {has_escaped_floats(text)} THEN {text}
        WHEN {text} RLIKE {literal(_EXPANDABLE_NUMBER_PATTERN)} THEN {_expand_scientific_notation(text)}
        ELSE regexp_replace({unescape_json_floats(text)}, r'^{_NUMBER_MARKER}(?=-?\\d)', '') END"""


def _expand_scientific_notation(number: str) -> str:
    """Shift the decimal point by the exponent, using string operations to avoid numeric limits."""
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.*)', 1) AS int), 0)"
    point_position = f"length(regexp_extract({number}, '[0-9]+', 0)) + {exponent}"
    digits = f"regexp_replace({number}, '[eE].*|[^0-9]', '')"
    padded = f"repeat('0', 1 - _point) || {digits} || repeat('0', _point)"
    with_decimal_point = f"overlay({padded}, '.', greatest(_point, 1) + 1, 0)"
    expanded = f"transform(array({point_position}), _point -> {with_decimal_point})"
    sign = f"if(substr({number}, 2, 1) = '-', '-', '')"
    return rf"{sign} || regexp_replace({expanded}[0], r'^0+(?=\d)|(?<=\d)0++$', '')"


def unescape_map_values(members: str) -> str:
    """Apply `unescape_value` to each value of a string map read from float-escaped JSON."""
    return f"transform_values({members}, (_, _text) -> {unescape_value('_text')})"


def _unescape_array_values(texts: str) -> str:
    return f"transform({texts}, _text -> {unescape_value('_text')})"


def _json_at(json: str, *path: str | int) -> str:
    json_path = "$[*].value" + "".join(map(_step, path))
    return f"get_json_object({_wrap_json(json)}, {literal(json_path)})"


def json_at(json: str, *path: str | int) -> str:
    """Extract the value at `path` as JSON. Strings keep their quotes, as with any wildcard path."""
    return unescape_json_floats(_json_at(escape_floats(json), *path))


def text_at(json: str, *path: str | int) -> str:
    """Extract a value as text: strings unquoted, numbers as digits, arrays and objects as JSON."""
    if isinstance(path[-1], int):
        return f"get({texts_at(json, *path[:-1])}, {path[-1]})"
    extracted = f"get_json_object({escape_floats(json)}, {literal('$' + ''.join(map(_step, path)))})"
    return f"{_unescape_array_values(f'array({extracted})')}[0]"


def texts_at(json: str, *path: str | int) -> str:
    """Extract the array at `path`, with each element formatted as in `text_at`."""
    return _unescape_array_values(
        f"from_json({_json_at(escape_floats(json), *path)}, 'array<string>')"
    )


def json_to_map(json: str) -> str:
    """Parse a JSON object into a map in source key order, with values formatted as in `text_at`."""
    return unescape_map_values(
        f"from_json({escape_floats(json)}, 'map<string, string>')"
    )


def objects_at(json: str, *path: str | int) -> str:
    """Extract the array at `path` as JSON strings, replacing non-object elements with null."""
    variants = f"from_json({_json_at(json, *path)}, 'array<variant>')"
    return _null_non_objects(texts_at(json, *path), variants)


def member_objects(json: str, members: str) -> str:
    """Return the values of `members`, the map parsed from `json`, with null for non-objects."""
    return _null_non_objects(f"map_values({members})", _member_variants(json))


def members_are_strings(json: str) -> str:
    """Check whether each field of a JSON object is a string. Only strings cast to binary."""
    is_string = "try_variant_get(shape, '$', 'binary') IS NOT NULL"
    return f"transform({_member_variants(json)}, shape -> {is_string})"


def _member_variants(json: str) -> str:
    return f"map_values(from_json({json}, 'map<string, variant>'))"


def _null_non_objects(texts: str, variants: str) -> str:
    is_object = "try_variant_get(shape, '$', 'struct<>') IS NOT NULL"
    return (
        f"zip_with({texts}, {variants}, (text, shape) -> if({is_object}, text, NULL))"
    )


def json_string(text: str) -> str:
    """Encode text as a quoted and escaped JSON string."""
    return f"btrim(to_json(array({text})), '[]')"


def json_text(value: str) -> str:
    """Serialize a struct, array or map to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def action_value(actions: str, action_type: str) -> str:
    """Return the last value for `action_type` in an array of `{action_type, value}` structs."""
    matches = (
        f"filter({actions}, action -> action.action_type = {literal(action_type)})"
    )
    return f"try_element_at({matches}, -1).value"


def status_change_time(histories: str, old: int | None, new: int) -> str:
    """Return the timestamp string of the first status change from `old` (None for any) to `new`."""
    condition = f"entry.status.new = {new}" + (
        "" if old is None else f" AND entry.status.old = {old}"
    )
    return f"get(filter({histories}, entry -> {condition}), 0).updated_at"


def extract_ids(items: str) -> str:
    """Extract the non-null IDs from an array of structs. Null input returns an empty array."""
    return f"coalesce(array_compact({items}.id), array())"
