"""Parse and serialize JSON events using `from_json` and `to_json`.

`from_json` alone is too permissive for ingestion: it ignores trailing content after the first value,
reformats numbers and does not record whether they were quoted. To avoid this, every string and unquoted
literal is first rewritten to a *token*, the JSON string `<literal>:<string content>`, and a sentinel
element is appended after the body. Spark's parser still validates the syntax and unescapes strings:

    {"a": 1e3, "b": "x"}   is parsed as   [{":a": "1e3:", ":b": ":x"}, {"end": ""}]

Nulls are preserved, and nested objects and arrays are returned as JSON text. An escaped unpaired
surrogate cannot be represented in UTF-8 and is decoded as `?`.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstitch.events import COST, TEXT, TIME, Field, EventType
from adstitch.functions.values import is_finite, concat_matching_names, null_if_default

# JSON number grammar from RFC 8259.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# To avoid rescanning, unterminated strings match to the end of input and matches never start mid-number.
_STRING_PATTERN = r'"(?s)(?>([^"\\]*(?:\\.[^"\\]*)*+))(?:"|\\?\z)'
# A literal followed by a colon stays unquoted so the parser rejects it as an invalid key.
_LITERAL_PATTERN = rf"(?<![0-9])({_NUMBER_PATTERN}|true|false)(?![ \t\r\n]*+:)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_BIGINT_DIGITS = 19


def parse_wrapped_body(body: Column) -> Column:
    """Parse the body with a sentinel appended. Assign the result to a column before passing it to `members`."""
    tokens = F.regexp_replace(body, f"{_STRING_PATTERN}|{_LITERAL_PATTERN}", '"$2:$1"')
    wrapped = F.concat(F.lit("["), tokens, F.lit(',{"end":""}]'))
    return F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)


def members(wrapped: Column) -> Column:
    """Return the JSON object's member `names` and `values` as token arrays, in reverse order.

    Return null unless the body is exactly one strictly valid JSON object.
    """
    body = F.get(wrapped, 0)
    sentinel = F.get(wrapped, 1)
    return F.when(
        body.isNotNull() & F.map_contains_key(sentinel, "end"),
        F.struct(
            F.reverse(F.map_keys(body)).alias("names"),
            F.reverse(F.map_values(body)).alias("values"),
        ),
    )


def name_token(name: str) -> Column:
    return F.lit(f":{name}")


def get_last_value(body: Column, name: Column) -> Column:
    """Return the value token for the last occurrence of `name` from a `members` struct; null if missing or null."""
    return F.get(
        body["values"], (F.array_position(body["names"], name) - 1).cast("int")
    )


def has_only_fields(body: Column, fields: Iterable[Field]) -> Column:
    allowed_names = F.array(*[name_token(field.json_name) for field in fields])
    return F.size(F.array_except(body["names"], allowed_names)) == 0


def token_type(token: Column) -> Column:
    first_char = F.left(token, F.lit(1))
    return (
        F.when(token.isNull(), "null")
        .when(first_char == ":", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def token_text(token: Column) -> Column:
    """Return a string's content or a literal's original text, or null for any other token."""
    return F.when(token.startswith(":"), F.substr(token, F.lit(2))).when(
        token.endswith(":"), F.substring_index(token, ":", 1)
    )


def parse_field_value(text: Column, field: Field) -> Column:
    """Parse `text` as the field's type, returning null if it is invalid or out of range."""
    if field.type == TEXT:
        return text
    return _parse_cost(text) if field.type == COST else _parse_time(text)


def _is_number(text: Column) -> Column:
    return text.rlike(rf"\A{_NUMBER_PATTERN}\z")


def _parse_cost(text: Column) -> Column:
    value = text.try_cast(COST)
    return F.when(
        text.isin(*_NON_FINITE) | (_is_number(text) & is_finite(value)), value
    )


def _parse_time(text: Column) -> Column:
    # The lambda excludes this rare case from codegen; otherwise the generated code is too large to JIT-compile.
    fallback = F.transform(F.array(text), _parse_whole_number)[0]
    return F.when(text.rlike(r"\A[1-9][0-9]*+\z"), text.try_cast(TIME)).when(
        _is_number(text), fallback
    )


def _parse_whole_number(text: Column) -> Column:
    """Parse a number such as `1.50e3` as a bigint, returning null unless it is a non-negative integer.

    Shift the decimal point with string operations, since casting to double or decimal would lose precision.
    """
    integer, fraction, exponent = (
        F.regexp_extract(text, r"([0-9]+)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    digits = F.regexp_replace(F.concat(integer, fraction), "(?<!0)0++$", "")
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast(TIME)
    trailing_zeros = power + F.length(integer) - F.length(digits)
    return F.when(digits == "", 0).when(
        ~text.startswith("-") & trailing_zeros.between(0, _BIGINT_DIGITS),
        F.concat(digits, F.repeat(F.lit("0"), trailing_zeros.try_cast("int"))).try_cast(
            TIME
        ),
    )


def build_event_body(event_type: EventType) -> Column:
    """Serialize an event as a JSON request body, omitting default values and quoting the timestamp."""
    values = [
        null_if_default(field)
        .cast(TEXT if field.type == TIME else field.type)
        .alias(field.json_name)
        for field in event_type.fields
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "true"})


def event_member_names(event_type: EventType) -> Column:
    """Return the JSON keys that `build_event_body` writes, as a comma-separated string."""
    return concat_matching_names(
        (field.json_name, null_if_default(field).isNotNull())
        for field in event_type.fields
    )


def to_json_line(record: Column) -> Column:
    """Serialize a struct as single-line JSON, escaping Unicode line separators that some readers split on."""
    line = F.to_json(record)
    for separator in "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}":
        line = F.replace(line, F.lit(separator), F.lit(f"\\u{ord(separator):04x}"))
    return line
