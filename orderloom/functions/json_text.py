"""Strict parsing and lossless serialization of JSON in string columns."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    format_string,
    from_json,
    get,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    try_element_at,
    try_validate_utf8,
    unbase64,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from orderloom.functions.evaluation import let
from orderloom.schemas import ORDER_FIELDS, STRING, struct_of

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CORRUPT_RECORD_COLUMN = "_corrupt_record"

_JSON_WHITESPACE = " \t\r\n"

# Java matches an explicit character list by table lookup, which is faster than matching ranges.
_BASE64_PATTERN = rf"\A[{string.ascii_letters}{string.digits}+/]*={{0,2}}\z"

# Spark stops parsing after the first JSON value and ignores trailing content. To detect this, a
# sentinel element is appended: the input is well-formed only if the parser reaches it.
_SENTINEL_FIELD = "\x7fend"
_SENTINEL_ELEMENT = f'{{"{_SENTINEL_FIELD}":"reached"}}'

# Numbers that may lose precision as doubles: eight digits before or after the decimal point, or
# an exponent.
_PRECISION_SENSITIVE_NUMBER = (
    r"[.eE](?:(?<=\.)(?:\d{8}|(?<=\d{8}\.))|(?<=\d[eE])[-+]?\d++(?![^,}\]\s]))"
)
# Matches a bracket, a comma, or the text between two such delimiters.
_TOKEN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},]++)++|.'


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing JSON whitespace."""
    starts_with_bracket = text.startswith("{") | text.startswith("[")
    ends_with_bracket = text.endswith("}") | text.endswith("]")
    return when(starts_with_bracket & ends_with_bracket, text).otherwise(
        btrim(text, lit(_JSON_WHITESPACE))
    )


def strip_brackets(text: Column) -> Column:
    """Remove the outer brackets. Slicing bytes avoids counting the characters of long strings."""
    return substring(text.cast("binary"), 2, octet_length(text) - 2).cast("string")


def _wrap_with_sentinel(values: Column) -> Column:
    return concat(lit("["), values, lit(f",{_SENTINEL_ELEMENT}]"))


def _may_contain_quoted_object(values: Column) -> Column:
    """Return false if no JSON string in the input can start with ``{"``, under any escaping."""
    has_escaped_quote = values.contains('\\"') | values.contains("\\u0022")
    return has_escaped_quote & (values.contains('"{') | values.contains("\\u007"))


def split_values(values: Column) -> Column:
    """Split comma-separated values into an array of JSON text, or null if any is malformed."""

    def parse_array(element_type: DataType) -> Column:
        return from_json(
            _wrap_with_sentinel(values), ArrayType(element_type), STRICT_JSON_OPTIONS
        )

    def extract_values(elements: Column) -> Column:
        # Parsing unquotes strings, which may then look like objects or numbers. The few lists
        # that may contain one are reparsed as variants to disambiguate.
        only_objects = forall(
            elements, lambda x: x.startswith('{"')
        ) & ~_may_contain_quoted_object(values)
        variants = coalesce(parse_array(VariantType()), array())
        json_values = when(only_objects, elements).otherwise(
            zip_with(elements, variants, _scalar_as_json)
        )
        is_complete = try_element_at(elements, lit(-1)) == _SENTINEL_ELEMENT
        # The parser reserializes floats, so split the raw text when that could change a value.
        raw_values = when(
            values.rlike(_PRECISION_SENSITIVE_NUMBER), _split_top_level(values)
        )
        return when(
            is_complete,
            raw_values.otherwise(F.slice(json_values, 1, size(elements) - 1)),
        )

    return let(parse_array(STRING), extract_values)


def _split_top_level(list_text: Column) -> Column:
    """Split well-formed JSON values or members on top-level commas, preserving their raw text."""

    def make_state(
        depth: Column, split_positions: Column, token_count: Column
    ) -> Column:
        return struct(
            depth.alias("depth"),
            split_positions.alias("cuts"),
            token_count.alias("passed"),
        )

    def update_state(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        is_separator = (token == ",") & (state.depth == 0)
        split_positions = when(
            is_separator, concat(state.cuts, array(state.passed + 1))
        ).otherwise(state.cuts)
        return make_state(state.depth + depth_delta, split_positions, state.passed + 1)

    def split_tokens(tokens: Column) -> Column:
        def extract_segments(split_positions: Column) -> Column:
            return zip_with(
                F.slice(split_positions, 1, size(split_positions) - 1),
                F.slice(split_positions, 2, size(split_positions)),
                lambda start, end: strip_whitespace(
                    array_join(F.slice(tokens, start + 1, end - start - 1), "")
                ),
            )

        return let(
            aggregate(tokens, make_state(lit(0), lit([0]), lit(0)), update_state).cuts,
            extract_segments,
        )

    return let(
        regexp_extract_all(concat(list_text, lit(",")), lit(_TOKEN), 0), split_tokens
    )


def _scalar_as_json(text: Column, variant: Column) -> Column:
    return when(is_json_string(variant), to_json(variant)).otherwise(
        coalesce(text, lit("null"))
    )


def parse_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse ``fields`` from ``text``; return null unless it is exactly one valid JSON object."""

    def extract_single_object(parsed: Column) -> Column:
        values = parsed["values"]
        is_complete = (size(values) == 2) & get(values, 1)[_SENTINEL_FIELD].isNotNull()
        is_valid = is_complete & parsed[CORRUPT_RECORD_COLUMN].isNull()
        return when(is_valid, get(values, 0).dropFields(f"`{_SENTINEL_FIELD}`"))

    # The parser can continue past a malformed field, and only reports this on a root-level struct.
    wrapped = concat(lit('{"values":'), _wrap_with_sentinel(text), lit("}"))
    parsed = _parse_with_corrupt_record(
        wrapped, values=ArrayType(struct_of(**fields, **{_SENTINEL_FIELD: STRING}))
    )
    return when(
        strip_whitespace(text).startswith("{"), let(parsed, extract_single_object)
    )


def parse_order(text: Column) -> Column:
    """Parse the typed order fields and sequence number from a well-formed JSON object.

    A field with a type mismatch becomes null and populates the struct's ``CORRUPT_RECORD_COLUMN``.
    """
    return _parse_with_corrupt_record(text, sequence_number=STRING, **ORDER_FIELDS)


def _parse_with_corrupt_record(text: Column, **fields: DataType) -> Column:
    schema = struct_of(**fields, **{CORRUPT_RECORD_COLUMN: STRING})
    return from_json(
        text,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def object_fields(text: Column, value_type: DataType = STRING) -> Column:
    """Parse the top-level fields of a JSON object into a map."""
    return from_json(text, MapType(STRING, value_type), STRICT_JSON_OPTIONS)


def is_json_string(variant: Column) -> Column:
    """Return whether a variant holds a string."""
    return schema_of_variant(variant) == "STRING"


def is_json_number(variant: Column) -> Column:
    """Return whether a variant holds a number."""
    return substring_index(schema_of_variant(variant), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_base64(data: Column) -> Column:
    """Check for standard, padded Base64. Spark's decoder silently accepts some malformed input."""
    return (octet_length(data) % 4 == 0) & data.rlike(_BASE64_PATTERN)


def decode_payload(data: Column) -> Column:
    """Decode Base64 data to a string, or null if the Base64 or UTF-8 is invalid."""
    return when(is_base64(data), try_validate_utf8(unbase64(data).cast("string")))


def encode_payload(payload: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(payload, {"ignoreNullFields": "false"})


def _drop_or_nest_members(members: Column, keys: Column, keep_in: str | None) -> Column:
    """Drop members matching ``keys`` from an object body, or nest them under ``keep_in`` if set."""

    def has_matching_key(member: Column) -> Column:
        return arrays_overlap(json_object_keys(format_string("{%s}", member)), keys)

    def rebuild_body(parts: Column) -> Column:
        retained = F.filter(parts, lambda member: ~has_matching_key(member))
        nested = format_string(
            f'"{keep_in}":{{%s}}', array_join(F.filter(parts, has_matching_key), ",")
        )
        return concat_ws(",", retained, nested if keep_in else lit(None))

    return let(_split_top_level(members), rebuild_body)


def with_fields(
    text: Column, new_fields: Mapping[str, Column], keep_in: str | None = None
) -> Column:
    """Append ``new_fields`` to a JSON object, replacing existing fields of the same name.

    The result is a single line that preserves the original text, including unknown fields and
    number formatting. If ``keep_in`` is set, replaced fields move to a nested object of that name.
    """
    keys = lit([*new_fields, keep_in] if keep_in else list(new_fields))
    single_line_body = replace(
        replace(strip_brackets(strip_whitespace(text)), lit("\n")), lit("\r")
    )
    has_conflict = arrays_overlap(json_object_keys(text), keys)
    members = coalesce(
        when(has_conflict, _drop_or_nest_members(single_line_body, keys, keep_in)),
        single_line_body,
    )
    existing_members = let(members, lambda body: when(body.contains(":"), body))
    new_json = encode_payload(
        struct(*[value.alias(name) for name, value in new_fields.items()])
    )
    return concat(
        lit("{"), concat_ws(",", existing_members, strip_brackets(new_json)), lit("}")
    )
