"""JSON parsing that accepts exactly one well-formed value.

``from_json`` returns partial results for malformed documents and allows single quotes, and both it
and ``parse_json`` ignore trailing content. To detect that, the input is parsed as the first
element of an array followed by an end marker, so trailing content displaces the marker. The marker
is a hash of the input, so the input cannot contain it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    json_object_keys,
    lit,
    md5,
    octet_length,
    transform_values,
    when,
)

from epiloom.functions.parsing import quoted

# A variant is limited to 128 MiB and can be a few times its JSON size. Longer inputs use a streaming parser.
LONGEST_VARIANT_TEXT = 16 * 2**20

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STARTS_OBJECT = r"^[ \t\r\n]*\{"


def parse_json_as(name: str, data_type: str) -> Column:
    """Parse a JSON string column as ``data_type``. The input must fit in a variant.

    Returns null if the JSON is malformed or its top-level value does not match the type. Nested
    values with a type mismatch are set to null individually.
    """
    parsed_sql = f"""try_parse_json(concat('[', {quoted(name)}, ',"', marker, '"]'))"""
    value_sql = (
        "CASE WHEN try_variant_get(pair, '$[1]', 'string') = marker AND try_variant_get(pair, '$[2]') IS NULL "
        f"THEN try_variant_get(pair, '$[0]', '{data_type}') END"
    )
    return expr(
        f"transform(array(md5({quoted(name)})), marker -> transform(array({parsed_sql}), pair -> {value_sql})[0])[0]"
    )


def parse_json_object_map(name: str, value_type: str) -> Column:
    """Parse a JSON object of any size as a map from keys to ``value_type``; non-object values become null.

    Large inputs are validated and split into entries by a streaming parser. Each value is then parsed
    as a separate variant, falling back to strings if any value exceeds the variant size limit.
    """

    def parse_string_value(_: Column, text: Column) -> Column:
        return when(text.rlike(_STARTS_OBJECT), from_json(text, value_type))

    parsed_map = coalesce(
        transform_values(
            from_json(name, "map<string, variant>"),
            lambda _, value: value.try_cast(value_type),
        ),
        transform_values(from_json(name, "map<string, string>"), parse_string_value),
    )
    is_object = col(name).rlike(_STARTS_OBJECT) & _parses_to_end_marker(name)
    return when(is_long(name), when(is_object, parsed_map)).otherwise(
        parse_json_as(name, f"map<string, {value_type}>")
    )


def is_valid_json(name: str) -> Column:
    """Check whether a string column contains exactly one well-formed JSON value of any type and size."""
    return when(is_long(name), _parses_to_end_marker(name)).otherwise(
        parse_json_as(name, "variant").isNotNull()
    )


def is_long(name: str) -> Column:
    """Check whether a string column is too large to parse as a single variant."""
    return coalesce(octet_length(name) > LONGEST_VARIANT_TEXT, lit(False))


def _parses_to_end_marker(name: str) -> Column:
    """Check that a strict parser finds only the end marker after skipping the JSON value."""

    def reaches_marker(marker: Column) -> Column:
        wrapped_json = concat(
            lit('[{"skipped":'), name, lit('},{"marker":"'), marker, lit('"}]')
        )
        markers = from_json(wrapped_json, "array<struct<marker: string>>", _STRICT)[
            "marker"
        ]
        keys = json_object_keys(concat(lit('{"skipped":'), name, lit("}")))
        return markers.eqNullSafe(array(lit(None), marker)) & array_size(
            keys
        ).eqNullSafe(1)

    return exists(array(md5(name)), reaches_marker)


def json_type(name: str) -> Column:
    """Return the JSON type of a variant column: null, string, boolean, array, object or number."""
    return expr(
        f"decode(substring_index(schema_of_variant({quoted(name)}), '<', 1), 'VOID', 'null', "
        "'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object', 'number')"
    )
