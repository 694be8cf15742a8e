"""Strict JSON decoding and encoding. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talkgauge.functions.arrays import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Matches a JSON number that may exceed the precision or exponent range of a double.
_LONG_NUMBER_PATTERN = (
    r"(?<=[\s:,\[])(?=-?(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3}))"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_NEXT_LONG_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_PATTERN})[^"])*+)({_LONG_NUMBER_PATTERN})'


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def _wrap_with_sentinels(text: Column, sentinel: Column) -> Column:
    """Wrap the text in a JSON envelope, between two sentinel objects.

    ``from_json`` ignores anything after the first value; the envelope forces it to read to the end.
    ``sentinel`` is a hash of the text, so input that closes the envelope early cannot forge it.
    """
    return F.concat(
        *map(
            F.lit,
            (
                '{"values":[{"_seal":"',
                sentinel,
                '"},',
                text,
                ',{"_seal":"',
                sentinel,
                '"}]}',
            ),
        )
    )


def _parse_envelope(envelope: Column, fields: str) -> Column:
    return F.from_json(
        envelope,
        f"values ARRAY<STRUCT<{fields}, _seal STRING>>, unreadable STRING",
        _STRICT_JSON_OPTIONS,
    )


def _parse_strict(envelope: Column, sentinel: Column, fields: str) -> Column:
    """Parse ``fields`` and ``_seal`` from an envelope. Return null unless it wraps exactly one valid object."""

    def extract_payload(parsed: Column) -> Column:
        sentinels = parsed["values"]["_seal"]
        sentinels_match = (F.get(sentinels, 0) == sentinel) & (
            F.get(sentinels, 2) == sentinel
        )
        return F.when(
            parsed["unreadable"].isNull() & sentinels_match, parsed["values"][1]
        )

    return bind_once(_parse_envelope(envelope, fields), extract_payload)


def _parse_with_long_numbers(
    text: Column, envelope: Column, sentinel: Column, schema: StructType
) -> Column:
    """Like :func:`_parse_strict`, but parse each VARIANT separately and escape long numbers as sentinel-delimited strings."""
    quoted = F.regexp_replace(
        text, _NEXT_LONG_NUMBER_PATTERN, F.format_string('$1"%1$s<$2>%1$s"', sentinel)
    )
    delimiter_pattern = F.format_string('"?%1$s<|>%1$s"?', sentinel)

    def rebuild_struct(string_fields: Column) -> Column:
        def restore_field(field: StructField) -> Column:
            if field.dataType == StringType():
                return F.regexp_replace(
                    string_fields[field.name], delimiter_pattern, ""
                )
            return F.get(
                _parse_envelope(envelope, f"`{field.name}` VARIANT")["values"], 1
            )[field.name]

        values = (restore_field(field).alias(field.name) for field in schema)
        return F.when(
            string_fields.isNotNull(), F.struct(*values, sentinel.alias("_seal"))
        )

    string_ddl = ", ".join(f"`{name}` STRING" for name in schema.names)
    return bind_once(
        _parse_strict(_wrap_with_sentinels(quoted, sentinel), sentinel, string_ddl),
        rebuild_struct,
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse the top-level ``fields`` of a JSON object. Return null unless the text is exactly one valid object.

    Declare each field as STRING, which reads non-string values as their JSON text, or as VARIANT,
    which can be narrowed with :func:`json_integer` or :func:`json_string`. Both types accept any
    JSON value, so a type mismatch in one field never affects the others.

    Most input is parsed only once. Spark rejects a VARIANT with duplicate keys and rounds long
    numbers, so input that fails to parse, or may have such a number in a STRING field, is reparsed.
    """
    schema = StructType.fromDDL(fields)

    def parse(bound_text: Column, sentinel: Column) -> Column:
        envelope = _wrap_with_sentinels(bound_text, sentinel)

        def reparse_if_needed(parsed: Column) -> Column:
            string_values = (
                parsed[field.name] for field in schema if field.dataType == StringType()
            )
            first_chars = F.concat_ws(
                "", *(F.substring(value, 1, 1) for value in string_values)
            )
            needs_reparse = parsed.isNull() | (
                first_chars.rlike(r'[-\d\[{"]') & bound_text.rlike(_LONG_NUMBER_PATTERN)
            )
            return F.when(
                needs_reparse,
                _parse_with_long_numbers(bound_text, envelope, sentinel, schema),
            ).otherwise(parsed)

        return bind_once(
            bind_once(_parse_strict(envelope, sentinel, fields), reparse_if_needed),
            lambda parsed: parsed.dropFields("_seal"),
        )

    return bind_once(
        text,
        lambda bound_text: bind_once(
            F.hex(F.xxhash64(bound_text)), lambda sentinel: parse(bound_text, sentinel)
        ),
    )


def json_at(value: Column, path: str) -> Column:
    """Return the VARIANT at a JSON path inside a VARIANT, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def json_integer(value: Column, sql_type: str = "int") -> Column:
    """Cast a VARIANT to ``sql_type`` if it is a JSON integer in range. ``"7"`` and ``7.0`` return null."""
    number = F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )
    return number.try_cast(sql_type)


def json_string(value: Column) -> Column:
    """Cast a VARIANT to a string if it is a JSON string, otherwise return null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the columns as a JSON object. Nulls are omitted, and timestamps are ISO 8601 in UTC."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "true", **UTC_TIMESTAMP_OPTIONS}
    )
