"""Parse JSON strings that may be truncated, contain extra characters or not match the expected schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
)

from ridelake.schemas import VARIANT, DOUBLE, BOOLEAN, STRING, record

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damaged')"

# Match a JSON string; a key or string value; and everything through the next digit sequence too short to overflow.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING_PATTERN = rf'({_STRING_PATTERN}\s*+:)|(?=(")){_STRING_PATTERN}'
_NEXT_DIGITS_PATTERN = (
    rf'\G(?<before>(?:[^"0-9]++|{_STRING_PATTERN}|[0-9]{{19,}}+)*+)[0-9]++'
)


def read_json(text: Column | str, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; null unless the entire string is a single JSON value of that type.

    JSON validity does not depend on the schema. A mismatched scalar is cast from its string form and becomes
    null if the cast fails. A mismatched array or object also becomes null; sibling values are unaffected.
    An array or object read as a string keeps its JSON, but a string containing JSON is never parsed as an
    array or object. For duplicate keys, the last value is used.
    """
    # Fast path: a single pass is enough unless the JSON is malformed or has a type mismatch.
    strict_type = _map_scalars(
        data_type, lambda scalar: scalar if _is_parsed_strictly(scalar) else STRING
    )
    strict = _apply_sql_expr(f"{_strict_parse_sql('source', strict_type)}.value", text)

    lenient_type = _map_scalars(
        data_type, lambda scalar: scalar if scalar == VARIANT else STRING
    )
    lenient = _apply_sql_expr(
        f"if({_strict_parse_sql('source', STRING)} IS NULL, NULL, {_lenient_parse_sql('source', lenient_type)})",
        text,
    )
    # Cast integers via decimal, since some producers serialise them as e.g. 69.0.
    decimal_type = _map_scalars(
        data_type,
        lambda scalar: DecimalType(38) if isinstance(scalar, IntegralType) else scalar,
    )
    candidates = (strict, lenient.cast(lenient_type).try_cast(decimal_type))
    return F.coalesce(*(value.try_cast(data_type) for value in candidates))


def json_shape(text: Column | str) -> Column:
    """Normalise a JSON object by blanking its strings and zeroing its numbers; null for any other input.

    Keys, value types and numbers that might overflow 64 bits are preserved.
    """
    blanked_sql = _blank_strings_sql("btrim(source, ' \\t\\r\\n')")
    shape_sql = f"regexp_replace({blanked_sql}, {_sql_literal(_NEXT_DIGITS_PATTERN)}, {_sql_literal('${before}0')})"
    return _apply_sql_expr(
        f"if({_strict_parse_sql('source', record())}.value IS NULL, NULL, {shape_sql})",
        text,
    )


def extract_single_value(text: Column | str) -> Column:
    """Extract the raw value text from a single-key JSON object."""
    return F.btrim(
        F.regexp_extract(text, rf"(?s)\A\{{\s*+{_STRING_PATTERN}\s*+:(.*)\}}\z", 1),
        F.lit(" \t\r\n"),
    )


def rename_fields_by_position(data_type: StructType) -> StructType:
    """Rename the top-level fields to ``_0``, ``_1``, ..., since Spark resolves field names case-insensitively."""
    return record(
        **{f"_{index}": field.dataType for index, field in enumerate(data_type)}
    )


def _is_parsed_strictly(scalar: DataType) -> bool:
    """Return whether the parser rejects mismatched values. Decimal parsing is not strict: "12,50" becomes 1250."""
    return isinstance(scalar, IntegralType) or scalar in (DOUBLE, BOOLEAN, VARIANT)


def _apply_sql_expr(sql: str, source: Column | str) -> Column:
    """Apply a SQL expression to ``source``. Building a deep one with the Column API takes thousands of JVM calls."""
    return F.call_function("transform", F.array(source), F.expr(f"source -> {sql}"))[0]


def _strict_parse_sql(text: str, data_type: DataType) -> str:
    """Build SQL that parses JSON into a struct with a ``value`` field; null on any parse error.

    The parser stops after the first value, so the input is wrapped in an object with two hash-derived sentinel
    keys. That object has exactly those two keys only if the input is a single JSON value.
    """
    start_key = f"concat('a', xxhash64({text}))"
    end_key = f"concat('z', xxhash64({text}))"
    wrapped_sql = f"""concat('{{"sealed":{{"', {start_key}, '":', {text}, ',"', {end_key}, '":null}}}}')"""
    is_valid = f"parsed.damaged IS NULL AND map_keys(parsed.sealed) = array({start_key}, {end_key})"
    value_sql = (
        f"if({is_valid}, named_struct('value', map_values(parsed.sealed)[0]), NULL)"
    )
    return _bind_parsed_sql(
        wrapped_sql,
        record(sealed=MapType(STRING, data_type), damaged=STRING),
        value_sql,
    )


def _lenient_parse_sql(text: str, data_type: DataType) -> str:
    """Build SQL that parses valid JSON one array or map entry at a time, since the parser cannot skip a bad entry.

    An object read as a string looks the same as a string containing JSON. A second copy of the input with its
    strings blanked distinguishes the two.
    """
    if data_type == STRING:
        return text
    if (shallow_type := _entries_as_text(data_type)) == data_type:
        return _bind_parsed_sql(
            f"""concat('{{"value":', {text}, '}}')""",
            record(value=shallow_type),
            "parsed.value",
        )
    wrapped_sql = f"""concat('{{"value":', {text}, ',"shape":', {_blank_strings_sql(text)}, '}}')"""
    entries_sql = _parse_entries_sql("parsed.value", "parsed.shape", data_type)
    return _bind_parsed_sql(
        wrapped_sql, record(value=shallow_type, shape=shallow_type), entries_sql
    )


def _blank_strings_sql(text: str) -> str:
    return f"regexp_replace({text}, {_sql_literal(_KEY_OR_STRING_PATTERN)}, '$1$2$2')"


def _bind_parsed_sql(text: str, data_type: StructType, body_sql: str) -> str:
    """Build SQL that binds the JSON to ``parsed`` in ``body_sql``, using a one-element array to parse it only once."""
    return f"transform(array(from_json({text}, {_sql_literal(data_type.json())}, {_STRICT_JSON_OPTIONS})), parsed -> {body_sql})[0]"


def _sql_literal(text: str) -> str:
    """Encode a string as a hex SQL literal, so that field names taken from the data need no escaping."""
    return f"string(x'{text.encode().hex()}')"


def _entries_as_text(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _entries_as_text(field.dataType) for field in data_type}
        )
    return {ArrayType: ArrayType(STRING), MapType: MapType(STRING, STRING)}.get(
        type(data_type), data_type
    )


def _parse_entries_sql(value: str, shape: str, data_type: DataType) -> str:
    if (shallow_type := _entries_as_text(data_type)) == data_type:
        return value
    if isinstance(data_type, ArrayType):
        entry_sql = _lenient_parse_sql("entry", data_type.elementType)
        return f"zip_with({value}, {shape}, (entry, outline) -> if(outline = '', NULL, {entry_sql}))"
    if isinstance(data_type, MapType):
        entry_sql = _lenient_parse_sql("entry", data_type.valueType)
        matches_shape = (
            f"each.key = name AND each.value = {_blank_strings_sql('entry')}"
        )
        is_non_string = f"NOT array_contains(map_values({shape}), '') OR exists(map_entries({shape}), each -> {matches_shape})"
        return f"transform_values({value}, (name, entry) -> if({is_non_string}, {entry_sql}, NULL))"
    renamed = [
        f"cast({expr} AS {_rename_fields_recursively(shallow_type).simpleString()})"
        for expr in (value, shape)
    ]
    field_exprs = (
        _parse_entries_sql(*(f"{expr}._{index}" for expr in renamed), field.dataType)
        for index, field in enumerate(data_type)
    )
    return f"if({value} IS NULL, NULL, struct({', '.join(field_exprs)}))"


def _rename_fields_recursively(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return record(
        **{
            field.name: _rename_fields_recursively(field.dataType)
            for field in rename_fields_by_position(data_type)
        }
    )


def _map_scalars(
    data_type: DataType, convert: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _map_scalars(field.dataType, convert) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_map_scalars(data_type.elementType, convert))
    if isinstance(data_type, MapType):
        return MapType(STRING, _map_scalars(data_type.valueType, convert))
    return convert(data_type)
