"""Flatten nested structs into top-level columns."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from ridelake.functions.json_text import rename_fields_by_position, read_json
from ridelake.operators.discovery import get_object_schema
from ridelake.operators.keyed import column
from ridelake.schemas import SchemaError

_CLASH_SUFFIX = re.compile(r"~[0-9]+\Z")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into each filter on it, which would parse the same JSON
    repeatedly. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def flatten_struct(
    df: DataFrame,
    name: str,
    prefix: str = "",
    sep: str = "_",
    wanted: Callable[[str], bool] = lambda _: True,
    reserved: Iterable[str] = (),
) -> DataFrame:
    """Recursively flatten a struct into one column per ``wanted`` leaf field, joining names with ``sep``.

    Arrays are not exploded. A name that collides case-insensitively with a ``reserved`` name or another column
    gets a suffix such as ``~1``, which :func:`field_name` strips. Raises :class:`SchemaError` if two fields
    flatten to exactly the same name.
    """
    leaves = _iter_leaf_fields(column(name), df.schema[name], ())
    leaves = [
        (flat_name, value)
        for path, value in leaves
        if wanted(flat_name := prefix + sep.join(path))
    ]
    if duplicates := sorted(
        flat_name
        for flat_name, count in Counter(flat_name for flat_name, _ in leaves).items()
        if count > 1
    ):
        raise SchemaError(
            f"several fields flatten to one name: {', '.join(duplicates)}"
        )
    position = df.columns.index(name)
    other_cols = [col_name for col_name in df.columns if col_name != name]
    aliases = free_names(
        [flat_name for flat_name, _ in leaves], [*other_cols, *reserved]
    )
    flattened = (value.alias(alias) for (_, value), alias in zip(leaves, aliases))
    return df.select(
        *map(column, other_cols[:position]),
        *flattened,
        *map(column, other_cols[position:]),
    )


def iter_flattened_names(data_type: StructType) -> Iterator[str]:
    """Yield the underscore-joined path of each leaf field in a struct."""
    for field in data_type:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}_{child_name}"
                for child_name in iter_flattened_names(field.dataType)
            )
        else:
            yield field.name


def free_names(fields: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Generate a unique column name for each field, avoiding ``taken`` names. Comparisons are case-insensitive."""
    used, names = set(map(str.lower, taken)), []
    for field in fields:
        candidates = itertools.chain(
            [field], (f"{field}~{suffix}" for suffix in itertools.count(1))
        )
        names.append(
            next(
                name
                for name in candidates
                if name.lower() not in used and field_name(name) == field
            )
        )
        used.add(names[-1].lower())
    return names


def field_name(column_name: str) -> str:
    """Return a flattened column's original field name by stripping any collision suffix."""
    return _CLASH_SUFFIX.sub("", column_name)


def get_struct_field(value: Column, data_type: StructType, name: str) -> Column:
    """Return a struct field by exact name, even if another differs only in case, or null if it is missing."""
    if name not in data_type.names:
        return F.lit(None)
    if [other.lower() for other in data_type.names].count(name.lower()) == 1:
        return value[name]
    return value.cast(rename_fields_by_position(data_type))[
        f"_{data_type.names.index(name)}"
    ]


def _iter_leaf_fields(
    value: Column, field: StructField, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], Column]]:
    data_type = field.dataType
    if isinstance(data_type, StructType):
        for child in data_type:
            yield from _iter_leaf_fields(
                get_struct_field(value, data_type, child.name),
                child,
                (*path, child.name),
            )
    elif (object_schema := get_object_schema(field)) is not None:
        # Mixed-type field: flatten JSON objects and keep other values as strings.
        parsed = read_json(value, object_schema)
        yield path, F.when(parsed.isNull(), value)
        yield from _iter_leaf_fields(
            parsed, StructField(field.name, object_schema), path
        )
    else:
        yield path, encode_field_names(value, data_type)


def encode_field_names(value: Column, data_type: DataType) -> Column:
    """Recursively make field names case-insensitively unique, as required when writing files."""
    return _rename_nested_fields(value, data_type, free_names)


def decode_field_names(value: Column, data_type: DataType) -> Column:
    """Restore the field names changed by :func:`encode_field_names`."""
    return _rename_nested_fields(value, data_type, lambda names: map(field_name, names))


def _rename_nested_fields(
    value: Column, data_type: DataType, rename: Callable[[list[str]], Iterable[str]]
) -> Column:
    def rename_fields(dtype: DataType) -> DataType:
        if isinstance(dtype, ArrayType):
            return ArrayType(rename_fields(dtype.elementType), dtype.containsNull)
        if isinstance(dtype, StructType):
            renamed_struct = StructType()
            for name, field in zip(rename(dtype.names), dtype):
                renamed_struct.add(
                    name, rename_fields(field.dataType), field.nullable, field.metadata
                )
            return renamed_struct
        return dtype

    return (
        value
        if (new_type := rename_fields(data_type)) == data_type
        else value.cast(new_type)
    )


def select_by_prefix(
    df: DataFrame,
    keep: Sequence[str],
    prefixes: Sequence[str],
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the ``keep`` columns, followed by every other column that starts with one of the ``prefixes``."""
    matching_cols = [
        name
        for name in df.columns
        if name not in keep and name.startswith(tuple(prefixes))
    ]
    return df.select(*map(column, [*keep, *matching_cols])).withColumnsRenamed(
        dict(rename or {})
    )
