"""Schema inference for JSON records, including undeclared fields.

Each record is normalised to its *shape*: the same JSON with every string emptied and every number set to zero. There
are far fewer distinct shapes than records, so each task deduplicates its shapes. These are then expanded level by
level to find the value kinds at every path. All of this runs in the JVM.

Spark's built-in inference is not used because it loses fields: those next to a value of a conflicting type or a
duplicate key, and names that differ only in case.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from ridelake.functions.json_text import json_shape
from ridelake.operators.bounded import collect_small
from ridelake.operators.keyed import drop_exact_duplicates, union_by_name
from ridelake.schemas import DOUBLE, BOOLEAN, LONG, STRING, record
from ridelake.scratch import materialize

# Exceeding this many fields indicates JSON with dynamic keys, which cannot be mapped to table columns.
MAX_FIELDS = 20_000

# Sentinel path segment for array elements. All other segments are field names.
ENTRIES = None

_OBJECTS_NOTE = "objects"

# The narrowest type that holds all values of the given kinds.
_SCALAR_TYPES = (
    ({"text"}, STRING),
    ({"flag"}, BOOLEAN),
    ({"whole"}, LONG),
    ({"whole", "fraction"}, DOUBLE),
)

# Nesting levels expanded per Spark job. Deeper levels are deferred to the next job.
_LEVELS_PER_JOB = 4

_IS_UNOPENED = "left(shape, 1) IN ('{', '[') AND length(shape) > 2"

# If an object has duplicate keys, keep the last occurrence.
_FIELDS = """
transform(array(from_json(shape, 'map<string, string>')), fields ->
    if(size(array_distinct(map_keys(fields))) = size(fields), map_entries(fields),
       filter(map_entries(fields), (each, place) ->
           NOT array_contains(slice(map_keys(fields), place + 2, size(fields)), each.key))))[0]
"""

_ALL_ENTRIES = "from_json(shape, 'array<string>')"
_DISTINCT_ENTRIES = f"array_distinct({_ALL_ENTRIES})"

_KIND = """
CASE WHEN shape IS NULL THEN 'null' WHEN shape = '' THEN 'text' WHEN shape IN ('true', 'false') THEN 'flag'
     WHEN startswith(shape, '{') THEN 'object' WHEN startswith(shape, '[') THEN 'list'
     WHEN try_cast(shape AS bigint) IS NULL THEN 'fraction' ELSE 'whole' END
"""


class _SchemaNode:
    """A schema tree node holding the value ``kinds`` observed at one path, with its child nodes in ``below``."""

    def __init__(self) -> None:
        self.kinds: set[str] = set()
        self.below: dict[str | None, _SchemaNode] = defaultdict(_SchemaNode)

    def note(self, path: Sequence[str | None], kind: str) -> None:
        node = self
        for segment in path:
            node.kinds.add("list" if segment is ENTRIES else "object")
            node = node.below[segment]
        node.kinds.add(kind)


def infer_json_schema(
    df: DataFrame,
    text: Column | str,
    declared_schema: StructType | None = None,
    within: Sequence[str | None] = (),
) -> StructType:
    """Infer a schema covering every field of the JSON objects in a string column, or at the path ``within`` them.

    This takes one full scan, plus another only for unusually deep nesting. Declared fields come first and keep
    their types, even if absent from the data. Undeclared fields with conflicting types fall back to string;
    :func:`get_object_schema` returns the schema of their object values.
    """
    root = _SchemaNode()
    shapes = _descend_to_path(_extract_json_shapes(df, text), within, _DISTINCT_ENTRIES)
    while True:
        shapes = shapes.distinct()
        for _ in range(_LEVELS_PER_JOB):
            shapes = shapes.selectExpr(_build_next_level_sql(_DISTINCT_ENTRIES))
        path_kinds = collect_small(
            shapes.selectExpr("path", _KIND, _IS_UNOPENED).distinct(), MAX_FIELDS
        )
        for path, kind, _ in path_kinds:
            root.note(path, kind)
        if not any(needs_expansion for *_, needs_expansion in path_kinds):
            return _infer_struct_type(root, declared_schema or record())
        shapes = materialize(shapes.filter(_IS_UNOPENED))


def count_value_kinds(
    df: DataFrame,
    text: Column | str,
    by: Sequence[str] = (),
    within: Sequence[str | None] = (),
    key: Sequence[str] = (),
) -> DataFrame:
    """Count the ``occurrences`` of leaf values in a JSON column's objects per group, ``path`` and ``kind``.

    The kinds are ``text``, ``flag``, ``whole``, ``fraction`` and ``null``, plus ``object`` and ``list`` for empty
    containers. Rows are deduplicated by ``key`` if given, and malformed JSON is ignored. The result is never
    collected, so unlike :func:`infer_json_schema` this also supports JSON with dynamic keys.
    """
    shapes = _extract_json_shapes(df, text, dict.fromkeys([*by, *key]))
    total = F.sum("occurrences").alias("occurrences")
    shapes = _descend_to_path(
        drop_exact_duplicates(shapes, key) if key else shapes, within, _ALL_ENTRIES
    )
    shapes = shapes.filter(F.col("shape").startswith("{")).withColumn(
        "occurrences", F.lit(1)
    )
    leaf_dfs = []
    while not leaf_dfs or not shapes.isEmpty():
        shapes = shapes.groupBy(*by, "path", "shape").agg(total)
        for _ in range(_LEVELS_PER_JOB):
            shapes = shapes.select(
                *by, "occurrences", F.expr(_build_next_level_sql(_ALL_ENTRIES))
            )
        expanded = materialize(shapes.groupBy(*by, "path", "shape").agg(total))
        leaf_dfs.append(
            expanded.filter(f"({_IS_UNOPENED}) IS NOT TRUE AND size(path) > 0")
        )
        shapes = expanded.filter(_IS_UNOPENED)
    return (
        union_by_name(leaf_dfs)
        .groupBy(*by, "path", F.expr(_KIND).alias("kind"))
        .agg(total)
    )


def get_object_schema(field: StructField) -> StructType | None:
    """Return the schema of the object values in a mixed-type field inferred as string, or ``None`` if it has none."""
    return (
        StructType.fromJson(json.loads(field.metadata[_OBJECTS_NOTE]))
        if _OBJECTS_NOTE in field.metadata
        else None
    )


def _extract_json_shapes(
    df: DataFrame, text: Column | str, passthrough_columns: Iterable[str] = ()
) -> DataFrame:
    return df.select(
        *passthrough_columns, F.explode(F.array(json_shape(text))).alias("shape")
    )


def _descend_to_path(
    shapes: DataFrame, within: Sequence[str | None], elements_sql: str
) -> DataFrame:
    passthrough_columns = shapes.drop("shape").columns
    shape = F.col("shape")
    for segment in within:
        if segment is ENTRIES:
            child = F.explode(F.when(shape.startswith("["), F.expr(elements_sql)))
        else:
            child = F.from_json(
                F.when(shape.startswith("{"), shape), record(**{segment: STRING})
            )[segment]
        shapes = shapes.select(*passthrough_columns, child.alias("shape"))
    return shapes.select(
        *passthrough_columns, F.array().cast(ArrayType(STRING)).alias("path"), "shape"
    )


def _build_next_level_sql(elements_sql: str) -> str:
    """Build SQL that emits a ``path`` and ``shape`` row per field or array element. Leaves pass through unchanged."""
    return f"""
    inline(CASE WHEN ({_IS_UNOPENED}) IS NOT TRUE THEN array(struct(path, shape))
                WHEN startswith(shape, '{{')
                THEN transform({_FIELDS}, each -> struct(array_append(path, each.key) AS path, each.value AS shape))
                ELSE transform({elements_sql}, entry -> struct(array_append(path, NULL) AS path, entry AS shape)) END)
    """


def _infer_data_type(node: _SchemaNode, declared_type: DataType | None) -> DataType:
    kinds = node.kinds - {"null"}
    if declared_type is None:
        if kinds == {"object"}:
            return _infer_struct_type(node, record())
        if kinds == {"list"}:
            element_type = _infer_data_type(node.below[ENTRIES], None)
            return ArrayType(STRING if element_type == record() else element_type)
        return next(
            (
                data_type
                for supported_kinds, data_type in _SCALAR_TYPES
                if kinds <= supported_kinds
            ),
            STRING,
        )
    if isinstance(declared_type, ArrayType):
        return ArrayType(
            _infer_data_type(node.below[ENTRIES], declared_type.elementType)
        )
    return (
        _infer_struct_type(node, declared_type)
        if isinstance(declared_type, StructType)
        else declared_type
    )


def _infer_struct_type(node: _SchemaNode, declared_schema: StructType) -> StructType:
    """Infer a node's struct type, omitting always-empty objects because they flatten to no columns."""
    declared_types = {field.name: field.dataType for field in declared_schema}
    schema = StructType()
    for name in [
        *declared_types,
        *sorted(set(node.below) - {ENTRIES, *declared_types}),
    ]:
        child = node.below[name]
        if (data_type := _infer_data_type(child, declared_types.get(name))) != record():
            is_mixed = (
                name not in declared_types
                and data_type == STRING
                and "object" in child.kinds
            )
            metadata = (
                {_OBJECTS_NOTE: _infer_struct_type(child, record()).json()}
                if is_mixed
                else None
            )
            schema.add(name, data_type, metadata=metadata)
    return schema
