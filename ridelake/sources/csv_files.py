"""Read CSV files with differing headers.

Spark matches columns across CSV files by position, which would silently put values into the wrong columns.
Instead, files are grouped by header, each group is read in one scan, and the results are unioned by name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from ridelake.operators.keyed import column, union_by_name
from ridelake.schemas import STRING, record
from ridelake.sources.folders import Location, map_in_parallel
from ridelake.sources.formats import FileFormat
from ridelake.sources.stores import empty_frame

SOURCE_FILE = "_source_file"


def read_by_header(
    spark: SparkSession,
    sources: Iterable[Location],
    schema: StructType,
    file_format: FileFormat,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV sources, each a file or the output directory of one write, and add a :data:`SOURCE_FILE` column.

    Header names are matched to ``schema`` columns or their aliases ignoring case, dots and underscores, so
    ``DeptNum`` maps to ``dept_num``. Schema columns are cast to their declared types, with nulls for missing columns
    and unparseable values. Extra columns remain strings, and unnamed columns, such as a row index, are dropped.
    """
    name_map = {_normalize_name(name): name for name in schema.names}
    name_map.update(
        {_normalize_name(alias): name for alias, name in (aliases or {}).items()}
    )
    paths_by_header = defaultdict(list)
    for source, header in map_in_parallel(
        lambda source: (source, read_header(source, file_format)), sources
    ):
        if header:
            paths_by_header[header].append(source.path)

    dfs = [
        empty_frame(
            spark, record(**dict.fromkeys([*schema.names, SOURCE_FILE], STRING))
        )
    ]
    for header, paths in paths_by_header.items():
        # Disable enforceSchema so the read fails if any file in a directory has a different header.
        reader = file_format.reader(spark).option("enforceSchema", False)
        raw_df = reader.schema(record(**dict.fromkeys(header, STRING))).load(paths)
        renamed_cols = [
            column(name).alias(_resolve_column_name(name, header, name_map))
            for name in header
            if name
        ]
        dfs.append(
            raw_df.select(
                *renamed_cols, F.col("_metadata.file_path").alias(SOURCE_FILE)
            )
        )
    casts = {
        field.name: _cast_column(F.col(field.name), field.dataType)
        for field in schema
        if field.dataType != STRING
    }
    return union_by_name(dfs).withColumns(casts)


def read_header(source: Location, file_format: FileFormat) -> tuple[str, ...]:
    """Return the header of a CSV file, or the first non-empty header among a directory's files."""
    for file in [source] if source.is_file() else source.children():
        with file.lines() as lines:
            lines_without_bom = (
                line.removeprefix("\N{BYTE ORDER MARK}") + "\n" for line in lines
            )
            header = next(
                csv.reader(
                    lines_without_bom, delimiter=file_format.options.get("sep", ",")
                ),
                None,
            )
        if header:
            if len(set(header)) < len(header):
                raise ValueError(f"{file.path} repeats a heading")
            return tuple(header)
    return ()


def _resolve_column_name(
    raw_name: str, header: tuple[str, ...], name_map: Mapping[str, str]
) -> str:
    """Map a header name to its output column name. An exact match in the header takes precedence over other matches."""
    canonical_name = name_map.get(_normalize_name(raw_name))
    return (
        canonical_name
        if canonical_name and canonical_name not in header
        else raw_name.replace(".", "_")
    )


def _normalize_name(name: str) -> str:
    return re.sub("[._]", "", name).lower()


def _cast_column(col: Column, data_type: DataType) -> Column:
    # Some tools store nullable integers as floats and write values like 69.0.
    if isinstance(data_type, IntegralType):
        col = F.when(col.endswith(".0"), F.left(col, F.length(col) - 2)).otherwise(col)
    return col.try_cast(data_type)
