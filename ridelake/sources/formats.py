"""File formats, with options that let every value round-trip losslessly."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from ridelake.operators.keyed import column
from ridelake.sources.folders import NO_SUCCESS_FILE

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_QUOTED_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. Flat formats serialize nested columns as JSON strings."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    is_flat: bool = False

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.source).options(
            **self.options, **self.read_options
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        nested_columns = [
            f.name for f in df.schema if isinstance(f.dataType, _NESTED_TYPES)
        ]
        if self.is_flat and nested_columns:
            df = df.withColumns(
                {name: F.to_json(column(name)) for name in nested_columns}
            )
        return df.write.format(self.source).options(**self.options, **NO_SUCCESS_FILE)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", _TIMESTAMP_OPTIONS)

# Null is written as an empty field and an empty string as "". The reader distinguishes them only if its
# nullValue is non-empty, so use a Unicode noncharacter as a sentinel.
_KEEP_EMPTY_STRINGS = {"nullValue": "\uffff"}
CSV = FileFormat(
    "csv",
    {**_QUOTED_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    _KEEP_EMPTY_STRINGS,
    is_flat=True,
)
SEMICOLON_CSV = FileFormat(
    "csv", {**_QUOTED_CSV_OPTIONS, "sep": ";"}, _KEEP_EMPTY_STRINGS, is_flat=True
)

# CSV from other tools: accepts any line ending and does not distinguish nulls from empty strings.
EXTERNAL_CSV = FileFormat(
    "csv", {**_QUOTED_CSV_OPTIONS, **_TIMESTAMP_OPTIONS}, is_flat=True
)
SINGLE_LINE_CSV = FileFormat(
    "csv", {**EXTERNAL_CSV.options, "multiLine": "false"}, is_flat=True
)
