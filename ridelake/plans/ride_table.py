"""Persistent table of all fetched rides, with schema evolution for new ride fields."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, NumericType

from ridelake.operators.attempts import RUN_TRIP_KEY
from ridelake.operators.keyed import column, drop_exact_duplicates, union_by_name
from ridelake.operators.nested import field_name, free_names, decode_field_names
from ridelake.operators.rides import (
    filter_complete_rides,
    flatten_ride,
    with_status_and_scrape_time,
)
from ridelake.schemas import DATE, DETAIL_RESPONSES, widen_schema
from ridelake.sources.folders import Location, map_in_parallel
from ridelake.sources.publishing import publish
from ridelake.sources.stores import empty_frame

EVOLVING_COLUMN_PREFIXES = ("driver_", "vehicle_", "seats_")


class RideTable:
    """Flattened rides partitioned by ``run_date``. Each partition is immutable and has its own schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)

    def append(self, responses_path: str) -> None:
        """Append the complete rides from a Parquet dataset of detail responses, skipping existing partitions.

        Parquet cannot store both ``note`` and ``Note``; land such a field as ``note~1`` to have it reported under its
        original name. Raises if two ride fields flatten to the same column name.
        """
        merged_schema = self.spark.read.parquet(responses_path, mergeSchema=True).schema
        responses = self.spark.read.schema(
            widen_schema(DETAIL_RESPONSES, merged_schema)
        ).parquet(responses_path)
        responses = responses.withColumn(
            "ride", decode_field_names(F.col("ride"), responses.schema["ride"].dataType)
        )
        is_new_day = ~F.col("run_date").isin(
            [day for (day,) in self.root.partitions(["run_date"])]
        )
        successful_attempts = with_status_and_scrape_time(
            responses.filter(is_new_day)
        ).filter(F.col("status") == "ok")
        publish(
            _flatten_complete_rides(
                drop_exact_duplicates(successful_attempts, [*RUN_TRIP_KEY, "fetch_id"])
            ),
            self.root,
            ["run_date"],
        )

    def read(self) -> DataFrame:
        """Read all partitions, filling missing columns with null and casting incompatible types to string."""
        partition_paths = [
            self.root.partition(["run_date"], day).path
            for day in self.root.partitions(["run_date"])
        ]
        paths_by_schema = defaultdict(list)
        types_by_field = defaultdict(set)
        for partition_path, schema in zip(
            partition_paths,
            map_in_parallel(
                lambda path: self.spark.read.parquet(path).schema, partition_paths
            ),
        ):
            paths_by_schema[schema].append(partition_path)
            for field in schema:
                types_by_field[field_name(field.name)].add(field.dataType)
        aliases = dict(zip(types_by_field, free_names(types_by_field)))

        def align_column(name: str, data_type: DataType) -> Column:
            field_types = types_by_field[field_name(name)]
            is_compatible = len(field_types) == 1 or all(
                isinstance(field_type, NumericType) for field_type in field_types
            )
            return (
                column(name) if is_compatible else _cast_to_string(name, data_type)
            ).alias(aliases[field_name(name)])

        reader = self.spark.read.option("basePath", self.root.path)
        aligned_dfs = [
            reader.parquet(*paths).select(
                F.col("run_date").cast(DATE),
                *(align_column(field.name, field.dataType) for field in schema),
            )
            for schema, paths in paths_by_schema.items()
        ]
        return union_by_name(
            aligned_dfs
            or [
                _flatten_complete_rides(
                    with_status_and_scrape_time(
                        empty_frame(self.spark, DETAIL_RESPONSES)
                    )
                )
            ]
        )


def summarise_column_usage(rides: DataFrame) -> DataFrame:
    """Return daily row, non-null and distinct counts for each driver, vehicle or seats column that is not all null."""
    evolving_fields = [
        field
        for field in rides.schema
        if field.name.startswith(EVOLVING_COLUMN_PREFIXES)
    ]
    names = F.lit([field_name(field.name) for field in evolving_fields]).alias(
        "column_name"
    )
    values = F.array(
        *(_cast_to_string(field.name, field.dataType) for field in evolving_fields)
    ).alias("value")
    totals = (F.sum(name).alias(name) for name in ("rides", "filled_rides"))
    return (
        rides.select("run_date", F.inline(F.arrays_zip(names, values)))
        .groupBy("run_date", "column_name", "value")
        .agg(F.count("*").alias("rides"), F.count("value").alias("filled_rides"))
        .groupBy("run_date", "column_name")
        .agg(*totals, F.count("value").alias("distinct_values"))
        .withColumn(
            "in_use", F.max("filled_rides").over(Window.partitionBy("column_name")) > 0
        )
        .filter("in_use")
        .drop("in_use")
    )


def _flatten_complete_rides(attempts: DataFrame) -> DataFrame:
    return flatten_ride(filter_complete_rides(attempts)[0], ["run_date", "fetch_id"])


def _cast_to_string(name: str, data_type: DataType) -> Column:
    return (
        column(name).cast("string")
        if isinstance(data_type, AtomicType)
        else F.to_json(column(name))
    )
