"""Run all three pipeline stages in sequence, from landed search pages to the image manifest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.paths import base_name, file_date
from ridelake.operators.assets import asset_inventory, build_asset_manifest
from ridelake.operators.keyed import union_by_name
from ridelake.operators.people import ROLES, validate_roles
from ridelake.operators.trips import SNAPSHOT_ROW_KEY
from ridelake.plans.enrich import OUTCOMES_SCHEMA, enrich_days, count_landed_details
from ridelake.plans.outputs import DayOutputs
from ridelake.plans.search import write_snapshots
from ridelake.plans.thumbnails import ThumbnailStore
from ridelake.schemas import DATE, STRING, record
from ridelake.scratch import materialize, scratch_tables
from ridelake.sources.folders import Location
from ridelake.sources.scans import scan_blacklist, scan_parsed_trips, scan_snapshots
from ridelake.sources.sinks import EVENING_RUN_TIME, AsOf
from ridelake.sources.tables import (
    check_tables,
    day_frame,
    get_landed_days,
    read_table,
    table_path,
)


def run_daily_pipeline(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    days: Sequence[dt.date] | None = None,
    as_of: AsOf = EVENING_RUN_TIME,
    roles: Sequence[str] = ROLES,
    store: ThumbnailStore | None = None,
) -> DataFrame:
    """Run every stage for the landed days, optionally limited to ``days``, and return one row of counts per day.

    Each stage processes its days in one batch and reads only what the previous stage has published. To resume an
    interrupted run, call again with the same arguments: completed outputs are skipped and the rest are recomputed.
    Days with a new poll are reprocessed. If ``store`` is given, people already stored or blocked in it are also
    excluded from the manifest.
    """
    roles = validate_roles(roles)
    check_tables(spark, landing_dir, "detail_responses", "rating_pages", "asset_files")
    blacklist = scan_blacklist(spark, table_path(landing_dir, "blacklist"))
    inventory = asset_inventory(read_table(spark, landing_dir, "asset_files")).select(
        "person_id"
    )
    outputs = DayOutputs(Location(spark, output_dir), as_of)

    snapshot_path = (outputs.root / "snapshots").path
    write_snapshots(spark, landing_dir, snapshot_path, days)
    detail_counts = count_landed_details(spark, landing_dir, days)
    days = get_landed_days(read_table(spark, landing_dir, "search_pages"), days)
    with scratch_tables(spark) as save:
        snapshots = save(scan_snapshots(spark, snapshot_path, days))
        outputs.begin(snapshots, detail_counts, days)
        enrich_days(snapshots, landing_dir, outputs, days, tie_break=SNAPSHOT_ROW_KEY)

        if pending_days := outputs.unfinished("manifest", days):
            parsed_trips = scan_parsed_trips(
                spark, [outputs.folder("parsed", day).path for day in pending_days]
            )
            if store:
                stored_ids, blocked_ids = store.known(parsed_trips, roles, save)
                inventory, blacklist = inventory.union(stored_ids), blacklist.union(
                    blocked_ids
                )
            manifest = build_asset_manifest(parsed_trips, inventory, blacklist, roles)
            dated_manifest = manifest.withColumn(
                "poll_date", file_date(base_name("file_path")).cast(DATE)
            )
            outputs.write("manifest", dated_manifest, pending_days)

        return materialize(_count_outputs_by_day(snapshots, outputs, days))


def _count_outputs_by_day(
    snapshots: DataFrame, outputs: DayOutputs, days: Sequence[dt.date]
) -> DataFrame:
    outcomes = outputs.read("outcomes", days, OUTCOMES_SCHEMA)
    metric_sources = {
        "snapshot_rows": snapshots,
        "worklist_trips": outcomes,
        "parsed_rides": outcomes.filter(F.col("outcome") == "parsed"),
        "wanted_people": outputs.read(
            "manifest", days, record(poll_date=DATE, person_id=STRING)
        ).distinct(),
    }
    tagged_dfs = (
        df.select("poll_date", F.lit(name).alias("kind"))
        for name, df in metric_sources.items()
    )
    return (
        union_by_name(
            [day_frame(snapshots.sparkSession, days, "poll_date"), *tagged_dfs]
        )
        .groupBy("poll_date")
        .agg(
            *(F.count_if(F.col("kind") == name).alias(name) for name in metric_sources)
        )
    )
