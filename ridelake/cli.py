"""Run the ridelake jobs from the command line."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridelake.analysis.pictures import coding_sample, join_pictures
from ridelake.operators.people import ROLES
from ridelake.operators.places import ORIGIN_CITIES
from ridelake.plans import (
    archive,
    daily,
    dumps,
    enrich,
    history,
    logs,
    retry_loop,
    search,
    thumbnails,
    worklists,
)
from ridelake.plans.ride_table import RideTable
from ridelake.queries.catalog import all_queries
from ridelake.schemas import FINISH_MARKS
from ridelake.session import build_session
from ridelake.sources.pictures import NAME_BUCKETS, export_pictures
from ridelake.sources.scans import (
    scan_asset_files,
    scan_day_snapshots,
    scan_places,
    scan_snapshots,
)
from ridelake.sources.sinks import EVENING_RUN_TIME, AsOf, sink_table
from ridelake.sources.tables import (
    BYTES_PER_BATCH,
    day_frame,
    read_table,
    stream_files,
    stream_table,
)
from ridelake.streaming.closing import ClosedDays
from ridelake.streaming.details import FetchHealth, RetryQueue, RideRatings
from ridelake.streaming.dumps import WHOLE, DumpIngest
from ridelake.streaming.logs import LogIngest
from ridelake.streaming.pictures import StreamingManifest, stream_downloads
from ridelake.streaming.runs import FinishedRuns
from ridelake.streaming.searches import SearchAssembly
from ridelake.streaming.snapshots import (
    FirstRouteMatches,
    LatestSnapshots,
    SnapshotIngest,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps each streaming job name to its class and input landing tables.
STREAMS = {
    "snapshots": (SnapshotIngest, "trip_snapshots"),
    "latest-snapshots": (LatestSnapshots, "trip_snapshots"),
    "route-matches": (FirstRouteMatches, "trip_snapshots"),
    "searches": (SearchAssembly, "search_pages"),
    "retry-queue": (RetryQueue, "detail_responses"),
    "fetch-health": (FetchHealth, "detail_responses"),
    "ride-ratings": (RideRatings, "detail_responses", "rating_pages"),
}


def _import_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """import the prefecture file and the log, dump and picture directories into landing tables"""
    archive.import_archive(
        spark, args.places, args.logs, args.dumps, args.pictures, args.landing
    )


def _plan_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """generate daily search requests from the prefecture file"""
    dates_df = day_frame(spark, args.days, "day")
    search.write_search_requests(
        scan_places(spark, args.places),
        dates_df,
        args.output,
        args.origins,
        args.currency,
    )


def _retry_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """write retry requests for each run's failed routes, highest expected yield first"""
    search.write_retry_requests(
        spark, args.landing, args.output, args.days, args.origins, args.currency
    )


def _snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage 1: flatten the landed search pages into one snapshot per run"""
    search.write_snapshots(spark, args.landing, args.output, args.days, args.origins)


def _worklist(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the worklist of trips that need a detail fetch"""
    worklists.write_worklist(
        spark, args.landing, args.output, args.days, args.horizon_days
    )


def _refresh_worklist(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild the worklist from new snapshots and list the changes per poll"""
    worklists.refresh_worklist(spark, args.snapshots, args.output)


def _publish_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish each run's snapshot once its completion marker and all its pages have landed"""
    streams = stream_table(spark, args.landing, "search_pages"), stream_files(
        spark, args.marks, FINISH_MARKS
    )
    places_df = read_table(spark, args.landing, "places")
    FinishedRuns(spark, args.output).start(
        places_df, *streams, args.origins, args.every
    ).awaitTermination()


def _other_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.day_files:
        return scan_day_snapshots(spark, args.day_files, args.days, args.single_line)
    return scan_snapshots(spark, args.snapshots, args.days) if args.snapshots else None


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage 2: reconcile the worklist with the landed detail responses and write the parsed rides"""
    snapshots_df = _other_snapshots(spark, args)
    outcomes_df = enrich.reconcile_and_enrich(
        spark, args.landing, args.output, args.days, args.as_of, snapshots_df
    )
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show()


def _retry_loop(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage 2, after each retry round: reconcile its responses and list the trips still pending"""
    snapshots_df = _other_snapshots(spark, args)
    states_df = retry_loop.reconcile_retry_rounds(
        spark, args.landing, args.output, args.days, args.as_of, snapshots_df
    )
    states_df.groupBy("poll_date").min("open_trips").orderBy(
        "poll_date", ascending=False
    ).show(31)


def _parse_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """parse a directory of dump files into dated ride tables"""
    dumps.parse_dump_folder(spark, args.dumps, args.output)


def _salvage_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """recover all complete records from a directory of dump files and report corrupt files"""
    _, corrupt_files_df = dumps.salvage_dumps(spark, args.dumps, args.output)
    corrupt_files_df.orderBy("byte_length", ascending=False).show(truncate=False)


def _salvage_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """recover pages from a directory of response logs, skipping corrupt sections, and report data loss"""
    corruption_df = logs.summarise_log_corruption(
        logs.salvage_logs(spark, args.logs, args.output)
    )
    corruption_df.orderBy("lost_bytes", ascending=False).show(truncate=False)


def _recover_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """list trips found in a directory of response logs but missing from the landed snapshots"""
    trips_df = logs.recover_trips(
        args.logs, read_table(spark, args.landing, "trip_snapshots"), args.output
    )
    trips_df.groupBy("poll_date").count().orderBy("poll_date", ascending=False).show(31)


def _follow_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """tail the response logs and ingest each page exactly once"""
    job = LogIngest(
        spark,
        args.output,
        bytes_per_part=args.bytes_per_part,
        skip_damage=args.skip_damage,
    )
    job.start(args.logs, args.every).awaitTermination()
    job.held().orderBy("byte_length", ascending=False).show(truncate=False)


def _follow_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """ingest each fetch attempt exactly once from dump files that are repeatedly overwritten"""
    job = DumpIngest(spark, args.output, bytes_per_part=args.bytes_per_part)
    job.start(args.dumps, args.every).awaitTermination()
    files_df = job.files()
    files_df.filter(files_df["state"] != WHOLE).orderBy("size", ascending=False).show(
        truncate=False
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """backfill the ride history from parsed files, dumps and landed responses"""
    readers = {
        "parsed": (history.parsed_rides, "parsed_trips"),
        "dump": (history.dumped_rides, "detail_dumps"),
        "landed": (history.landed_rides, "detail_responses", "rating_pages"),
    }
    selected = map(readers.get, args.sources)
    sources = (
        reader(*(read_table(spark, args.landing, name) for name in tables))
        for reader, *tables in selected
    )
    history.RideHistory(spark, args.output).load(*sources)


def _grow_rides(spark: SparkSession, args: argparse.Namespace) -> None:
    """append landed detail responses to the persistent ride table, with schema evolution"""
    for dataset in args.responses:
        RideTable(spark, args.output).append(dataset)


def _open_store(
    spark: SparkSession, args: argparse.Namespace
) -> thumbnails.ThumbnailStore:
    store = thumbnails.ThumbnailStore(spark, args.store, args.indexed)
    if args.adopt:
        store.adopt(args.landing)
    if args.adopt_folder:
        store.pictures.adopt(scan_asset_files(spark, args.adopt_folder))
    return store


def _thumbnails(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage 3: update the picture store and the blacklist from the landed downloads"""
    responses_df = read_table(spark, args.landing, "asset_responses")
    states_df = thumbnails.sync_thumbnail_store(
        args.parsed, responses_df, _open_store(spark, args), args.roles
    )
    states_df.groupBy("state").count().orderBy("state").show()


def _thumbnails_by_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """stage 3, incremental: sync one day at a time, skipping people resolved on earlier days"""
    responses_df = read_table(spark, args.landing, "asset_responses")
    outcomes_df = thumbnails.sync_day_by_day(
        args.parsed, responses_df, _open_store(spark, args), args.days, args.roles
    )
    outcomes_df.groupBy("outcome").count().orderBy("outcome").show()


def _adopt_pictures(spark: SparkSession, args: argparse.Namespace) -> None:
    """import a directory of pictures into the store, preserving file names"""
    thumbnails.ThumbnailStore(spark, args.store).pictures.adopt(
        scan_asset_files(spark, args.pictures)
    )


def _compact_pictures(spark: SparkSession, args: argparse.Namespace) -> None:
    """compact the store to the current picture per file name and print the obsolete directories"""
    for obsolete_dir in thumbnails.ThumbnailStore(spark, args.store).pictures.compact(
        args.buckets
    ):
        print(obsolete_dir.path)


def _export_pictures(spark: SparkSession, args: argparse.Namespace) -> None:
    """export the stored pictures as files"""
    export_pictures(
        thumbnails.ThumbnailStore(spark, args.store).pictures.read("content"),
        args.output,
        args.shards,
    )


def _coding_sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """sample stored pictures per role for manual labelling and export the files with a sample table"""
    files_df = read_table(spark, args.landing, "asset_files")
    sample_df = coding_sample(
        read_table(spark, args.landing, "parsed_trips"), files_df, args.size, args.seed
    )
    export_pictures(
        join_pictures(sink_table(sample_df, f"{args.output}/sample"), files_df),
        f"{args.output}/pictures",
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a streaming job that updates a table as files land"""
    job_class, *input_tables = STREAMS[args.job]
    batch_limits = {
        "files_per_batch": args.files_per_batch,
        "bytes_per_batch": args.bytes_per_batch,
    }
    streams = [
        stream_table(spark, args.landing, name, **batch_limits) for name in input_tables
    ]
    job_class(spark, args.output).start(*streams, every=args.every).awaitTermination()


def _close_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """publish each day's final worklist after the allowed lateness and quarantine late rows"""
    job = ClosedDays(spark, args.output, dt.timedelta(hours=args.lateness_hours))
    job.start(
        stream_table(spark, args.landing, "trip_snapshots"), args.every
    ).awaitTermination()


def _stream_pictures(spark: SparkSession, args: argparse.Namespace) -> None:
    """update the picture store and the manifest as downloads and parsed rides land"""
    store = thumbnails.ThumbnailStore(spark, args.store)
    downloads_query = stream_downloads(
        stream_table(spark, args.landing, "asset_responses"), store, args.every
    )
    if not args.every:
        downloads_query.awaitTermination()
        spark.streams.resetTerminated()
    parsed_stream = stream_table(spark, args.landing, "parsed_trips")
    manifest = StreamingManifest(spark, args.output)
    manifest.start(
        parsed_stream, store.pictures_path, store.blacklist_path, args.roles, args.every
    )
    spark.streams.awaitAnyTermination()


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """run all stages, from search pages to the picture manifest"""
    store = (
        thumbnails.ThumbnailStore(spark, args.live_store, args.indexed)
        if args.live_store
        else None
    )
    counts_df = daily.run_daily_pipeline(
        spark, args.landing, args.output, args.days, args.as_of, args.roles, store
    )
    counts_df.orderBy("poll_date", ascending=False).show(31)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a predefined query and show the first rows, or save the full result"""
    result_df = all_queries()[args.name](spark, args.landing)
    if args.save:
        sink_table(result_df, args.save)
    else:
        result_df.show()


def day_range(text: str) -> list[dt.date]:
    """Parse ``2023-10-30`` or the inclusive range ``2023-10-30..2023-11-05`` into a list of dates."""
    start, _, end = text.partition("..")
    start_date = dt.date.fromisoformat(start)
    end_date = dt.date.fromisoformat(end or start)
    if end_date < start_date:
        raise argparse.ArgumentTypeError(f"{text} ends before it begins")
    return [
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def moment(text: str) -> AsOf:
    """Parse an ISO datetime, such as ``2023-10-30T21:30``, or a time of day."""
    return (
        dt.datetime.fromisoformat(text) if "-" in text else dt.time.fromisoformat(text)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    argument_specs = {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
        "--landing": {"required": True, "help": "folder of the landed tables"},
        "--output": {"required": True, "help": "folder to write to"},
        "--places": {"required": True, "help": "the ;-separated prefecture file"},
        "--dumps": {"required": True, "help": "folder of dump files"},
        "--logs": {"required": True, "help": "folder of response logs"},
        "--pictures": {"required": True, "help": "folder of picture files"},
        "responses": {"nargs": "+", "help": "Parquet datasets of detail responses"},
        "snapshots": {"help": "the output folder of the snapshots command"},
        "--snapshots": {
            "metavar": "FOLDER",
            "help": "read the output of the snapshots command instead",
        },
        "--single-line": {
            "action": "store_true",
            "help": "no value in the day files holds a line break; split them",
        },
        "--adopt-folder": {
            "metavar": "FOLDER",
            "help": "first take over a folder of picture files",
        },
        "--live-store": {
            "metavar": "FOLDER",
            "help": "do not want the people whom this store holds or blocks",
        },
        "--indexed": {
            "action": "store_true",
            "help": "check people against bucketed indexes; for a large store",
        },
        "--lateness-hours": {
            "type": float,
            "default": 6,
            "help": "after midnight; default %(default)s",
        },
        "--parsed": {
            "required": True,
            "nargs": "+",
            "help": "parsed outputs, or folders of them",
        },
        "--store": {
            "required": True,
            "help": "folder of the picture store and the blacklist",
        },
        "days": {"type": day_range, "help": "DAY or FIRST..LAST"},
        "--days": {
            "type": day_range,
            "help": "DAY or FIRST..LAST; all landed days by default",
        },
        "--as-of": {
            "type": moment,
            "default": EVENING_RUN_TIME,
            "help": "names the outputs; default %(default)s",
        },
        "--origins": {
            "nargs": "+",
            "default": ORIGIN_CITIES,
            "metavar": "CITY",
            "help": "origin cities",
        },
        "--currency": {"default": "EUR", "help": "default %(default)s"},
        "--horizon-days": {
            "type": int,
            "default": 0,
            "help": "also list trips leaving this many days later",
        },
        "--roles": {
            "nargs": "+",
            "choices": ROLES,
            "default": ROLES,
            "help": "whose pictures are wanted",
        },
        "--adopt": {
            "action": "store_true",
            "help": "first take over the landed pictures and blacklist",
        },
        "--day-files": {
            "metavar": "FOLDER",
            "help": "read snapshots from <date>_trips_<run>.csv files instead",
        },
        "--size": {
            "type": int,
            "default": 100,
            "help": "people per role; default %(default)s",
        },
        "--seed": {"type": int, "default": 42, "help": "default %(default)s"},
        "job": {"choices": STREAMS, "metavar": "JOB", "help": "one of %(choices)s"},
        "--every": {
            "help": "keep running with this interval, as in '5 minutes'; else stop once caught up"
        },
        "--files-per-batch": {
            "type": int,
            "help": "take at most this many files at a time",
        },
        "--bytes-per-batch": {
            "type": int,
            "default": BYTES_PER_BATCH,
            "help": "or else so many; default %(default)s",
        },
        "--bytes-per-part": {
            "type": int,
            "default": BYTES_PER_BATCH,
            "help": "of a backlog; default %(default)s",
        },
        "--skip-damage": {
            "action": "store_true",
            "help": "read on after a page that was never finished",
        },
        "--marks": {
            "required": True,
            "help": "folder of finish marks: poll_date, day_counter and page_count",
        },
        "--sources": {
            "nargs": "+",
            "choices": history.SOURCES,
            "default": history.SOURCES,
            "help": "default: all",
        },
        "--buckets": {
            "type": int,
            "default": NAME_BUCKETS,
            "help": "fixed by the first run; default %(default)s",
        },
        "--shards": {
            "type": int,
            "help": "deal the files over this many sub-folders, to be listed in parallel",
        },
        "--save": {"metavar": "FOLDER", "help": "save the whole result here"},
    }
    snapshot_args = ["--snapshots", "--day-files", "--single-line"]
    sync_args = [
        "--landing",
        "--parsed",
        "--store",
        "--roles",
        "--adopt",
        "--adopt-folder",
        "--indexed",
    ]
    commands: dict[str, tuple[Command, Sequence[str]]] = {
        "import-archive": (
            _import_archive,
            ["--places", "--logs", "--dumps", "--pictures", "--landing"],
        ),
        "plan-requests": (
            _plan_requests,
            ["days", "--places", "--output", "--origins", "--currency"],
        ),
        "retry-requests": (
            _retry_requests,
            ["--landing", "--output", "--days", "--origins", "--currency"],
        ),
        "snapshots": (_snapshots, ["--landing", "--output", "--days", "--origins"]),
        "worklist": (_worklist, ["--landing", "--output", "--days", "--horizon-days"]),
        "refresh-worklist": (_refresh_worklist, ["snapshots", "--output"]),
        "enrich": (
            _enrich,
            ["--landing", "--output", "--days", "--as-of", *snapshot_args],
        ),
        "retry-loop": (
            _retry_loop,
            ["--landing", "--output", "--days", "--as-of", *snapshot_args],
        ),
        "parse-dumps": (_parse_dumps, ["--dumps", "--output"]),
        "salvage-dumps": (_salvage_dumps, ["--dumps", "--output"]),
        "salvage-logs": (_salvage_logs, ["--logs", "--output"]),
        "recover-trips": (_recover_trips, ["--logs", "--landing", "--output"]),
        "backfill": (_backfill, ["--landing", "--output", "--sources"]),
        "grow-rides": (_grow_rides, ["responses", "--output"]),
        "thumbnails": (_thumbnails, sync_args),
        "thumbnails-by-day": (_thumbnails_by_day, [*sync_args, "--days"]),
        "adopt-pictures": (_adopt_pictures, ["--pictures", "--store"]),
        "compact-pictures": (_compact_pictures, ["--store", "--buckets"]),
        "export-pictures": (_export_pictures, ["--store", "--output", "--shards"]),
        "coding-sample": (
            _coding_sample,
            ["--landing", "--output", "--size", "--seed"],
        ),
        "stream": (
            _stream,
            [
                "job",
                "--landing",
                "--output",
                "--every",
                "--files-per-batch",
                "--bytes-per-batch",
            ],
        ),
        "follow-logs": (
            _follow_logs,
            ["--logs", "--output", "--every", "--bytes-per-part", "--skip-damage"],
        ),
        "follow-dumps": (
            _follow_dumps,
            ["--dumps", "--output", "--every", "--bytes-per-part"],
        ),
        "publish-runs": (
            _publish_runs,
            ["--landing", "--marks", "--output", "--origins", "--every"],
        ),
        "close-days": (
            _close_days,
            ["--landing", "--output", "--lateness-hours", "--every"],
        ),
        "stream-pictures": (
            _stream_pictures,
            ["--landing", "--store", "--output", "--roles", "--every"],
        ),
        "daily": (
            _daily,
            [
                "--landing",
                "--output",
                "--days",
                "--as-of",
                "--roles",
                "--live-store",
                "--indexed",
            ],
        ),
        "query": (_query, ["name", "--landing", "--save"]),
    }
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
