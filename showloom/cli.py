"""Command-line interface with one subcommand per job.

The exit status is 0 on success, 1 if the job completed but data checks failed, and 2 if it could not complete.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from showloom import schema
from showloom.changes import merging, snapshots
from showloom.errors import CatalogError
from showloom.model.star import FACTS, read_star
from showloom.model.wide import publish_wide_view
from showloom.plans import dashboards, loading, modelling, publishing, refresh
from showloom.plans.runs import JobResult
from showloom.quality import star_checks
from showloom.registry import get_all_queries
from showloom.reports.star.selection import StarSelection
from showloom.reports.view.selection import ViewSelection
from showloom.session import build_session, create_summary_df
from showloom.sources.landing import LandedFiles
from showloom.sources.warehouse import Warehouse
from showloom.streaming import change_feed, genre_counts, landing

logger = logging.getLogger(__name__)

Command = Callable[[Namespace], JobResult | DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("showloom").setLevel(logging.INFO)
    try:
        result = args.command(args)
    except CatalogError as error:
        logger.error("%s", error)
        return 2
    if result is None:
        return 0
    job_result = result if isinstance(result, JobResult) else JobResult(result)
    job_result.report.show(args.rows, truncate=48)
    if not job_result.passed:
        logger.error("%s", job_result.failure)
    return 0 if job_result.passed else 1


def _list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> DataFrame | None:
    """Run a built-in query over the Parquet input tables in a directory."""
    result_df = get_all_queries()[args.name](_build_spark_session(args), args.data_dir)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _check_landing(args: Namespace) -> JobResult:
    """Validate the CSV files in a landing directory without loading them."""
    warehouse = _get_warehouse(args)
    return loading.check_landing(
        warehouse, LandedFiles.open(warehouse.spark, args.folder)
    )


def _load(args: Namespace) -> DataFrame:
    """Overwrite the raw table with the valid CSV files in a landing directory and list the rejected files."""
    warehouse = _get_warehouse(args)
    files = LandedFiles.open(warehouse.spark, args.folder)
    loading.check_landing(warehouse, files)
    loading.load_raw(warehouse, files, args.strict)
    return loading.get_rejected_files(warehouse)


def _refresh(args: Namespace) -> JobResult:
    """Validate a landing directory, load the raw table, then build and test the star schema."""
    return refresh.refresh_catalog(
        _get_warehouse(args), args.folder, **_run_options(args)
    )


def _model(args: Namespace) -> JobResult:
    """Stage and audit a raw catalogue, then build and test the star schema."""
    warehouse = _get_warehouse(args)
    if args.parquet:
        raw = warehouse.spark.read.parquet(args.parquet)
    else:
        raw = (
            warehouse.spark.table(args.table)
            if args.table
            else warehouse.read(schema.RAW_TABLE)
        )
    return refresh.clean_and_model(warehouse, raw, **_run_options(args))


def _publish(args: Namespace) -> JobResult:
    """Quarantine invalid raw rows, build the star schema from the rest and publish it if the data tests pass."""
    warehouse = _get_warehouse(args)
    return publishing.publish_star(warehouse, warehouse.read(schema.RAW_TABLE))


def _test(args: Namespace) -> JobResult:
    """Run the data tests on the stored star schema."""
    return modelling.check_star(_get_warehouse(args))


def _coverage(args: Namespace) -> DataFrame:
    """Count the covered, missing and orphaned ids in each table of the stored star schema."""
    return star_checks.compute_coverage(read_star(_get_warehouse(args)))


def _star_dashboard(args: Namespace) -> DataFrame:
    """Write all datasets for the star dashboard. Year filters apply to the release year."""
    selection = StarSelection(args.types, args.from_year, args.to_year, args.ratings)
    top_k_limits = dashboards.TopKLimits(
        args.top_countries, args.top_directors, args.top_genres
    )
    return dashboards.refresh_star_dashboard(
        _get_warehouse(args), selection, top_k_limits
    )


def _view_dashboard(args: Namespace) -> DataFrame:
    """Publish the wide view and write all datasets for its dashboard. Year filters apply to the year added."""
    warehouse = _get_warehouse(args)
    publish_wide_view(warehouse)
    selection = ViewSelection(args.types, args.genres, args.from_year, args.to_year)
    return dashboards.refresh_view_dashboard(warehouse, selection)


def _studies(args: Namespace) -> DataFrame:
    """Write the genre, country and director studies for one or more ranges of years added."""
    warehouse = _get_warehouse(args)
    range_rows = [
        (selection_id, *years)
        for selection_id, years in enumerate(args.years or [(None, None)], 1)
    ]
    ranges_df = create_summary_df(
        warehouse.spark, range_rows, "selection_id long, year_lo long, year_hi long"
    )
    return dashboards.refresh_studies(
        warehouse, warehouse.read(schema.RAW_TABLE), ranges_df
    )


def _merge(args: Namespace) -> DataFrame | None:
    """Merge Parquet change files into the raw table and, if it exists, the star schema."""
    warehouse = _get_warehouse(args)
    changes_df = warehouse.spark.read.schema(schema.CHANGES_SCHEMA).parquet(args.folder)
    merging.merge_into_raw(warehouse, changes_df)
    return (
        merging.merge_into_star(warehouse, changes_df)
        if warehouse.exists(FACTS)
        else None
    )


def _history(args: Namespace) -> None:
    """Merge full snapshots from Parquet files into the history table."""
    warehouse = _get_warehouse(args)
    snapshots.merge_history(
        warehouse,
        warehouse.spark.read.schema(schema.SNAPSHOTS_SCHEMA).parquet(args.folder),
    )


def _stream(args: Namespace) -> None:
    """Run a streaming query that updates a table as CSV files or Parquet change files arrive in a directory."""
    warehouse = _get_warehouse(args)
    if args.name == "landing":
        query = landing.start_landing_load(warehouse, args.folder, args.interval)
    else:
        changes_df = change_feed.read_changes(warehouse.spark, args.folder)
        if args.name == "genre-counts":
            raw = warehouse.read(schema.RAW_TABLE)
            query = genre_counts.start_genre_counts(
                raw, changes_df, warehouse, args.interval
            )
        elif args.name == "current-titles":
            query = change_feed.start_current_titles(
                changes_df, warehouse, args.interval
            )
        else:
            query = change_feed.start_daily_quality(
                changes_df, warehouse, args.interval
            )
    query.awaitTermination()


def _superseded(args: Namespace) -> None:
    """List the directories of superseded table versions, which can be deleted while no jobs are running."""
    for folder in _get_warehouse(args).superseded_folders():
        print(folder)


def _run_options(args: Namespace) -> dict:
    return {"strict": args.strict, "resume": args.resume, "buckets": args.buckets}


def _build_spark_session(args: Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )


def _get_warehouse(args: Namespace) -> Warehouse:
    spark = _build_spark_session(args)
    return (
        Warehouse.create(spark, args.namespace, args.location)
        if args.location
        else Warehouse(spark, args.namespace)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="showloom",
        description="Load, model, test and analyse film and TV catalogues.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    session_parser = ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    session_parser.add_argument(
        "--rows", type=int, default=30, help="rows of the result to print"
    )

    warehouse_parser = ArgumentParser(add_help=False, parents=[session_parser])
    warehouse_parser.add_argument(
        "--namespace", required=True, help="the database that holds the tables"
    )
    warehouse_parser.add_argument(
        "--location",
        help="absolute path or URI at which to create the namespace if it is missing",
    )

    run_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on one refused file or unreadable date",
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped run completed",
    )
    run_parser.add_argument(
        "--buckets",
        type=int,
        help="bucket the star by show_id, so that its joins need no shuffle",
    )

    dashboard_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    dashboard_parser.add_argument("--from-year", type=int)
    dashboard_parser.add_argument("--to-year", type=int)

    add_command("list", _list)
    query_parser = add_command("query", _query, session_parser)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see `showloom list`"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder to write all rows to, as Parquet"
    )

    add_command("check-landing", _check_landing, warehouse_parser).add_argument(
        "folder"
    )
    load_parser = add_command("load", _load, warehouse_parser)
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on one refused file"
    )
    add_command("refresh", _refresh, run_parser).add_argument("folder")
    source_group = add_command(
        "model", _model, run_parser
    ).add_mutually_exclusive_group()
    source_group.add_argument(
        "--table", help="the raw table, if not the namespace's raw_titles"
    )
    source_group.add_argument(
        "--parquet", help="Parquet files to read instead of a table"
    )
    add_command("publish", _publish, warehouse_parser)
    add_command("test", _test, warehouse_parser)
    add_command("coverage", _coverage, warehouse_parser)

    star_parser = add_command("star-dashboard", _star_dashboard, dashboard_parser)
    star_parser.add_argument("--types", nargs="*", default=schema.SHOW_TYPES)
    star_parser.add_argument("--ratings", nargs="*")
    for name, limit in vars(dashboards.TopKLimits()).items():
        star_parser.add_argument(f"--top-{name}", type=int, default=limit)
    view_parser = add_command("view-dashboard", _view_dashboard, dashboard_parser)
    view_parser.add_argument("--types", nargs="*")
    view_parser.add_argument("--genres", nargs="*")
    add_command("studies", _studies, warehouse_parser).add_argument(
        "--years", type=int, nargs=2, action="append", metavar=("FROM", "TO")
    )

    add_command("merge", _merge, warehouse_parser).add_argument("folder")
    add_command("history", _history, warehouse_parser).add_argument("folder")
    stream_parser = add_command("stream", _stream, warehouse_parser)
    stream_parser.add_argument(
        "name", choices=["landing", "current-titles", "genre-counts", "daily-quality"]
    )
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--interval",
        help='run until stopped, at an interval such as "1 minute"; else catch up once',
    )
    add_command("superseded", _superseded, warehouse_parser)
    return parser
