"""Command-line interface. See ``python -m tidemark --help``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemark.operators import quality, staging
from tidemark.operators.views import MAX_LIMIT
from tidemark.plans import extracting, loading, releases, risk_run
from tidemark.plans.area_index import AreaIndex
from tidemark.plans.cold_start import WorldFeeds
from tidemark.plans.serving import ResultViews
from tidemark.plans.stages import PipelineStages
from tidemark.plans.warehouse import Warehouse
from tidemark.queries.index import all_queries
from tidemark.regions import MAX_REGIONS, RegionCatalog
from tidemark.runtime import build_session, checkpoint_dataframe
from tidemark.sources.landing import read_landed_lines, read_landing
from tidemark.sources.region_file import read_region_file
from tidemark.sources.tables import read_catalog, read_table, get_path_fingerprint
from tidemark.streaming.ingest import EventIngest, JsonLinesEventIngest

FEEDS = ("raw_events", "daily_effort")

REQUIRED_OPTIONS = {
    "store": "root folder of the warehouse",
    "regions": "a YAML file of regions, or a folder with the sea_regions table",
    "landing": "folder of downloads, laid out as <download>/<region>/<file>",
    "sites": "folder with the worldwide site export",
    "data": "folder of input tables",
    "file": "a GeoJSON file of any size",
}

VIEW_OPTIONS = {
    "region": {},
    "vessel_id": {},
    "mpa_id": {},
    "min_score": {"type": float},
    "limit": {"type": int},
    "offset": {"type": int},
    "box": {"type": float, "nargs": 4, "metavar": ("WEST", "SOUTH", "EAST", "NORTH")},
}


def _catalog(spark: SparkSession, path: str) -> RegionCatalog:
    return (
        read_region_file(spark, path)
        if path.endswith((".yml", ".yaml"))
        else read_catalog(spark, path)
    )


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root``, raising if it has no runs so a mistyped path does not look like empty results."""
    warehouse = Warehouse(spark, root)
    if not warehouse.run_progress.exists():
        raise FileNotFoundError(f"No run has been started in {root}.")
    return warehouse


def _import_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing raw tables and logs."""
    loading.import_tables(Warehouse(spark, args.store), args.data)


def _load_areas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a worldwide site export by region and load each region's areas."""
    warehouse = Warehouse(spark, args.store)
    regions = releases.load_release(
        warehouse, _catalog(spark, args.regions), args.sites, args.plain_export
    )
    print(f"Loaded the areas of {len(regions)} region(s).")
    _show_invalid_site_ids(warehouse)


def _adopt_areas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a new site export, rebuild zones and flags, and show the areas whose event counts changed most."""
    warehouse = Warehouse(spark, args.store)
    impact_df = releases.apply_release(
        warehouse, _catalog(spark, args.regions), args.sites, args.plain_export
    )
    impact_df.orderBy(F.abs(expr("events_after - events_before")).desc()).show(
        MAX_LIMIT, truncate=False
    )
    _show_invalid_site_ids(warehouse)


def _show_invalid_site_ids(warehouse: Warehouse) -> None:
    invalid_df = warehouse.worldwide().misnumbered_areas.read()
    if count := invalid_df.count():
        print(
            f"{count} feature(s) are no areas, because their site id is not a whole number:"
        )
        invalid_df.drop("region").show(truncate=False)


def _load_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the worldwide raw_events and daily_effort tables by region and load them."""
    warehouse = Warehouse(spark, args.store)
    catalog = _catalog(spark, args.regions)
    events_df, effort_df = (read_table(spark, args.data, name) for name in FEEDS)
    events_fingerprint, effort_fingerprint = (
        get_path_fingerprint(spark, f"{args.data}/{name}.parquet") for name in FEEDS
    )
    extracting.extract_events(
        warehouse, catalog, staging.stage_events(events_df), events_fingerprint
    )
    extracting.extract_effort(warehouse, catalog, effort_df, effort_fingerprint)
    loading.load_extracts(warehouse, catalog)


def _load_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON Lines event downloads of any size."""
    warehouse = Warehouse(spark, args.store)
    catalog = _catalog(spark, args.regions)
    rejected_df = loading.load_event_lines(
        warehouse, catalog, read_landed_lines(spark, args.landing)
    )
    print(f"{rejected_df.count()} line(s) were set aside.")


def _load_sites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the stored worldwide site layer with a GeoJSON file, only if the entire file is valid."""
    print(
        f"The layer has {loading.load_site_collection(Warehouse(spark, args.store), args.file).count()} feature(s)."
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the event files listed in the landing folder's manifest that have not been ingested yet."""
    catalog = _catalog(spark, args.regions)
    file_job = EventIngest(spark, f"{args.store}/streams/ingest", catalog, args.landing)
    jsonl_job = JsonLinesEventIngest(
        spark, f"{args.store}/streams/line_ingest", catalog, args.landing
    )
    file_job.manifest.add_downloads(None if args.sweep else args.download)
    for job in (file_job, jsonl_job):
        job.catch_up(job.manifest.stream())


def _update_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the buffered areas and their spatial index."""
    refreshed_regions = AreaIndex(Warehouse(spark, args.store)).follow_raw_areas(
        _catalog(spark, args.regions)
    )
    print(f"Renewed the index of {len(refreshed_regions)} region(s).")


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerun one stage for the selected regions from stored data."""
    stages = PipelineStages(
        Warehouse(spark, args.store), _catalog(spark, args.regions).only(args.region)
    )
    getattr(stages, args.stage)()


def _read_inputs(spark: SparkSession, args: argparse.Namespace) -> risk_run.Inputs:
    if args.feeds:
        return WorldFeeds.of_folder(spark, args.feeds)
    return risk_run.Downloads(
        read_landing(spark, args.landing), read_landed_lines(spark, args.landing)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline (load, score, map, alert) for all regions or a single region."""
    warehouse = Warehouse(spark, args.store)
    catalog = _catalog(spark, args.regions)
    _show_run(
        risk_run.run(
            warehouse, catalog, _read_inputs(spark, args), args.region, args.run_id
        )
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume the most recently started run."""
    warehouse = Warehouse(spark, args.store)
    catalog = _catalog(spark, args.regions)
    _show_run(risk_run.resume(warehouse, catalog, _read_inputs(spark, args)))


def _show_run(run: risk_run.RiskRun) -> None:
    print(f"Run {run.run_id} is complete.")
    run.report().orderBy("region").show(MAX_REGIONS, truncate=False)


def _run_checks(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data quality checks on a warehouse and exit with status 1 if any check fails."""
    warehouse = _open_existing_warehouse(spark, args.store)
    report_df = quality.run_data_checks(
        staging.stage_events(warehouse.raw_events.read()),
        staging.stage_effort(warehouse.raw_effort.read()),
        staging.stage_areas(warehouse.raw_areas.read()),
        warehouse.vessel_mart.read(),
    )
    report_df = checkpoint_dataframe(report_df)
    report_df.show(truncate=False)
    return 0 if quality.all_passed(report_df) else 1


def _show_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show stored results."""
    results = ResultViews(
        _open_existing_warehouse(spark, args.store), _catalog(spark, args.regions)
    )
    view_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in VIEW_OPTIONS and value is not None
    }
    args.view(results, **view_kwargs).show(MAX_LIMIT, truncate=False)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a retention job may remove. Nothing is deleted."""
    for folder in _open_existing_warehouse(spark, args.store).superseded():
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and either show its first rows or write the full result."""
    query = all_queries()[args.name]
    options = dict(map(_parse_option, args.set))
    supported_options = list(inspect.signature(query).parameters)[2:]
    if not options.keys() <= set(supported_options):
        raise ValueError(
            f"The options of {args.name} are: {', '.join(supported_options) or 'none'}."
        )
    result_df = query(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _add_view_subcommands(show_parser: argparse.ArgumentParser) -> None:
    """Register each public method of ``ResultViews`` as a subcommand, with its parameters as options."""
    subparsers = show_parser.add_subparsers(required=True)
    for name, view in vars(ResultViews).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=view.__doc__, description=view.__doc__
            )
            subparser.set_defaults(view=view)
            for parameter in list(inspect.signature(view).parameters.values())[1:]:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, **VIEW_OPTIONS[parameter.name]
                )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Vessel risk analytics around protected areas."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(
                f"--{option}", required=True, help=REQUIRED_OPTIONS[option]
            )
        return subparser

    add_command("import", _import_tables, "store", "data")
    for name, action in (("load-areas", _load_areas), ("adopt-areas", _adopt_areas)):
        areas_parser = add_command(name, action, "store", "regions", "sites")
        areas_parser.add_argument(
            "--plain-export",
            action="store_true",
            help="also read files not named *polygons",
        )
    add_command("load-feeds", _load_feeds, "store", "regions", "data")
    add_command("load-lines", _load_lines, "store", "regions", "landing")
    add_command("load-sites", _load_sites, "store", "file")
    ingest_parser = add_command("ingest", _ingest, "store", "regions", "landing")
    ingest_parser.add_argument(
        "--download",
        action="append",
        default=[],
        help="announce this folder first; may be repeated",
    )
    ingest_parser.add_argument(
        "--sweep",
        action="store_true",
        help="announce every file in the landing folder first",
    )
    add_command("index", _update_index, "store", "regions")
    rebuild_parser = add_command("rebuild", _rebuild, "store", "regions")
    rebuild_parser.add_argument("stage", choices=["transform", "score", "export"])
    rebuild_parser.add_argument(
        "--region",
        action="append",
        required=True,
        help="a region to rebuild; may be repeated",
    )
    run_parser = add_command("run", _run, "store", "regions")
    resume_parser = add_command("resume", _resume, "store", "regions")
    for subparser in (run_parser, resume_parser):
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--landing", help=REQUIRED_OPTIONS["landing"])
        input_group.add_argument(
            "--feeds",
            help="folder with the worldwide raw_events, daily_effort and world_sites tables",
        )
    run_parser.add_argument("--region", help="run for this region alone")
    run_parser.add_argument(
        "--run-id",
        help="name of the run; repeating it continues that run instead of starting another",
    )
    add_command("check", _run_checks, "store")
    add_command("superseded", _list_superseded, "store")
    _add_view_subcommands(add_command("show", _show_results, "store", "regions"))
    query_parser = add_command("query", _run_query, "data")
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option, as in offset=0",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.action(spark or build_session(), args) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(2, f"tidemark: {exc}\n")
