"""Run Spark jobs over street-map extracts and bike-share trips."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kerbstone.catalog import discover_queries
from kerbstone.filesystem import published
from kerbstone.functions.tags import HIGHWAY_KEY
from kerbstone.operators.elements import explode_tags
from kerbstone.plans.census.features import rank_all_highways
from kerbstone.plans.loading.ingest import ExtractWarehouse
from kerbstone.plans.loading.splitting import split_extracts
from kerbstone.plans.loading.xml_columns import parse_and_report
from kerbstone.plans.reports.batch import run_reports
from kerbstone.plans.reports.jobs import REPORTS, run_report
from kerbstone.plans.sketches.value_filter import ValueFilter
from kerbstone.plans.upkeep.export import export_ways
from kerbstone.plans.upkeep.merge import merge_extracts
from kerbstone.plans.upkeep.stored_map import StoredMap
from kerbstone.plans.upkeep.tiles import split_into_tiles
from kerbstone.schemas import ELEMENT_KINDS
from kerbstone.session import build_session
from kerbstone.sources.lines import read_markup
from kerbstone.sources.tables import Tables
from kerbstone.streaming.edits import EditSessions, LatestElements, StreetAddressCounts
from kerbstone.streaming.extracts import BuildingCounts
from kerbstone.streaming.trips import HourlyDepartures, TopStartPlaces, TripIngest

log = logging.getLogger("kerbstone")

_PATH_HELP = {
    "extracts": "map XML: a file, a folder, a pattern, or a .parquet table of lines",
    "trips": "trip CSV: a file, a folder, a pattern, or a .parquet table of lines",
    "tables": "a data folder with the Parquet tables",
    "output": "a folder to create; it must not exist",
    "store": "the folder that holds this job's state from run to run",
}

# Job name -> (job class, streaming source table, static tables).
_STREAMS = {
    "building_count": (BuildingCounts, "extract_lines", ()),
    "trip_ingest": (TripIngest, "bike_trips", ()),
    "top_start_places": (TopStartPlaces, "bike_trips", ("elements",)),
    "hourly_departures": (HourlyDepartures, "bike_trips", ()),
    "latest_elements": (LatestElements, "map_edits", ()),
    "street_address_counts": (StreetAddressCounts, "map_edits", ("nodes", "ways")),
    "edit_sessions": (EditSessions, "map_edits", ()),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            build_session(
                f"kerbstone {args.command}", args.master, dict(args.conf or ())
            ),
            args,
        )
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _run_report(spark: SparkSession, args: Namespace) -> None:
    report = REPORTS[args.command]
    report_df = run_report(
        spark, report, args.extracts, args.trips, args.output, args.tag_key
    )
    if report.text is None:
        report.show(report_df)


def _run_reports(spark: SparkSession, args: Namespace) -> None:
    """Run several standard reports over one parse of the XML, keeping those that are already stored."""
    run_reports(
        spark, args.extracts, args.trips, args.store, args.only, args.tag_key
    ).show(truncate=False)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the XML files that are new, or were cut off before, into map tables and a quarantine."""
    warehouse = ExtractWarehouse(spark, args.store)
    warehouse.load(read_markup(spark, args.extracts))
    warehouse.table("ledger").groupBy("kind").sum(
        "loaded", "malformed", "bad_id"
    ).show()


def _run_split(spark: SparkSession, args: Namespace) -> None:
    """Rewrite XML files of any size and layout with one record per line, setting malformed records aside."""
    split_extracts(read_markup(spark, args.extracts), args.output).groupBy(
        "kind", "status"
    ).count().show()


def _run_parse(spark: SparkSession, args: Namespace) -> None:
    """Parse the table of XML records into the tables `elements` and `skipped`."""
    with published(spark, args.output) as staging:
        parse_and_report(
            Tables(spark, args.tables).xml_records, f"{staging}/skipped"
        ).write.parquet(f"{staging}/elements")


def _run_summarise_tags(spark: SparkSession, args: Namespace) -> None:
    """Store a compact summary of all tag values, against which names can be screened without the map."""
    ValueFilter.build(
        explode_tags(Tables(spark, args.tables).elements), "v", args.output
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Write a data folder whose map tables hold each element once, at its latest version."""
    if args.store:
        source_dfs = [
            ExtractWarehouse(spark, args.store).table(f"{kind}s")
            for kind in ELEMENT_KINDS
        ]
    else:
        source_dfs = [
            Tables(spark, args.tables).read(f"map_{kind}s") for kind in ELEMENT_KINDS
        ]
    merge_extracts(*source_dfs, args.output)


def _run_apply_edits(spark: SparkSession, args: Namespace) -> None:
    """Apply the edits to a stored map, which the first run starts from the map tables."""
    tables = Tables(spark, args.tables)
    stored_map = StoredMap(spark, args.store)
    stored_map.start_from(tables.nodes, tables.ways)
    stored_map.apply(tables.edits)


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Write the ways with one tag key, and their nodes, as XML files."""
    tables = Tables(spark, args.tables)
    export_ways(tables.nodes, tables.ways, args.output, args.key, args.values)


def _run_tiles(spark: SparkSession, args: Namespace) -> None:
    """Split the map into tiles that can be read alone."""
    tables = Tables(spark, args.tables)
    split_into_tiles(tables.nodes, tables.ways, args.output)


def _run_rank_highways(spark: SparkSession, args: Namespace) -> None:
    """Write all highways as text, those with the most nodes first."""
    rank_all_highways(Tables(spark, args.tables).ways, args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Follow a feed from where the last run stopped."""
    tables = Tables(spark, args.tables)
    job_class, source_table, static_tables = _STREAMS[args.job]
    job = job_class(
        spark, args.store, *(getattr(tables, name) for name in static_tables)
    )
    job.start(tables.stream(source_table), args.every).awaitTermination()
    job.result().show(truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run any ready-made query, and print its first rows or write them all as Parquet."""
    query = discover_queries()[args.name]
    if args.output is None:
        query(spark, args.tables).show(truncate=False)
    else:
        with published(spark, args.output) as staging:
            query(spark, args.tables).write.parquet(staging)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_command(
    subparsers, name: str, run: Callable, *path_options: str, summary: str | None = None
) -> ArgumentParser:
    """Add a subcommand that requires `path_options`. Its help text is `summary`, or else the docstring of `run`."""
    summary = summary or run.__doc__
    subparser = subparsers.add_parser(
        name,
        help=summary,
        description=summary,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(run=run)
    for option in path_options:
        _add_path_option(subparser, option, required=True)
    subparser.add_argument(
        "--master",
        metavar="URL",
        help="the cluster address, unless spark-submit gives it",
    )
    subparser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return subparser


def _add_path_option(parser, name: str, required: bool = False) -> None:
    parser.add_argument(
        f"--{name}", required=required, metavar="PATH", help=_PATH_HELP[name]
    )


def _add_tag_key_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tag-key",
        metavar="KEY",
        help="match station names only against tags with this key",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbstone", description=__doc__)
    queries = discover_queries()
    parser.set_defaults(trips=None, output=None, tag_key=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, report in REPORTS.items():
        subparser = _add_command(
            subparsers, name, _run_report, "extracts", summary=queries[name].__doc__
        )
        if report.text:
            _add_path_option(subparser, "output", required=True)
        if report.reads_trips:
            _add_path_option(subparser, "trips", required=True)
            _add_tag_key_option(subparser)

    reports_parser = _add_command(
        subparsers, "reports", _run_reports, "extracts", "store"
    )
    reports_parser.add_argument(
        "--only", nargs="+", choices=REPORTS, default=list(REPORTS), metavar="REPORT"
    )
    _add_path_option(reports_parser, "trips")
    _add_tag_key_option(reports_parser)

    _add_command(subparsers, "ingest", _run_ingest, "extracts", "store")
    _add_command(subparsers, "split", _run_split, "extracts", "output")
    _add_command(subparsers, "parse", _run_parse, "tables", "output")
    _add_command(subparsers, "summarise_tags", _run_summarise_tags, "tables", "output")
    source_group = _add_command(
        subparsers, "merge", _run_merge, "output"
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--store", metavar="PATH", help="the folder that `ingest` loads into"
    )
    _add_path_option(source_group, "tables")

    _add_command(subparsers, "apply_edits", _run_apply_edits, "tables", "store")
    _add_command(subparsers, "tiles", _run_tiles, "tables", "output")
    _add_command(subparsers, "rank_highways", _run_rank_highways, "tables", "output")

    export_parser = _add_command(subparsers, "export", _run_export, "tables", "output")
    export_parser.add_argument(
        "--key", default=HIGHWAY_KEY, help="default: %(default)s"
    )
    export_parser.add_argument(
        "--values", nargs="+", metavar="VALUE", help="default: any value"
    )

    stream_parser = _add_command(subparsers, "stream", _run_stream, "tables", "store")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )

    query_parser = _add_command(subparsers, "query", _run_query, "tables")
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.epilog = "\n".join(
        [
            "queries:",
            *(f"  {name:32}{query.__doc__}" for name, query in queries.items()),
        ]
    )
    _add_path_option(query_parser, "output")
    return parser
