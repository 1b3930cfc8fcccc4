"""Ingest, catalog, search and analyse software vulnerability records."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flawdex import queries
from flawdex.operators import details, lists, search, sql
from flawdex.operators.saved_searches import CRITERIA
from flawdex.operators.shards import EXCLUDED_NAMES
from flawdex.plans.catalog import CatalogStore, backfill_year, load, upsert
from flawdex.plans.chain import build_catalog
from flawdex.plans.consolidate import Combined, consolidate
from flawdex.plans.ingest import FULL_PAGE_SIZE, Ingest, ingest
from flawdex.plans.refresh import refresh
from flawdex.session import build_session
from flawdex.sources.catalog import Catalog
from flawdex.sources.inputs import read_table, stream_table
from flawdex.sources.landing import read_page_files
from flawdex.streaming.feed import DistinctRevisions, PageIngest, RunProgress
from flawdex.streaming.records import (
    CatalogUpdates,
    DailyChanges,
    HomeLists,
    ShardConsolidation,
)
from flawdex.streaming.searches import LookupMisses, SearchAlerts

# Each streaming job, the table that it follows, and the table that it looks things up in.
STREAMING_JOBS = {
    "ingest": (PageIngest, "feed_pages", None),
    "run-progress": (RunProgress, "feed_pages", "feed_runs"),
    "revisions": (DistinctRevisions, "feed_items", None),
    "consolidate": (ShardConsolidation, "shard_files", None),
    "upsert": (CatalogUpdates, "flat_records", None),
    "daily-changes": (DailyChanges, "flat_records", None),
    "home-lists": (HomeLists, "flat_records", None),
    "alerts": (SearchAlerts, "flat_records", "search_forms"),
    "lookup-misses": (LookupMisses, "detail_requests", "cves"),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print its result or save it as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flawdex").setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(), args)
    except (ValueError, FileNotFoundError) as problem:
        parser.error(str(problem))
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """turn a folder of page-<offset>-<attempt>.json files into a CSV shard"""
    job = ingest(spark, args.source, args.destination, args.start_index, args.page_size)
    return job.runs.read()


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """go on with a stopped ingest once retries have landed"""
    job = Ingest(spark, args.destination)
    job.resume(read_page_files(spark, args.source))
    return job.runs.read()


def _consolidate(spark: SparkSession, args: Arguments) -> DataFrame:
    """combine a folder of CSV shards into one data set"""
    return consolidate(spark, args.source, args.destination, args.exclude).counts.read()


def _load(spark: SparkSession, args: Arguments) -> None:
    """load the catalog from a consolidation's destination or a data folder's flat_records"""
    load(_read_flat_records(spark, args.source), args.destination)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """rebuild one publication year of the catalog, from the same sources as load"""
    backfill_year(_read_flat_records(spark, args.source), args.destination, args.year)


def _build(spark: SparkSession, args: Arguments) -> None:
    """ingest, consolidate and load a data folder's feed_runs and feed_pages"""
    runs, fetches = (
        read_table(spark, args.source, name) for name in ("feed_runs", "feed_pages")
    )
    build_catalog(runs, fetches, args.destination)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """ingest and consolidate a data folder into two plain CSV folders, replacing their content"""
    runs, fetches = (
        read_table(spark, args.source, name) for name in ("feed_runs", "feed_pages")
    )
    refresh(runs, fetches, args.shards, args.combined)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """merge a data folder's feed_items into the catalog"""
    upsert(
        read_table(spark, args.source, "feed_items"),
        args.destination,
        label=args.source,
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """run a streaming job on what has landed in a data folder since it last ran"""
    job_type, followed, looked_up = STREAMING_JOBS[args.job]
    tables = [read_table(spark, args.source, looked_up)] if looked_up else []
    job = job_type(spark, args.destination, *tables)
    stream = stream_table(spark, args.source, followed)
    if args.every:
        job.follow(stream, args.every).awaitTermination()
    else:
        job.catch_up(stream)


def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """show one page of a search, with figures over all its hits"""
    criteria = search.Criteria(**{name: getattr(args, name) for name in CRITERIA})
    records = _catalog(spark, args.catalog).read(criteria.start_date, criteria.end_date)
    return search.display_page(records, criteria, args.page, args.per_page)


def _home(spark: SparkSession, args: Arguments) -> DataFrame:
    """show the most recent and the most critical records"""
    return lists.home_lists(_catalog(spark, args.catalog).read(), args.recent_after)


def _detail(spark: SparkSession, args: Arguments) -> DataFrame:
    """show one record"""
    return details.detail(_catalog(spark, args.catalog).read(), args.cve_id)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """answer SQL on the catalog, which is the table cves"""
    return sql.query_catalog(
        _catalog(spark, args.catalog).read(), args.text, dict(args.bind)
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a ready-made query on a data folder"""
    return queries.get_queries_by_name()[args.name](spark, args.source)


def _catalog(spark: SparkSession, destination: str) -> Catalog:
    return CatalogStore(spark, destination).catalog


def _read_flat_records(spark: SparkSession, source: str) -> DataFrame:
    combined = Combined(spark, source)
    if combined.data.exists():
        return combined.records()
    return read_table(spark, source, "flat_records")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flawdex", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet instead"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *positional: str) -> Callable:
        name = command.__name__.lstrip("_")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for argument in positional:
            options.add_argument(argument)
        return options.add_argument

    option = add(_ingest, "source", "destination")
    option("--start-index", type=int, default=0)
    option("--page-size", type=int, default=FULL_PAGE_SIZE)

    add(_resume, "source", "destination")

    option = add(_consolidate, "source", "destination")
    option("--exclude", nargs="*", default=EXCLUDED_NAMES, metavar="NAME")

    add(_load, "source", "destination")
    add(_build, "source", "destination")
    add(_refresh, "source", "shards", "combined")
    add(_upsert, "source", "destination")

    option = add(_backfill, "source", "destination")
    option("year", type=int)

    option = add(_stream, "source", "destination")
    option("job", choices=STREAMING_JOBS)
    option(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )

    option = add(_search, "catalog")
    for criterion in CRITERIA:
        option(f"--{criterion.replace('_', '-')}")
    option("--page", type=int, default=1)
    option("--per-page", type=int, default=search.PER_PAGE)

    option = add(_home, "catalog")
    option("--recent-after", default=lists.RECENT_AFTER, metavar="DAY")

    add(_detail, "catalog", "cve_id")

    option = add(_sql, "catalog", "text")
    option("--bind", nargs=2, action="append", default=[], metavar=("MARKER", "VALUE"))

    option = add(_query, "source")
    option("name", choices=queries.get_queries_by_name(), metavar="name")
    return parser
