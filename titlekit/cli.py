"""The command line: ``titlekit <command> --help`` describes each command."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from titlekit import jobs, settings
from titlekit.plans.analytics import rankings, reports, search
from titlekit.plans.catalog import curate, merge
from titlekit.plans.ingest import load, payloads, resume, update
from titlekit.schemas import FILM_PAYLOADS, FILM_REQUESTS
from titlekit.session import build_session
from titlekit.sources.catalog_store import CatalogStore
from titlekit.sources.client import Client
from titlekit.sources.folders import Folder
from titlekit.sources.parquet import write_table
from titlekit.sources.service import LiveService, Service, build_requests
from titlekit.sources.tables import (
    InputError,
    read_catalog,
    read_id_list,
    read_film_records,
)
from titlekit.streaming import fetches, films

ACCESS_KEY_ENV_VAR = "FILM_SERVICE_KEY"

_INPUT_ARGUMENTS = (
    "ids",
    "requests",
    "recorded",
    "documents",
    "records",
    "catalog",
    "data_dir",
)

_STREAMS = {
    stream.name: stream
    for stream in (
        films.LiveCatalog,
        films.LiveFranchises,
        films.LiveMostPopular,
        fetches.FetchQueue,
        fetches.FetchHealth,
        fetches.RequestLatency,
        fetches.ThrottleEpisodes,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = _build_parser().parse_args(argv)
    if args.command is _jobs:
        _jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("titlekit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    _reject_input_overwrite(spark, vars(args))
    try:
        args.command(spark, args)
    except InputError as refusal:
        raise SystemExit(str(refusal)) from refusal


def _reject_input_overwrite(spark: SparkSession, arguments: Mapping[str, Any]) -> None:
    """Refuse an output folder whose overwriting would destroy one of the command's inputs."""
    output = arguments.get("output")
    for path in filter(None, map(arguments.get, _INPUT_ARGUMENTS)):
        if output and Folder(spark, output).holds(Folder(spark, path)):
            raise SystemExit(
                f"The output folder {output} holds the input {path}. Choose another one."
            )


def _reject_stream_catalog_write(spark: SparkSession, path: str) -> None:
    """Refuse to write to a stream's catalogue, where the next batch would take the place of what was written."""
    if Folder(
        spark, f"{path.rstrip('/').removesuffix('/films')}/checkpoint/offsets"
    ).exists():
        raise InputError(
            f"The catalogue at {path} belongs to a stream, which must be its only writer."
        )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Fetch, validate and curate the listed films into OUTPUT/catalog."""
    load.ingest(*_prepare_requests_and_service(spark, args), args.output)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Fetch and validate the listed films, and store them as raw records for curate and merge."""
    load.load(*_prepare_requests_and_service(spark, args), args.output)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Fetch the listed films and merge them into the catalogue at OUTPUT, which starts as a copy of CATALOG."""
    _reject_stream_catalog_write(spark, args.output)
    update.update_catalog(
        *_prepare_requests_and_service(spark, args),
        read_catalog(spark, args.catalog),
        args.output,
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the requests that LEDGER lacks. Run it again after a stop."""
    requests = spark.read.schema(FILM_REQUESTS).parquet(args.requests)
    resume.fetch_pending_requests(
        requests,
        _build_service(spark, args),
        resume.open_ledger(spark, args.ledger),
        args.commits,
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Validate and curate landed JSON documents into OUTPUT/catalog, without fetching."""
    ledger = resume.open_ledger(spark, args.documents)
    if ledger.next_step():
        landed = resume.get_landed_payloads(ledger)
    else:
        landed = spark.read.schema(FILM_PAYLOADS).parquet(args.documents)
    payloads.rebuild_catalog(landed, args.output)


def _curate(spark: SparkSession, args: Namespace) -> None:
    """Clean, deduplicate and gate raw records into a catalogue."""
    records = read_film_records(spark, args.records, curate.OPTIONAL_COLUMNS)
    curate.write_catalog(
        curate.curate(records, rules=curate.CurationRules(min_filled=args.min_filled)),
        args.output,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge raw records into the catalogue at OUTPUT, which starts as a copy of CATALOG."""
    _reject_stream_catalog_write(spark, args.output)
    store = CatalogStore.find(spark, args.output) or CatalogStore(spark, args.output)
    merge.upsert_catalog(
        store, read_catalog(spark, args.catalog), read_film_records(spark, args.records)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a merged catalogue as one folder, and print the older folders, which may then be deleted."""
    _reject_stream_catalog_write(spark, args.catalog)
    store = CatalogStore.find(spark, args.catalog)
    if not store:
        raise InputError(f"{args.catalog} holds no merged catalogue.")
    print(*store.compact(), sep="\n")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print two rankings, a search and the segment, franchise and director tables."""
    genres = args.genre or search.FEATURED_GENRES
    reports.print_report(
        reports.build_report_sections(
            read_catalog(spark, args.catalog), genres, args.actor
        )
    )


def _rank(spark: SparkSession, args: Namespace) -> None:
    """Print one of the best and worst lists."""
    ranking = rankings.get_standard_rankings(args.budget_floor, args.vote_floor)[
        args.list
    ]
    ranking = ranking.known_only() if args.known_only else ranking
    ranking.apply(read_catalog(spark, args.catalog), args.rows).show(
        args.rows, truncate=False
    )


def _search(spark: SparkSession, args: Namespace) -> None:
    """Print the best-rated films that have all the given genres and actors, and the director."""
    catalog = read_catalog(spark, args.catalog)
    found = search.find_films(
        catalog, genres=args.genre, actors=args.actor, director=args.director
    )
    best_first = found.orderBy(desc("vote_average"), "id")
    best_first.select("id", "title", "release_date", "director", "vote_average").show(
        args.rows, truncate=False
    )


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Write the data behind each of the five charts to its own folder in OUTPUT."""
    reports.export_feeds(read_catalog(spark, args.catalog), args.output).show(
        truncate=False
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that arrive in DATA_DIR, until stopped."""
    _STREAMS[args.stream](spark, args.output).start(
        args.data_dir, poll_every=args.every
    ).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run any job on a folder of tables and print the first rows of its result."""
    job = jobs.JOBS[args.job]
    if jobs.writes_tables(job):
        result = job(spark, args.data_dir, output_dir=args.output)
    else:
        result = job(spark, args.data_dir)
        result = write_table(result, args.output) if args.output else result
    result.show(args.rows)


def _jobs() -> None:
    """List the jobs that the run command takes."""
    for name, job in jobs.JOBS.items():
        print(f"{name:30}{jobs.summary(job)}")


def _build_service(spark: SparkSession, args: Namespace) -> Service:
    if args.recorded:
        return load.load_recorded_service(spark, args.recorded)
    access_key = os.environ.get(ACCESS_KEY_ENV_VAR)
    if not access_key:
        raise SystemExit(f"Set {ACCESS_KEY_ENV_VAR} to the film service's access key.")
    return LiveService(
        Client(args.url, access_key, args.connections, args.calls_per_second)
    )


def _prepare_requests_and_service(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Service]:
    service = _build_service(spark, args)
    ids = read_id_list(spark, args.ids) if args.ids else None
    if args.recorded:
        requests = load.read_recorded_requests(spark, args.recorded, ids)
    else:
        if args.requests and (ids is None or ids.isEmpty()):
            ids = read_id_list(spark, args.requests)
        requests = None if ids is None else build_requests(ids, args.run_name)
    if requests is None or requests.isEmpty():
        raise InputError(
            "There is nothing to fetch: list some --ids, or name a table of --requests."
        )
    return requests, service


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="titlekit",
        description="Fetch, validate, curate and analyse a film catalogue.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., None], *paths: str) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__[1:], help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path, metavar=path.upper())
        return options

    for options in (
        add(_ingest, "output"),
        add(_load, "output"),
        add(_update, "catalog", "output"),
    ):
        _add_service_options(options)
        options.add_argument(
            "--ids",
            help="a .txt file with one id per line, or a Parquet table with film_id",
        )
        options.add_argument(
            "--requests",
            help="with --url: the film_requests table to fetch if no ids are listed",
        )
        options.add_argument(
            "--run-name", default="manual", help="the name to record the requests under"
        )

    options = add(_fetch, "requests", "ledger")
    _add_service_options(options)
    options.add_argument(
        "--commits", type=int, default=1, help="in how many parts to commit the work"
    )

    add(_rebuild, "documents", "output")

    options = add(_curate, "records", "output")
    options.add_argument("--min-filled", type=int, default=settings.MIN_FILLED_VALUES)

    add(_merge, "catalog", "records", "output")
    add(_compact, "catalog")

    options = add(_report, "catalog")
    options.add_argument(
        "--genre",
        action="append",
        help="a genre for the search section; may be repeated",
    )
    options.add_argument(
        "--actor",
        default=search.FEATURED_ACTOR,
        help="the actor for the search section",
    )

    options = add(_rank, "catalog")
    options.add_argument("list", choices=rankings.get_standard_rankings())
    options.add_argument("--budget-floor", type=float, default=settings.MIN_BUDGET_MUSD)
    options.add_argument("--vote-floor", type=int, default=settings.MIN_VOTE_COUNT)
    options.add_argument(
        "--known-only",
        action="store_true",
        help="leave out films that lack the measure",
    )
    options.add_argument("--rows", type=int, default=settings.TOP_N)

    options = add(_search, "catalog")
    options.add_argument("--genre", action="append", default=[], help="may be repeated")
    options.add_argument("--actor", action="append", default=[], help="may be repeated")
    options.add_argument("--director")
    options.add_argument("--rows", type=int, default=settings.REPORT_ROWS)

    add(_charts, "catalog", "output")

    options = add(_watch, "data_dir", "output")
    options.add_argument("--stream", choices=_STREAMS, required=True)
    options.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )

    options = add(_run)
    options.add_argument("job", choices=jobs.JOBS, metavar="JOB")
    options.add_argument("data_dir", metavar="DATA_DIR")
    options.add_argument(
        "--output", help="where to store the job's tables, or else its result"
    )
    options.add_argument("--rows", type=int, default=settings.REPORT_ROWS)

    add(_jobs)
    return parser


def _add_service_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url",
        help=f"the live service's film address; its key is read from {ACCESS_KEY_ENV_VAR}",
    )
    source.add_argument(
        "--recorded",
        metavar="DATA_DIR",
        help="replay this folder's film_requests and api_responses",
    )
    options.add_argument("--connections", type=int, default=settings.CONNECTIONS)
    options.add_argument(
        "--calls-per-second", type=float, default=settings.CALLS_PER_SECOND
    )
