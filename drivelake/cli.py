"""Load, chunk, embed and search fleet telemetry. Results are printed as JSON, one object per line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from drivelake import queries
from drivelake.chunks.grid import CHUNK_SECONDS
from drivelake.functions.json import json_record, to_json
from drivelake.logs.excerpts import DEFAULT_LIMIT, DEFAULT_LOG, MAX_LIMIT
from drivelake.plans import (
    cleaning,
    erasure,
    exports,
    indexing,
    ingest,
    refresh,
    resumable,
    retention,
    serving,
    sql,
    workflow,
)
from drivelake.schemas import LOG_COLUMNS, SCHEMAS
from drivelake.search.encoders import get_encoder
from drivelake.search.exact import DEFAULT_TOP_K
from drivelake.session import create_session
from drivelake.sources.scratch import releasing_scratch
from drivelake.sources.store import Store
from drivelake.streaming import chunks as chunk_streams
from drivelake.streaming import ingest as ingest_streams
from drivelake.streaming import sessions, signals
from drivelake.streaming.runner import AVAILABLE_NOW, Feed, await_queries

Result = DataFrame | dict | list[dict]

# Maps each streaming job to its entry point and the schemas of its input feeds, in order; None means raw files.
_STREAM_JOBS = {
    "ingest": (ingest_streams.ingest_files, [None]),
    "distinct-fixes": (ingest_streams.dedupe_fixes, [SCHEMAS["gps_log"]]),
    "sessions": (sessions.maintain_sessions, [SCHEMAS["gps_log"]]),
    "latest-signals": (signals.latest_signals, [SCHEMAS["can_log"]]),
    "minute-statistics": (signals.minute_statistics, [SCHEMAS["can_log"]]),
    "features": (
        chunk_streams.maintain_features,
        [SCHEMAS["gps_log"], SCHEMAS["can_log"]],
    ),
    "vectors": (
        chunk_streams.maintain_vectors,
        [SCHEMAS["gps_log"], SCHEMAS["can_log"]],
    ),
    "brake-positions": (
        signals.brake_positions,
        [SCHEMAS["gps_log"], SCHEMAS["can_log"], signals.CLOCK_SCHEMA],
    ),
}


class _Unfinished(Exception):
    """Raised when a command has done all it can but needs further action to complete."""


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public :mod:`drivelake.queries` functions that take ``data_dir`` and return a DataFrame, by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            signature = inspect.signature(function)
            if (
                is_public
                and "data_dir" in signature.parameters
                and signature.return_annotation is DataFrame
            ):
                queries_by_name[name] = function
    return queries_by_name


def _init(store: Store) -> Result:
    """Create any missing tables in the store and report row counts."""
    store.declare()
    return store.row_counts()


def _ingest(store: Store, folder: str, mode: str) -> Result:
    """Load a folder of can.csv and gps.csv files, or only validate them."""
    if mode == "check":
        return ingest.check_folder(store, folder)
    if mode == "merge-gps":
        return ingest.merge_gps(store, folder).groupBy("action").count()
    if mode == "replace-can-days":
        return ingest.replace_can_days(store, folder).filter("replaced")
    return [asdict(report) for report in ingest.load_logs(store, folder)]


def _chunk(store: Store, length: int) -> Result:
    """Split the stored logs into chunks."""
    return {"chunks": indexing.build_chunks(store, *store.read_logs(), length)}


def _embed(store: Store, encoder: str, chunk_files: str | None) -> Result:
    """Generate descriptions and embeddings for the stored chunks, or for a folder of chunk files."""
    if chunk_files:
        return {
            "vectors": indexing.embed_chunk_files(
                store, chunk_files, get_encoder(encoder)
            )
        }
    return {"vectors": indexing.embed_chunks(store, get_encoder(encoder))}


def _run(
    store: Store, folder: str, encoder: str, stage: list[str] | None, length: int
) -> Result:
    """Run the full pipeline from recorder files to vectors, or only the selected stages."""
    return workflow.run_stages(
        store, folder, get_encoder(encoder), stage or workflow.STAGES, length
    )


def _index(
    store: Store, encoder: str, shards: int, shards_per_run: int | None
) -> Result:
    """Build chunks and vectors from the stored logs, resuming any interrupted run."""
    build_id = "logs-" + "-".join(
        str(store[name].snapshot().version) for name in LOG_COLUMNS
    )
    text_encoder = get_encoder(encoder)
    finished = resumable.build_index(
        store, *store.read_logs(), text_encoder, build_id, shards, shards_per_run
    )
    return {"finished": finished}


def _cells(store: Store) -> Result:
    """Partition the stored vectors into cells for approximate nearest-neighbour search."""
    return {"chunks": indexing.build_cell_index(store)}


def _refresh(store: Store) -> Result:
    """Refresh the chunk feature table from the stored logs."""
    return {"chunks": refresh.refresh_stored_features(store).count()}


def _clean(store: Store) -> Result:
    """Write a compacted CAN log and a GPS log of valid fixes, and report fix counts by category."""
    gps, can = store.read_logs()
    cleaning.compact_can_log(store, can)
    counts = cleaning.clean_gps_log(store, gps).drop("vehicle_id")
    return counts.groupBy().sum().toDF(*counts.columns)


def _chunks(store: Store) -> Result:
    """List the stored chunks."""
    return serving.list_chunks(store).orderBy("vehicle_id", "position")


def _preview(store: Store, chunk_id: int, vehicle: str | None) -> Result:
    """Show the first 50 rows of a chunk."""
    return serving.preview_chunk(store, chunk_id, vehicle).orderBy(
        "vehicle_id", "position"
    )


def _search(store: Store, text: str, top_k: int, approximate: bool) -> Result:
    """Find the chunks whose descriptions are most similar to the query text."""
    return serving.search_text(store, text, top_k, approximate=approximate)


def _logs(
    store: Store,
    table: str,
    vehicle: str | None,
    start: str | None,
    end: str | None,
    limit: int,
) -> Result:
    """Show the earliest log rows for a vehicle and time range."""
    return serving.query_log(store, table, vehicle, start, end, limit)


def _sql(store: Store, query: str, parameter: list[str]) -> Result:
    """Run a SQL query that references the store's tables by name."""
    return sql.query_store(store, query, dict(pair.split("=", 1) for pair in parameter))


def _stream(
    store: Store, job: str, folders: list[str], every: str | None, encoder: str
) -> Result:
    """Run a streaming job on its input folders, given in the order GPS, CAN, clock."""
    trigger = {"processingTime": every} if every else AVAILABLE_NOW
    start_job, schemas = _STREAM_JOBS[job]
    if len(folders) != len(schemas):
        raise ValueError(
            f"The job {job} reads {len(schemas)} folders, not {len(folders)}"
        )
    inputs = [
        Feed(store.spark, folder, schema) if schema else folder
        for folder, schema in zip(folders, schemas)
    ]
    options = {"encoder": get_encoder(encoder)} if job == "vectors" else {}
    await_queries(start_job(store, *inputs, trigger=trigger, **options))
    return []


def _expire(store: Store, keep_from: date) -> Result:
    """Drop dates before the cutoff from both logs. Their files remain until a retention job deletes them."""
    return retention.expire_logs(store, keep_from)


def _erase(store: Store, vehicles: list[str]) -> Result:
    """Delete vehicles from every table. If superseded folders still need deleting, list them and fail."""
    if remaining_folders := erasure.erase_vehicles(store, vehicles):
        _print_result([{"still_to_delete": folder} for folder in remaining_folders])
        raise _Unfinished(
            "Erased rows may remain in the listed folders; delete those and run this again"
        )
    return []


def _export(store: Store, kind: str, folder: str, requests: str | None) -> Result:
    """Export the catalog, or the responses to a table of requests, as one JSON file each."""
    if kind == "catalog":
        return exports.export_catalogs(store, folder).drop("body")
    if not requests:
        raise ValueError(f"Exporting {kind} documents needs --requests")
    requests_df = store.spark.read.schema(SCHEMAS[f"{kind}_requests"]).parquet(requests)
    if kind == "chunk":
        return exports.export_previews(store, requests_df, folder).drop("body")
    if kind == "search":
        return exports.export_searches(
            store, requests_df, store["chunk_embeddings"].read(), folder
        ).drop("body")
    return exports.export_logs(store, requests_df, folder).drop("body")


def _compact(store: Store, table: str) -> Result:
    """Compact a table's small files."""
    return {"rows": store[table].compact()}


def _unused(store: Store, table: str) -> Result:
    """List a table's superseded folders, for a retention job to remove."""
    return [{"folder": folder} for folder in retention.unused_folders(store[table])]


class _Commands:
    """Registers subcommands that operate on a store, using each handler's name and docstring as name and help."""

    def __init__(self, parser: argparse.ArgumentParser):
        self.group = parser.add_subparsers(
            required=True, dest="command", metavar="command"
        )

    def add(
        self, handler: Callable[..., Result], encodes: bool = False, cuts: bool = False
    ) -> argparse.ArgumentParser:
        command = self.group.add_parser(
            handler.__name__[1:], help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(action=handler)
        command.add_argument("store", help="the store's folder")
        if encodes:
            encoder_help = "sentence-model[:NAME] (default), onnx-model:FOLDER, phrase-hash or token-count"
            command.add_argument(
                "--encoder", default="sentence-model", help=encoder_help
            )
        if cuts:
            command.add_argument(
                "--length", type=int, default=CHUNK_SECONDS, help="seconds per chunk"
            )
        return command


def _add_build_commands(commands: _Commands) -> None:
    folder_help = "a folder with can.csv and gps.csv files anywhere in it"
    run = commands.add(_run, encodes=True, cuts=True)
    run.add_argument("folder", help=folder_help)
    run.add_argument(
        "--stage",
        action="append",
        choices=workflow.STAGES,
        help="run only this; may be repeated",
    )

    commands.add(_init)

    ingest_parser = commands.add(_ingest)
    ingest_parser.add_argument("folder", help=folder_help)
    ingest_parser.add_argument(
        "--mode",
        choices=["replace", "merge-gps", "replace-can-days", "check"],
        default="replace",
    )

    commands.add(_chunk, cuts=True)

    embed = commands.add(_embed, encodes=True)
    embed.add_argument(
        "--chunk-files",
        metavar="FOLDER",
        help="index these chunk_N.parquet files instead",
    )

    index = commands.add(_index, encodes=True)
    index.add_argument(
        "--shards",
        type=int,
        default=16,
        help="how many parts to encode and save one by one",
    )
    index.add_argument(
        "--shards-per-run", type=int, help="stop after so many, to go on later"
    )

    commands.add(_cells)

    stream = commands.add(_stream, encodes=True)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("folders", nargs="+", help="the folders to watch")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )


def _add_query_commands(commands: _Commands) -> None:
    commands.add(_chunks)

    preview = commands.add(_preview)
    preview.add_argument(
        "chunk_id", type=int, help="the chunk's number, from 0 for each vehicle"
    )
    preview.add_argument(
        "--vehicle", help="without it, that chunk of every vehicle is shown"
    )

    search = commands.add(_search)
    search.add_argument("text", help="what to look for")
    search.add_argument(
        "--top-k",
        type=int,
        default=DEFAULT_TOP_K,
        help="how many chunks to return, up to 50",
    )
    search.add_argument(
        "--approximate",
        action="store_true",
        help="read only the nearest cells; see the command cells",
    )

    logs = commands.add(_logs)
    logs.add_argument(
        "--table", default=DEFAULT_LOG, help="gps_log (default) or can_log"
    )
    logs.add_argument("--vehicle", help="the exact vehicle id")
    logs.add_argument("--start", help="the earliest time, in ISO 8601")
    logs.add_argument("--end", help="the latest time, in ISO 8601")
    logs.add_argument(
        "--limit",
        type=int,
        default=DEFAULT_LIMIT,
        help=f"how many rows to return, up to {MAX_LIMIT}",
    )

    sql_parser = commands.add(_sql)
    sql_parser.add_argument(
        "query", help="such as 'SELECT count(*) FROM gps_log WHERE vehicle_id = :id'"
    )
    sql_parser.add_argument(
        "--parameter",
        metavar="NAME=TEXT",
        action="append",
        default=[],
        help="may be repeated",
    )

    export = commands.add(_export)
    export.add_argument("kind", choices=["catalog", "chunk", "search", "log"])
    export.add_argument("folder", help="a new folder for the documents")
    export.add_argument(
        "--requests", metavar="TABLE", help="a Parquet table of requests of that kind"
    )


def _add_maintenance_commands(commands: _Commands) -> None:
    commands.add(_erase).add_argument("vehicles", nargs="+", help="their exact ids")
    commands.add(_refresh)
    commands.add(_clean)
    commands.add(_expire).add_argument(
        "keep_from", type=date.fromisoformat, help="the first date to keep"
    )
    for handler in (_compact, _unused):
        commands.add(handler).add_argument(
            "table", help="its name in the store, such as can_log"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="drivelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output",
        help="write a table of results to this new Parquet folder instead of printing it",
    )
    commands = _Commands(parser)
    _add_build_commands(commands)
    _add_query_commands(commands)
    _add_maintenance_commands(commands)

    query_fns = discover_queries()
    query = commands.group.add_parser(
        "query",
        help="Run a ready-made query on a data set.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query_fns[name]).splitlines()[0]}"
            for name in sorted(query_fns)
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name",
        choices=sorted(query_fns),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("data_dir", help="a folder of <table>.parquet")
    return parser


def _print_result(result: Result) -> None:
    if isinstance(result, DataFrame):
        lines = [
            row[0]
            for row in result.limit(MAX_LIMIT + 1)
            .select(to_json(json_record(result.dtypes)))
            .collect()
        ]
        if len(lines) > MAX_LIMIT:
            raise ValueError(
                f"The result has more than {MAX_LIMIT} rows; write it to a folder with --output"
            )
    else:
        lines = [
            json.dumps(item)
            for item in (result if isinstance(result, list) else [result])
        ]
    for line in lines:
        print(line)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 0 on success, 2 for an invalid request or missing input, or 3 if work remains."""
    options = vars(_build_parser().parse_args(argv))
    command, master, output = (
        options.pop(name) for name in ("command", "master", "output")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("drivelake").setLevel(logging.INFO)
    spark = spark or create_session(master)
    try:
        with releasing_scratch(spark):
            if command == "query":
                result = discover_queries()[options["name"]](spark, options["data_dir"])
            else:
                result = options.pop("action")(
                    Store(spark, options.pop("store")), **options
                )
            if output and isinstance(result, DataFrame):
                result.write.parquet(output)
            else:
                _print_result(result)
    except (
        ValueError,
        LookupError,
        FileNotFoundError,
        FileExistsError,
        ImportError,
        _Unfinished,
    ) as error:
        print(f"drivelake: {error}", file=sys.stderr)
        return 3 if isinstance(error, _Unfinished) else 2
    return 0
