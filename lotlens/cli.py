"""Command-line interface: ingest raw data, run the full analysis or a single job, and refresh tables."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from lotlens.catalog import JOBS
from lotlens.plans.assemble import export_csv
from lotlens.plans.corrections import ResultStore
from lotlens.plans.full_run import STAGES, AnalysisRun, table_sizes
from lotlens.plans.refresh import ContextStore, LoadOrderError
from lotlens.plans.updates import AnalysisStore
from lotlens.plant import HISTORY_CUTOFF, PROCESSES, UPPER_LIMIT
from lotlens.session import build_session
from lotlens.sources.csv_files import read_spreadsheet_csv, write_csv
from lotlens.sources.database import Database, KeysVia, read_keyed_tables
from lotlens.sources.deliveries import FileStore, read_delivery_folder
from lotlens.sources.journal import FolderJournal
from lotlens.sources.products import ProductStore, RevisionConflictError
from lotlens.sources.sheet_store import read_full_history
from lotlens.sources.stages import append_new_rows, write_table
from lotlens.sources.tables import PRODUCT_COLUMNS, REQUEST_COLUMNS, PlantTables
from lotlens.streaming.exports import track_workbook_waits
from lotlens.streaming.live import LIVE_JOBS
from lotlens.streaming.saves import track_capability
from lotlens.workspace import map_concurrently

# Deduplication keys per ingested table. Log tables have no key and are compared on all columns.
_INGEST_SUMMARY_KEYS = {"requested_panels": ["material_id"]}

_JOB_SETTINGS = ("limit", "cutoff", "lots", "sheet", "hide")


def _parse_process_value(text: str) -> tuple[str, str]:
    process, _, value = text.partition("=")
    if process not in PROCESSES or not value:
        raise argparse.ArgumentTypeError(
            f"expected PROCESS=VALUE with one of {', '.join(PROCESSES)}"
        )
    return process, value


def _revise_products(spark: SparkSession, args: argparse.Namespace) -> None:
    products = read_spreadsheet_csv(spark, args.products, PRODUCT_COLUMNS)
    try:
        n_lots = ProductStore(spark, args.data_dir).revise(products, args.revision)
    except RevisionConflictError as error:
        raise SystemExit(str(error)) from error
    print(f"stored the product attributes of {n_lots} lot(s) in {args.data_dir}")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    tables, delivery = {}, {}
    if args.requests:
        tables["requested_panels"] = read_spreadsheet_csv(
            spark, args.requests, REQUEST_COLUMNS
        )
    if args.products:
        _revise_products(spark, args)
    if args.gauge_folder:
        delivery["gauge"] = read_delivery_folder(spark, args.gauge_folder, args.lot)
    if args.workbook_folder:
        delivery["workbook"] = read_delivery_folder(spark, args.workbook_folder)
    if args.jdbc_url:
        database = Database(
            args.jdbc_url,
            (
                json.loads(args.jdbc_properties.read_text())
                if args.jdbc_properties
                else {}
            ),
        )
        codes = {process: process for process in PROCESSES} | dict(args.code)
        requests = (
            tables["requested_panels"]
            if args.requests
            else PlantTables(spark, args.data_dir).requests()
        )
        fetched = read_keyed_tables(
            database,
            args.table_template,
            [*codes.values()],
            requests,
            keys_via=args.keys_via,
        )
        tables |= {f"log_{process}": fetched[code] for process, code in codes.items()}

    def append_table(name: str) -> None:
        append_new_rows(
            tables[name],
            f"{args.data_dir}/{name}.parquet",
            _INGEST_SUMMARY_KEYS.get(name, tables[name].columns),
        )

    for name in map_concurrently(spark, append_table, tables):
        print(f"added what is new to {name} in {args.data_dir}")
    if delivery:
        report = FileStore(spark, args.data_dir).deliver(delivery)
        group_cols = ["load_no", "source", "outcome"]
        report.groupBy(group_cols).count().orderBy(group_cols).show()


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    plant = PlantTables(spark, args.data_dir, logs_folder=args.logs)
    labels = dict(args.label)
    run = AnalysisRun(
        plant,
        args.output_dir,
        args.limit,
        args.cutoff,
        labels,
        args.traditional,
        args.sheet,
    )
    tables = run.run(args.stop_after)
    if args.csv:
        csv_paths = {
            name: f"{args.output_dir}/csv{run.paths[name].removeprefix(args.output_dir)}"
            for name in tables
        }
        map_concurrently(
            spark, lambda name: export_csv(tables[name], csv_paths[name]), tables
        )
    table_sizes(tables).orderBy("stage", "process").show(len(tables))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    settings = _get_job_settings(args)
    if "output_dir" in inspect.signature(job).parameters:
        settings["output_dir"] = args.output_dir
    result = job(spark, args.data_dir, **settings)
    if args.output_dir is None:
        result.show()
    else:
        (write_csv if args.csv else write_table)(
            result, f"{args.output_dir}/{args.job}"
        )


def _load_history(plant: PlantTables, args: argparse.Namespace) -> DataFrame:
    return read_full_history(plant, f"{args.output_dir}/sheets/{args.command}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    plant = PlantTables(spark, args.data_dir)
    store = ContextStore(
        spark, f"{args.output_dir}/context_loads", args.limit, args.cutoff
    )
    try:
        store.load(
            args.load, plant.gauge_files(), _load_history(plant, args), plant.products()
        )
    except LoadOrderError as error:
        raise SystemExit(str(error)) from error
    _show_or_export(store.read(), args.export)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.products:
        _revise_products(spark, args)
    plant = PlantTables(spark, args.data_dir)
    results = ResultStore(spark, f"{args.output_dir}/results")
    if results.exists():
        print(
            f"corrected {results.correct(plant.products())} lot(s) in {results.folder}"
        )
    else:
        results.build(
            plant, plant.products(), args.limit, args.cutoff, _load_history(plant, args)
        )
    if args.export:
        _export_all(spark, results.read(), args.export)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    plant = PlantTables(spark, args.data_dir)
    store = AnalysisStore(spark, f"{args.output_dir}/current", args.limit, args.cutoff)
    n_rows = store.update(
        plant.logs(),
        plant.requests(),
        plant.gauge_files(),
        _load_history(plant, args),
        plant.products(),
    )
    print(f"rewrote {n_rows} measurement(s) in {store.folder}")
    if args.export:
        _export_all(spark, store.read(), args.export)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.workbooks:
        journal = FolderJournal(
            spark, args.folder, f"{args.output_dir}/watch/workbook_journal"
        )
        job = track_workbook_waits(journal.changes(), f"{args.output_dir}/watch/waits")
    else:
        journal = FolderJournal(spark, args.folder, f"{args.output_dir}/watch/journal")
        job = track_capability(
            journal.changes(), f"{args.output_dir}/watch/capability", args.limit
        )
    while True:
        journal.poll()
        job.catch_up()
        if args.every is None:
            break
        time.sleep(args.every)
    _show_or_export(job.result(), args.export)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    job = LIVE_JOBS[args.job](
        PlantTables(spark, args.data_dir), f"{args.output_dir}/live/{args.job}"
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
        _show_or_export(job.result(), args.export)


def _show_or_export(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show()
    else:
        write_table(df, path)


def _export_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> None:
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{export_dir}/{name}"), tables
    )


def _get_job_settings(args: argparse.Namespace) -> dict:
    return {
        name: value
        for name in _JOB_SETTINGS
        if (value := getattr(args, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotlens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    ingest = commands.add_parser(
        "ingest", help="turn lists, folders and database tables into the input tables"
    )
    ingest.add_argument("data_dir")
    ingest.add_argument(
        "--requests", help="a CSV list of the panels whose logs are wanted"
    )
    ingest.add_argument(
        "--gauge-folder", help="the root of the gauge files, with a top folder per lot"
    )
    ingest.add_argument(
        "--lot", help="the lot of all gauge files, if they have no top folder per lot"
    )
    ingest.add_argument("--workbook-folder", help="the root of the tracking workbooks")
    ingest.add_argument(
        "--jdbc-url", help="the database to fetch the requested panels' logs from"
    )
    ingest.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of connection properties, such as the login",
    )
    ingest.add_argument(
        "--table-template",
        default="LOG_{}",
        help="the log tables' name, with {} for the code",
    )
    ingest.add_argument(
        "--code",
        type=_parse_process_value,
        action="append",
        default=[],
        metavar="PROCESS=CODE",
    )
    ingest.add_argument(
        "--keys-via",
        choices=get_args(KeysVia),
        default="query",
        help="how ids reach the database",
    )
    ingest.set_defaults(action=_ingest)

    analyse = commands.add_parser(
        "analyse", help="build all analysis tables, resuming an unfinished run"
    )
    analyse.add_argument("data_dir")
    analyse.add_argument("output_dir")
    analyse.add_argument(
        "--csv", action="store_true", help="export all tables as CSV too"
    )
    analyse.add_argument(
        "--traditional",
        action="store_true",
        help="bare first-unit names, waits in sheet order",
    )
    analyse.add_argument(
        "--sheet", help="read only the sheet of this name in every workbook"
    )
    analyse.add_argument(
        "--logs",
        metavar="FOLDER",
        help="take the equipment logs from there, such as repaired ones",
    )
    analyse.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    analyse.add_argument(
        "--label",
        type=_parse_process_value,
        action="append",
        default=[],
        metavar="PROCESS=LABEL",
    )

    run = commands.add_parser("run", help="run one job, and show or store its result")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("output_dir", nargs="?")
    run.add_argument(
        "--csv", action="store_true", help="store the result as CSV and not as Parquet"
    )
    run.add_argument(
        "--lots", nargs="+", metavar="LOT", help="make report packs only for these lots"
    )
    run.add_argument(
        "--sheet",
        help="for report packs, read only the sheet of this name in every workbook",
    )
    run.add_argument(
        "--hide",
        action=argparse.BooleanOptionalAction,
        help="withhold some readings to test estimates",
    )
    run.set_defaults(action=_run)

    refresh = commands.add_parser(
        "refresh",
        help="keep a stored panel context current, one numbered load at a time",
    )
    refresh.add_argument("data_dir")
    refresh.add_argument("output_dir")
    refresh.add_argument(
        "--load",
        type=int,
        default=1,
        help="the load's number; a later one takes the changed lots",
    )

    correct = commands.add_parser(
        "correct",
        help="store the result tables, and carry corrected attributes into them",
    )
    correct.add_argument("data_dir")
    correct.add_argument("output_dir")

    update = commands.add_parser(
        "update", help="keep all result tables current with every change of the inputs"
    )
    update.add_argument("data_dir")
    update.add_argument("output_dir")

    watch = commands.add_parser(
        "watch", help="keep file, panel and lot capability true to a gauge folder"
    )
    watch.add_argument("folder")
    watch.add_argument("output_dir")
    watch.add_argument(
        "--workbooks",
        action="store_true",
        help="the folder holds tracking workbooks; keep the waits",
    )
    watch_mode = watch.add_mutually_exclusive_group()
    watch_mode.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with this pause between looks",
    )

    follow = commands.add_parser(
        "follow", help="run a streaming job on the files that were added to the tables"
    )
    follow.add_argument("job", choices=LIVE_JOBS)
    follow.add_argument("data_dir")
    follow.add_argument("output_dir")
    follow_mode = follow.add_mutually_exclusive_group()
    follow_mode.add_argument(
        "--every",
        help="keep running, and look for new files this often, such as '1 minute'",
    )
    follow.set_defaults(action=_follow)

    for command in (ingest, correct):
        command.add_argument(
            "--products",
            help="a CSV list of lots with their new or corrected product attributes",
        )
        command.add_argument(
            "--revision",
            type=int,
            help="that list's number, if lists may come out of order",
        )
    for command in (refresh, correct, update, watch_mode, follow_mode):
        command.add_argument(
            "--export",
            metavar="PATH",
            help="write the current result there as plain Parquet",
        )
    for command in (analyse, run, refresh, correct, update, watch):
        command.add_argument(
            "--limit", type=float, help="the upper specification limit, in micrometres"
        )
    for command in (analyse, run, refresh, correct, update):
        command.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            help="the last day of history that counts",
        )
    analyse.set_defaults(action=_analyse, limit=UPPER_LIMIT, cutoff=HISTORY_CUTOFF)
    refresh.set_defaults(action=_refresh, limit=UPPER_LIMIT)
    correct.set_defaults(action=_correct, limit=UPPER_LIMIT, cutoff=HISTORY_CUTOFF)
    update.set_defaults(action=_update, limit=UPPER_LIMIT)
    watch.set_defaults(action=_watch, limit=UPPER_LIMIT)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        for name in (
            _get_job_settings(args).keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} takes no --{name}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotlens").setLevel(logging.INFO)
    spark_conf = {
        name: value
        for name, _, value in (setting.partition("=") for setting in args.conf)
    }
    args.action(
        SparkSession.getActiveSession() or build_session(args.master, spark_conf), args
    )
