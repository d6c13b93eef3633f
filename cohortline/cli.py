"""Build, refresh and query a cohort study."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from cohortline.config import StudyConfig
from cohortline.operators.rows import union_by_name
from cohortline.plans import refresh
from cohortline.plans.build import StudyBuild
from cohortline.plans.output import apply_amendments
from cohortline.plans.release import release_study
from cohortline.plans.study import Study
from cohortline.plans.withdrawal import KEYED_TABLES, withdraw_sites
from cohortline.reports import discover_reports
from cohortline.session import build_session
from cohortline.sources.deliveries import Delivery
from cohortline.sources.inputs import FORMATS, Inputs
from cohortline.sources.schemas import InputError
from cohortline.sources.store import StoreError, TableStore
from cohortline.streaming import jobs
from cohortline.streaming.runtime import StreamSink, read_stream

Command = Callable[[Study, TableStore, argparse.Namespace], None]

REFRESH_JOBS = {
    "study": refresh.refresh_study,
    "cohort": refresh.refresh_cohort,
    "day_facts": refresh.refresh_day_facts,
    "measurements": refresh.refresh_measurements,
}

# Streaming jobs and their source tables.
_LABS = ["measurement"]
_EVIDENCE = ["measurement", "condition_occurrence"]
STREAMING_JOBS = {
    "index_dates": (jobs.track_index_dates, _EVIDENCE),
    "qualitative_days": (jobs.track_qualitative_days, _LABS),
    "lab_maxima": (jobs.track_lab_maxima, _LABS),
    "first_reinfections": (jobs.track_first_reinfections, _EVIDENCE),
    "positivity": (jobs.track_weekly_positivity, _LABS),
    "admissions": (jobs.track_admissions_after_positive, [*_LABS, "microvisits"]),
}


def _build(study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Write the six study tables, reusing any that are complete and up to date."""
    StudyBuild(study, store.root).run(reuse=not options.fresh).show(truncate=False)


def _refresh(study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Merge one delivery into the stored study or one of its tables."""
    REFRESH_JOBS[options.table](
        store, study, Delivery(options.number, options.since, options.until)
    )


def _publish(_study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Rewrite refreshed and streaming tables as plain Parquet for downstream tools."""
    for name in options.only or KEYED_TABLES:
        KEYED_TABLES[name].publish(store)


def _release(study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Write de-identified copies of the day facts and the summary, and their key table."""
    secret = options.secret_file.read_text().strip()
    target_stores = (
        TableStore(study.spark, path) for path in (options.release, options.keys)
    )
    release_study(StudyBuild(study, store.root).stored_study(), secret, *target_stores)


def _withdraw(study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Delete the given sites' patients from a stored study."""
    withdraw_sites(store, study.inputs["person"], options.sites).show(truncate=False)


def _report(study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Run reports and write each under its name, reusing up-to-date stored stages."""
    stored = None
    for name in options.names:
        report = discover_reports()[name]
        stored = stored or StudyBuild(study, store.root).stored_study()
        if "output" in inspect.signature(report).parameters:
            report(study.spark, stored, output=store.root)
            # Force a reload: the report may have overwritten files that the stored study reads.
            stored = None
        else:
            store.write(name, report(study.spark, stored))


def _stream(study: Study, store: TableStore, options: argparse.Namespace) -> None:
    """Update a table incrementally as Parquet files arrive in the input directories."""
    start_job, tables = STREAMING_JOBS[options.name]

    def read_source(table: str) -> DataFrame:
        paths = study.inputs.places(table)
        max_files = options.files_per_batch
        return union_by_name(
            read_stream(study.spark, path, table, max_files) for path in paths
        )

    sink = StreamSink(store, options.every)
    start_job(
        apply_amendments(store, study), sink, *map(read_source, tables)
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name every report with its purpose.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input", help="folder or database of the input tables")
        command.add_argument("output", help="folder of the stored tables")
        command.add_argument("--storage", choices=FORMATS, default="parquet")
        command.add_argument(
            "--config", type=Path, help="TOML file of study parameters"
        )
        command.add_argument(
            "--at",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "LOCATION"),
            help="an input that lies elsewhere; repeat it for each prepared day table",
        )
        command.set_defaults(run=handler)
        return command

    add_command("build", _build).add_argument(
        "--fresh", action="store_true", help="reuse no stage"
    )
    add_command("withdraw", _withdraw).add_argument("sites", type=int, nargs="+")
    add_command("report", _report).add_argument(
        "names", nargs="+", choices=discover_reports(), metavar="name"
    )

    refresh_cmd = add_command("refresh", _refresh)
    refresh_cmd.add_argument("table", choices=REFRESH_JOBS)
    refresh_cmd.add_argument(
        "number", type=int, help="the delivery's number, counted from 1"
    )
    refresh_cmd.add_argument(
        "--since", type=date.fromisoformat, help="its first load date"
    )
    refresh_cmd.add_argument(
        "--until", type=date.fromisoformat, help="the day after its last"
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("name", choices=STREAMING_JOBS)
    stream_cmd.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_cmd.add_argument("--files-per-batch", type=int)

    add_command("publish", _publish).add_argument(
        "--only", nargs="+", choices=KEYED_TABLES, metavar="name"
    )

    release_cmd = add_command("release", _release)
    release_cmd.add_argument("release", help="folder of the tables to share")
    release_cmd.add_argument(
        "keys", help="folder of the key table, which is not to be shared"
    )
    release_cmd.add_argument("--secret-file", type=Path, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, report in discover_reports().items():
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortline").setLevel(logging.INFO)
    try:
        config = StudyConfig.from_toml(
            options.config.read_text() if options.config else ""
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    spark = build_session()
    locations = {
        name: [loc for table, loc in options.at if table == name]
        for name, _ in options.at
    }
    try:
        study = Study(
            Inputs(spark, options.input, options.storage, locations=locations), config
        )
        options.run(study, TableStore(spark, options.output), options)
    except (InputError, StoreError) as error:
        parser.exit(1, f"cohortline: {error}\n")
