"""The command line: ``python -m chartwork <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chartwork.clinical import deliveries
from chartwork.clinical.load import load_extracts
from chartwork.clinical.merging import merge_patient_records
from chartwork.clinical.reports import write_reports
from chartwork.clinical.starter_data import Sizes, write_starter_data
from chartwork.model.clinical import CLINICAL_TABLES
from chartwork.model.tracker import PERSON_FEED, STAR_TABLES, TASK_FEED
from chartwork.operators.inserts import validate_and_append, lower_case_ids
from chartwork.plans.registry import all_plans
from chartwork.session import build_session
from chartwork.sources.catalog import create_tables
from chartwork.sources.output import (
    REJECTION_REASON_COLUMN,
    JobOutput,
    write_atomically,
)
from chartwork.sources.tables import read_tables
from chartwork.tracker import assignments, audit, seeding
from chartwork.tracker.incremental import load_feeds
from chartwork.tracker.star import publish_star_views, set_up_star
from chartwork.tracker.star_inserts import branch_star, insert_into_star

_TABLES = {table.name: table for table in (*CLINICAL_TABLES, *STAR_TABLES)}

_OPTIONS = {
    "source": {"help": "the data folder to read"},
    "feeds": {"help": "the data folder that holds the feeds"},
    "output": {"help": "the folder to write; name the same one again to resume"},
    "database": {"help": "the catalog database in which to declare tables and views"},
    "load-time": {
        "type": datetime.fromisoformat,
        "help": "the time to record, as ISO text",
    },
    "patient-id": {"help": "the patient whose encounters and observations are listed"},
    "as-of": {"type": date.fromisoformat, "help": "the day as of which to report"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn from the time before this day, score the rest",
    },
    "task-code": {"help": "the task whose history is listed"},
    "requests": {
        "help": "a Parquet table of occurrence_key and person_id, such as suggested assignees"
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "seed": {"type": int, "help": "the same seed gives the same records"},
    "rows": {"help": "the Parquet file or folder to insert"},
    "batch-id": {
        "type": int,
        "help": "the number of this delivery, above all earlier ones",
    },
}
# The options that are passed on to a plan, if it has such a parameter.
_PLAN_PARAMETERS = ("patient_id", "as_of", "cutoff")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any plan; write its result, or else show the first rows."""
    return _preview_or_write(
        all_plans()[args.plan](spark, args.source, **_get_plan_parameters(args)),
        args.output,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or for good if an interval is given."""
    table = all_plans()[args.plan](spark, args.source, args.output, args.interval)
    return table.select(count("*").alias("rows_in_table"))


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a model, score the recent cases, and show how well it did on them."""
    all_plans()[args.plan](
        spark, args.source, args.output, **_get_plan_parameters(args)
    )
    return spark.read.parquet(f"{args.output}/quality")


def _load_clinical(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the five clinical extracts into clean tables, quarantining the other rows."""
    outcomes = load_extracts(spark, args.source, args.output, args.database)
    return _count_by(outcomes, "table_name", "outcome")


def _load_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a delivery of the five clinical tables to the store in the output folder."""
    deliveries.load_delivery(spark, args.output, args.source, args.batch_id)
    return _count_by(
        deliveries.delivery_outcomes(spark, args.output), "table_name", "outcome"
    )


def _merge_patients(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the clinical tables with one patient record per person."""
    return _count_by(
        merge_patient_records(spark, args.source, args.output), "record_count"
    )


def _clinical_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the ten standard clinical reports."""
    return write_reports(spark, args.source, args.output, args.patient_id)


def _starter_data(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate linked, made-up clinical records."""
    sizes = Sizes(**{size.name: getattr(args, size.name) for size in fields(Sizes)})
    records = write_starter_data(spark, args.output, sizes, args.seed, args.load_time)
    return _count_by(records, "table_name")


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert checked rows into a table: in place, or in an output folder that shares the source's tables."""
    table = _TABLES[args.table]
    rows = spark.read.parquet(args.rows)
    if args.lower_case_ids:
        rows = lower_case_ids(rows, table)
    insert = (rows, table, args.output, args.batch_id, args.load_time)
    if table in STAR_TABLES:
        if args.source != args.output:
            branch_star(spark, args.source, args.output, args.load_time)
        judged = insert_into_star(*insert, all_or_nothing=args.all_or_nothing)
        if args.database:
            publish_star_views(spark, args.output, args.database)
    else:
        if args.source != args.output:
            branch = JobOutput.claim(
                spark, args.output, "clinical-branch", source=args.source
            )
            for shared in CLINICAL_TABLES:
                branch.share_table(shared, args.source)
        parents = read_tables(
            spark, args.output, *(field.parent for field in table.foreign_keys)
        )
        judged = validate_and_append(
            *insert, parents, all_or_nothing=args.all_or_nothing
        )
        if args.database:
            create_tables(spark, args.database, args.output, CLINICAL_TABLES)
    return _count_by(judged, REJECTION_REASON_COLUMN)


def _seed_tracker(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start the status, person and task dimensions from the feeds, or else from sample rows."""
    if args.feeds:
        rows = seeding.get_first_valid_feed_rows(
            **read_tables(spark, args.feeds, PERSON_FEED, TASK_FEED)
        )
    else:
        rows = seeding.create_sample_data(spark)
    return _count_by(
        seeding.seed_dimensions(*rows, args.output, args.load_time), "dimension"
    )


def _set_up_tracker(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create and fill the tracker's six tables and four views."""
    return set_up_star(spark, args.source, args.output, args.database, args.load_time)


def _load_tracker(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the three feeds to a star, write the new star, and move the views over to it."""
    load = load_feeds(
        spark, args.source, args.feeds, args.output, args.database, args.load_time
    )
    return _count_by(load.violations, "table_name", "constraint_name")


def _assign(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assign unfinished occurrences as the task feed or a table of requests says, in a new star."""
    judged = assignments.load_assignments(
        spark,
        args.source,
        args.output,
        args.database,
        args.load_time,
        args.feeds,
        args.requests,
    )
    return _count_by(judged, "outcome")


def _restate_assignees(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the person feed into a new star, and point occurrences at the versions of their day."""
    restated = assignments.restate_assignees(
        spark, args.source, args.feeds, args.output, args.load_time
    )
    return _count_by(restated, "old_department", "department")


def _task_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write or show all that the log holds about one task."""
    history = audit.read_task_history(spark, args.source, args.task_code)
    return _preview_or_write(history.orderBy("position"), args.output)


def _get_plan_parameters(args: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in _PLAN_PARAMETERS
        if (value := getattr(args, name, None)) is not None
    }


def _preview_or_write(rows: DataFrame, output: str | None) -> DataFrame:
    if not output:
        return rows
    write_atomically(rows, output)
    return rows.sparkSession.read.parquet(output).select(
        count("*").alias("rows_written")
    )


def _count_by(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).count().orderBy(*by)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartwork")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the plans with what they do.")

    def command(
        handler: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option in (*required, *optional):
            sub.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        return sub

    plans = list(all_plans())
    streams = [name for name in plans if name.startswith("stream_")]
    models = [name for name in plans if name.startswith("predict_")]
    run = command(_run, ["source"], ["output", "patient-id", "as-of", "cutoff"])
    run.add_argument("plan", choices=plans, metavar="plan")
    command(_stream, ["source", "output"], ["interval"]).add_argument(
        "plan", choices=streams
    )
    command(_train, ["source", "output"], ["cutoff"]).add_argument(
        "plan", choices=models
    )
    command(_load_clinical, ["source", "output"], ["database"])
    command(_load_delivery, ["source", "output", "batch-id"])
    command(_merge_patients, ["source", "output"])
    command(_clinical_reports, ["source", "output", "patient-id"])
    starter = command(_starter_data, ["output", "seed", "load-time"])
    for size in fields(Sizes):
        flag = f"--{size.name.replace('_', '-')}s"
        starter.add_argument(
            flag, dest=size.name, type=int, default=size.default, metavar="COUNT"
        )
    append = command(
        _append, ["rows", "source", "output", "batch-id", "load-time"], ["database"]
    )
    append.add_argument("table", choices=_TABLES)
    append.add_argument(
        "--all-or-nothing", action="store_true", help="fail if a row is refused"
    )
    append.add_argument(
        "--lower-case-ids", action="store_true", help="store textual keys in lower case"
    )
    command(_seed_tracker, ["output", "load-time"], ["feeds"])
    command(_set_up_tracker, ["source", "output", "database", "load-time"])
    command(_load_tracker, ["source", "feeds", "output", "database", "load-time"])
    command(
        _assign, ["source", "output", "database", "load-time"], ["feeds", "requests"]
    )
    command(_restate_assignees, ["source", "feeds", "output", "load-time"])
    command(_task_history, ["source", "task-code"], ["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "plan" in args:
        for name in (
            _get_plan_parameters(args).keys()
            - inspect.signature(all_plans()[args.plan]).parameters
        ):
            parser.error(f"{args.plan} takes no --{name.replace('_', '-')}")
    if args.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:<36} {inspect.getdoc(plan).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("chartwork").setLevel(logging.INFO)
        args.handler(build_session(), args).show(50, truncate=False)
