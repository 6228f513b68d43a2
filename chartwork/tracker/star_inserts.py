"""Insert rows into a stored star schema, enforcing its constraints and exposing the rows in its views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartwork.model.table import Table
from chartwork.model.tracker import (
    DIM_TASK_DEFINITION,
    LOADED_TABLES,
    STAR_TABLES,
    TASK_FEED,
)
from chartwork.operators.defaults import fill_null_defaults
from chartwork.operators.inserts import validate_and_append
from chartwork.operators.keys import get_max_referenced_key
from chartwork.operators.screening import filter_accepted, filter_rejected
from chartwork.sources.catalog import quote_identifier
from chartwork.sources.output import REJECTION_REASON_COLUMN, JobOutput
from chartwork.tracker.dimension_loads import TASK_TRACKED_COLUMNS
from chartwork.tracker.star import carry_over, read_star, publish_star_views

_TASK_REJECTION_REASONS = {
    "duplicate_task_code": "duplicate_code",
    **{rule.name: "broken_rule" for rule in DIM_TASK_DEFINITION.rules},
}


def branch_star(
    spark: SparkSession, source: str, output: str, load_time: datetime
) -> None:
    """Create a shallow clone of the ``source`` star schema. Inserts into it do not affect the source."""
    job = JobOutput.claim(spark, output, "tracker-branch", source=source)
    carry_over(source, job, load_time, *LOADED_TABLES)


def insert_into_star(
    df: DataFrame,
    table: Table,
    folder: str,
    batch_id: int,
    load_time: datetime,
    **options: object,
) -> DataFrame:
    """Insert rows into a table, passing ``options`` to :func:`~chartwork.operators.inserts.validate_and_append`.

    The star schema must have been written or branched by a job. New keys never reuse a key it references.
    """
    star = read_star(df.sparkSession, folder)
    max_key = get_max_referenced_key(star, STAR_TABLES, table)
    return validate_and_append(
        df, table, folder, batch_id, load_time, star, after=max_key, **options
    )


def insert_tasks(
    task_feed: DataFrame, folder: str, database: str, batch_id: int, load_time: datetime
) -> DataFrame:
    """Insert feed records as new tasks, keeping the first valid record for each task code.

    Returns each ``change_id`` with its ``outcome`` and, for an inserted task, its key and its current
    values in ``vw_task_summary`` of ``database``.
    """
    candidates = fill_null_defaults(task_feed, TASK_FEED).select(
        "change_id", "task_code", *TASK_TRACKED_COLUMNS
    )
    validated = insert_into_star(
        candidates,
        DIM_TASK_DEFINITION,
        folder,
        batch_id,
        load_time,
        carry=["change_id"],
        reasons=_TASK_REJECTION_REASONS,
    )
    spark = task_feed.sparkSession
    publish_star_views(spark, folder, database)
    summary = spark.table(quote_identifier(database, "vw_task_summary"))
    inserted = filter_accepted(validated).select(
        "change_id", "task_code", "task_definition_key"
    )
    inserted_summary = inserted.join(summary, "task_code").select(
        "change_id",
        "task_code",
        lit("inserted").alias("outcome"),
        "task_definition_key",
        "task_title",
        "priority",
        "total_occurrences",
    )
    rejected = filter_rejected(validated).select(
        "change_id", "task_code", col(REJECTION_REASON_COLUMN).alias("outcome")
    )
    return inserted_summary.unionByName(rejected, allowMissingColumns=True)
