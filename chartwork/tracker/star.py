"""Read the star schema and register its tables and views in the catalog."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from chartwork.model.table import Table
from chartwork.model.tracker import DIM_DATE, DIM_OCCURRENCE_STATUS, STAR_TABLES
from chartwork.session import run_concurrently
from chartwork.sources.catalog import (
    create_database,
    create_tables,
    derive_database_name,
    quote_identifier,
)
from chartwork.sources.output import JobOutput, apply_sort_order
from chartwork.sources.tables import read_table, list_table_locations, union_all
from chartwork.tracker.calendar import build_calendar
from chartwork.tracker.statuses import status_dimension
from chartwork.tracker.views import VIEWS, create_views

_DERIVED_TABLE_BUILDERS = {
    DIM_OCCURRENCE_STATUS.name: status_dimension,
    DIM_DATE.name: build_calendar,
}


def read_star_table(
    spark: SparkSession, folder: str, table: Table, now: datetime
) -> DataFrame:
    """Read one star schema table. The status and date dimensions are generated if missing from ``folder``."""
    if table.name in _DERIVED_TABLE_BUILDERS and not list_table_locations(
        spark, folder, table
    ):
        return _DERIVED_TABLE_BUILDERS[table.name](spark, now)
    return read_table(spark, folder, table)


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all six star schema tables, keyed by name."""
    now = datetime.now()
    return {
        table.name: read_star_table(spark, folder, table, now) for table in STAR_TABLES
    }


def copy_star_table(
    source: str, output: JobOutput, table: Table, load_time: datetime
) -> DataFrame:
    """Copy one star schema table from ``source`` to ``output``, changing only its sort order."""
    read_source = partial(read_star_table, output.spark, source, table, load_time)
    return output.write_table(table, lambda: apply_sort_order(read_source(), table))


def carry_over(
    source: str, output: JobOutput, load_time: datetime, *shared: Table
) -> None:
    """Copy the two small static dimensions to ``output`` and reference the ``shared`` tables in ``source``."""
    for table in (DIM_OCCURRENCE_STATUS, DIM_DATE):
        copy_star_table(source, output, table, load_time)
    for table in shared:
        output.share_table(table, source)


def store_star(
    spark: SparkSession, source: str, output: str, load_time: datetime
) -> None:
    """Rewrite all six tables, sorting the status log by task and the occurrences by due date.

    The result shares no files with the source, so this also compacts a long chain of incremental loads.
    """
    job = JobOutput.claim(spark, output, "tracker-setup", source=source)
    run_concurrently(
        spark,
        [partial(copy_star_table, source, job, t, load_time) for t in STAR_TABLES],
    )


def publish_star_views(spark: SparkSession, folder: str, database: str) -> None:
    """Point the four views of ``database`` at the current state of the star schema in ``folder``."""
    # Each star schema has its own database, so a view switches all of its source tables at once.
    star_database = derive_database_name(database, folder)
    create_tables(spark, star_database, folder, STAR_TABLES)
    create_database(spark, database, folder)
    create_views(spark, database, star_database)


def set_up_star(
    spark: SparkSession, source: str, output: str, database: str, load_time: datetime
) -> DataFrame:
    """Create and populate the six tables and four views of ``database``; return their column and row counts.

    Source rows are copied without validation. The operation is idempotent.
    """
    store_star(spark, source, output, load_time)
    create_tables(spark, database, output, STAR_TABLES)
    create_views(spark, database, database)

    def describe(name: str, kind: str) -> DataFrame:
        df = spark.table(quote_identifier(database, name))
        return df.select(
            lit(name).alias("object_name"),
            lit(kind).alias("kind"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    table_summaries = [describe(table.name, "table") for table in STAR_TABLES]
    return union_all([*table_summaries, *(describe(view, "view") for view in VIEWS)])
