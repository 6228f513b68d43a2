"""Load raw extracts into clean tables, enforcing all declared constraints."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chartwork.model.clinical import (
    CLINICAL_TABLES,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
)
from chartwork.model.table import Table
from chartwork.operators.inserts import validate_and_append
from chartwork.operators.screening import (
    reject_duplicates,
    validate_foreign_keys,
    validate_values,
)
from chartwork.session import run_concurrently
from chartwork.sources.catalog import create_tables
from chartwork.sources.output import (
    REJECTION_REASON_COLUMN,
    JobOutput,
    batch_path,
    quarantine_path,
    read_with_quarantine,
    write_with_quarantine,
)
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import Tables, read_table, table_path, union_all

# Dependency order: each table's foreign keys reference only tables in earlier stages.
LOAD_STAGES = ((PATIENT, PRACTITIONER), (ENCOUNTER, MEDICATION_REQUEST), (OBSERVATION,))


def get_sort_column(table: Table) -> str:
    """Return the column to sort a table's files by for fast per-patient lookups."""
    return "patient_id" if table.foreign_keys else table.key


def screen_extract(extract: DataFrame, table: Table, loaded: Tables) -> DataFrame:
    """Deduplicate an extract, then validate values, identifier uniqueness and foreign keys, in that order.

    When records share an identifier, the earliest created is kept. Foreign keys are checked against
    the ``loaded`` tables, so rejections cascade to child records.
    """
    validated_df = validate_values(extract.distinct(), table)
    if table.unique:
        registration_order = [col("created_at").isNull(), "created_at", "id"]
        validated_df = reject_duplicates(
            materialize(validated_df), table.unique, registration_order
        )
    return validate_foreign_keys(validated_df, table, loaded, extract)


def load_extracts(
    spark: SparkSession, source: str, output: str, database: str | None = None
) -> DataFrame:
    """Write the five clean tables and their quarantine tables, and return each record's ``outcome``.

    ``output`` becomes a data directory that every report can read. Its tables are registered in the
    catalog if ``database`` is given. An interrupted run resumes by writing only the missing tables.
    """
    JobOutput.claim(spark, output, "clinical-load", source=source)
    loaded: dict[str, DataFrame] = {}

    def get_output_paths(table: Table) -> list[str]:
        return [
            batch_path(path_fn(output, table), 0)
            for path_fn in (table_path, quarantine_path)
        ]

    def load_table(table: Table) -> tuple[str, DataFrame]:
        validate = partial(
            screen_extract, read_table(spark, source, table), table, loaded
        )
        write_with_quarantine(
            spark, *get_output_paths(table), validate, get_sort_column(table)
        )
        return table.name, read_table(spark, output, table)

    for stage in LOAD_STAGES:
        loaded.update(
            run_concurrently(spark, [partial(load_table, table) for table in stage])
        )
    if database:
        create_tables(spark, database, output, CLINICAL_TABLES)

    def get_outcomes(table: Table) -> DataFrame:
        validated_df = read_with_quarantine(spark, *get_output_paths(table), table)
        outcome = coalesce(REJECTION_REASON_COLUMN, lit("loaded")).alias("outcome")
        return validated_df.select(lit(table.name).alias("table_name"), "id", outcome)

    return union_all(get_outcomes(table) for table in CLINICAL_TABLES)


def append_encounters(
    batch: DataFrame,
    patient: DataFrame,
    practitioner: DataFrame,
    stored: DataFrame,
    output: str,
    batch_id: int,
    load_time: datetime,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Validate and append a batch to the ``stored`` encounters, returning the ``outcome`` per input ID.

    See :func:`~chartwork.operators.inserts.validate_and_append` for the generic implementation.
    """
    parents = {PATIENT.name: patient, PRACTITIONER.name: practitioner}
    validated_df = validate_and_append(
        batch, ENCOUNTER, output, batch_id, load_time, parents, stored, all_or_nothing
    )
    return validated_df.select(
        "id", coalesce(REJECTION_REASON_COLUMN, lit("inserted")).alias("outcome")
    )
