"""Data-quality checks over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartwork.model.clinical import CLINICAL_TABLES, ENCOUNTER, OBSERVATION
from chartwork.model.tracker import (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_STATUS_CHANGE,
    FACT_TASK_OCCURRENCE,
    FEEDS,
    LOADED_TABLES,
)
from chartwork.quality import consistency, constraints, report
from chartwork.sources.tables import read_table, read_tables
from chartwork.tracker.star import read_star

_STORED_TABLES = (*CLINICAL_TABLES, *LOADED_TABLES)
_INCOMING_TABLES = (*CLINICAL_TABLES, *FEEDS)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys."""
    return constraints.check_primary_keys(
        read_tables(spark, data_dir, *_STORED_TABLES), _STORED_TABLES
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with duplicate business keys."""
    tables = [table for table in _STORED_TABLES if table.unique]
    return constraints.check_unique_keys(read_tables(spark, data_dir, *tables), tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent record."""
    data = read_tables(spark, data_dir, *CLINICAL_TABLES) | read_star(spark, data_dir)
    return constraints.check_foreign_keys(data, _STORED_TABLES)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the extracts and feeds."""
    return constraints.check_not_null(
        read_tables(spark, data_dir, *_INCOMING_TABLES), _INCOMING_TABLES
    )


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star schema rows that violate a row-level rule."""
    return constraints.check_row_rules(
        read_tables(spark, data_dir, *LOADED_TABLES), LOADED_TABLES
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    tables = (*_INCOMING_TABLES, DIM_PERSON, DIM_TASK_DEFINITION, FACT_TASK_OCCURRENCE)
    return constraints.check_text_lengths(read_tables(spark, data_dir, *tables), tables)


def check_terminal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged transitions out of the completed status."""
    return consistency.check_terminal_status(
        read_table(spark, data_dir, FACT_STATUS_CHANGE)
    )


def check_person_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose SCD Type 2 versions don't form a contiguous timeline."""
    return consistency.check_person_versions(read_table(spark, data_dir, DIM_PERSON))


def check_status_log_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows inconsistent with the previous row, their occurrence's task or their timestamp."""
    tables = read_tables(spark, data_dir, FACT_STATUS_CHANGE, FACT_TASK_OCCURRENCE)
    return consistency.check_status_log_chain(**tables)


def check_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks with missing or surplus occurrences."""
    tables = read_tables(spark, data_dir, DIM_TASK_DEFINITION, FACT_TASK_OCCURRENCE)
    return consistency.check_schedule_coverage(**tables)


def check_observation_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that are inconsistent with their encounter or have an unusual unit."""
    tables = read_tables(spark, data_dir, OBSERVATION, ENCOUNTER)
    return consistency.check_observation_consistency(**tables)


def star_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a combined violation report for the stored star schema."""
    return report.star_violations(read_star(spark, data_dir))
