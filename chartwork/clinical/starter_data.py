"""Synthetic clinical datasets of any size, for demos and load tests.

A record's id is derived from the seed and its row index. Foreign keys come from sampling a parent
index, so the five tables are generated independently, without a join or a shuffle, and still have
referential integrity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, format_string, timestamp_add, when

from chartwork.functions.dates import timestamp_ntz_literal
from chartwork.functions.draws import SeededSampler, seeded_uuid
from chartwork.model.clinical import CLINICAL_TABLES
from chartwork.model.table import Table
from chartwork.operators.defaults import apply_defaults
from chartwork.session import run_concurrently
from chartwork.sources.output import JobOutput
from chartwork.sources.tables import Tables, union_all

# The values that categorical columns are sampled from.
GENDERS = ("Male", "Female", "Other")
SPECIALTIES = ("Cardiology", "Dermatology", "Neurology", "General")
ENCOUNTER_STATUSES = ("planned", "in-progress", "finished", "cancelled")
OBSERVATION_TYPES = ("Blood Pressure", "Heart Rate", "Temperature")
UNITS = ("mmHg", "bpm", "°C")
MEDICATIONS = ("Aspirin", "Metformin", "Lisinopril", "Ibuprofen")
FREQUENCIES = ("once daily", "twice daily")
REQUEST_STATUSES = ("active", "completed", "cancelled")

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Sizes:
    """The number of rows to generate for each table."""

    patient: int = 10
    practitioner: int = 5
    encounter: int = 15
    observation: int = 20
    medication_request: int = 10

    def __post_init__(self) -> None:
        for table in CLINICAL_TABLES:
            if self.of(table) < 0:
                raise ValueError(
                    f"The number of {table.name} records can't be negative"
                )
            for field in table.foreign_keys:
                if self.of(table) and not self.of(field.parent):
                    raise ValueError(
                        f"{table.name} records need at least one {field.parent.name}"
                    )

    @classmethod
    def for_patients(cls, num_patients: int) -> Sizes:
        """Scale the default sizes to ``num_patients`` patients, rounding up."""
        return cls(
            num_patients,
            (num_patients + 1) // 2,
            (3 * num_patients + 1) // 2,
            2 * num_patients,
            num_patients,
        )

    def of(self, table: Table) -> int:
        """Return the row count for ``table``."""
        return getattr(self, table.name)


def generate_table(
    spark: SparkSession, table: Table, sizes: Sizes, seed: int, now: datetime
) -> DataFrame:
    """Deterministically generate one table's records, including their ``row_index``."""
    draws = SeededSampler(seed, table.name, col("row_index"))
    columns = {"id": seeded_uuid(seed, table.name, draws.index)}
    for field in table.foreign_keys:
        parent_index = draws.integer(field.name, 0, sizes.of(field.parent) - 1)
        columns[field.name] = seeded_uuid(seed, field.parent.name, parent_index)
    columns |= _COLUMN_GENERATORS[table.name](draws, timestamp_ntz_literal(now))
    num_rows = sizes.of(table)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    indexes = spark.range(num_rows, numPartitions=num_partitions).toDF("row_index")
    return apply_defaults(indexes.withColumns(columns), table, now)


def write_starter_data(
    spark: SparkSession, output: str, sizes: Sizes, seed: int, now: datetime
) -> DataFrame:
    """Write the five tables and return a summary row per record with its foreign keys and category."""
    job = JobOutput.claim(
        spark, output, "clinical-starter-data", seed=seed, now=now, **asdict(sizes)
    )

    def generate_and_write(table: Table) -> tuple[str, DataFrame]:
        generated = generate_table(spark, table, sizes, seed, now)
        job.write_table(table, lambda: generated)
        return table.name, generated

    return _summarize_records(
        dict(
            run_concurrently(
                spark, [partial(generate_and_write, t) for t in CLINICAL_TABLES]
            )
        )
    )


def _patient_columns(draws: SeededSampler, now: Column) -> dict[str, Column]:
    return {
        "identifier": seeded_uuid(draws.seed, "record number", draws.index),
        "name": format_string("Patient %d", draws.index),
        "gender": draws.choice("gender", GENDERS),
        "birth_date": add_months(now, -12 * draws.integer("age", 20, 79)),
        "address": format_string("Address %d", draws.index),
        "telecom": format_string("patient%d@example.com", draws.index),
    }


def _practitioner_columns(draws: SeededSampler, _now: Column) -> dict[str, Column]:
    return {
        "identifier": seeded_uuid(draws.seed, "licence number", draws.index),
        "name": format_string("Practitioner %d", draws.index),
        "specialty": draws.choice("specialty", SPECIALTIES),
        "telecom": format_string("practitioner%d@example.com", draws.index),
    }


def _encounter_columns(draws: SeededSampler, now: Column) -> dict[str, Column]:
    return {
        "status": draws.choice("status", ENCOUNTER_STATUSES),
        "encounter_date": timestamp_add("DAY", -draws.integer("days ago", 0, 29), now),
        "reason": format_string("Reason %d", draws.index),
    }


def _observation_columns(draws: SeededSampler, _now: Column) -> dict[str, Column]:
    observation_type = draws.choice("type", OBSERVATION_TYPES)
    temperature = (draws.integer("value", 360, 390) / 10).cast("string")
    other_value = draws.integer("value", 90, 139).cast("string")
    return {
        "type": observation_type,
        "value": when(observation_type == "Temperature", temperature).otherwise(
            other_value
        ),
        "unit": draws.choice("unit", UNITS),
    }


def _medication_request_columns(
    draws: SeededSampler, _now: Column
) -> dict[str, Column]:
    amount = draws.integer("amount", 5, 504)
    frequency = draws.choice("frequency", FREQUENCIES)
    return {
        "medication_name": draws.choice("medication", MEDICATIONS),
        "dosage": format_string("%dmg %s", amount, frequency),
        "status": draws.choice("status", REQUEST_STATUSES),
    }


_COLUMN_GENERATORS: dict[str, Callable[[SeededSampler, Column], dict[str, Column]]] = {
    "patient": _patient_columns,
    "practitioner": _practitioner_columns,
    "encounter": _encounter_columns,
    "observation": _observation_columns,
    "medication_request": _medication_request_columns,
}

# Per-table expressions for the summary's label, patient_id, other_parent_id and category columns.
_SUMMARY_COLUMNS = {
    "patient": ("name", "NULL", "NULL", "gender"),
    "practitioner": ("name", "NULL", "NULL", "specialty"),
    "encounter": ("reason", "patient_id", "practitioner_id", "status"),
    "observation": ("NULL", "patient_id", "encounter_id", "type"),
    "medication_request": ("NULL", "patient_id", "practitioner_id", "medication_name"),
}


def _summarize_records(tables: Tables) -> DataFrame:
    output_cols = [
        "table_name",
        "row_index",
        "id",
        "label",
        "patient_id",
        "other_parent_id",
        "category",
    ]
    return union_all(
        df.selectExpr(f"'{table}'", "row_index", "id", *_SUMMARY_COLUMNS[table]).toDF(
            *output_cols
        )
        for table, df in tables.items()
    )
