"""Incremental loading of the five clinical tables from successive deliveries.

A store is a data directory that every report can read. IDs are normalized to lowercase on load.
Records with late-arriving parents are held in quarantine and retried with every subsequent
delivery.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct

from chartwork.clinical.load import LOAD_STAGES, get_sort_column
from chartwork.model.clinical import CLINICAL_TABLES
from chartwork.model.table import INT, TEXT, Table
from chartwork.operators import screening
from chartwork.operators.inserts import lower_case_ids
from chartwork.session import run_concurrently
from chartwork.sources import files
from chartwork.sources.batches import AppendTable
from chartwork.sources.output import (
    BATCH_COLUMN,
    REJECTION_REASON_COLUMN,
    JobOutput,
    batch_path,
    fingerprint_input_files,
    quarantine_path,
    write_with_quarantine,
)
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import Tables, table_path, union_all

DUPLICATE, WAITING = "duplicate", "waiting"
_JOB_NAME = "deliveries"


def init_store(tables: Tables, store: str) -> None:
    """Initialize a store from existing records without validation. Clinical load output is already a store."""
    spark = tables["patient"].sparkSession
    job = JobOutput.claim(
        spark, store, "clinical-store", source=fingerprint_input_files(*tables.values())
    )
    builders = {
        table: lower_case_ids(tables[table.name], table).distinct
        for table in CLINICAL_TABLES
    }
    run_concurrently(
        spark,
        [
            partial(job.write_table, table, builder)
            for table, builder in builders.items()
        ],
    )


def load_delivery(
    spark: SparkSession, store: str, delivery_dir: str, number: int
) -> None:
    """Append the five tables in ``delivery_dir`` to the store, loading parent tables first.

    ``number`` must exceed the store's existing batch IDs. Rerunning it resumes the delivery or is a no-op.
    A record is a ``duplicate`` if its id or identifier matches a stored record or an earlier delivered
    record that passed value validation. Outcomes are reported by the optional ``source_id`` input
    column, which defaults to the id as delivered.
    """
    for table in CLINICAL_TABLES:
        _get_append_tables(spark, store, table)[0].claim(
            number, _JOB_NAME, files.qualify_path(spark, delivery_dir)
        )

    def load_table(table: Table) -> None:
        stored, quarantine = _get_append_tables(spark, store, table)
        if stored.needs(number):
            schema = table.schema.add("source_id", TEXT)
            incoming_df = (
                spark.read.schema(schema)
                .parquet(table_path(delivery_dir, table))
                .select(schema.names)
            )
            validate = partial(
                _validate_delivery,
                incoming_df,
                table,
                stored,
                quarantine,
                store,
                number,
            )
            paths = [batch_path(target.path, number) for target in (stored, quarantine)]
            write_with_quarantine(spark, *paths, validate, get_sort_column(table))

    for stage in LOAD_STAGES:
        run_concurrently(spark, [partial(load_table, table) for table in stage])


def delivery_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Return each delivered record's current outcome and the delivery in which it was inserted, if any."""

    def get_outcomes(table: Table) -> DataFrame:
        stored, quarantine = _get_append_tables(spark, store, table)
        batch_ids = stored.batches_of(_JOB_NAME)
        inserted_df = stored.read_batches(batch_ids).select(
            "source_id",
            "delivery",
            lit("inserted"),
            "id",
            col(BATCH_COLUMN).cast("int"),
        )
        is_current = (col(REJECTION_REASON_COLUMN) != WAITING) | (
            col(BATCH_COLUMN) == max(batch_ids, default=0)
        )
        rejected_df = quarantine.read_batches(batch_ids).filter(is_current)
        df = inserted_df.union(
            rejected_df.selectExpr(
                "source_id", "delivery", REJECTION_REASON_COLUMN, "NULL", "NULL"
            )
        )
        return df.select(lit(table.name), "*")

    output_cols = [
        "table_name",
        "source_id",
        "delivery",
        "outcome",
        "stored_id",
        "inserted_in",
    ]
    return union_all(
        get_outcomes(table).toDF(*output_cols) for table in CLINICAL_TABLES
    )


def _get_append_tables(
    spark: SparkSession, store: str, table: Table
) -> tuple[AppendTable, AppendTable]:
    """Return the target and quarantine tables. Delivered records also have ``source_id`` and ``delivery``."""
    stored_schema, quarantine_schema = (
        table.schema.add("source_id", TEXT).add("delivery", INT) for _ in range(2)
    )
    return (
        AppendTable(spark, table_path(store, table), stored_schema),
        AppendTable(
            spark,
            quarantine_path(store, table),
            quarantine_schema.add(REJECTION_REASON_COLUMN, TEXT),
        ),
    )


def _validate_delivery(
    offered: DataFrame,
    table: Table,
    stored: AppendTable,
    quarantine: AppendTable,
    store: str,
    number: int,
) -> DataFrame:
    """Validate incoming records and retry those still missing a parent after the previous delivery."""
    spark = offered.sparkSession
    incoming_df = offered.withColumns(
        {"source_id": coalesce("source_id", "id"), "delivery": lit(number)}
    )
    df = materialize(
        screening.validate_values(lower_case_ids(incoming_df, table).distinct(), table)
    )

    prev_batch_ids = stored.batches_of(_JOB_NAME)[-1:]
    retry_df = (
        quarantine.read_batches(prev_batch_ids)
        .filter(col(REJECTION_REASON_COLUMN) == WAITING)
        .drop(BATCH_COLUMN)
    )
    prior_duplicates = quarantine.read(before=number).filter(
        col(REJECTION_REASON_COLUMN) == DUPLICATE
    )
    existing_df = union_all(
        prior_df.select(table.columns)
        for prior_df in (stored.read(), retry_df, prior_duplicates)
    )
    duplicate_ids = _find_duplicate_keys(
        screening.filter_accepted(df), existing_df, table
    ).withColumn("_outbid", lit(True))
    df = screening.reject_where(
        df.join(duplicate_ids, "source_id", "left"), col("_outbid"), DUPLICATE
    )

    candidates = df.drop("_outbid").unionByName(
        retry_df.withColumn(REJECTION_REASON_COLUMN, lit(None))
    )
    parents = {
        fk.parent.name: _get_append_tables(spark, store, fk.parent)[0].read()
        for fk in table.foreign_keys
    }
    validated_df = screening.validate_foreign_keys(
        candidates, table, parents, candidates
    )
    return validated_df.replace(
        "missing_parent", WAITING, REJECTION_REASON_COLUMN
    ).select(quarantine.schema.names)


def _find_duplicate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Return the ``source_id`` of rows whose id or identifier matches an existing or earlier incoming row."""
    exploded_keys = posexplode(array(table.key, *table.unique)).alias("kind", "claim")
    timestamp = col("recorded_at" if "recorded_at" in table.columns else "created_at")
    sort_key = struct(timestamp.isNull(), timestamp, "source_id").alias("turn")
    incoming_keys = incoming_df.select("source_id", sort_key, exploded_keys)
    first_per_key = incoming_keys.groupBy("kind", "claim").agg(
        F.min("turn").alias("first")
    )
    conflicts = existing_df.select(exploded_keys).join(
        incoming_keys, ["kind", "claim"], "left_semi"
    )
    accepted_df = first_per_key.join(
        conflicts.distinct(), ["kind", "claim"], "left_anti"
    ).select("kind", "first.source_id")
    return materialize(
        incoming_keys.join(accepted_df, ["kind", "source_id"], "left_anti")
        .select("source_id")
        .distinct()
    )
