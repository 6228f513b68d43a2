"""Insert rows into any declared table, applying its defaults, keys and constraints."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate, when

from chartwork.model.table import TEXT, Generated, Table
from chartwork.operators import screening
from chartwork.operators.defaults import apply_defaults
from chartwork.operators.keys import assign_keys, get_max_key
from chartwork.sources.batches import AppendTable
from chartwork.sources.output import (
    REJECTION_REASON_COLUMN,
    JobOutput,
    batch_path,
    fingerprint_input_files,
    quarantine_path,
    read_with_quarantine,
    write_with_quarantine,
)
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import (
    Tables,
    conform_to_schema,
    read_table,
    read_shared_locations,
    table_path,
)


class BatchRejectedError(Exception):
    """An all-or-nothing insert failed validation. ``rows`` holds the rejected rows and their reasons."""

    def __init__(self, table: Table, rows: DataFrame, count: int) -> None:
        super().__init__(
            f"{count} rows offered to {table.name} were refused; nothing was written"
        )
        self.rows = rows


def validate_and_append(
    batch: DataFrame,
    table: Table,
    folder: str,
    batch_id: int,
    load_time: datetime,
    parents: Tables | None = None,
    base: DataFrame | None = None,
    all_or_nothing: bool = False,
    carry: Sequence[str] = (),
    after: int = 0,
    reasons: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the rows that satisfy every constraint to a table in ``folder`` and quarantine the rest.

    Omitted columns get their defaults, and new identity keys are greater than ``after``. ``parents`` holds
    the tables referenced by foreign keys, and ``base`` any existing rows of the table stored elsewhere.
    The append is idempotent per ``batch_id``: a rerun completes the batch or returns the same result, and
    the ID cannot be reused for different input files. Under a new ID, rows whose primary key already
    exists are rejected as ``already_stored``.

    ``carry`` lists passthrough columns, such as the source system's ID, to store with the declared ones.
    Identical rows are deduplicated if they have such an ID or their primary key. Without either, each
    is a new record.

    Returns the input rows with a ``refusal`` column, which is null for inserted rows. ``reasons`` maps
    the default rejection reasons to custom names.
    """
    spark = batch.sparkSession
    target = AppendTable(spark, table_path(folder, table), table.schema, base)
    paths = [
        batch_path(path, batch_id)
        for path in (target.path, quarantine_path(folder, table))
    ]
    claim_batch = partial(
        target.claim, batch_id, "inserts", fingerprint_input_files(batch)
    )

    def validate_batch() -> DataFrame:
        stored = (
            read_table(spark, folder, table)
            if read_shared_locations(spark, folder, table)
            else target.read()
        )
        rows = complete_rows(
            _deduplicate_if_keyed(batch, table, carry),
            table,
            load_time,
            stored,
            carry,
            after,
        )
        validated = _validate_insert(materialize(rows), table, stored, parents or {})
        if reasons:
            validated = validated.replace(dict(reasons), subset=REJECTION_REASON_COLUMN)
        if all_or_nothing and (
            rejected_count := screening.filter_rejected(validated).count()
        ):
            raise BatchRejectedError(
                table, screening.filter_rejected(validated), rejected_count
            )
        claim_batch()
        return validated

    if target.needs(batch_id):
        write_with_quarantine(spark, *paths, validate_batch, *table.sorted_by)
    else:
        claim_batch()
    return read_with_quarantine(
        spark, *paths, table, *(batch.schema[name] for name in carry)
    )


def insert_with_defaults(
    rows: DataFrame,
    table: Table,
    output: JobOutput,
    load_time: datetime,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fill in omitted columns, write the rows as a new table without validation, and return that table.

    The ``carry`` columns are stored after the declared ones, so generated keys can be traced to their source.
    Identical rows are deduplicated as in :func:`validate_and_append`.
    """
    build_rows = partial(
        complete_rows,
        _deduplicate_if_keyed(rows, table, carry),
        table,
        load_time,
        carry=carry,
    )
    return output.write(f"{table.name}.parquet", build_rows)


def complete_rows(
    rows: DataFrame,
    table: Table,
    load_time: datetime,
    stored: DataFrame | None = None,
    carry: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Fill omitted columns with their defaults, generating the primary key if it is omitted.

    New identity keys are greater than both ``after`` and the keys in ``stored``. New UUIDs are
    nondeterministic, so materialize the result before reusing it.
    """
    unknown_columns = sorted(set(rows.columns) - {*table.columns, *carry})
    if unknown_columns:
        raise ValueError(f"{table.name} has no columns {unknown_columns}")
    completed = apply_defaults(rows, table, load_time)
    if table.key not in rows.columns and table.fields[0].default is Generated.IDENTITY:
        if stored is not None:
            after = max(after, get_max_key(stored, table.key))
        completed = assign_keys(
            completed, table.key, [*carry, *rows.drop(*carry).columns], after
        )
    return conform_to_schema(completed, table, *carry)


def lower_case_ids(rows: DataFrame, table: Table) -> DataFrame:
    """Lowercase ASCII letters in string primary and foreign keys, for sources with inconsistent casing."""
    key_fields = (table.fields[0], *table.foreign_keys)
    id_columns = [
        field.name
        for field in key_fields
        if field.type == TEXT and field.name in rows.columns
    ]
    return rows.withColumns(
        {
            c: translate(c, string.ascii_uppercase, string.ascii_lowercase)
            for c in id_columns
        }
    )


def _deduplicate_if_keyed(
    rows: DataFrame, table: Table, carry: Sequence[str]
) -> DataFrame:
    return rows.distinct() if carry or table.key in rows.columns else rows


def _validate_insert(
    rows: DataFrame, table: Table, stored: DataFrame, parents: Tables
) -> DataFrame:
    validated = screening.validate_values(rows, table)
    validated = screening.reject_duplicates(validated, [table.key], table.columns)
    # An existing primary key takes precedence over every other rejection reason.
    validated = screening.add_exists_flag(
        validated, stored.select(table.key), "_stored"
    ).withColumn(
        REJECTION_REASON_COLUMN,
        when(col("_stored"), "already_stored").otherwise(col(REJECTION_REASON_COLUMN)),
    )
    if table.unique:
        flagged = screening.add_exists_flag(
            validated, stored.select(*table.unique), "_taken"
        )
        validated = screening.reject_where(
            flagged, col("_taken"), f"duplicate_{'_'.join(table.unique)}"
        )
        validated = screening.reject_duplicates(validated, table.unique, [table.key])
    return screening.validate_foreign_keys(validated, table, parents, rows).select(
        *rows.columns, REJECTION_REASON_COLUMN
    )
