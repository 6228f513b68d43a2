"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from importlib import resources
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartwork.model.clinical import CLINICAL_TABLES
from chartwork.model.table import Generated
from chartwork.model.tracker import FEEDS, LOADED_TABLES
from chartwork.sources import files

SOURCE_TABLES = {
    table.name: table for table in (*CLINICAL_TABLES, *LOADED_TABLES, *FEEDS)
}
DEFAULT_TIMESTAMP = datetime(2020, 1, 1)
NOW = datetime(2026, 1, 1)

_PLACEHOLDERS_BY_TYPE = {
    "string": "x",
    "date": date(2020, 1, 1),
    "timestamp_ntz": DEFAULT_TIMESTAMP,
    "boolean": False,
}


def create_arrow_table(table, rows):
    """Create an Arrow table from dicts. Omitted columns get their constant default, or a placeholder if required."""

    def get_default_value(field):
        if field.default is not None and not isinstance(field.default, Generated):
            return field.default
        return (
            _PLACEHOLDERS_BY_TYPE.get(field.type.simpleString(), 1)
            if field.required
            else None
        )

    defaults = {field.name: get_default_value(field) for field in table.fields}
    assert all(row.keys() <= defaults.keys() for row in rows)
    return pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(table.schema)
    )


def create_table_df(spark, table, columns, *rows):
    """Create a DataFrame with the table's schema from tuples of values for the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(create_arrow_table(table, records), table.schema)


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_source_tables(folder, **tables):
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table in SOURCE_TABLES.items():
        pq.write_table(
            create_arrow_table(table, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def sort_rows(rows):
    """Return rows as sorted tuples, nulls last. Floats only break ties, since their last digit may differ."""

    def sort_key(row):
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df, columns=""):
    """Collect a DataFrame as sorted tuples, optionally selecting only the space-separated ``columns``."""
    return sort_rows((df.select(columns.split()) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that sorted rows match, comparing floats to nine significant digits and other values exactly."""
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)
    assert len(actual) == len(expected)


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with the source tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            pattern = path / "**/*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern), hive_partitioning=False).create_view(
                name
            )
    return connection


def load_reference_sql():
    """Load the reference DuckDB query for each plan that has one, keyed by plan name."""
    paths = sorted(Path(str(resources.files("chartwork"))).glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def assert_matches_sql(df, sql, folder):
    """Assert that a DataFrame's columns and rows match a DuckDB query over the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(rows_of(df), sort_rows(expected.fetchall()))


def get_file_stats(folder):
    """Return the size and modification time of every Parquet file under ``folder``, keyed by path."""
    paths = [path for path in Path(folder).rglob("*.parquet") if path.is_file()]
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string. The plan is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(inspect=lambda plan: None):
    """Capture the physical plan and input files of every Parquet write, and pass each capture to ``inspect``."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_then_write(writer, *args, **kwargs):
        plans.append(
            "\n".join([get_physical_plan(writer._df), *writer._df.inputFiles()])
        )
        inspect(plans[-1])
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_then_write):
        yield plans


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def run_with_crashes(job):
    """Run a job, injecting a crash after each published output and restarting until it completes.

    Returns the job's result and the published paths in order.
    """
    published_paths = []
    original_rename = files.rename

    def rename_then_crash(spark, source, target):
        original_rename(spark, source, target)
        if not Path(target).name.startswith("_staging"):
            published_paths.append(target)
            raise SimulatedCrash(target)

    with mock.patch.object(files, "rename", rename_then_crash):
        while True:
            n_published_before = len(published_paths)
            try:
                return job(), published_paths
            except (SimulatedCrash, StreamingQueryException):
                if len(published_paths) == n_published_before:
                    raise
