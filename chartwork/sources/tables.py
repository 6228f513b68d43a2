"""Read declared tables from a data directory, where each is a ``<name>.parquet`` file or directory.

A directory written by a load may also reference data in earlier directories instead of copying it. A
``<name>.shared.json`` manifest lists those locations, and the table is the union of that data and its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartwork.model.table import Table
from chartwork.sources import files

Tables = Mapping[str, DataFrame]


def table_path(folder: str, table: Table) -> str:
    """Return the table's path within a data directory."""
    return f"{folder}/{table.name}.parquet"


def shared_manifest_path(folder: str, table: Table) -> str:
    """Return the path of the manifest that lists the table's shared data locations."""
    return f"{folder}/{table.name}.shared.json"


def read_shared_locations(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return the shared data locations in the table's manifest, or an empty list if it has none."""
    path = shared_manifest_path(folder, table)
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else []


def list_table_locations(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return all of the table's data locations, or an empty list if the table does not exist."""
    path = table_path(folder, table)
    return read_shared_locations(spark, folder, table) + (
        [path] if files.exists(spark, path) else []
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    reader = spark.read.schema(table.schema)
    if read_shared_locations(spark, folder, table):
        df = reader.parquet(
            *list_table_locations(spark, folder, table), recursiveFileLookup=True
        )
    else:
        df = reader.parquet(table_path(folder, table))
    return df.select(table.columns)


def read_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name. Report parameters use the same names."""
    return {table.name: read_table(spark, folder, table) for table in tables}


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select the table's columns in order, cast to their declared types, followed by ``extra_columns``."""
    casts = [
        f"CAST({f.name} AS {f.type.simpleString()}) AS {f.name}" for f in table.fields
    ]
    return df.selectExpr(*casts, *extra_columns)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(lit(False))


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame of literals, embedded in the query plan to avoid starting Python workers."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
