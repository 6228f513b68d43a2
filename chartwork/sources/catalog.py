"""Register data directories as catalog tables so they can be queried with SQL."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import SparkSession

from chartwork.model.table import Table
from chartwork.sources import files
from chartwork.sources.tables import (
    read_shared_locations,
    list_table_locations,
    table_path,
)


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted multipart identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def derive_database_name(prefix: str, folder: str) -> str:
    """Return a deterministic database name that is unique to the directory."""
    return f"{prefix}_{_hash_path(folder)}"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if it does not exist.

    Its location is an empty subdirectory of ``folder``, so dropping it does not delete any table files.
    """
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {location}",
        name=quote_identifier(database),
        location=files.qualify_path(spark, f"{folder}/_databases/{database}"),
    )


def create_tables(
    spark: SparkSession, database: str, folder: str, tables: Iterable[Table]
) -> None:
    """Register a directory's tables, with their comments, as external tables in a database.

    An existing table is repointed to this directory; its previous files are left in place.
    A table that shares data with other directories becomes a view over one external table per location.
    """
    create_database(spark, database, folder)
    for table in tables:
        qualified_name = quote_identifier(database, table.name)
        if not read_shared_locations(spark, folder, table):
            _create_table(spark, qualified_name, table, table_path(folder, table))
            continue
        part_names = []
        for location in list_table_locations(spark, folder, table):
            part_names.append(
                quote_identifier(database, f"{table.name}_part_{_hash_path(location)}")
            )
            _create_table(spark, part_names[-1], table, location)
        union_query = " UNION ALL ".join(
            f"SELECT * FROM {part_name}" for part_name in part_names
        )
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {union_query}")


def _create_table(spark: SparkSession, name: str, table: Table, path: str) -> None:
    location = files.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {to}", name=name, to=location
        )
    else:
        spark.catalog.createTable(
            name,
            location,
            "parquet",
            table.schema,
            table.comment,
            recursiveFileLookup="true",
        )


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:12]
