"""Types for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class Generated(Enum):
    """Default values generated at insert time."""

    UUID = auto()
    IDENTITY = auto()
    LOAD_TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. Setting ``parent`` makes it a foreign key to that table's primary key."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    default: Generated | bool | str | date | None = None
    parent: Table | None = None
    comment: str | None = None


@dataclass(frozen=True)
class Rule:
    """A row-level SQL check constraint. It is violated only if the predicate is false; null passes."""

    name: str
    predicate: str

    @classmethod
    def one_of(cls, name: str, column: str, allowed_values: tuple[str, ...]) -> Rule:
        """Build a constraint that restricts a string column to the allowed values."""
        quoted_values = ", ".join(f"'{value}'" for value in allowed_values)
        return cls(name, f"{column} IN ({quoted_values})")


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``unique`` lists the business key columns. ``redelivered`` marks extracts and feeds whose source
    may send exact duplicate rows. Files are written in ``sorted_by`` order, so a filter on the first
    sort column can skip nearly all files.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    redelivered: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The column names in table order."""
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable so that invalid rows can be read for validation."""
        return StructType(
            [
                StructField(
                    f.name, f.type, metadata={"comment": f.comment} if f.comment else {}
                )
                for f in self.fields
            ]
        )
