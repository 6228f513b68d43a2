"""Clinical-record analytics and a recurring-task warehouse, built as Spark jobs."""

__version__ = "0.1.0"
