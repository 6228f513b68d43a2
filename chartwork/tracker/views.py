"""The four reporting views over the tracker star schema.

The views are Spark SQL templates with table placeholders, so one definition serves both
DataFrame callers and catalog views, which reflect later changes to their underlying tables.

Only the three-row status dimension and the date dimension have broadcast hints. The person and task
dimensions grow with the data, so AQE picks those join strategies and splits skewed partitions.

Each fact references the person version in effect at the time. By default the views resolve a name
only if that version is current; ``include_history`` also resolves historical versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwork.model.tracker import STAR_TABLES
from chartwork.sources.catalog import quote_identifier
from chartwork.sources.tables import Tables

_NAMED_PEOPLE_SQL = """(
    SELECT *, first_name || ' ' || last_name AS full_name
    FROM {dim_person}
    WHERE is_current OR {include_history}
)"""


def _rounded_ratio_sql(numerator: str, denominator: str, digits: int = 10) -> str:
    """Build SQL for an exact integer ratio, rounded once (half away from zero) to one decimal."""
    return f"CAST(try_divide(CAST({numerator} AS DECIMAL(20, 0)), {denominator}) AS DECIMAL({digits}, 1))"


_OCCURRENCE_DETAIL_SQL = f"""
SELECT /*+ BROADCAST(statuses, assigned, due, completed) */
    task_code, task_title, cadence, priority, occurrence_index, occurrence_id,
    coalesce(full_name, ' ') AS assignee_name, department, role_title,
    assigned.full_date AS assigned_date, due.full_date AS due_date,
    completed.full_date AS completed_date, status_label AS current_status, is_terminal,
    days_from_assignment, days_to_complete, is_overdue
FROM {{fact_task_occurrence}}
JOIN {{dim_task_definition}} USING (task_definition_key)
LEFT JOIN {_NAMED_PEOPLE_SQL} ON person_key = assignee_person_key
JOIN {{dim_occurrence_status}} AS statuses USING (status_key)
LEFT JOIN {{dim_date}} AS assigned ON assigned.date_key = assigned_date_key
LEFT JOIN {{dim_date}} AS due ON due.date_key = due_date_key
LEFT JOIN {{dim_date}} AS completed ON completed.date_key = completed_date_key
"""

_PERSON_COMPLETION_TIME_SQL = f"""
WITH finished AS (
    SELECT /*+ BROADCAST(statuses) */
        assignee_person_key AS person_key, task_definition_key,
        count(*) AS occurrences, count_if(is_overdue) AS overdue,
        min(days_from_assignment) AS fastest, max(days_from_assignment) AS slowest,
        sum(days_from_assignment) AS effort, count(days_from_assignment) AS with_effort,
        sum(days_to_complete) AS lateness, count(days_to_complete) AS with_lateness
    FROM {{fact_task_occurrence}}
    JOIN {{dim_occurrence_status}} AS statuses USING (status_key)
    WHERE status_code = 'completed'
    GROUP BY assignee_person_key, task_definition_key
)
SELECT
    full_name AS assignee_name, department, task_title, cadence,
    sum(occurrences) AS completed_count,
    min(fastest) AS fastest_days,
    {_rounded_ratio_sql("sum(effort)", "sum(with_effort)")} AS avg_days_from_assignment,
    max(slowest) AS slowest_days,
    {_rounded_ratio_sql("sum(lateness)", "sum(with_lateness)")} AS avg_days_vs_due_date,
    sum(overdue) AS overdue_count
FROM finished
JOIN {_NAMED_PEOPLE_SQL} USING (person_key)
JOIN {{dim_task_definition}} USING (task_definition_key)
GROUP BY full_name, first_name, department, task_title, cadence
"""

_TASK_SUMMARY_SQL = f"""
WITH progress AS (
    SELECT /*+ BROADCAST(statuses) */
        task_definition_key, count(*) AS scheduled, count_if(is_overdue) AS overdue,
        count_if(status_code = 'completed') AS done,
        count_if(status_code = 'in_progress') AS under_way,
        count_if(status_code = 'not_started') AS waiting,
        sum(days_from_assignment) AS effort, count(days_from_assignment) AS with_effort
    FROM {{fact_task_occurrence}}
    LEFT JOIN {{dim_occurrence_status}} AS statuses USING (status_key)
    GROUP BY task_definition_key
)
SELECT
    task_code, task_title, cadence, priority, max_occurrences,
    zeroifnull(scheduled) AS total_occurrences,
    zeroifnull(done) AS completed,
    zeroifnull(under_way) AS in_progress,
    zeroifnull(waiting) AS not_started,
    {_rounded_ratio_sql("100 * done", "scheduled", digits=5)} AS pct_complete,
    zeroifnull(overdue) AS overdue_count,
    {_rounded_ratio_sql("effort", "with_effort")} AS avg_days_to_complete
FROM {{dim_task_definition}}
LEFT JOIN progress USING (task_definition_key)
"""

_AUDIT_ENTRIES_SQL = f"""
SELECT /*+ BROADCAST(entered, ended, days) */
    change_key, changed_at, coalesce(full_name, ' ') AS changed_by, task_title, occurrence_id,
    ended.status_label AS from_status, entered.status_label AS to_status,
    change_reason, full_date AS change_date
FROM {{fact_status_change}}
JOIN {{dim_task_definition}} USING (task_definition_key)
JOIN {{fact_task_occurrence}} USING (occurrence_key)
LEFT JOIN {_NAMED_PEOPLE_SQL} ON person_key = changed_by_person_key
JOIN {{dim_occurrence_status}} AS entered ON entered.status_key = to_status_key
LEFT JOIN {{dim_occurrence_status}} AS ended ON ended.status_key = from_status_key
LEFT JOIN {{dim_date}} AS days ON date_key = change_date_key
"""

VIEWS = {
    "vw_occurrence_detail": _OCCURRENCE_DETAIL_SQL,
    "vw_person_completion_time": _PERSON_COMPLETION_TIME_SQL,
    "vw_task_summary": _TASK_SUMMARY_SQL,
    "vw_status_audit_trail": f"SELECT * EXCEPT (change_key) FROM ({_AUDIT_ENTRIES_SQL})",
}


def occurrence_detail(tables: Tables, include_history: bool = False) -> DataFrame:
    """Return occurrences with a known task and status, enriched with task, assignee and dates.

    ``assignee_name`` is a single space when the assignee cannot be resolved.
    """
    return _run_view_query(_OCCURRENCE_DETAIL_SQL, tables, include_history)


def person_completion_time(tables: Tables, include_history: bool = False) -> DataFrame:
    """Return completion time statistics, in days, for completed occurrences.

    Rows are grouped by name, department, task title and cadence, so people with the same name in
    one department are aggregated together.
    """
    return _run_view_query(_PERSON_COMPLETION_TIME_SQL, tables, include_history)


def task_summary(tables: Tables) -> DataFrame:
    """Return progress metrics for every task, including tasks with no occurrences.

    ``avg_days_to_complete`` is measured from the assignment date.
    """
    return _run_view_query(_TASK_SUMMARY_SQL, tables, include_history=False)


def status_audit_trail(tables: Tables, include_history: bool = False) -> DataFrame:
    """Return each status change with its author, timestamp and reason.

    Changes with an unknown occurrence, task or target status are excluded.
    """
    return audit_entries(tables, include_history).drop("change_key")


def audit_entries(tables: Tables, include_history: bool = False) -> DataFrame:
    """The rows of :func:`status_audit_trail`, each with the ``change_key`` it stems from."""
    return _run_view_query(_AUDIT_ENTRIES_SQL, tables, include_history)


def register_views(tables: Tables, include_history: bool = False) -> None:
    """Register the four views as session-scoped temp views over the star schema DataFrames."""
    for view_name, sql_template in VIEWS.items():
        _run_view_query(sql_template, tables, include_history).createOrReplaceTempView(
            view_name
        )


def create_views(
    spark: SparkSession,
    database: str,
    tables_database: str,
    include_history: bool = False,
) -> None:
    """Create or replace the four views in ``database``, over the tables in ``tables_database``."""
    qualified_names = {
        table.name: quote_identifier(tables_database, table.name)
        for table in STAR_TABLES
    }
    for view_name, sql_template in VIEWS.items():
        query = sql_template.format(**qualified_names, include_history=include_history)
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database, view_name)} AS {query}"
        )


def _run_view_query(
    sql_template: str, tables: Tables, include_history: bool
) -> DataFrame:
    referenced_tables = {
        name: df for name, df in tables.items() if f"{{{name}}}" in sql_template
    }
    spark = next(iter(referenced_tables.values())).sparkSession
    return spark.sql(sql_template, **referenced_tables, include_history=include_history)
