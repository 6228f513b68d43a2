"""The task tracker's star schema and its three change feeds."""

from datetime import date
from typing import NamedTuple

from chartwork.model.table import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    Generated,
    Rule,
    Table,
)


class Status(NamedTuple):
    """The status of a task occurrence."""

    key: int
    code: str
    label: str
    is_terminal: bool


NOT_STARTED = Status(1, "not_started", "Not Started", False)
IN_PROGRESS = Status(2, "in_progress", "In Progress", False)
COMPLETED = Status(3, "completed", "Completed", True)
STATUSES = (NOT_STARTED, IN_PROGRESS, COMPLETED)

# Allowed values for the categorical columns.
STATUS_CODES = tuple(status.code for status in STATUSES)
STATUS_CATEGORIES = ("active", "terminal")
PERSON_STATUSES = ("active", "inactive", "suspended")
CADENCES = ("once", "daily", "weekly", "monthly")
PRIORITIES = ("low", "normal", "high", "critical")

# Sentinel expiry date for a person's current SCD Type 2 version.
OPEN_ENDED = date(9999, 12, 31)

_AUDIT_FIELDS = (
    Field("created_on", TIMESTAMP, required=True, default=Generated.LOAD_TIME),
    Field("updated_on", TIMESTAMP, required=True, default=Generated.LOAD_TIME),
)

_PERSON_FIELDS = (
    Field(
        "person_id",
        TEXT,
        64,
        required=True,
        comment="Names the person in all their versions.",
    ),
    Field("first_name", TEXT, 100, required=True),
    Field("last_name", TEXT, 100, required=True),
    Field("email", TEXT, 150),
    Field("department", TEXT, 100),
    Field("role_title", TEXT, 100),
)
_PERSON_RULES = (Rule.one_of("chk_person_status", "person_status", PERSON_STATUSES),)

_TASK_FIELDS = (
    Field(
        "task_code",
        TEXT,
        100,
        required=True,
        comment="The name by which feeds know the task.",
    ),
    Field("task_title", TEXT, 255, required=True),
    Field("task_description", TEXT),
    Field("cadence", TEXT, 20, required=True, comment="How often the task falls due."),
    Field("max_occurrences", INT, required=True),
)
_TASK_RULES = (
    Rule.one_of("chk_task_cadence", "cadence", CADENCES),
    Rule("chk_max_occ", "max_occurrences > 0"),
    Rule.one_of("chk_task_priority", "priority", PRIORITIES),
)

_STATUS_CODE_RULE = Rule.one_of("chk_status_code", "status_code", STATUS_CODES)


def _identity_field(name: str, comment: str | None = None) -> Field:
    return Field(
        name, BIGINT, required=True, default=Generated.IDENTITY, comment=comment
    )


DIM_PERSON = Table(
    "dim_person",
    "People who can be given work, with one dated row for each state they have been in.",
    (
        _identity_field(
            "person_key", "Names one version; facts point at the version of their day."
        ),
        *_PERSON_FIELDS,
        Field("person_status", TEXT, 20, required=True, default="active"),
        Field(
            "effective_date", DATE, required=True, comment="First day of the version."
        ),
        Field(
            "expiry_date",
            DATE,
            required=True,
            default=OPEN_ENDED,
            comment="Last day of the version; 9999-12-31 until another follows.",
        ),
        Field("is_current", BOOLEAN, required=True, default=True),
        *_AUDIT_FIELDS,
    ),
    unique=("person_id", "effective_date"),
    rules=_PERSON_RULES,
)

DIM_TASK_DEFINITION = Table(
    "dim_task_definition",
    "What each task is and how it repeats. Edits replace the row and keep its key.",
    (
        _identity_field("task_definition_key"),
        *_TASK_FIELDS,
        Field("priority", TEXT, 20, required=True, default="normal"),
        Field("is_active", BOOLEAN, required=True, default=True),
        *_AUDIT_FIELDS,
    ),
    unique=("task_code",),
    rules=_TASK_RULES,
)

DIM_OCCURRENCE_STATUS = Table(
    "dim_occurrence_status",
    "The states of an occurrence with their labels, shared by both facts.",
    (
        Field("status_key", INT, required=True, default=Generated.IDENTITY),
        Field("status_code", TEXT, 50, required=True),
        Field("status_label", TEXT, 100, required=True),
        Field("status_category", TEXT, 50, required=True),
        Field(
            "is_terminal",
            BOOLEAN,
            required=True,
            default=False,
            comment="True where work is not meant to leave the state again.",
        ),
        Field("sort_order", SMALLINT, required=True),
        Field("is_active", BOOLEAN, required=True, default=False),
        *_AUDIT_FIELDS,
    ),
    unique=("status_code",),
    rules=(
        _STATUS_CODE_RULE,
        Rule.one_of("chk_status_category", "status_category", STATUS_CATEGORIES),
    ),
)

DIM_DATE = Table(
    "dim_date",
    "One row per day, used for the assigned, due, completed and change dates.",
    (
        Field(
            "date_key",
            INT,
            required=True,
            comment="The day as YYYYMMDD, so keys sort by day.",
        ),
        Field("full_date", DATE, required=True),
        Field(
            "day_of_week",
            SMALLINT,
            required=True,
            comment="Sunday is 1 and Saturday 7.",
        ),
        Field("day_name", TEXT, 10, required=True),
        Field("day_of_month", SMALLINT, required=True),
        Field("day_of_year", SMALLINT, required=True),
        Field("week_of_year", SMALLINT, required=True),
        Field("month_number", SMALLINT, required=True),
        Field("month_name", TEXT, 10, required=True),
        Field("quarter", SMALLINT, required=True),
        Field("year", SMALLINT, required=True),
        Field("is_weekend", BOOLEAN, required=True),
        Field("is_holiday", BOOLEAN, required=True, default=False),
        Field("fiscal_year", SMALLINT, comment="Named for the year in which it ends."),
        Field("fiscal_quarter", SMALLINT),
        *_AUDIT_FIELDS,
    ),
    unique=("full_date",),
    rules=(Rule("chk_quarter", "quarter BETWEEN 1 AND 4"),),
)

FACT_TASK_OCCURRENCE = Table(
    "fact_task_occurrence",
    "One row each time a task falls due, with its assignee, state and outcome.",
    (
        _identity_field("occurrence_key"),
        Field("task_definition_key", BIGINT, required=True, parent=DIM_TASK_DEFINITION),
        Field("assignee_person_key", BIGINT, parent=DIM_PERSON),
        Field("status_key", INT, required=True, parent=DIM_OCCURRENCE_STATUS),
        Field("assigned_date_key", INT, parent=DIM_DATE),
        Field("due_date_key", INT, parent=DIM_DATE),
        Field("completed_date_key", INT, parent=DIM_DATE),
        Field("occurrence_id", TEXT, 100, required=True),
        Field("occurrence_index", SMALLINT, required=True),
        Field(
            "days_to_complete",
            INT,
            comment="Days by which completion missed the due date.",
        ),
        Field(
            "days_from_assignment",
            INT,
            comment="Days that the assignee took to complete it.",
        ),
        Field("is_overdue", BOOLEAN, required=True, default=False),
        *_AUDIT_FIELDS,
    ),
    unique=("occurrence_id",),
    rules=(
        Rule("chk_occ_index", "occurrence_index >= 1"),
        Rule("chk_days_complete", "days_to_complete >= 0"),
        Rule("chk_days_assign", "days_from_assignment >= 0"),
    ),
    sorted_by=("due_date_key", "occurrence_key"),
)

FACT_STATUS_CHANGE = Table(
    "fact_status_change",
    "The audit log: one row each time an occurrence changes state. Rows are only ever added.",
    (
        _identity_field("change_key"),
        Field("occurrence_key", BIGINT, required=True, parent=FACT_TASK_OCCURRENCE),
        Field(
            "task_definition_key",
            BIGINT,
            required=True,
            parent=DIM_TASK_DEFINITION,
            comment="Repeated from the occurrence, so the log can be read by task on its own.",
        ),
        Field("changed_by_person_key", BIGINT, parent=DIM_PERSON),
        Field(
            "from_status_key",
            INT,
            parent=DIM_OCCURRENCE_STATUS,
            comment="Null on the first row of an occurrence.",
        ),
        Field("to_status_key", INT, required=True, parent=DIM_OCCURRENCE_STATUS),
        Field("change_date_key", INT, parent=DIM_DATE),
        Field("changed_at", TIMESTAMP, required=True, default=Generated.LOAD_TIME),
        Field("change_reason", TEXT),
        *_AUDIT_FIELDS,
    ),
    rules=(Rule("chk_status_differs", "from_status_key <> to_status_key"),),
    sorted_by=("task_definition_key", "change_key"),
)

_LOGGED_AT = Field("logged_at", TIMESTAMP, required=True)

PERSON_FEED = Table(
    "person_feed",
    "All attributes of a person from a day on.",
    (
        Field("change_id", BIGINT, required=True),
        *_PERSON_FIELDS,
        Field("person_status", TEXT, 20, default="active"),
        Field("effective_date", DATE, required=True),
        _LOGGED_AT,
    ),
    rules=_PERSON_RULES,
    redelivered=True,
)

TASK_FEED = Table(
    "task_feed",
    "The template and schedule of a task after an edit.",
    (
        Field("change_id", BIGINT, required=True),
        *_TASK_FIELDS,
        Field("priority", TEXT, 20, default="normal"),
        Field("is_active", BOOLEAN, default=True),
        Field("start_date", DATE, comment="The first due day."),
        Field("assignee_person_id", TEXT),
        _LOGGED_AT,
    ),
    rules=_TASK_RULES,
    redelivered=True,
)

STATUS_FEED = Table(
    "status_feed",
    "Someone saved a status for an occurrence.",
    (
        Field("event_id", BIGINT, required=True),
        Field("occurrence_id", TEXT, 100, required=True),
        Field("status_code", TEXT, 50, required=True),
        Field("changed_by_person_id", TEXT),
        Field("changed_at", TIMESTAMP, required=True),
        Field("change_reason", TEXT),
        _LOGGED_AT,
    ),
    rules=(_STATUS_CODE_RULE,),
    redelivered=True,
)

# Tables updated by loads. The status and date dimensions are generated from fixed rules.
LOADED_TABLES = (
    DIM_PERSON,
    DIM_TASK_DEFINITION,
    FACT_TASK_OCCURRENCE,
    FACT_STATUS_CHANGE,
)
STAR_TABLES = (DIM_OCCURRENCE_STATUS, DIM_DATE, *LOADED_TABLES)
FEEDS = (PERSON_FEED, TASK_FEED, STATUS_FEED)
