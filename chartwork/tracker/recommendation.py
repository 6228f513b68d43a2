"""Suggesting who should take the work that nobody holds.

Open, unassigned occurrences are offered to ever wider pools of active people: those who have held the
same task, those who have held a task of the same title, and anyone. A pool's occurrences are dealt out,
most urgent first, each to whoever would finish it soonest, given their pace, experience and open work.

Everyone has one queue, whichever pools they are in. What a narrow pool would finish far later than the
whole staff could is passed on to the next, so experience never outweighs a long backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from chartwork.functions.dates import date_from_key
from chartwork.operators.groups import first_per_group, drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.operators.ordered import add_running_aggregates, sum_preceding
from chartwork.session import get_shuffle_partitions
from chartwork.sources.scratch import materialize
from chartwork.sources.tables import union_all
from chartwork.tracker.statuses import is_completed
from chartwork.tracker.workload import with_assignee

# Each pool's name, narrowest first, and the column in which its work agrees. The last is constant.
_POOL_COLUMNS = {
    "same_task": "task_code",
    "same_title": "task_title",
    "anyone": "everything",
}
_URGENCY_ORDER = ["undated", "due_date", "occurrence_key"]
# Everyone's pace starts from this many occurrences at the general pace.
_PRIOR_OCCURRENCES = 5
# Durations are whole minutes, and rates whole occurrences per `_RATE_MINUTES`, so that sums are exact.
_MINUTES_PER_DAY = 1440
_RATE_SCALE_MINUTES = 10**12
# One person may be dealt a huge pool, so their slots are listed in runs spread over many tasks.
_SLOTS_PER_RUN = 65_536


def recommend_assignees(
    fact_task_occurrence: DataFrame,
    dim_task_definition: DataFrame,
    dim_person: DataFrame,
    patience: float = 2.0,
) -> DataFrame:
    """One suggested person per unfinished, unassigned occurrence, with the evidence behind it.

    ``basis`` names the pool. ``expected_days`` is when the person would be through with their open work,
    all their earlier suggestions and this one. A narrow pool keeps an occurrence only if that is within
    ``patience`` times what the whole staff would need for all the waiting work. The person's columns are
    null only if nobody at all is active.
    """
    tasks = dim_task_definition.select("task_definition_key", "task_code", "task_title")
    work = lookup_join(fact_task_occurrence, tasks, "task_definition_key")
    history = with_assignee(work, dim_person, "person_id", how="inner")
    people = materialize(_summarize_active_people(history, dim_person))
    waiting = materialize(
        work.filter(col("assignee_person_key").isNull() & ~is_completed())
        .withColumn("due_date", date_from_key("due_date_key"))
        .withColumn("undated", col("due_date").isNull())
        .select(
            "occurrence_id",
            "task_code",
            "task_title",
            lit("").alias("everything"),
            *_URGENCY_ORDER,
        )
    )
    all_hands = _compute_pool_horizons(
        _get_pool_members(history, people, "anyone"), _with_pool_key(waiting, "anyone")
    ).first()
    limit = patience * all_hands.horizon if all_hands else 0

    suggestions, left = [], waiting
    for basis in _POOL_COLUMNS:
        dealt = _allocate_occurrences(
            _get_pool_members(history, people, basis), _with_pool_key(left, basis)
        )
        kept = materialize(
            dealt if basis == "anyone" else dealt.filter(col("finish") <= limit)
        )
        suggestions.append(kept.withColumn("basis", lit(basis)))
        left = left.join(kept, "occurrence_key", "left_anti")
        booked = kept.groupBy("person_id").agg(F.max("finish").alias("booked"))
        people = people.join(booked, "person_id", "left").withColumn(
            "busy", coalesce("booked", "busy")
        )
        people = people.drop("booked")

    named = lookup_join(union_all(suggestions), people, "person_id")
    return waiting.join(named, "occurrence_key", "left").select(
        "occurrence_key",
        "occurrence_id",
        "task_code",
        "due_date",
        "person_id",
        "person_key",
        "assignee_name",
        "basis",
        "past_assignments",
        "typical_days",
        "open_load",
        (col("finish") / _MINUTES_PER_DAY).alias("expected_days"),
    )


def _summarize_active_people(history: DataFrame, dim_person: DataFrame) -> DataFrame:
    """The people whose latest version is active: their pace, their open work, and how long they are busy."""
    effort = col("days_from_assignment")
    timed = history.withColumn(
        "days", when(is_completed() & (effort >= 0), effort + 1.0)
    )
    totals = timed.groupBy("person_id").agg(
        count_if(~is_completed()).alias("open_load"),
        count("days").alias("timed"),
        F.sum("days").alias("days"),
    )
    general = totals.agg(
        coalesce(try_divide(F.sum("days"), F.sum("timed")), lit(1))
    ).scalar()
    typical = (col("days") + _PRIOR_OCCURRENCES * general) / (
        col("timed") + _PRIOR_OCCURRENCES
    )
    newest_first = [desc("effective_date"), desc("person_key")]
    return (
        first_per_group(dim_person, ["person_id"], newest_first)
        .filter(col("person_status") == "active")
        .join(totals, "person_id", "left")
        .fillna(0)
        .select(
            "person_id",
            "person_key",
            concat_ws(" ", "first_name", "last_name").alias("assignee_name"),
            "open_load",
            typical.alias("typical_days"),
        )
        .withColumn(
            "busy", ceil(col("open_load") * col("typical_days") * _MINUTES_PER_DAY)
        )
    )


def _with_pool_key(work: DataFrame, basis: str) -> DataFrame:
    return drop_null_rows(work.withColumn("pool", col(_POOL_COLUMNS[basis])), "pool")


def _get_pool_members(history: DataFrame, people: DataFrame, basis: str) -> DataFrame:
    """Each pool's members, with the minutes that they take for ``each`` occurrence; novices take double."""
    if basis == "anyone":
        members = people.withColumns({"pool": lit(""), "past_assignments": lit(0)})
    else:
        held = _with_pool_key(history, basis).groupBy("pool", "person_id")
        members = lookup_join(
            held.agg(count("*").alias("past_assignments")), people, "person_id", "inner"
        )
    days = col("typical_days") * (1 + 1 / (1 + col("past_assignments")))
    each = ceil(days * _MINUTES_PER_DAY).alias("each")
    return materialize(
        members.select("pool", "person_id", "past_assignments", "busy", each)
    )


def _allocate_occurrences(members: DataFrame, waiting: DataFrame) -> DataFrame:
    """Match each pool's occurrences to its earliest slots; then queue up what each person got in all."""
    turn = sum_preceding(lit(1))
    queue = add_running_aggregates(waiting, ["pool"], _URGENCY_ORDER, turn=turn)
    slots = materialize(
        _generate_slots(members, _compute_pool_horizons(members, waiting))
    )
    offers = add_running_aggregates(slots, ["pool"], ["end", "person_id"], turn=turn)
    matched = materialize(queue.join(offers, ["pool", "turn"]))
    queued = add_running_aggregates(
        matched, ["person_id"], _URGENCY_ORDER, ahead=sum_preceding(col("each"))
    )
    finish = expr("busy + ahead + each").alias("finish")
    return queued.select("occurrence_key", "person_id", "past_assignments", finish)


def _compute_pool_horizons(members: DataFrame, waiting: DataFrame) -> DataFrame:
    """A time by which each pool is sure to have cleared its demand, if members join as they come free."""
    demand = waiting.groupBy("pool").agg(count("*").alias("demand"))
    behind = ceil(col("busy") / col("each")) + 1
    rate = floor(_RATE_SCALE_MINUTES / col("each"))
    joined = add_running_aggregates(
        lookup_join(members, demand, "pool", "inner"),
        ["pool"],
        ["busy", "person_id"],
        others_behind=sum_preceding(behind),
        others_rate=sum_preceding(rate),
    )
    cleared = try_divide(
        col("demand") + col("others_behind") + behind, col("others_rate") + rate
    )
    return joined.groupBy("pool").agg(
        (F.min(cleared) * _RATE_SCALE_MINUTES).alias("horizon")
    )


def _generate_slots(members: DataFrame, horizons: DataFrame) -> DataFrame:
    """The further occurrences that members could take, each with the time it would ``end``.

    Up to the horizon there are about as many as the pool has occurrences and members, not their product.
    """
    last_slot = floor((col("horizon") - col("busy")) / col("each"))
    run_end = least(col("run") + _SLOTS_PER_RUN - 1, last_slot)
    return (
        lookup_join(members, horizons, "pool", "inner")
        .filter(last_slot >= 1)
        .withColumn("run", explode(sequence(lit(1), last_slot, lit(_SLOTS_PER_RUN))))
        .repartition(
            get_shuffle_partitions(members.sparkSession), "pool", "person_id", "run"
        )
        .withColumn("slot", explode(sequence("run", run_end)))
        .withColumn("end", col("busy") + col("slot") * col("each"))
    )
