"""Compare every plan that can be expressed in SQL with an independent DuckDB reference query.

The remaining plans run here on empty tables only and have their own tests elsewhere. No step,
including a job's intermediate writes, may run Python on executors or join without a join key.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartwork.operators.ordered import SLICE_ROWS_SETTING
from chartwork.plans.registry import all_plans
from chartwork.session import session_settings
from tests.support import (
    assert_matches_sql,
    load_reference_sql,
    get_physical_plan,
    written_plans,
)

PLANS = all_plans()
REFERENCE_SQL = load_reference_sql()
CASES = [
    *(("typical", name) for name in REFERENCE_SQL),
    *(("awkward", name) for name in REFERENCE_SQL),
    *(("empty", name) for name in PLANS),
]

# Simulate a large cluster for the `awkward` dataset: slice every skewed group and disable automatic
# broadcasts. Some of the dataset's timestamps fall within a DST transition in this time zone.
STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def assert_native_joins(plan):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


def check(session, settings, folder, name):
    with session_settings(session, settings):
        result_df = PLANS[name](session, folder)
        assert_native_joins(get_physical_plan(result_df))
        if name in REFERENCE_SQL:
            assert_matches_sql(result_df, REFERENCE_SQL[name], folder)
        else:
            assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently in separate sessions, since each spends most of its time waiting."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    with written_plans(assert_native_joins):
        for case in selected_cases:
            dataset, name = case["data"], case["name"]
            settings = STRESS_SETTINGS if dataset == "awkward" else {}
            folder = request.getfixturevalue(dataset)
            futures[dataset, name] = pool.submit(
                check, spark.newSession(), settings, folder, name
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_plan(checks, data, name):
    checks[data, name].result()


def test_every_reference_query_has_registered_plan():
    assert REFERENCE_SQL.keys() <= PLANS.keys()
