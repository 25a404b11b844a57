"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from tests.comparison import assert_matches_sql
from wavegrade.queries import (
    dashboards,
    dashboards_sql,
    grades,
    grades_sql,
    jobs,
    jobs_sql,
    samples,
    samples_sql,
    signals,
    signals_sql,
    steps,
    steps_sql,
)


def _build_query_cases(*module_pairs):
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for query_module, sql_module in module_pairs
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if query.__module__ == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]


REPORT_CASES = _build_query_cases(
    (dashboards, dashboards_sql),
    (grades, grades_sql),
    (samples, samples_sql),
    (signals, signals_sql),
)
JOB_CASES = _build_query_cases((jobs, jobs_sql))
STEP_CASES = _build_query_cases((steps, steps_sql))


@pytest.mark.parametrize(("query", "statement"), REPORT_CASES + JOB_CASES)
def test_query_matches_sql_on_fleet_data(spark, fleet_folder, query, statement):
    assert_matches_sql(query(spark, fleet_folder), statement, fleet_folder)


@pytest.mark.parametrize(("query", "statement"), REPORT_CASES + JOB_CASES + STEP_CASES)
def test_query_matches_sql_on_edge_cases(spark, awkward_folder, query, statement):
    result_df = query(spark, awkward_folder)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, statement, awkward_folder)
