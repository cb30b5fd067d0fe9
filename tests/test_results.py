"""Compare every job that has an exact result with its reference SQL, a brute-force implementation, or both."""

import importlib
import importlib.util
from functools import cache
from statistics import mode

import pytest

from kumopost.catalog import discover_jobs
from tests.support.plain_jobs import ReferenceJobs, get_reference_jobs
from tests.support.tables import assert_same_rows, run_sql, write_tables

JOBS = discover_jobs()


@cache
def result_of(spark, data_dir, name):
    return JOBS[name](spark, data_dir).toArrow()


def get_reference_sql(name):
    module_name = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    result = result_of(spark, data_dir, name)
    expected = run_sql(data_dir, get_reference_sql(name))
    assert result.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(ReferenceJobs, name)]
)
def test_job_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(get_reference_jobs(data_dir), name)())
    assert expected
    result = result_of(spark, data_dir, name)
    assert_same_rows(
        result.drop_columns(
            list({"body_html", "inner_html", "path"} & {*result.column_names})
        ),
        expected,
    )


def test_daily_run_matches_brute_force_on_busiest_day(spark, data_dir):
    run_date = mode(
        request["run_date"] for request in get_reference_jobs(data_dir).requests
    )
    assert_same_rows(
        JOBS["quiz_daily_run"](spark, data_dir, run_date=run_date),
        list(get_reference_jobs(data_dir).daily_run(run_date)),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, tmp_path, name):
    expected_row_counts = {"stock_screen_alert": 1, "screen_parameter_sweep": 72}
    assert len(
        JOBS[name](spark, write_tables(tmp_path)).collect()
    ) == expected_row_counts.get(name, 0)
