"""Tests that compare every job that has an exact result with its SQL or Python reference."""

import functools
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockloom.jobs import all_jobs
from stockloom.sql import sql_file, load_sql
from tests import by_hand, samples
from tests.comparison import assert_same_rows, query_tables
from tests.job_inputs import INPUTS

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_file(job).exists()]
JOBS_WITH_PYTHON = [name for name in JOBS if hasattr(by_hand.Sites, name)]
TABLE_SETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders, tmp_path_factory):
    """Yield a mapping from each selected test case to a future of its columns and rows.

    Jobs run concurrently because a single small job leaves cores idle.
    """
    isolated_inputs_dir = tmp_path_factory.mktemp("own_tables")

    def run_job(job_name, table_set):
        folder = folders[table_set]
        if table_set == "awkward" and job_name in INPUTS:
            folder = isolated_inputs_dir / job_name
            folder.mkdir()
            for table in INPUTS[job_name]:
                shutil.copy(f"{folders[table_set]}/{table}.parquet", folder)
        result_df = JOBS[job_name](spark, folder)
        return result_df.columns, result_df.collect()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    selected_cases = dict.fromkeys(
        (params["name"], params["tables"]) for params in test_params
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_reference(name, tables, results, folders):
    expected_columns, expected_rows = query_tables(
        folders[tables], load_sql(JOBS[name])
    )
    columns, rows = results[name, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("name", JOBS_WITH_PYTHON)
def test_file_job_matches_python_reference(name, tables, results, folders):
    _, rows = results[name, tables].result()
    assert_same_rows(rows, getattr(_sites(folders[tables]), name)())


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("name", INPUTS)
def test_job_runs_with_only_declared_inputs(name, tables, results):
    assert results[name, tables].exception() is None


_sites = functools.cache(by_hand.Sites)
