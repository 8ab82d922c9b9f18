"""Test that each job matches its reference ``sql`` statement run in DuckDB.

Plans must also avoid Cartesian products, nested loop joins and single-partition exchanges.
"""

from __future__ import annotations

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchflow.catalog import Job, discover_jobs
from tests.support import assert_matches_sql, physical_plan

CONCURRENT_JOBS = 4

# These jobs have no reference SQL; they are covered by brute-force, round-trip or holdout tests.
TESTED_ELSEWHERE = {
    "approx_active_players",
    "elo_ratings",
    "impute_aces",
    "learned_registry_link",
    "link_players_by_opponents",
    "match_winner_model",
    "player_pagerank",
    "player_style_clusters",
    "snapshot_csv_files",
}
RUNS = {
    name: job for name, job in discover_jobs().items() if name not in TESTED_ELSEWHERE
}


def statement(job: Job) -> str:
    """Return the SQL constant named after the job, e.g. ``MATCH_FACTS`` for ``match_facts``."""
    module = importlib.import_module(f"{job.__module__.rpartition('.')[0]}.sql")
    return getattr(module, job.__name__.upper())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward):
    """Run the selected comparisons concurrently, since single-threaded query planning dominates on small data."""
    data_dirs = {"sample": sample, "awkward": awkward}

    def compare(job: str, data: str) -> None:
        df = RUNS[job](spark.newSession(), data_dirs[data])
        assert_matches_sql(df, statement(RUNS[job]), data_dirs[data])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|SinglePartition", physical_plan(df)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        (case["job"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize("job", RUNS)
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
