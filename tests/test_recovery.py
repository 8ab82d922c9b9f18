"""Test that jobs write intermediate data to storage shared by all executors and recover from task failures."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from matchflow import session
from matchflow.operators.graph import connected_components, pagerank
from matchflow.plans.fixtures.normalize import FixtureBatch, write_normalized
from matchflow.schemas import NORMALIZED_SCHEMAS
from matchflow.session import (
    SHARED_DIR_CONFIG_KEY,
    RollingCheckpoint,
    materialize,
    scratch_table,
    settings,
    get_shared_dir,
)
from matchflow.sinks.table_store import TableStore
from matchflow.sources.tables import read_table
from tests.support import (
    FAILURE,
    to_multiset,
    read_store_contents,
    with_first_attempt_failure,
    tables,
)


@pytest.fixture
def configured(spark, tmp_path):
    """Return a session that uses ``tmp_path`` as its shared directory."""
    new_session = spark.newSession()
    with settings(
        new_session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        new_session.conf.set(SHARED_DIR_CONFIG_KEY, str(tmp_path))
    return new_session


def test_materialize_writes_to_configured_shared_dir(configured, tmp_path):
    files = materialize(configured.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_table_removes_only_its_own_files_on_failure(configured, tmp_path):
    materialized_df = materialize(configured.range(3), "numbers")
    with pytest.raises(RuntimeError, match=FAILURE), scratch_table(
        materialized_df, "numbers"
    ) as scratch_df:
        assert scratch_df.count() == 3
        raise RuntimeError(FAILURE)
    assert materialized_df.count() == 3 and len(list(tmp_path.glob("*/numbers-*"))) == 1


def test_failed_checkpoint_keeps_previous_version_readable(configured):
    checkpoint = RollingCheckpoint("numbers")
    df = checkpoint.advance(configured.range(3))
    with pytest.raises(Exception, match=FAILURE):
        checkpoint.advance(
            df.selectExpr(f"if(id = 2, raise_error('{FAILURE}'), id) AS id")
        )
    assert to_multiset(
        checkpoint.advance(df.selectExpr("id + 1 AS id"))
    ) == to_multiset([(1,), (2,), (3,)])


def test_graph_algorithms_retain_only_latest_checkpoint(configured, tmp_path):
    edges = configured.range(6).selectExpr("id AS source", "id + 1 AS target")
    components = connected_components(edges)
    scores = pagerank(edges, 3, 0.85)
    assert (
        to_multiset(components) == to_multiset((node, 0) for node in range(1, 7))
        and scores.count() == 7
    )
    assert [
        len(list(tmp_path.glob(f"*/{label}-*")))
        for label in ("components", "pagerank-scores")
    ] == [1, 1]


def test_get_shared_dir_raises_on_unconfigured_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(cluster_session)


def test_apply_defaults_preserves_session_overrides(spark):
    new_session, (overridden_key, *other_keys) = (
        spark.newSession(),
        session.SQL_DEFAULTS,
    )
    new_session.conf.set(overridden_key, "false")
    session.apply_defaults(new_session)
    assert [new_session.conf.get(key) for key in (overridden_key, *other_keys)] == [
        "false",
        *map(session.SQL_DEFAULTS.get, other_keys),
    ]


def test_retried_tasks_write_the_same_tables(spark, awkward, tmp_path):
    fixtures = read_table(spark, awkward, "fixtures")
    baseline_store, retried_store = (
        TableStore(spark, tmp_path / name, NORMALIZED_SCHEMAS)
        for name in ("smooth", "troubled")
    )
    write_normalized(FixtureBatch.latest(fixtures), baseline_store)
    write_normalized(
        FixtureBatch.latest(with_first_attempt_failure(fixtures)), retried_store
    )
    assert read_store_contents(retried_store) == read_store_contents(baseline_store)
