"""Tests for atomic table writes and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException

from tests.support import (
    simulate_new_run,
    make_df,
    get_local_path,
    collect_sorted_rows,
    read_rows_on_disk,
)
from tillhouse.schemas import BIGINT, STRING, struct
from tillhouse.sources import folders
from tillhouse.sources.tables import BucketedTable, Table

SCHEMA = struct(id=BIGINT, name=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


def test_read_returns_latest_replace_and_subsequent_appends(spark, table):
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [])
    table.append(make_df(spark, SCHEMA, [(1, "gone")]))
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, [(2, "b")]))
    table.append(make_df(spark, "name string, other int, id int", [("c", 0, 3)]))
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "c")]
    assert collect_sorted_rows(snapshot_df) == [(1, "gone")]
    assert [Path(path).name for path in table.obsolete_paths()] == ["000000001-append"]


def test_table_can_be_replaced_from_itself(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    table.replace(table.read().selectExpr("id + 1 AS id", "name"))
    assert collect_sorted_rows(table.read()) == [(2, "a")]


def test_failed_and_uncommitted_writes_are_ignored(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "kept")]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('lost'), 'x') AS name"
            )
        )
    table.append(make_df(spark, SCHEMA, [(2, "half")]), "batch-1")
    (get_local_path(table) / "000000003-append-batch-1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "kept")]

    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [(2, "whole")]), "batch-1")
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "whole")]


def test_rejects_path_traversal_in_tag(spark, table):
    with pytest.raises(ValueError, match="a tag may hold"):
        table.replace(make_df(spark, SCHEMA, []), "../elsewhere")


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA)
    expected = {}
    for batch_id, keys in enumerate([range(0, 10**6, 10**4), [0, 5], [], [10**4]]):
        updates_df = make_df(spark, SCHEMA, [(key, f"v{batch_id}") for key in keys])
        unchanged_df = table.around(updates_df).join(updates_df, "id", "left_anti")
        table.overwrite(unchanged_df.union(updates_df), f"batch-{batch_id}")
        table.purge()
        table.overwrite(make_df(spark, SCHEMA, [(0, "replayed")]), f"batch-{batch_id}")
        expected |= dict.fromkeys(keys, f"v{batch_id}")
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len(read_rows_on_disk(tmp_path)) == len(expected)
    assert sum("batch-0" in path for path in table.current_paths()) >= 6


def test_purge_deletes_only_directories_from_current_run(spark, table):
    table.replace(make_df(spark, SCHEMA, [(1, "earlier run")]))
    with simulate_new_run():
        for name in ("this run", "current"):
            table.replace(make_df(spark, SCHEMA, [(1, name)]))
        assert [Path(path).name for path in table.purge()] == ["000000001-replace"]
    assert sorted(row["name"] for row in read_rows_on_disk(table.path)) == [
        "current",
        "earlier run",
    ]


def test_scratch_path_is_under_session_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    first_path, second_path = (folders.scratch_path(spark, "work") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(f"file:{tmp_path}/")
    assert Path(first_path).parent == Path(second_path).parent


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.scratch_path(spark, "work")
