"""Tests for crash-safe table writes and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.files import Location
from tallyhouse.functions.ranges import id_range, in_ranges, build_span_filter
from tallyhouse.scratch import scratch_folder, scratch_scope, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import RangedTable, Table
from tests.support import SimulatedCrash, create_df, rows


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "a table, 100% é"))


def ids(spark, *values):
    return create_df(spark, [{"id": value} for value in values], "id BIGINT")


def test_appends_accumulate_until_table_is_replaced(spark, folder):
    Table(folder).append(ids(spark, 1))
    Table(folder).append(ids(spark, 2), cursor=2)
    snapshot_df = Table(folder).read()
    assert Table(folder).notes() == {"cursor": 2}

    Table(folder).replace(snapshot_df.selectExpr("id * 10 AS id"))
    assert rows(Table(folder).read()) == [(10,), (20,)]
    assert rows(snapshot_df) == [(1,), (2,)]


def test_failed_and_uncommitted_writes_are_not_visible(spark, folder):
    Table(folder).replace(ids(spark, 1))
    Table(folder).draft(ids(spark, 2))
    with pytest.raises(Exception, match="lost"):
        Table(folder).replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('lost')) AS id")
        )
    assert rows(Table(folder).read()) == [(1,)]

    Table(folder).append(ids(spark, 3))
    assert rows(Table(folder).read()) == [(1,), (3,)]


def test_reading_unwritten_table_requires_explicit_schema(spark, folder):
    assert rows(Table(folder, ids(spark).schema).read()) == []
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_external_files_are_not_modified_or_listed_for_cleanup(spark, folder, tmp_path):
    ids(spark, 1).write.parquet(str(tmp_path / "theirs"))
    files_before = sorted((tmp_path / "theirs").iterdir())
    table = Table(folder, ids(spark).schema)
    table.adopt(Location(spark, str(tmp_path / "theirs")))
    table.append(ids(spark, 2))
    assert rows(table.read()) == [(1,), (2,)]

    table.replace(ids(spark, 3))
    assert sorted((tmp_path / "theirs").iterdir()) == files_before
    assert [str(Path(path).parent) for path in table.superseded()] == [
        folder.uri,
        *[table.markers.uri] * 2,
    ]


def test_rewrite_replaces_only_its_inputs_and_preserves_concurrent_appends(
    spark, folder
):
    table = Table(folder)
    input_commits = [table.append(ids(spark, 1))]
    earlier_append, rewrite, later_append = (
        table.draft(ids(spark, value)) for value in (2, 10, 3)
    )
    table.append(ids(spark, 4))
    rewrite_commit = table.commit(rewrite, replacing=input_commits)
    assert not {
        earlier_append.folder.uri,
        later_append.folder.uri,
        rewrite.folder.uri,
    } & {*table.superseded()}
    table.commit(earlier_append)
    table.commit(later_append)
    assert rows(Table(folder).read()) == [(2,), (3,), (4,), (10,)]

    table.commit(table.draft(ids(spark, 100)), replacing=[rewrite_commit])
    assert rows(Table(folder).read()) == [(2,), (3,), (4,), (100,)]
    assert {Path(path).stem for path in table.superseded()} == {
        input_commits[0].name,
        rewrite_commit.name,
    }


def test_id_ranges_are_contiguous_and_bounded_in_number(spark):
    sample_ids = {
        sign * (factor << power) // 64
        for sign in (1, -1)
        for power in range(62)
        for factor in range(64, 128)
    }
    range_assignments = rows(
        ids(spark, *sample_ids, 2**63 - 1, -(2**63)), "id", id_range("id")
    )
    range_starts = [start for _, start in range_assignments]
    assert all(start <= key for key, start in range_assignments)
    assert range_starts == sorted(range_starts)
    assert len(set(range_starts)) <= 2500
    assert {start for key, start in range_assignments if 0 <= key < 2**20} == {0}
    assert rows(
        ids(spark, -1, 5, 2**20, 2**21).filter(in_ranges("id", {0, 2**21}))
    ) == [(5,), (2**21,)]
    selected_starts = set(sorted(set(range_starts))[::3])
    filtered_df = ids(spark, *(key for key, _ in range_assignments)).filter(
        in_ranges("id", selected_starts)
    )
    assert rows(filtered_df) == [
        (key,) for key, start in range_assignments if start in selected_starts
    ]


def test_span_filter_merges_adjacent_spans_then_smallest_gaps():
    assert (
        build_span_filter("id", [(8, 9), (1, 2), (3, 5)])
        == "(id BETWEEN 1 AND 5 OR id BETWEEN 8 AND 9)"
    )
    assert build_span_filter("id", []) == "false"
    predicate = build_span_filter("id", [(n * n, n * n) for n in range(200)])
    assert predicate.count("BETWEEN") == 64 and predicate.startswith(
        f"(id BETWEEN 0 AND {136**2} OR"
    )


def test_range_partitioned_write_rewrites_only_affected_partitions(spark, folder):
    table = RangedTable(folder, "id")
    table.replace(ids(spark, 1, 2**20, 2**30))
    partitions_before = table.ranges()

    incoming_df = ids(spark, 2**20 + 1, 2**40)
    [(affected_ranges,)] = rows(incoming_df, table.ranges_where())
    table.replace_keys(incoming_df, incoming_df, affected_ranges)
    assert sorted(affected_ranges) == [2**20, 2**40]
    assert rows(table.read()) == [(1,), (2**20,), (2**20 + 1,), (2**30,), (2**40,)]
    assert {
        start
        for start, partition in table.ranges().items()
        if partitions_before.get(start) == partition
    } == {0, 2**30}
    assert [Path(path).suffix for path in table.superseded()] == [".json"]

    table.replace(ids(spark))
    assert rows(table.read()) == []
    assert [Path(path).suffix for path in table.superseded()] == [
        "",
        "",
        ".json",
        ".json",
    ]


def test_scratch_scope_cleans_up_directories_from_all_threads(spark):
    with scratch_scope():
        scratch_dirs = run_concurrently(
            spark, lambda: scratch_folder(spark), lambda: scratch_folder(spark)
        )
        staged = stage(ids(spark, 1, 5), top="max(id)")
        assert (staged.row_count, staged.measured, rows(staged.rows)) == (
            2,
            {"top": 5},
            [(1,), (5,)],
        )
        assert all(scratch_dir.exists() for scratch_dir in scratch_dirs)
    assert not any(scratch_dir.exists() for scratch_dir in scratch_dirs)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_local_mode_falls_back_to_temp_dir_without_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    checkpoint_dirs = []
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: next(iter(checkpoint_dirs), None),
    )
    scratch_dirs = [scratch_folder(spark) for _ in range(2)]
    [root] = tmp_path.iterdir()
    assert sorted(path.name for path in root.iterdir()) == sorted(
        scratch_dir.name for scratch_dir in scratch_dirs
    )


def test_failed_task_does_not_cancel_concurrent_tasks(spark):
    results = []

    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]
