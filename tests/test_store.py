"""Tests for warehouse partitioning, snapshots and atomic publishing."""

import random
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orderhouse import Warehouse
from orderhouse.schemas import Table
from orderhouse.scratch import ScratchDir, get_checkpoint_dir
from orderhouse.warehouse.partitioning import Partitioning
from tests.builders import make_df, write_parquet
from tests.support import rows_of

ITEMS = Table("items", {"id": "bigint", "label": "string"}, key=("id",))
EVENTS = replace(ITEMS, name="events", key=())


def items(spark, labels: dict):
    return make_df(
        spark, ITEMS, [{"id": key, "label": label} for key, label in labels.items()]
    )


def publish(warehouse, labels: dict) -> None:
    draft = warehouse.draft()
    draft.upsert(ITEMS, items(warehouse.spark, labels))
    draft.publish()


def test_changes_are_visible_only_after_publish_and_snapshots_are_immutable(
    spark, warehouse
):
    publish(warehouse, {1: "a", 2: "b"})
    old_snapshot = warehouse.snapshot()
    draft = warehouse.draft()
    draft.upsert(ITEMS, items(spark, {2: None, 3: "c"}))
    assert rows_of(warehouse.read(ITEMS)) == [(1, "a"), (2, "b")]
    draft.publish()
    assert rows_of(warehouse.read(ITEMS)) == [(1, "a"), (2, None), (3, "c")]
    assert rows_of(old_snapshot.read(ITEMS)) == [(1, "a"), (2, "b")]


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.upsert(ITEMS, items(spark, {1: "late"}))
    publish(warehouse, {1: "first"})
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert rows_of(warehouse.read(ITEMS)) == [(1, "first")]
    assert warehouse.unused_folders() == stale_draft.folders(ITEMS)


@pytest.fixture
def by_tens(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "by tens"), Partitioning(5, ids_per_range=10)
    )


def test_upserts_and_deletes_match_dict_semantics(spark, by_tens):
    rng, expected_events = random.Random(0), []
    expected = {key: f"start {rng.random()}" for key in range(2_000)}
    publish(by_tens, expected)
    for step in range(7):
        changes = {
            rng.randint(-15, 19): rng.choice(["gone", str(step)]) for _ in range(6)
        }
        changes |= {key: expected[key] for key in rng.sample(range(20, 2_000), 3)}
        draft = by_tens.draft()
        changes_df = items(spark, changes)
        draft.upsert(
            ITEMS,
            changes_df.filter("label <> 'gone'"),
            removed=changes_df.filter("label = 'gone'"),
        )
        draft.append(EVENTS, changes_df)
        draft.publish()
        expected = {
            key: label for key, label in (expected | changes).items() if label != "gone"
        }
        expected_events += changes.items()

    snapshot = by_tens.snapshot()
    assert rows_of(snapshot.read(ITEMS)) == sorted(expected.items())
    assert rows_of(snapshot.read(EVENTS)) == sorted(expected_events)
    matched_rows = rows_of(snapshot.read(ITEMS, matching=spark.range(-15, 12)))
    assert matched_rows == sorted(item for item in expected.items() if item[0] < 12)
    assert len(snapshot.folders(ITEMS)) == 5
    assert rows_of(spark.read.parquet(*snapshot.folders(ITEMS))) == sorted(
        expected.items()
    )


def test_upsert_rewrites_only_changed_partitions(by_tens):
    labels = dict.fromkeys(range(50), "same") | {7: None}
    publish(by_tens, labels)
    original_dirs = by_tens.snapshot().folders(ITEMS)
    publish(by_tens, labels)
    assert by_tens.snapshot().folders(ITEMS) == original_dirs
    publish(by_tens, labels | {42: None})
    replaced_dirs = sorted(set(original_dirs) - set(by_tens.snapshot().folders(ITEMS)))
    assert by_tens.unused_folders() == replaced_dirs == [original_dirs[4]]
    assert rows_of(by_tens.read(ITEMS)) == sorted((labels | {42: None}).items())


def test_reopened_warehouse_preserves_partitioning(spark, by_tens):
    publish(by_tens, {1: "a"})
    reopened = Warehouse(spark, by_tens.root.uri)
    publish(reopened, {1: "b", 11: "c"})
    assert len(reopened.snapshot().folders(ITEMS)) == 2


def test_external_files_are_partitioned_on_first_upsert(by_tens, tmp_path):
    external_path = tmp_path / "given.parquet"
    write_parquet(external_path, ITEMS, [{"id": 1}, {"id": 25}])
    original_bytes = external_path.read_bytes()
    draft = by_tens.draft()
    draft.adopt(ITEMS, str(external_path))
    draft.publish()
    publish(by_tens, {25: "new"})
    assert rows_of(by_tens.read(ITEMS)) == [(1, None), (25, "new")]
    assert (
        len(by_tens.snapshot().folders(ITEMS)) == 2
        and external_path.read_bytes() == original_bytes
    )


def test_schema_changes_are_rejected(warehouse):
    publish(warehouse, {1: "a"})
    for altered_table in (
        ITEMS.with_columns(label="int"),
        ITEMS.with_columns(size="int"),
    ):
        with pytest.raises(ValueError, match="other columns"):
            warehouse.draft().create(altered_table)


def test_warehouse_can_be_copied_to_new_location(spark, warehouse, tmp_path):
    publish(warehouse, {1: "a"})
    copy = Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "the copy")
    )
    assert rows_of(copy.read(ITEMS)) == [(1, "a")]
    assert "the copy" in copy.snapshot().folders(ITEMS)[0]


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with ScratchDir(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        scratch_path = Path(urlparse(scratch.uri).path)
        assert scratch_path.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
    assert not scratch_path.exists() and scratch_path.parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
