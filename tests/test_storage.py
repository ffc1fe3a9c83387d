"""Tests for versioned tables, run partitions, change logs and scratch storage."""

from types import SimpleNamespace

import pytest

from forecourt.sources.changes import ChangeLog
from forecourt.sources.database import connect
from forecourt.sources.scratch import get_shared_dir
from forecourt.sources.tables import write_by_run
from forecourt.sources.versioned import VersionedTables
from tests.support import make_df, make_listing, values


def test_only_one_concurrent_writer_publishes(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    base_version = tables.replace(numbers=spark.range(1))
    snapshot_df = tables.read("numbers")
    first, second = (
        tables.draft({"numbers": spark.range(n)}, base_version) for n in (2, 3)
    )
    assert tables.latest() == base_version
    tables.publish(first)
    with pytest.raises(FileExistsError):
        tables.publish(second)
    assert values(tables.read("numbers"), "id") == [0, 1]
    assert values(snapshot_df, "id") == [0]


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    existing_version = VersionedTables(spark, str(tmp_path)).replace(
        numbers=spark.range(1)
    )
    tables = VersionedTables(spark, str(tmp_path), keep_versions=2)
    own_versions = [tables.replace(numbers=spark.range(1)) for _ in range(3)]
    remaining_dirs = {
        f"versions/{path.name}" for path in (tmp_path / "versions").iterdir()
    }
    assert remaining_dirs == {
        version.folder for version in (existing_version, *own_versions[1:])
    }


def test_rewriting_run_overwrites_only_its_partition(spark, tmp_path):
    write_by_run(
        make_df(spark, "listings", [make_listing(1, 1), make_listing(2, 2)]),
        str(tmp_path),
    )
    stored_df = write_by_run(
        make_df(spark, "listings", [make_listing(3, 2)]), str(tmp_path)
    )
    assert values(stored_df, "run_seq", "id") == [(1, 1), (2, 3)]


def test_change_log_is_plain_parquet_and_compaction_preserves_rows(spark, tmp_path):
    table = ChangeLog(spark, f"{tmp_path}/table", ["id"])

    def append(batch_id):
        return table.append(
            spark.range(batch_id, 12).selectExpr("id", f"{batch_id} AS batch"), batch_id
        )

    assert [append(batch_id) for batch_id in (0, 9, 9, 10)] == [True, True, False, True]
    assert values(table.read(), "batch") == [0] * 9 + [9, 10, 10]
    table.compact()
    append(11)
    assert values(table.read(), "batch") == [0] * 9 + [9, 10, 11]
    input_dirs = {tuple(file.split("/")[-3:-1]) for file in table.read().inputFiles()}
    assert input_dirs == {("table-compacted", "batch_id=10"), ("table", "batch_id=11")}
    assert spark.read.parquet(f"{tmp_path}/table").count() == 12 + 3 + 2 + 1


def fake_cluster_session(**settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    assert (
        get_shared_dir(fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///a/"}))
        == "hdfs:///a"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session())
    with pytest.raises(ValueError, match="jdbc.url"), connect(fake_cluster_session()):
        pass
