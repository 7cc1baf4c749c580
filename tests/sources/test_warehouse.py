from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse, publish_table
from tests.support import make_df, collect_sorted


def test_tables_are_visible_only_after_commit(spark, output_dir):
    with Warehouse(spark, output_dir).commit() as commit:
        commit.replace("a", spark.range(2))
        commit.append("a", spark.range(1))
        commit.replace("b", spark.range(1))
        assert commit.read("a").count() == 3
        assert commit.before("a") is None
        assert Warehouse(spark, output_dir).tables == []
    assert Warehouse(spark, output_dir).tables == ["a", "b"]


def test_failed_write_aborts_entire_commit(spark, output_dir):
    publish_table(spark.range(1), output_dir, "a")
    with pytest.raises(Exception, match="disk full"), Warehouse(
        spark, output_dir
    ).commit() as commit:
        commit.append("a", spark.range(5))
        commit.replace(
            "b",
            spark.range(1).select(F.raise_error("disk full").cast("int").alias("n")),
        )
    warehouse = Warehouse(spark, output_dir)
    assert (warehouse.tables, warehouse.read("a").count()) == (["a"], 1)
    assert len(warehouse.unused_folders("a")) == 1
    assert spark.read.parquet(f"{output_dir}/a").count() == 1


def test_failed_commit_does_not_wait_for_pending_writes(spark, output_dir):
    long_running_df = spark.range(10**18).where("xxhash64(id) = 0")
    with pytest.raises(LookupError), Warehouse(spark, output_dir).commit() as commit:
        commit.replace("a", long_running_df)
        raise LookupError


def test_self_referencing_overwrite_succeeds_and_retains_old_files(spark, output_dir):
    original_df = publish_table(spark.range(3), output_dir, "a")
    updated_df = publish_table(original_df.where("id > 0"), output_dir, "a")
    superseded_df = spark.read.parquet(*Warehouse(spark, output_dir).unused_folders())
    assert (superseded_df.count(), updated_df.count()) == (3, 2)
    assert collect_sorted(spark.read.parquet(f"{output_dir}/a")) == [(1,), (2,)]


@pytest.mark.parametrize("n_renames", range(3))
def test_next_reader_recovers_commit_interrupted_between_renames(
    spark, output_dir, monkeypatch, n_renames
):
    for name in "ab":
        publish_table(spark.range(1), output_dir, name)
    allowed_renames = [files.rename_once] * n_renames
    with monkeypatch.context() as patch, pytest.raises(IndexError), Warehouse(
        spark, output_dir
    ).commit() as commit:
        patch.setattr(files, "rename_once", lambda *args: allowed_renames.pop()(*args))
        commit.replace("a", spark.range(5))
        commit.append("b", spark.range(5))
    warehouse = Warehouse(spark, output_dir)
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (5, 6)


def test_table_can_be_republished_after_its_directory_is_moved(
    spark, tmp_path, output_dir
):
    publish_table(spark.range(1), output_dir, "a")
    Path(output_dir, "a").rename(tmp_path / "collected")
    assert publish_table(spark.range(2), output_dir, "a").count() == 2


def test_publish_refuses_to_overwrite_unmanaged_directory(spark, output_dir):
    Path(output_dir, "a").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not a table"):
        publish_table(spark.range(1), output_dir, "a")


def test_append_casts_to_table_schema_and_rejects_mismatched_columns(spark, output_dir):
    publish_table(make_df("n long, word string", [(1, "a")]), output_dir, "a")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.commit() as commit:
        commit.append("a", make_df("word string, n int", [("b", 2)]))
        with pytest.raises(ValueError, match="has the columns"):
            commit.append("a", make_df("n long", [(3,)]))
    assert collect_sorted(warehouse.read("a")) == [(1, "a"), (2, "b")]


def test_replace_partitions_preserves_other_partitions(spark, output_dir):
    publish_table(
        make_df("part int, n int", [(1, 1), (2, 2), (None, 3)]), output_dir, "a", "part"
    )
    warehouse = Warehouse(spark, output_dir)
    files_before = set(warehouse.files("a"))
    with warehouse.commit() as commit:
        commit.replace_partitions(
            "a", make_df("part int, n int", [(2, 20), (4, 40)]), "part"
        )
    assert collect_sorted(warehouse.read("a")) == [(1, 1), (2, 20), (4, 40), (None, 3)]
    assert [
        Path(file).parent.name for file in files_before - set(warehouse.files("a"))
    ] == ["part=2"]


def test_run_step_is_idempotent_for_same_token(spark, output_dir):
    for token in ("monday", "monday", "tuesday"):
        Warehouse(spark, output_dir).run_step(
            "load", token, lambda commit: commit.append("a", spark.range(1))
        )
    assert Warehouse(spark, output_dir).read("a").count() == 2


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, output_dir):
    stale_warehouse = Warehouse(spark, output_dir)
    publish_table(spark.range(1), output_dir, "a")
    with pytest.raises(FileExistsError), stale_warehouse.commit() as commit:
        commit.replace("b", spark.range(1))
    assert Warehouse(spark, output_dir).tables == ["a"]


def test_non_owner_can_compact_but_not_write(spark, output_dir):
    for _ in range(3):
        with Warehouse(spark, output_dir, owner="a job").commit() as commit:
            commit.append("a", make_df("part int, n int", [(1, 1), (2, 2)]), "part")
    with pytest.raises(ValueError, match="holds the tables of a job"):
        publish_table(spark.range(1), output_dir, "b")
    Warehouse(spark, output_dir).compact("a")
    warehouse = Warehouse(spark, output_dir, owner="a job")
    with warehouse.commit():
        assert (len(warehouse.files("a")), warehouse.read("a").count()) == (2, 6)


def test_create_views_exposes_tables_to_sql(spark, output_dir):
    publish_table(spark.range(3), output_dir, "numbers")
    Warehouse(spark, output_dir).create_views()
    assert collect_sorted(spark.sql("SELECT sum(id) FROM numbers")) == [(3,)]
