"""Tests for the checkpoint directory, marker files, and partitioned table crash recovery."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from pricefall.session import configured, run_concurrently
from pricefall.sources import files, parquet
from pricefall.sources.parquet import PartitionedTable
from pricefall.sources.schemas import INT, TEXT, Table, columns
from pricefall.sources.scratch import materialize, get_checkpoint_dir
from tests.support.faults import stopping_at
from tests.support.tables import list_data_files, create_dataframe

NOTES = Table("notes", columns(text=TEXT, year=INT, month=INT))
JANUARY = (2025, 1)
FEBRUARY = (2025, 2)
MARCH = (2025, 3)


@pytest.fixture
def table(spark, tmp_path):
    notes_table = PartitionedTable(spark, str(tmp_path / "notes"), NOTES.schema)
    notes_table.overwrite(
        create_dataframe(
            spark, NOTES, [("a", *JANUARY), ("b", *FEBRUARY), ("c", *MARCH)]
        )
    )
    return notes_table


def texts(table):
    return sorted(row.text for row in table.read().collect())


def read_with_doubled_text(table, partitions):
    return table.read(partitions).selectExpr("text || text AS text", "year", "month")


def make_fake_cluster_session(**conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    input_files = materialize(spark.range(3)).inputFiles()
    assert input_files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in input_files
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session())


def test_local_checkpoint_dir_falls_back_to_warehouse(spark, tmp_path):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(get_checkpoint_dir(session)).parent == tmp_path and get_checkpoint_dir(
        session
    ) == get_checkpoint_dir(session)


def test_configured_restores_previous_settings(spark):
    with configured(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.cbo.enabled") == "false"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    files.write_note(spark, str(tmp_path / "whole"), "déjà vu")
    (tmp_path / "cut").write_text("déjà")
    markers = [
        files.read_marker(spark, str(tmp_path / name))
        for name in ("whole", "cut", "missing")
    ]
    assert markers == ["déjà vu", None, None]


def test_replace_does_not_rewrite_other_partitions(table):
    january_files = list_data_files(f"{table.path}/year=2025/month=1")
    table.replace(
        [FEBRUARY, MARCH], read_with_doubled_text(table, [FEBRUARY]), step="second"
    )
    assert texts(table) == ["a", "bb"]
    assert list_data_files(f"{table.path}/year=2025/month=1") == january_files
    assert table.finished_steps() == {"second"}


def test_crash_during_staging_leaves_table_unchanged(table):
    with stopping_at(files, "write_note"):
        table.replace(
            [FEBRUARY], read_with_doubled_text(table, [FEBRUARY]), step="second"
        )
    table.recover()
    assert (texts(table), table.finished_steps()) == (["a", "b", "c"], set())


def test_recover_completes_partial_move_without_rewriting_staged_files(table):
    staged_files = set()

    def move_first_partition_only(spark, source, target, folders):
        staged_files.update(list_data_files(source))
        files.move_files(spark, f"{source}/{folders[0]}", f"{target}/{folders[0]}")

    with stopping_at(parquet, "move_partitions", damage=move_first_partition_only):
        table.replace([JANUARY, MARCH], read_with_doubled_text(table, [JANUARY, MARCH]))
    table.recover()
    assert texts(table) == ["aa", "b", "cc"]
    assert len(staged_files) == 2 and staged_files <= list_data_files(table.path)


def test_crash_after_clearing_old_partitions_loses_no_data(table):
    with stopping_at(parquet, "move_partitions"):
        table.replace(
            [FEBRUARY], read_with_doubled_text(table, [FEBRUARY]), step="second"
        )
    assert texts(table) == ["a", "c"]
    with pytest.raises(RuntimeError, match="recover"):
        table.replace([MARCH], read_with_doubled_text(table, [MARCH]))
    replace(table, schema=columns(other=TEXT, year=INT, month=INT)).recover()
    table.recover()
    assert (texts(table), table.finished_steps()) == (["a", "bb", "c"], {"second"})
