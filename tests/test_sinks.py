from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import SimulatedCrash, make_ts, collect_sorted_rows
from wattshed.session import session_settings
from wattshed.sinks.table import (
    AREA_BUCKETS_SETTING,
    StoredTable,
    Table,
    partition_by_day,
    partition_by_week,
)
from wattshed.workspace import new_temp_path

READINGS = Table("readings", "ts timestamp_ntz, value int", partition_by_day("ts"))


@pytest.fixture
def readings(spark):
    return lambda *rows: spark.createDataFrame(rows, READINGS.columns)


def list_partition_files(output_dir, day):
    return sorted(
        Path(output_dir, READINGS.name, f"part_day={make_ts(day).date()}").glob(
            "*.parquet"
        )
    )


def test_upsert_rewrites_only_affected_partitions(spark, readings, output_dir):
    table = READINGS.open(spark, output_dir)
    table.seed(
        readings((make_ts(1), 1), (make_ts(2), 1), (make_ts(2, 1), 1), (None, 1))
    )
    files_before = list_partition_files(output_dir, 1)

    table.replace(readings((make_ts(2), 2), (make_ts(3), 2), (None, 2)), ["ts"])
    table.replace(readings(), ["ts"])
    table.seed(readings((make_ts(2), 9)))

    assert dict(collect_sorted_rows(table.read())) == {
        make_ts(1): 1,
        make_ts(2): 2,
        make_ts(2, 1): 1,
        make_ts(3): 2,
        None: 2,
    }
    assert list_partition_files(output_dir, 1) == files_before
    assert not any(Path(output_dir, READINGS.name, "_staging").iterdir())


def test_upsert_of_one_area_rewrites_only_its_bucket(spark, output_dir):
    table = Table(
        "hours", "area_id bigint, ts timestamp_ntz, value int", partition_by_day("ts")
    )
    with session_settings(spark, {AREA_BUCKETS_SETTING: "8"}):
        table.open(spark, output_dir).seed(
            spark.createDataFrame(
                [(n, make_ts(1), 1) for n in range(64)], table.columns
            )
        )
    files_before = set(Path(output_dir).rglob("*.parquet"))

    table.open(spark, output_dir).replace(
        spark.createDataFrame([(5, make_ts(1), 2)], table.columns), ["area_id", "ts"]
    )

    assert (
        len(files_before) == 8
        and len(files_before - set(Path(output_dir).rglob("*.parquet"))) == 1
    )
    assert dict(
        collect_sorted_rows(table.read(spark, output_dir), "area_id", "value")
    ) == dict.fromkeys(range(64), 1) | {5: 2}


def test_deleted_rows_are_removed_from_disk_when_partition_becomes_empty(
    spark, readings, output_dir
):
    table = READINGS.open(spark, output_dir)
    table.seed(readings((make_ts(1), 1), (make_ts(2), 1)))
    table.refresh(readings((make_ts(1), 0), (make_ts(7), 0)), ["ts"], readings())
    assert collect_sorted_rows(table.read()) == [(make_ts(2), 1)]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_partition_files(output_dir, 1)
        )
        == 0
    )


def test_next_writer_recovers_interrupted_partition_overwrite(
    spark, readings, output_dir, monkeypatch
):
    READINGS.open(spark, output_dir).seed(readings((make_ts(1), 1), (make_ts(1, 1), 1)))
    original_overwrite = StoredTable._overwrite_partitions

    def crash_after_partial_write(table, df):
        original_overwrite(table, df.filter("value = 2"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_overwrite_partitions", crash_after_partial_write)
        READINGS.open(spark, output_dir).replace(readings((make_ts(1), 2)), ["ts"])

    READINGS.open(spark, output_dir).replace(readings((make_ts(1), 3)), ["ts"])
    assert dict(collect_sorted_rows(READINGS.open(spark, output_dir).read())) == {
        make_ts(1): 3,
        make_ts(1, 1): 1,
    }


def test_open_rejects_non_empty_unmanaged_directory(spark, tmp_path):
    (tmp_path / READINGS.name / "part_day=2025-01-01").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        READINGS.open(spark, str(tmp_path))


def test_open_rejects_mismatched_partitioning(spark, output_dir):
    READINGS.open(spark, output_dir)
    with pytest.raises(ValueError, match="partitioned by"):
        Table(READINGS.name, READINGS.columns, partition_by_week("ts")).open(
            spark, output_dir
        )


def test_temp_path_is_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(cluster_session, "trial")
