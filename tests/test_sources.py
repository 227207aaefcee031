import os
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from pollscope.session import (
    new_scratch_path,
    shared_folder,
    create_local_dataframe,
    unless_set,
)
from pollscope.sources import Exports, SchemaError, Warehouse
from pollscope.sources.tables import (
    PATCH,
    ROLLUP,
    WHOLE,
    AppendTable,
    DailyTable,
    KeyedTable,
    MissingTableError,
    SortedLog,
    Table,
)
from tests.support import collect_sorted_tuples

MAY = [date(2023, 5, day) for day in range(1, 6)]


def test_missing_column_raises_schema_error(spark, exports_of):
    export_dir = exports_of()
    path = f"{export_dir}/schools.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["address"]), path)
    with pytest.raises(SchemaError, match="schools .* address"):
        Exports(spark, export_dir)["schools"]


def test_source_path_can_be_overridden(spark, exports_of):
    path_overrides = {"schools": f"{exports_of()}/schools.parquet"}
    assert Exports(spark, "/nowhere", path_overrides)["schools"].count() == 1


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir", shared_folder(spark))
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scoped_defaults_respect_session_config_and_reset_on_exit(wide_spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_set(wide_spark, {configured_key: "99", unset_key: "99"}):
        assert (
            wide_spark.conf.get(configured_key),
            wide_spark.conf.get(unset_key),
        ) == ("7", "99")
    assert wide_spark.conf.get(unset_key) == "0"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), "failed_writes")
    warehouse.publish("numbers", spark.range(3), MAY[0])
    with pytest.raises(Exception, match="half way"):
        warehouse.publish(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('half way')) AS id"),
            MAY[1],
        )
    assert (
        warehouse.read("numbers").count()
        == spark.table("failed_writes.numbers").count()
        == 3
    )
    with pytest.raises(MissingTableError):
        warehouse.read("numbers", covering=MAY[1])

    warehouse.publish("numbers", spark.range(5), MAY[1])
    assert (
        warehouse.read("numbers", covering=MAY[1]).count()
        == spark.table("failed_writes.numbers").count()
        == 5
    )
    assert [
        Path(version_dir).name
        for version_dir in warehouse.table("numbers").superseded_folders()
    ] == [
        "2023-05-01.v000001",
        "2023-05-02.v000002",
    ]


def test_publish_updates_catalog_schema_and_does_not_overwrite_unowned_tables(
    spark, tmp_path
):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), "changing_columns")
    warehouse.publish("numbers", spark.range(3))
    warehouse.publish("numbers", spark.range(1).selectExpr("id", "'new' AS note"))
    assert collect_sorted_tuples(spark.table("changing_columns.numbers")) == [
        (0, "new")
    ]

    spark.range(2).write.saveAsTable("changing_columns.foreign")
    with pytest.raises(ValueError, match="not published here"):
        warehouse.publish("foreign", spark.range(7))
    assert spark.table("changing_columns.foreign").count() == 2


@pytest.mark.parametrize(
    "stored, kinds", [(2, [WHOLE, PATCH]), (50, [WHOLE, ROLLUP, PATCH])]
)
def test_upsert_keeps_latest_row_per_key_and_rewrites_only_heavily_changed_tables(
    spark, tmp_path, stored, kinds
):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_patches=3)
    expected = {}
    for batch_id, keys in enumerate(
        [[*range(stored), None], [1, 99], [None, 99], [], [0]]
    ):
        table.upsert(
            create_local_dataframe(
                spark, [(key, batch_id) for key in keys], "k int, step int"
            ),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert Counter(collect_sorted_tuples(table.read())) == Counter(expected.items())
    assert [version.kind for version in table.live_versions()] == kinds
    assert len(table.superseded_folders()) == 6 - len(kinds)
    with pytest.raises(ValueError, match="has patches"):
        Table(spark, table.path).read()


@pytest.mark.parametrize(
    "stored, kinds", [(2, [WHOLE, PATCH]), (50, [WHOLE, ROLLUP, PATCH])]
)
def test_log_compaction_preserves_rows_and_keeps_latest_batch_separate(
    spark, tmp_path, stored, kinds
):
    log = SortedLog(spark, str(tmp_path), "k int", "k", max_patches=2)
    expected = []
    for batch_id, keys in enumerate([range(stored), [9, 1, 1], [], [7, 0]]):
        log.append(create_local_dataframe(spark, zip(keys), log.schema), batch_id)
        expected += zip(keys)
        assert (
            collect_sorted_tuples(log.last_added()),
            collect_sorted_tuples(log.read()),
        ) == (sorted(zip(keys)), sorted(expected))
    assert [version.kind for version in log.live_versions()] == kinds


@pytest.mark.parametrize("max_patches", [2, 100])
def test_replace_days_overwrites_only_date_range_including_empty_days(
    spark, tmp_path, max_patches
):
    table = DailyTable(spark, str(tmp_path), "v string, ds date", max_patches)
    table.publish(
        create_local_dataframe(spark, [("old", day) for day in MAY], table.schema),
        MAY[4],
    )
    table.replace_days(
        create_local_dataframe(spark, [("new", MAY[0]), ("new", MAY[1])], table.schema),
        MAY[1],
        MAY[2],
    )
    table.replace_days(create_local_dataframe(spark, [], table.schema), MAY[4], MAY[4])
    assert collect_sorted_tuples(table.read(), "ds", "v") == [
        (MAY[0], "old"),
        (MAY[1], "new"),
        (MAY[3], "old"),
    ]


def test_append_skips_existing_keys(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path / "log"), "k int, v string, ds date", "k", "ds"
    )
    assert table.read().count() == 0
    table.append_new(
        create_local_dataframe(spark, [(1, "first", MAY[0])], table.schema)
    )
    table.append_new(
        create_local_dataframe(
            spark, [(1, "second", MAY[0]), (2, "second", MAY[1])], table.schema
        ),
        MAY[:2],
    )
    assert collect_sorted_tuples(table.read(), "k", "v") == [
        (1, "first"),
        (2, "second"),
    ]


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "k int, ds date", "k", "ds")
    df = create_local_dataframe(spark, [(1, MAY[0])], table.schema)
    df.drop("ds").write.parquet(
        f"{tmp_path}/_temporary/0/task_202305010000_0001_m_000000/ds={MAY[0]}"
    )
    table.append_new(df)
    assert collect_sorted_tuples(table.read()) == [(1, MAY[0])]
