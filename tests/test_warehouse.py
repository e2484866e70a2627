from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.sources import scratch
from starloom.sources.warehouse import Warehouse
from tests.support import create_df, rows

TABLE = "layer.things"


def create_sample_df(spark, *records):
    return create_df(spark, "id int, part int", records)


def read_and_verify_rows(spark, warehouse):
    """Return the table's rows, asserting that the warehouse API and the SQL catalog return the same data."""
    scanned_rows = rows(warehouse.table_scan(TABLE))
    assert rows(spark.table(warehouse.sql_name(TABLE))) == scanned_rows
    return scanned_rows


def test_full_refresh_replaces_rows_without_affecting_existing_readers(
    spark, warehouse
):
    warehouse.full_refresh(TABLE, create_sample_df(spark, (1, 1)))
    assert read_and_verify_rows(spark, warehouse) == Counter([(1, 1)])
    snapshot_df = warehouse.table_scan(TABLE)
    assert warehouse.full_refresh(TABLE, create_sample_df(spark, (2, 2), (2, 2))) == 2
    assert read_and_verify_rows(spark, warehouse) == Counter({(2, 2): 2})
    assert rows(snapshot_df) == Counter([(1, 1)])


def test_failed_write_preserves_previous_rows(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        warehouse.full_refresh(TABLE, failing_df)
    assert read_and_verify_rows(spark, warehouse) == Counter([(0,), (1,), (2,)])


def test_schema_and_partitioning_can_change_between_versions(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(1))
    warehouse.full_refresh(TABLE, create_sample_df(spark, (1, 5)), partition_by="part")
    assert read_and_verify_rows(spark, warehouse) == Counter([(1, 5)])
    warehouse.full_refresh(TABLE, create_sample_df(spark, (2, 6)))
    assert read_and_verify_rows(spark, warehouse) == Counter([(2, 6)])


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    warehouse.full_refresh(
        TABLE,
        create_sample_df(spark, (1, -1), (2, 2), (3, 3), (4, None)),
        partition_by="part",
    )
    original_folder = warehouse.contents(TABLE).partitions["-1"]
    warehouse.replace_partitions(
        TABLE, create_sample_df(spark, (5, 2), (6, None)), "part", [2, 3, None]
    )
    assert read_and_verify_rows(spark, warehouse) == Counter(
        [(1, -1), (5, 2), (6, None)]
    )
    assert warehouse.contents(TABLE).partitions["-1"] == original_folder


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.full_refresh(TABLE, create_sample_df(spark, (1, 1)), partition_by="part")
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace_partitions(
            TABLE, create_sample_df(spark, (2, 1)), "part", [2]
        )
    assert read_and_verify_rows(spark, warehouse) == Counter([(1, 1)])


def test_appending_same_batch_is_idempotent(spark, warehouse):
    warehouse.append(TABLE, spark.range(1))
    warehouse.append(TABLE, spark.range(5, 6))
    warehouse.append(TABLE, spark.range(5, 6), batch_no=1)
    assert read_and_verify_rows(spark, warehouse) == Counter([(0, 0), (5, 1)])


def test_appended_batches_are_visible_in_sql_without_recreating_catalog_entry(
    spark, warehouse
):
    def get_table_location():
        return (
            spark.sql(f"DESCRIBE EXTENDED {warehouse.sql_name(TABLE)}")
            .filter("col_name = 'Location'")
            .first()[1]
        )

    locations = set()
    for batch_no in range(6):
        warehouse.append(TABLE, spark.range(1))
        assert read_and_verify_rows(spark, warehouse) == Counter(
            (0, i) for i in range(batch_no + 1)
        )
        locations.add(get_table_location())
    assert len(locations) == 1


def test_stale_catalog_entry_is_synced_on_next_append(spark, warehouse):
    warehouse.append(TABLE, spark.range(1))
    Warehouse(spark, warehouse.root, prefix="elsewhere_").append(TABLE, spark.range(1))
    warehouse.append(TABLE, spark.range(1))
    assert read_and_verify_rows(spark, warehouse) == Counter([(0, 0), (0, 1), (0, 2)])


def test_version_file_size_does_not_grow_with_batch_count(spark, warehouse):
    for batch_no in range(8):
        warehouse.append(TABLE, spark.range(1, numPartitions=1), batch_no)
    version_files = sorted(
        Path(urlparse(warehouse.folder(TABLE)).path).glob("_versions/*.json")
    )
    assert (
        len(version_files) == 8
        and len({file.stat().st_size for file in version_files}) == 1
    )


def test_upsert_keeps_latest_rows_per_key_and_compaction_skips_large_base_batch(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), prefix="keyed_")
    monkeypatch.setattr("starloom.sources.warehouse.MOST_BATCHES", 3)
    expected = {key: [0] for key in range(5000)}
    warehouse.start_keyed(
        TABLE,
        create_sample_df(spark, *((key, 0) for key in expected)),
        ["id"],
        label="monday",
    )
    initial_contents = warehouse.contents(TABLE)
    for changes in [
        {1: [1, 2], None: [1]},
        {1: [3]},
        {None: [4], -5: [5]},
        {},
        {-5: [6]},
    ]:
        records = [(key, part) for key, parts in changes.items() for part in parts]
        warehouse.upsert(TABLE, create_sample_df(spark, *records).coalesce(1), ["id"])
        expected |= changes
        assert read_and_verify_rows(spark, warehouse) == Counter(
            (key, part) for key, parts in expected.items() for part in parts
        )
    assert warehouse.contents(TABLE).extends(initial_contents) and warehouse.contents(
        TABLE
    ).batches == [0, 3, 4]
    assert warehouse.label(TABLE) == "monday"


def test_staged_split_creates_both_tables_on_commit_even_if_one_is_empty(
    spark, warehouse
):
    destinations = (TABLE, ["id"]), ("layer.held", ["id", "part"])
    staged = warehouse.stage_split(
        create_sample_df(spark, (1, 1)), F.col("part") > 1, *destinations
    )
    assert not warehouse.exists(TABLE)
    warehouse.commit(*staged)
    assert read_and_verify_rows(spark, warehouse) == Counter([(1,)])
    assert warehouse.table_scan("layer.held").count() == 0


def test_tables_and_labels_persist_independently_of_catalog(spark, warehouse):
    warehouse.full_refresh(
        TABLE, create_sample_df(spark, (1, 1)), partition_by="part", label="monday"
    )
    reopened = Warehouse(spark, warehouse.root, prefix="reopened_")
    reopened.attach()
    assert (reopened.tables(), reopened.label(TABLE)) == ([TABLE], "monday")
    assert read_and_verify_rows(spark, reopened) == Counter([(1, 1)])


def test_only_unreferenced_folders_are_superseded(spark, warehouse):
    warehouse.full_refresh(TABLE, create_sample_df(spark, (1, 1)), partition_by="part")
    original_folder = warehouse.contents(TABLE).folder
    warehouse.replace_partitions(TABLE, create_sample_df(spark, (2, 2)), "part", [2])
    assert warehouse.superseded_folders() == []
    warehouse.replace_partitions(TABLE, create_sample_df(spark, (3, 1)), "part", [1])
    assert warehouse.superseded_folders() == [original_folder]


def test_managed_table_not_owned_by_warehouse_is_never_overwritten(spark, tmp_path):
    spark.sql("CREATE DATABASE taken_layer")
    spark.range(2).write.saveAsTable("taken_layer.things")
    with pytest.raises(ValueError, match="not a warehouse table"):
        Warehouse(spark, str(tmp_path), prefix="taken_").full_refresh(
            TABLE, spark.range(1)
        )
    assert spark.table("taken_layer.things").count() == 2


def test_root_path_can_contain_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's data"), prefix="spaced_")
    warehouse.full_refresh(TABLE, create_sample_df(spark, (1, 1)), partition_by="part")
    assert read_and_verify_rows(spark, warehouse) == Counter([(1, 1)])


@pytest.mark.parametrize("name", ["things", "../layer.things", "a.b.c"])
def test_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.full_refresh(name, spark.range(1))


def test_reading_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match=TABLE):
        warehouse.table_scan(TABLE)


def test_materialized_writes_to_checkpoint_folder_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        files = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
        assert all(
            file.is_relative_to(urlparse(scratch.get_checkpoint_folder(spark)).path)
            and file.exists()
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_checkpoint_folder_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)
