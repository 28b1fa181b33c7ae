"""Tests for tables, views, journals, data layouts, exports and scratch storage."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from cartera.sources.inputs import read_table, stream_table
from cartera.sources.literals import literal_rows
from cartera.storage.delivery import deliver_delimited
from cartera.storage.journal import IdBlockPartitioner, Journal
from cartera.storage.layout import store_clustered
from cartera.storage.scratch import Scratch, get_checkpoint_dir
from cartera.storage.warehouse import Warehouse, drop_temporary_warehouses
from tests.support import (
    row_multiset,
    data_files,
    explain_plan,
    collect_rows,
    settings,
    stopped_after_write,
    read_stored_rows,
    unreadable,
    collect_values,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_rows(spark, rows, "value BIGINT, part BIGINT")


@pytest.fixture
def parts(warehouse, pairs):
    table = warehouse.table("parts", "part").create("value BIGINT")
    table.append(pairs((10, 1), (20, 2), (30, 3)))
    return table


def test_reload_preserves_declared_schema_and_matches_columns_by_position(
    warehouse, pairs
):
    table = warehouse.table("declared").create("a DECIMAL(5, 0), b BIGINT")
    table.append(pairs((1, 2)), ["a", "b"])
    table.reload(pairs((3, 4)), ["b", "a"])
    assert table.read().dtypes == [("a", "decimal(5,0)"), ("b", "bigint")]
    assert collect_rows(table.read()) == [(4, 3)]


def test_replace_overwrites_schema(spark, warehouse, pairs):
    table = warehouse.table("replaced").replace(pairs((1, 2))).replace(spark.range(1))
    assert (table.read().columns, collect_rows(table.read())) == (["id"], [(0,)])


def test_reopened_warehouse_recovers_rows_and_partitions(parts, open_warehouse):
    reopened = open_warehouse().table("parts", "part").create("value BIGINT")
    assert row_multiset(reopened.read()) == row_multiset(parts.read())
    assert reopened.partitions() == {1, 2, 3}


def test_recreated_table_stays_empty_after_reopening(parts, open_warehouse):
    assert collect_rows(parts.recreate("other STRING").read()) == []
    assert (
        collect_rows(
            open_warehouse().table("parts", "part").create("other STRING").read()
        )
        == []
    )


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(parts, pairs):
    untouched_files = data_files(f"{parts.location}/part=3")
    parts.replace_partitions(pairs((11, 1), (40, 4)), [1, 2, 4, 5])
    assert sorted(collect_rows(parts.read())) == [(11, 1), (30, 3), (40, 4)]
    assert data_files(f"{parts.location}/part=3") == untouched_files


def test_failed_write_preserves_existing_partition(spark, parts):
    failing_df = spark.range(2).select((1 / col("id")).cast("long").alias("value"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        parts.replace_partition(failing_df, 1)
    assert sorted(collect_values(parts.read(), "value")) == [10, 20, 30]


@pytest.mark.parametrize("method", ["replace", "reload"])
def test_overwrite_keeps_old_rows_on_failure_and_row_order_on_success(
    spark, warehouse, method
):
    table = warehouse.table("published").replace(spark.range(3))
    failing_df = spark.range(9).select((8 / (col("id") - 8)).cast("long").alias("id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        getattr(table, method)(failing_df)
    assert sorted(collect_values(table.read(), "id")) == [0, 1, 2]

    getattr(table, method)(spark.range(999, -1, -1, numPartitions=4))
    assert read_stored_rows(table.location) == [(n,) for n in range(999, -1, -1)]
    assert len(data_files(table.location)) == 4


@pytest.fixture
def open_journal(open_warehouse):
    layout = {
        "segment": IdBlockPartitioner(run_length=10).of("id"),
        "order": "id",
        "key": ["id"],
    }
    return lambda: Journal(
        open_warehouse(), "notes", "id BIGINT, note STRING", **layout
    )


@pytest.fixture
def journal(spark, open_journal):
    """Return a journal with base ids 1-3 and 15, a batch updating id 1, then one deleting id 2."""

    def make_batch(*rows):
        return literal_rows(spark, rows, "id BIGINT, note STRING, removed BOOLEAN")

    journal = open_journal()
    journal.write(make_batch(*((n, "first", False) for n in (1, 2, 3, 15))), 0)
    journal.compact()
    journal.write(make_batch((1, "second", False)), 1)
    journal.write(make_batch((2, None, True)), 2)
    return journal


def test_lookup_returns_state_before_batch_and_prunes_other_segments(spark, journal):
    with unreadable(f"{journal.base.location}/segment=1"):
        results = [
            sorted(collect_rows(journal.lookup(spark.range(3), batch_id)))
            for batch_id in (1, 2, 3)
        ]
    assert results == [
        [(1, "first"), (2, "first")],
        [(1, "second"), (2, "first")],
        [(1, "second")],
    ]


def count_scanned_rows(df):
    """Execute a DataFrame and return the total rows scanned. It must be planned with AQE disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_journal_with_empty_base_scans_batches_once(spark, open_journal):
    journal = open_journal()
    schema = "id BIGINT, note STRING"
    assert collect_rows(journal.read()) == []
    journal.write(
        literal_rows(spark, [(1, "first"), (2, None), (None, "first")], schema), 0
    )
    journal.write(literal_rows(spark, [(1, "second"), (None, "second")], schema), 1)
    assert row_multiset(journal.read()) == {
        (1, "second"): 1,
        (2, None): 1,
        (None, "second"): 1,
    }
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_rows(journal.read()) == 5


def test_recent_batches_supersede_base_rows(journal):
    assert row_multiset(journal.read()) == {
        (1, "second"): 1,
        (3, "first"): 1,
        (15, "first"): 1,
    }


def test_next_writer_recovers_interrupted_compaction_with_missing_files(
    journal, open_journal
):
    expected = {(1, "second"): 1, (3, "first"): 1, (15, "first"): 1}
    assert row_multiset(journal.read()) == expected
    untouched_files = data_files(f"{journal.base.location}/segment=1")
    with stopped_after_write(1):
        journal.compact()
    for file in data_files(f"{journal.base.location}/segment=0"):
        file.unlink()

    reopened = open_journal()
    assert (row_multiset(reopened.read()), reopened.batches()) == (expected, set())
    assert data_files(f"{journal.base.location}/segment=1") == untouched_files


def test_compaction_clears_segment_when_all_its_rows_are_deleted(spark, journal):
    journal.write(
        spark.range(15, 16).selectExpr("id", "'' AS note", "true AS removed"), 3
    )
    journal.compact()
    assert sorted(collect_values(journal.read(), "id")) == [1, 3]


def test_dropping_temporary_warehouses_preserves_input_data(
    spark, warehouse, awkward_folder
):
    temp_warehouse = Warehouse.temporary(spark)
    temp_warehouse.attach_inputs(awkward_folder, "card")
    drop_temporary_warehouses()
    assert not spark.catalog.databaseExists(temp_warehouse.namespace)
    assert spark.catalog.databaseExists(warehouse.namespace)
    assert not read_table(spark, awkward_folder, "card").isEmpty()


def test_id_block_partitioner_groups_consecutive_ids_into_bounded_blocks(spark):
    ids = literal_rows(
        spark, [(0,), (9,), (10,), (-(2**63),), (2**63 - 1,)], "id BIGINT"
    )
    blocks = collect_values(
        ids.select(IdBlockPartitioner(run_length=10, blocks=7).of("id").alias("b")), "b"
    )
    assert blocks[:3] == [0, 0, 1]
    assert set(blocks) <= set(range(7))


def test_shared_alias_reflects_table_changes_and_is_read_only(spark, warehouse, pairs):
    table = warehouse.table("target").replace(spark.range(1))
    alias = warehouse.publish_alias("second_name", table.name)
    table.replace(pairs((1, 2)))
    assert collect_rows(spark.newSession().table(alias)) == [(1, 2)]
    with pytest.raises(AnalysisException):
        pairs((3, 4)).write.insertInto(alias)


def test_private_alias_is_hidden_from_other_sessions(spark, warehouse):
    alias = warehouse.publish_private("mine", "SELECT 1 AS one")
    assert spark.catalog.tableExists(alias)
    assert not spark.newSession().catalog.tableExists(alias)


def test_input_can_be_reattached_to_another_folder(spark, warehouse, data_dir):
    for folder in (str(data_dir / "sf0.001"), str(data_dir / "sf0.01")):
        (table_name,) = warehouse.attach_inputs(folder, "card")
        assert (
            spark.table(table_name).count() == read_table(spark, folder, "card").count()
        )


def test_missing_input_raises_instead_of_returning_empty_table(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        warehouse.attach_inputs(str(tmp_path), "card")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "card")


def test_namespace_location_cannot_be_changed(spark, tmp_path):
    original = Warehouse(spark, "settled", f"{tmp_path}/año 1/")
    assert Warehouse(spark, "settled", f"{tmp_path}/año 1").folder == original.folder
    assert Warehouse(spark, "settled").folder == original.folder
    with pytest.raises(ValueError, match="already keeps"):
        Warehouse(spark, "settled", f"{tmp_path}/elsewhere")


def test_namespace_must_be_a_plain_identifier(spark):
    with pytest.raises(ValueError, match="plain identifier"):
        Warehouse(spark, "two words")


def test_clustered_table_has_balanced_files_and_supports_data_skipping(
    spark, warehouse
):
    key = when(col("id") % 3 == 0, 500).when(col("id") % 50 > 0, col("id") % 1_000)
    df = spark.range(9_000, numPartitions=25).select(key.alias("key"))
    table = store_clustered(warehouse.table("clustered"), df, "key")

    row_groups = [
        pq.read_metadata(file).row_group(0) for file in data_files(table.location)
    ]
    key_stats = [row_group.column(0).statistics for row_group in row_groups]
    assert row_multiset(table.read()) == row_multiset(df)
    assert max(row_group.num_rows for row_group in row_groups) < 9_000 / 5
    assert 1 <= sum(stats.min <= 800 <= stats.max for stats in key_stats) <= 2
    assert "EqualTo(key,800)" in explain_plan(table.read().filter("key = 800"))


def test_delimited_export_round_trips_losslessly(spark, tmp_path):
    # Synthetic edge cases that delimited formats tend to corrupt.
    texts = [
        " a ",
        'b"c',
        '""',
        "d;e",
        "f\ng",
        "h\r\ni",
        "j\rk",
        "\\",
        '\\"',
        "#",
        "ñ😀",
        "",
        None,
    ]
    df = literal_rows(
        spark, [(text, n) for n, text in enumerate(texts)], "text STRING, n BIGINT"
    )
    deliver_delimited(df.union(df), str(tmp_path), "export")
    assert row_multiset(deliver_delimited(df, str(tmp_path), "export")) == row_multiset(
        df
    )


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "of_another_job").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), Scratch(
            spark
        ) as scratch:
            assert scratch.stage(spark.range(5)).count() == 5
            assert Path(scratch.folder.location).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["of_another_job"]


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
