"""Writes to stored tables are atomic, and scratch space uses the shared folder."""

import os
from pathlib import Path
from unittest.mock import MagicMock, call, patch

import pytest
from pyspark.sql.functions import col, lit

from ledgerlight.branches import audit_monetary_unit_sample
from ledgerlight.operators.similarity import find_similar_texts
from ledgerlight.storage.catalog import Target
from ledgerlight.storage.scratch import Scratch, shared_folder
from ledgerlight.storage.tables import PartitionedTable, StoredTable, open_table
from tests.comparison import assert_rows
from tests.failures import stopped_while_writing


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "numbers"))


def test_read_fails_without_committed_write(spark, table):
    with stopped_while_writing("numbers"):
        table.replace(spark.range(2))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, table):
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.select(lit("n").alias("name"), col("id") + 10))
    assert_rows(table.read(), [("n", 10), ("n", 11)])
    assert_rows(original_df, [(0,), (1,)])


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, table):
    table.replace(spark.range(1), notes={"mark": 1})
    with stopped_while_writing("numbers"):
        table.append(spark.range(5, 7), "second", notes={"mark": 2})
    assert_rows(table.read(), [(0,)])
    assert table.notes() == {"mark": 1}

    table.append(spark.range(5, 7), "second", notes={"mark": 2})
    assert_rows(table.read(), [(0,), (5,), (6,)])
    assert table.notes() == {"mark": 2}


def test_append_is_idempotent_per_label_even_after_compaction(spark, table):
    for label in ("a", "b", "a"):
        table.append(spark.range(1), label, notes={"last": label})
    table.compact()
    table.append(spark.range(1), "b")
    assert_rows(table.read(), [(0,), (0,)])
    assert table.notes() == {"last": "b"}
    obsolete_dirs = {Path(file).parent.name for file in table.obsolete_files()}
    assert obsolete_dirs == {"000001-part-a", "000002-part-b"}


def test_deleting_obsolete_files_preserves_rows_and_labels(spark, table):
    table.replace(spark.range(1), "opening")
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    for file in table.obsolete_files():
        Path(file).unlink()

    reopened = StoredTable(spark, table.path)
    reopened.replace(spark.range(1), "opening")
    assert_rows(reopened.read(), [(5,), (6,)])
    assert reopened.obsolete_files() == []


def test_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "part int, value string")

    table = PartitionedTable(spark, str(tmp_path / "parts"), "part")
    table.replace(make_df((1, "old"), (2, "old"), (None, "old")))
    table.replace_partitions(make_df((2, "new"), (3, "new"), (None, "new")))
    assert_rows(table.read(), [(1, "old"), (2, "new"), (3, "new"), (None, "new")])
    obsolete_df = spark.read.parquet(*open_table(spark, table.path).obsolete_files())
    assert_rows(obsolete_df, [("old",), ("old",)])
    assert not set(obsolete_df.inputFiles()) & set(table.read().inputFiles())


def test_catalog_readers_see_only_committed_writes(spark, tmp_path):
    report = Target(str(tmp_path), database="default").table(spark, "by_name")
    report.replace(spark.range(1))
    with stopped_while_writing("by_name"):
        report.replace(spark.range(5))
    assert_rows(spark.table("by_name"), [(0,)])

    report.replace(spark.range(7, 8).withColumn("added", lit("x")))
    assert_rows(spark.sql("SELECT added, id FROM default.by_name"), [("x", 7)])


def test_files_referenced_by_catalog_are_not_obsolete(spark, tmp_path):
    report = Target(str(tmp_path)).table(spark, "left_behind")
    report.replace(spark.range(1))
    # Simulate a crash between the write and the catalog update.
    report.stored.replace(spark.range(2))
    assert report.stored.obsolete_files() == []

    report.replace(spark.range(3))
    for file in report.stored.obsolete_files():
        Path(file).unlink()
    assert spark.table("left_behind").count() == 3
    assert {file.parent.name for file in tmp_path.rglob("*.parquet")} == {
        "000003-full-rows"
    }


def test_existing_table_stays_registered_if_view_creation_fails(spark, tmp_path):
    def reject_view_statements(statement: str, run_sql=spark.sql):
        if "VIEW" in statement:
            raise PermissionError
        return run_sql(statement)

    spark.range(1).write.saveAsTable("guarded", path=str(tmp_path / "guarded"))
    report = Target(str(tmp_path)).table(spark, "guarded")
    with patch.object(spark, "sql", reject_view_statements), pytest.raises(
        PermissionError
    ):
        report.replace(spark.range(5))
    assert_rows(spark.table("guarded"), [(0,)])
    assert report.stored.obsolete_files() == []


def test_rejects_write_to_managed_table_location(spark):
    spark.range(1).write.saveAsTable("managed_here")
    report = Target(spark.conf.get("spark.sql.warehouse.dir")).table(
        spark, "managed_here"
    )
    with pytest.raises(ValueError, match="outside the folder"):
        report.replace(spark.range(5))


def test_appends_to_plain_parquet_folder(spark, table):
    spark.range(2).write.parquet(table.path)
    table.append(spark.range(5, 6))
    assert_rows(table.read(), [(0,), (1,), (5,)])


def test_reads_delta_table_by_name_or_path():
    mock_spark = MagicMock()
    target = Target(format="delta", database="reports", paths={"moved": "/elsewhere"})
    reader = mock_spark.read.format.return_value
    assert target.table(mock_spark, "summary").read() is reader.table.return_value
    assert target.table(mock_spark, "moved").read() is reader.load.return_value
    mock_spark.read.format.assert_called_with("delta")
    assert reader.mock_calls == [call.table("reports.summary"), call.load("/elsewhere")]


def test_relative_target_is_registered_with_absolute_path(spark, tmp_path):
    Target(os.path.relpath(tmp_path)).table(spark, "from_anywhere").replace(
        spark.range(1)
    )
    (ddl,) = spark.sql("SHOW CREATE TABLE from_anywhere").first()
    assert f"`file:{tmp_path}/" in ddl


@pytest.mark.parametrize(
    ("folder", "address", "last_call"),
    [(None, "reports.summary", "saveAsTable"), ("/lake", "/lake/summary", "save")],
)
def test_delta_replace_overwrites_data_and_schema(spark, folder, address, last_call):
    mock_df = MagicMock()
    Target(folder, "delta", database="reports").table(spark, "summary").replace(mock_df)
    writer = call.format("delta").mode("overwrite").option("overwriteSchema", "true")
    assert mock_df.write.mock_calls == getattr(writer, last_call)(address).call_list()


@pytest.mark.parametrize(
    "settings", [{}, {"format": "csv"}, {"folder": "/x", "format": "csv"}]
)
def test_rejects_invalid_target_settings(settings):
    with pytest.raises(ValueError, match="target"):
        Target(**settings)


def test_scratch_keeps_only_latest_state_in_shared_folder(spark):
    scratch = Scratch(spark)
    first_df = scratch.save(spark.range(3))
    second_df = scratch.save(first_df.filter("id > 0"))
    assert_rows(second_df, [(1,), (2,)])
    state_dir = Path(second_df.inputFiles()[0].removeprefix("file:")).parent
    assert state_dir.parent.parent == Path(shared_folder(spark).removeprefix("file:"))
    assert list(state_dir.parent.iterdir()) == [state_dir]


def test_scratch_tables_are_deleted_on_free_and_context_exit(spark):
    with Scratch(spark) as scratch:
        tables = [scratch.keep(spark.range(size)) for size in (1, 2)]
        first_file, second_file = (
            Path(table.inputFiles()[0].removeprefix("file:")) for table in tables
        )
        scratch.free(tables[0])
        assert second_file.exists() and not first_file.exists()
    assert not second_file.parent.parent.exists()


def similar_numbers(spark, _):
    return find_similar_texts(
        spark.range(1000, 1200).selectExpr("0 block", "string(id) text"), 1
    )


@pytest.mark.parametrize("job", [audit_monetary_unit_sample, similar_numbers])
def test_job_cleans_up_intermediate_tables(spark, odd_folder, tmp_path, job):
    with patch("ledgerlight.storage.scratch.shared_folder", return_value=str(tmp_path)):
        result_df = job(spark, odd_folder)
    assert not result_df.isEmpty()
    assert set(tmp_path.rglob("*.parquet")) == {
        Path(uri.removeprefix("file:")) for uri in result_df.inputFiles()
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
