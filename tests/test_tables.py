"""Tests for table storage, the feature store and the shared folder."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hazecast.operators.time_spans import get_covering_spans
from hazecast.sources.csv_files import CsvExport, read_csv
from hazecast.sources.journal import WeeklyPartitionedLog
from hazecast.sources.schemas import FEATURE_ROWS_SCHEMA
from hazecast.sources.tables import InvalidKeyError, KeyedTable
from hazecast.workspace import new_scratch_path, get_shared_folder
from tests.helpers import (
    make_daily_row,
    day,
    epoch_second_at,
    stopping_at,
    table,
    values,
)

SCHEMA = "date DATE, value INT"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["date"],
        event_date=F.col("date"),
        check_keys=True,
    )


def rows(spark, values_by_day):
    return table(
        spark,
        SCHEMA,
        [(day(day_number), value) for day_number, value in values_by_day.items()],
    )


def test_upsert_replaces_entire_matching_rows_and_preserves_others(spark, stored):
    assert not stored.exists() and stored.read().count() == 0
    stored.replace(rows(spark, {0: 1, 1: 1, 2: 1}))
    snapshot_df = stored.read()
    stored.upsert(rows(spark, {1: 2, 2: 2, 40: 2}))
    stored.upsert(rows(spark, {2: None}))
    stored.upsert(rows(spark, {}))
    assert values(stored.read(), "value") == [1, 2, None, 2]
    assert values(stored.read(day(1), day(2)), "value") == [2, None]
    assert values(snapshot_df, "value") == [1, 1, 1]


def test_replace_drops_keys_missing_from_input(spark, stored):
    stored.upsert(rows(spark, {0: 1, 40: 1}))
    stored.replace(rows(spark, {1: 2}))
    assert values(stored.read(), "date") == [day(1)]
    assert [Path(folder).is_dir() for folder in stored.superseded_folders()] == [
        True,
        True,
    ]


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_interrupted_or_rejected_write_leaves_table_unchanged(spark, stored, write):
    stored.replace(rows(spark, {1: 1, 2: 1}))
    with stopping_at(stored.path):
        write(stored, rows(spark, {1: 2}))
    for invalid_rows in ([(day(1), 2), (day(1), 2)], [(None, 2)]):
        with pytest.raises(InvalidKeyError):
            write(stored, table(spark, SCHEMA, invalid_rows))
    assert values(stored.read(), "value") == [1, 1]
    write(stored, rows(spark, {1: 3, 2: 3}))
    assert values(stored.read(), "value") == [3, 3]


def test_precedence_columns_override_write_order(spark, stored):
    precedence_table = replace(stored, precedence=["value"])
    precedence_table.replace(rows(spark, {1: 5, 2: 5}))
    precedence_table.upsert(rows(spark, {1: 4, 2: 6}))
    assert values(precedence_table.read(), "value") == [5, 6]


def test_repeated_upserts_trigger_compaction(spark, stored):
    keyed_table = replace(stored, max_upserts=2, check_keys=False)
    keyed_table.replace(rows(spark, {1: 0, 2: 0}))
    for day_number in range(3, 8):
        keyed_table.upsert(rows(spark, {2: day_number, day_number: day_number}))
    assert values(keyed_table.read(), "value") == [0, 7, 3, 4, 5, 6, 7]
    assert (
        len({Path(file).parent.parent for file in keyed_table.read().inputFiles()}) <= 3
    )


def test_unchanged_month_partitions_keep_their_files_and_are_read_without_shuffle(
    spark, stored
):
    stored = replace(stored, max_upserts=3, check_keys=False)
    stored.replace(rows(spark, {-40: 0, -5: 0, 1: 0}))
    unchanged_files = {
        file for file in stored.read().inputFiles() if "202603" not in file
    }
    for day_number in range(2, 12):
        stored.upsert(rows(spark, {day_number: day_number}))
    assert values(stored.read(), "value") == [0, 0, 0, *range(2, 12)]
    assert len(unchanged_files) == 2 and unchanged_files < set(
        stored.read().inputFiles()
    )
    assert all(folder.endswith("202603") for folder in stored.superseded_folders())
    unchanged_subplan = (
        stored.read()._jdf.queryExecution().optimizedPlan().children().head()
    )
    assert "Join" not in unchanged_subplan.toString()
    assert (
        set(unchanged_subplan.collectLeaves().head().relation().inputFiles())
        == unchanged_files
    )


def test_journal_appends_are_idempotent_and_reads_prune_week_partitions(
    spark, tmp_path
):
    journal = WeeklyPartitionedLog(spark, str(tmp_path), "dt BIGINT")
    timestamps = [
        -1,
        epoch_second_at(1),
        epoch_second_at(30),
        epoch_second_at(31),
        2**63 - 1,
    ]
    batches = [
        table(spark, "dt BIGINT", [(dt,) for dt in chunk])
        for chunk in (timestamps[:3], timestamps[3:])
    ]
    with stopping_at(journal.path):
        journal.append(batches[0], 0)
    for batch_id in (0, 0, 1, 1):
        journal.append(batches[batch_id], batch_id)
    assert values(journal.read(), "dt", by="dt") == timestamps
    assert values(journal.read(without_batch=1), "dt", by="dt") == timestamps[:3]
    recent_df = journal.read(get_covering_spans(batches[1]))
    assert (
        values(recent_df, "dt", by="dt") == timestamps[3:]
        and len(recent_df.inputFiles()) == 3
    )
    assert len(journal.folders_before(day(30))) == 2


def test_feature_table_versions_are_independent_and_have_metadata(spark, warehouse):
    store = warehouse.feature_store
    for version, day_number in [(1, 1), (2, 2), (1, 3)]:
        store.load(
            "days",
            version,
            table(spark, FEATURE_ROWS_SCHEMA, [make_daily_row(day_number)]),
            f"lôad {day_number}",
        )
    assert [
        values(store.table("days", version).read(), "date") for version in (1, 2)
    ] == [[day(3)], [day(2)]]
    metadata = list(store.describe("days", 1).values())
    assert metadata == [
        "days",
        1,
        "lôad 3",
        ["location_id", "date"],
        "date",
        FEATURE_ROWS_SCHEMA,
    ]


def test_csv_writes_header_and_nulls_as_empty_fields_and_validates_header_on_read(
    spark, tmp_path
):
    export = CsvExport(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        export.read()
    export.write(rows(spark, {2: 2}))
    folder = export.write(rows(spark, {1: None}).coalesce(1))
    assert [file.read_text() for file in Path(folder).glob("*.csv")] == [
        "date,value\n2026-03-01,\n"
    ]
    assert values(export.read(), "date", "value") == [(day(1), None)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, folder, "date DATE, other INT").collect()


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
