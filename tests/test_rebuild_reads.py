"""Tests that a rebuild validates keys during the write, without reading its output back."""

import re

import pytest
from hazecast.queries.feature_table import feature_table_rebuild
from hazecast.sources import tables
from hazecast.sources.schemas import DAILY_MEANS_SCHEMA
from tests.helpers import data_folder, day, table, values
from tests.written_plans import record_written_plans


def test_key_validation_adds_no_read_back_shuffle_or_sort(spark, monkeypatch):
    scanned_dfs = []
    monkeypatch.setattr(
        tables, "tasks_for", lambda df, _per_task: scanned_dfs.append(df) or 1
    )
    plans = record_written_plans(monkeypatch, "/daily_features/")
    assert not feature_table_rebuild(spark, data_folder("sf0.001")).isEmpty()
    assert scanned_dfs == []
    plan_nodes = [re.findall(r"- (Exchange|Sort|Window) ", plan)[:3] for plan in plans]
    assert plan_nodes == [["Sort", "Window", "Window"]] * 2


@pytest.mark.parametrize("key", [(7, day(1)), (None, day(1)), (7, None)])
def test_duplicate_or_null_key_fails_write_and_leaves_table_unchanged(
    spark, tmp_path, key
):
    schema = "location_id BIGINT, date DATE"
    keyed_table = tables.KeyedTable(
        spark, str(tmp_path), schema, ["location_id", "date"], check_keys=True
    )
    valid_df = table(
        spark, schema, [(location, day(n)) for location in range(10) for n in (1, 2)]
    )
    keyed_table.replace(valid_df, rebalance=False)
    with pytest.raises(tables.InvalidKeyError, match=f"'location_id': {key[0]}"):
        keyed_table.replace(
            valid_df.union(table(spark, schema, [key])), rebalance=False
        )
    assert keyed_table.read().count() == 20
