"""Tests that key validation scales its partition count with the number of keys written."""

import pytest

from hazecast.sources import tables
from tests.test_task_sizes import count_rows_per_partition


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "KEYS_PER_TASK", 500, raising=False)
    return tables.KeyedTable(
        spark, str(tmp_path / "table"), "id BIGINT", ["id"], check_keys=True
    )


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_keys_per_partition_stay_bounded_as_write_size_grows(
    spark, stored, monkeypatch, count
):
    df = spark.range(count).coalesce(1)
    group_by_inputs = []
    original_group_by = type(df).groupBy
    monkeypatch.setattr(
        type(df),
        "groupBy",
        lambda keys_df, *cols: group_by_inputs.append(keys_df)
        or original_group_by(keys_df, *cols),
    )
    stored.replace(df)
    partition_sizes = count_rows_per_partition(group_by_inputs[0])
    assert sum(partition_sizes) == count and max(partition_sizes) < 650


@pytest.mark.parametrize("key", ["7L", "BIGINT(NULL)"])
def test_rejects_write_with_single_duplicate_or_null_key(spark, stored, key):
    with pytest.raises(tables.InvalidKeyError):
        stored.replace(spark.range(5_000).union(spark.sql(f"SELECT {key}")))
    assert not stored.exists()
