"""Tests for writing a micro-batch's readings to the journal."""

from pyspark.sql import functions as F

from hazecast.operators import pairing
from hazecast.sources.inputs import StreamingInputs
from hazecast.streaming.closed_days import daily_rollup_stream
from tests.helpers import append_input_files, pollution, weather
from tests.test_second_totals import readings
from tests.written_plans import record_written_plans


def test_journal_write_shuffles_readings_once(spark, landing, warehouse, monkeypatch):
    folder = append_input_files(
        landing,
        weather_hourly=map(weather, [-20, 1]),
        pollution_hourly=map(pollution, [-20, 1]),
    )
    plans = record_written_plans(monkeypatch, "/totals/")
    daily_rollup_stream(StreamingInputs(spark, folder), warehouse).run()
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_totals_by_date_colocate_adjacent_dates_in_balanced_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(pairing, "READINGS_PER_TASK", 1_000)
    totals_df = pairing.second_totals(
        readings(spark, 5_000, "id DIV 100", "id % 100 * 86400"), by_date=True
    )
    totals_pdf = totals_df.select(
        "date", F.spark_partition_id().alias("task")
    ).toPandas()
    assert len(totals_pdf) == 5_000 and totals_pdf.task.value_counts().max() <= 1_000
    assert len(totals_pdf.drop_duplicates()) < 100 + totals_pdf.task.nunique()
