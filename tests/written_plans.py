"""Test helper for capturing the physical plans of the DataFrames a job writes."""

from pyspark.sql import DataFrameWriter


def record_written_plans(monkeypatch, path_substring):
    """Return a list that collects the physical plan of each Parquet write whose path contains `path_substring`."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        if path_substring in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
