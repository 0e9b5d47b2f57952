"""Catalog of the tables maintained by the jobs, with their paths, schemas and keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.columns import (
    DAILY_SERIES,
    DAY_KEY,
    MEASURES,
    POLLUTION_MEASURES,
    READING_KEY,
)
from hazecast.functions.calendar import utc_date
from hazecast.sources import schemas
from hazecast.sources.csv_files import CsvExport
from hazecast.sources.feature_store import FeatureStore
from hazecast.sources.journal import WeeklyPartitionedLog
from hazecast.sources.registry import ModelRegistry
from hazecast.sources.schemas import double_columns_ddl
from hazecast.sources.tables import KeyedTable
from hazecast.workspace import new_scratch_path

_FORECAST_SCHEMA = "location_id BIGINT, horizon INT, date DATE, predicted_aqi BIGINT, status STRING, version BIGINT"


@dataclass(frozen=True)
class Warehouse:
    """The tables under one output root, with the name and version of the active feature table."""

    spark: SparkSession
    root: str
    feature_table: str = "daily_features"
    feature_version: int = 1

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    @property
    def feature_store(self) -> FeatureStore:
        """All feature tables."""
        return FeatureStore(self.spark, f"{self.root}/features")

    @property
    def features(self) -> KeyedTable:
        """The active feature table, which must already exist."""
        return self.feature_store.table(self.feature_table, self.feature_version)

    def load_features(
        self, df: DataFrame, description: str, rebalance: bool = True
    ) -> KeyedTable:
        """Create or replace the active feature table."""
        return self.feature_store.load(
            self.feature_table,
            self.feature_version,
            df,
            description,
            rebalance=rebalance,
        )

    @property
    def registry(self) -> ModelRegistry:
        """The registry of published models."""
        return ModelRegistry(self.spark, f"{self.root}/models/registry")

    @property
    def location_models(self) -> KeyedTable:
        """Per-location models, with their holdout predictions and error metrics."""
        schema = f"""location_id BIGINT, train_rows BIGINT, mse DOUBLE, r2 DOUBLE, feature_names ARRAY<STRING>,
            base_value DOUBLE, nodes {schemas.TREE_NODES_TYPE}, holdout {schemas.HOLDOUT_PREDICTIONS_TYPE}"""
        return self._table("models/per_location", schema, ("location_id",))

    @property
    def attributions(self) -> KeyedTable:
        """Feature attributions of the latest model on its holdout set."""
        return self._table(
            "models/attributions",
            f"{schemas.ATTRIBUTIONS_SCHEMA}, version BIGINT",
            (*DAY_KEY, "feature"),
        )

    @property
    def hourly_csv(self) -> CsvExport:
        """Paired readings as CSV."""
        return CsvExport(
            self.spark, f"{self.root}/exports/hourly", schemas.OBSERVATIONS_SCHEMA
        )

    @property
    def daily_csv(self) -> CsvExport:
        """Daily means as CSV."""
        return CsvExport(
            self.spark, f"{self.root}/exports/daily", schemas.DAILY_MEANS_SCHEMA
        )

    @property
    def feature_csv(self) -> CsvExport:
        """Feature rows as CSV."""
        return CsvExport(
            self.spark, f"{self.root}/exports/features", schemas.FEATURE_ROWS_SCHEMA
        )

    @property
    def daily_archive(self) -> KeyedTable:
        """Archived daily means with operator corrections applied. `upload_id` is null for uncorrected rows."""
        schema = f"{schemas.DAILY_MEANS_SCHEMA}, upload_id BIGINT"
        return self._table("daily_archive", schema, DAY_KEY, event_date=F.col("date"))

    @property
    def closed_days(self) -> KeyedTable:
        """Daily means and AQI as of each day's close."""
        schema = f"location_id BIGINT, date DATE, pairs BIGINT, {double_columns_ddl(DAILY_SERIES)}"
        return self._table("closed_days", schema, DAY_KEY, event_date=F.col("date"))

    @property
    def live_estimates(self) -> KeyedTable:
        """Means and AQI for each location's latest day with paired readings."""
        schema = f"location_id BIGINT, date DATE, last_dt BIGINT, pairs BIGINT, {double_columns_ddl(DAILY_SERIES)}"
        return self._table("live_estimates", schema, ("location_id",))

    @property
    def pollution_readings(self) -> KeyedTable:
        """The current live pollution reading for each location and timestamp."""
        schema = f"location_id BIGINT, dt BIGINT, {double_columns_ddl(POLLUTION_MEASURES)}, deliveries BIGINT"
        return self._table(
            "pollution_readings", schema, READING_KEY, event_date=utc_date()
        )

    @property
    def history_readings(self) -> KeyedTable:
        """Readings from history responses, keeping the latest fetch per key regardless of ingestion order."""
        schema = f"""feed STRING, location_id BIGINT, dt BIGINT, response_id BIGINT, {double_columns_ddl(MEASURES)},
            fetched_at TIMESTAMP, entry_no INT"""
        key = ("feed", *READING_KEY)
        order_cols = ("fetched_at", "response_id", "entry_no")
        # Compact rarely: the table is large, written frequently and never read by the job that writes it.
        return self._table(
            "history_readings",
            schema,
            key,
            event_date=utc_date(),
            precedence=order_cols,
            max_upserts=1000,
        )

    @property
    def issued_forecasts(self) -> KeyedTable:
        """Forecasts issued by all daily runs."""
        return self._table(
            "issued_forecasts",
            _FORECAST_SCHEMA,
            (*DAY_KEY, "horizon"),
            event_date=F.col("date"),
        )

    @property
    def live_forecasts(self) -> KeyedTable:
        """Per-location forecasts based on the latest provider fetches."""
        schema = f"{_FORECAST_SCHEMA}, weather_forecast_id BIGINT, pollution_forecast_id BIGINT"
        return self._table("live_forecasts", schema, ("location_id", "horizon"))

    @property
    def skipped_locations(self) -> KeyedTable:
        """Locations for which the last daily run could not produce a row."""
        schema = """location_id BIGINT, date DATE, weather_rows BIGINT, pollution_rows BIGINT, matched_times BIGINT,
            status STRING"""
        return self._table("monitoring/skipped_locations", schema, DAY_KEY)

    @property
    def feed_deliveries(self) -> KeyedTable:
        """Running delivery totals per feed and location."""
        schema = """feed STRING, location_id BIGINT, readings BIGINT, late_readings BIGINT, max_delay_seconds BIGINT,
            last_dt BIGINT"""
        return self._table(
            "monitoring/feed_deliveries", schema, ("feed", "location_id")
        )

    @property
    def model_errors(self) -> KeyedTable:
        """Error metrics of the served model for each closed day."""
        schema = (
            "date DATE, version BIGINT, n BIGINT, bias DOUBLE, mae DOUBLE, mse DOUBLE"
        )
        return self._table("monitoring/model_errors", schema, ("date",))

    @property
    def quarantined_responses(self) -> KeyedTable:
        """Failed and malformed history responses."""
        schema = f"feed STRING, {schemas.RESPONSES_SCHEMA}, verdict STRING"
        return self._table("quarantine/responses", schema, ("feed", "response_id"))

    @property
    def quarantined_lines(self) -> KeyedTable:
        """Invalid lines from uploaded files."""
        schema = "upload_id BIGINT, line_no INT, location_id BIGINT, line STRING"
        return self._table("quarantine/upload_lines", schema, ("upload_id", "line_no"))

    @property
    def paired_readings(self) -> WeeklyPartitionedLog:
        """Paired readings appended by the streaming join."""
        return WeeklyPartitionedLog(
            self.spark, f"{self.root}/paired_readings", schemas.PAIRED_READINGS_SCHEMA
        )

    @property
    def stragglers(self) -> KeyedTable:
        """Days with a reading that was fetched on time but arrived after a stream closed the day, with detection times."""
        schema = "location_id BIGINT, date DATE, noticed_at TIMESTAMP"
        return self._table(
            "monitoring/stragglers", schema, DAY_KEY, event_date=F.col("date")
        )

    def stream_folder(self, name: str) -> str:
        """Return the directory for a stream's checkpoint and state."""
        return f"{self.root}/streams/{name}"

    def _table(
        self, name: str, schema: str, key: tuple[str, ...], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key, **options)
