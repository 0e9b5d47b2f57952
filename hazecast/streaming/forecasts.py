"""Update each location's forecast when the provider's forecasts, the served model or the date change."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame

from hazecast.operators.forecast_feeds import build_future_inputs, newest_fetches
from hazecast.operators.forecasting import generate_forecast
from hazecast.plans.forecasting import load_known_days
from hazecast.session import create_empty_df, tasks_for
from hazecast.sources.inputs import StreamingInputs
from hazecast.sources.registry import load_model
from hazecast.sources.schemas import FEEDS
from hazecast.sources.tables import KeyedTable
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.running import Stream
from hazecast.workspace import materialize

_CURRENT_FETCHES_SCHEMA = "location_id BIGINT, " + ", ".join(
    f"{feed.name} STRUCT<fetched_at TIMESTAMP, forecast_id BIGINT, list ARRAY<{feed.entry_type}>>"
    for feed in FEEDS
)
# Selecting the latest fetches sorts them with their entry arrays, which take about 20x their on-disk size in memory.
# Limit the input split size per task and the approximate number of initial backlog fetches per state store.
SPLIT_SIZE = "8m"
FETCHES_PER_STORE = 10_000


def forecast_stream(
    inputs: StreamingInputs, warehouse: Warehouse, today: date
) -> Stream:
    """Build a stream that recomputes and upserts the three forecast rows for each location in a micro-batch.

    State holds the latest fetch per location and feed, so an older, late-arriving fetch has no effect.

    The output table records the date, model version and feature table it was built from. If any has changed, the run
    first rebuilds the table from the current fetches to remove stale rows. The table is empty if no model is served.
    """
    folder = warehouse.stream_folder("forecasts")
    forecasts_table = warehouse.live_forecasts
    fetches_table = KeyedTable(
        inputs.spark, f"{folder}/fetches", _CURRENT_FETCHES_SCHEMA, ("location_id",)
    )
    all_known_days_df = load_known_days(
        inputs.static().readings(), warehouse.features, today
    )
    served_model = load_model(warehouse.registry.versions())
    fingerprint = f"{today} {served_model and served_model.version} {warehouse.feature_table} {warehouse.feature_version}"

    @cache
    def get_known_days() -> DataFrame:
        return materialize(all_known_days_df)

    def build_forecasts(fetches_df: DataFrame) -> DataFrame:
        if served_model is None:
            return create_empty_df(inputs.spark, forecasts_table.schema)
        fetch_ids_df = fetches_df.selectExpr(
            "location_id",
            f"{served_model.version}L AS version",
            "weather.forecast_id AS weather_forecast_id",
            "pollution.forecast_id AS pollution_forecast_id",
        )
        known_days_df = get_known_days().join(fetch_ids_df, "location_id", "left_semi")
        return generate_forecast(
            today, known_days_df, build_future_inputs(fetches_df), served_model.model
        ).join(fetch_ids_df, "location_id")

    def rebuild_if_stale() -> None:
        if forecasts_table.note() != fingerprint:
            forecasts_table.replace(
                build_forecasts(fetches_table.read()), note=fingerprint
            )

    def upsert_forecasts(batch_df: DataFrame, _batch_id: int) -> None:
        forecasts_table.upsert(build_forecasts(fetches_table.upsert(batch_df)))

    writer = (
        newest_fetches(inputs.forecasts())
        .writeStream.outputMode("update")
        .foreachBatch(upsert_forecasts)
    )
    backlog_count = (
        0 if fetches_table.exists() else inputs.static().forecasts().stacked().count()
    )
    split_conf = {"spark.sql.files.maxPartitionBytes": SPLIT_SIZE}
    num_stores = tasks_for(backlog_count, FETCHES_PER_STORE)
    return Stream(
        inputs.spark,
        writer,
        folder,
        before_run=rebuild_if_stale,
        defaults=split_conf,
        min_state_stores=num_stores,
    )
