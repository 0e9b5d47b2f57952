"""Daily pipeline: build yesterday's features, retrain the model and issue today's forecast."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from hazecast.plans.daily_features import add_day
from hazecast.plans.forecasting import forecast, read_issued_forecast
from hazecast.plans.training import retrain
from hazecast.sources.inputs import Inputs
from hazecast.sources.registry import SERVED_MODEL_NAME, load_model
from hazecast.sources.warehouse import Warehouse


def run_daily_cycle(inputs: Inputs, warehouse: Warehouse, today: date) -> DataFrame:
    """Run the three stages and return today's stored forecast, which is empty if there was no training data.

    Safe to rerun for the same day after an interruption in any stage. Rows are upserted by key, and the registry records
    the run ID that published each model, so a day never gets a second model version.
    """
    add_day(inputs.readings(), warehouse, today - timedelta(days=1))

    registry = warehouse.registry
    run_id = f"daily-cycle-{today}"
    version = registry.version_of_run(SERVED_MODEL_NAME, run_id)
    if version is None and (
        release := retrain(warehouse.features, registry, SERVED_MODEL_NAME, run_id)
    ):
        version = release.version

    if version is not None:
        served_model = load_model(registry.versions(), SERVED_MODEL_NAME, version)
        warehouse.issued_forecasts.upsert(
            forecast(inputs, warehouse.features, served_model, today)
        )
    return read_issued_forecast(warehouse.issued_forecasts, today)
