"""Backfill the feature table for new locations from landed history responses."""

from collections.abc import Iterator
from contextlib import contextmanager

from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.features import filter_complete_rows, build_row_lag_features
from hazecast.operators.pairing import compute_daily_measures, join_readings
from hazecast.session import run_concurrently
from hazecast.sources import responses
from hazecast.sources.inputs import FeedPair, Inputs
from hazecast.sources.tables import KeyedTable
from hazecast.sources.warehouse import Warehouse
from hazecast.workspace import cached


def backfill(
    inputs: Inputs, warehouse: Warehouse, keep_stored: bool = False
) -> KeyedTable:
    """Export the paired readings and their daily means as CSV, and replace the feature table with the complete rows.

    With `keep_stored`, the rows are upserted instead, which adds new locations to a table that must already exist.

    Each response body is parsed once, and failed or malformed responses are quarantined. Each output replaces the
    previous one only once it is fully written, so an interrupted backfill is safe to rerun.
    """
    existing_table = warehouse.features if keep_stored else None

    def write_features(readings: FeedPair) -> None:
        warehouse.daily_csv.write(compute_daily_measures(readings))
        feature_rows = filter_complete_rows(
            build_row_lag_features(with_us_aqi(warehouse.daily_csv.read()))
        )
        if existing_table:
            existing_table.upsert(feature_rows)
        else:
            warehouse.load_features(
                feature_rows, "Complete daily feature rows from history responses"
            )

    with screened_responses(inputs, warehouse) as readings:
        run_concurrently(
            inputs.spark,
            lambda: warehouse.hourly_csv.write(join_readings(readings)),
            lambda: write_features(readings),
        )
    return warehouse.features


@contextmanager
def screened_responses(inputs: Inputs, warehouse: Warehouse) -> Iterator[FeedPair]:
    """Parse the history responses once, quarantine the unusable ones, and yield the readings from the rest."""
    with cached(
        inputs.responses().each(responses.unpack_responses).stacked()
    ) as unpacked:
        warehouse.quarantined_responses.upsert(
            responses.filter_unusable_responses(unpacked)
        )
        yield FeedPair.unstacked(unpacked).each(responses.readings)
