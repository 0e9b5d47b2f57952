"""Rebuild the feature table from all sources, as a new version alongside the active one."""

from datetime import date

from hazecast.columns import MEASURES, PARTICULATES, TRAILING_MEANS
from hazecast.functions.calendar import is_before_day
from hazecast.operators.air_index import with_us_aqi
from hazecast.operators.features import (
    merge_by_priority,
    build_row_lag_features,
    with_trailing_means,
)
from hazecast.operators.filling import interpolate_days, mask_days
from hazecast.operators.pairing import compute_daily_measures
from hazecast.plans.backfill import screened_responses
from hazecast.plans.repairs import validate_uploads
from hazecast.sources.inputs import Inputs
from hazecast.sources.schemas import FEATURE_ROWS_SCHEMA, double_columns_ddl
from hazecast.sources.tables import KeyedTable
from hazecast.sources.uploads import deduplicate_uploaded_days
from hazecast.sources.warehouse import Warehouse

_SCHEMA = f"{FEATURE_ROWS_SCHEMA}, {double_columns_ddl(TRAILING_MEANS)}"
_DESCRIPTION = "Complete daily feature rows from all sources, with interpolated particles and trailing means"


def rebuild_feature_table(
    inputs: Inputs, warehouse: Warehouse, version: int, today: date
) -> KeyedTable:
    """Create or replace a version of the warehouse's feature table with the complete rows of all days before today.

    Each daily row comes entirely from the first source that has it: uploads, archive, live readings, history responses.
    The AQI is computed before faulty particulate values are interpolated, and lags and trailing means afterwards.
    Unusable responses and invalid upload lines are quarantined.
    """
    uploaded_days = deduplicate_uploaded_days(
        validate_uploads(inputs.table("daily_uploads"), warehouse)
    )
    live_days = compute_daily_measures(inputs.readings().where(is_before_day(today)))
    with screened_responses(inputs, warehouse) as backfill_readings:
        days = merge_by_priority(
            [
                uploaded_days,
                inputs.archive(),
                live_days,
                compute_daily_measures(backfill_readings),
            ],
            MEASURES,
        )
        masked = mask_days(
            with_us_aqi(days.where(f"date < DATE'{today}'")),
            inputs.table("masked_days"),
            PARTICULATES,
        )
        feature_rows = with_trailing_means(
            build_row_lag_features(interpolate_days(masked, PARTICULATES))
        ).dropna()
        store = warehouse.feature_store
        return store.load(
            warehouse.feature_table,
            version,
            feature_rows,
            _DESCRIPTION,
            _SCHEMA,
            rebalance=False,
        )
