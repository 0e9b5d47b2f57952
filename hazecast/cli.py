"""CLI for running jobs from a shell or scheduler. Only this module derives run dates from the wall clock."""

import argparse
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from hazecast.plans import daily_features, repairs
from hazecast.plans.backfill import backfill
from hazecast.plans.daily_cycle import run_daily_cycle
from hazecast.plans.forecasting import forecast, read_issued_forecast
from hazecast.plans.rebuild import rebuild_feature_table
from hazecast.plans.training import retrain
from hazecast.queries.catalog import get_all_queries
from hazecast.session import build_session
from hazecast.sources.feature_store import UnknownTableError
from hazecast.sources.inputs import Inputs, StreamingInputs
from hazecast.sources.registry import SERVED_MODEL_NAME, RegisteredModel, load_model
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.closed_days import (
    LANDING_DELAY,
    daily_rollup_stream,
    feature_stream,
    model_monitor_stream,
)
from hazecast.streaming.forecasts import forecast_stream
from hazecast.streaming.freshness import freshness_stream
from hazecast.streaming.live_estimate import live_estimate_stream
from hazecast.streaming.pairs import pairing_stream
from hazecast.streaming.responses import response_stream

Options = argparse.Namespace
Command = Callable[[Inputs, Warehouse, Options], None]

STREAMS_BY_NAME = {
    "responses": response_stream,
    "pairs": pairing_stream,
    "live-estimate": live_estimate_stream,
    "freshness": freshness_stream,
}
DAY_CLOSE_STREAMS = {
    "daily-rollup": daily_rollup_stream,
    "features": feature_stream,
    "model-monitor": model_monitor_stream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master)
    warehouse = Warehouse(spark, options.output, options.table, options.table_version)
    try:
        options.command(Inputs(spark, options.input), warehouse, options)
    except UnknownTableError as error:
        raise SystemExit(f"{error} Run load or backfill first.") from error


def _backfill(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Build the feature table from landed history responses."""
    backfill(inputs, warehouse, options.keep_stored)


def _load(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Create or replace the feature table from the archive, the live readings or both."""
    if options.source == "archive":
        daily_features.load_from_archive(
            inputs.archive().where(f"date < DATE'{options.before}'"), warehouse
        )
    elif options.source == "readings":
        daily_features.load_from_readings(inputs.readings(), warehouse, options.before)
    else:
        daily_features.load_from_history(inputs, warehouse, options.before)


def _rebuild(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Build a new version of the feature table from all sources, alongside the current version."""
    rebuild_feature_table(inputs, warehouse, options.new_version, options.today)


def _add_day(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Add one day's feature rows, and count the locations that were skipped."""
    daily_features.add_day(inputs.readings(), warehouse, options.day)
    warehouse.skipped_locations.read().groupBy("status").count().show()


def _catch_up(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Add feature rows for a range of missed days."""
    daily_features.catch_up(
        inputs.readings(), warehouse.features, options.first_day, options.last_day
    )


def _repair_late_readings(
    inputs: Inputs, warehouse: Warehouse, options: Options
) -> None:
    """Update the feature table with late-arriving readings."""
    repaired_df = repairs.repair_late_readings(
        inputs.readings(), warehouse, options.arrived_since
    )
    repaired_df.groupBy("cause").count().show()


def _repair_uploads(inputs: Inputs, warehouse: Warehouse, _: Options) -> None:
    """Update the feature table with daily records uploaded by operators."""
    repairs.repair_after_uploads(inputs.table("daily_uploads"), warehouse).groupBy(
        "cause"
    ).count().show()


def _merge_uploads(inputs: Inputs, warehouse: Warehouse, _: Options) -> None:
    """Merge operators' daily uploads into the stored archive, initializing it from the input archive if needed."""
    if not warehouse.daily_archive.exists():
        repairs.store_archive(inputs.archive(), warehouse)
    repairs.merge_uploads(inputs.table("daily_uploads"), warehouse)


def _import_models(inputs: Inputs, warehouse: Warehouse, _: Options) -> None:
    """Initialize the model registry from previously published versions."""
    warehouse.registry.start_from(inputs.table("model_versions"))


def _retrain(_: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Fit the production model on the feature table and publish it."""
    release = retrain(warehouse.features, warehouse.registry, options.name)
    if release is None:
        raise SystemExit(
            "The feature table holds no training rows; nothing was published."
        )
    print(
        f"Published {release.name} version {release.version}: mse {release.mse:.3f}, r2 {release.r2:.4f}"
    )


def _forecast(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Forecast the next three days with the latest model, and upsert the result."""
    warehouse.issued_forecasts.upsert(
        forecast(
            inputs, warehouse.features, _get_serving_model(warehouse), options.today
        )
    )
    read_issued_forecast(warehouse.issued_forecasts, options.today).groupBy(
        "status"
    ).count().show()


def _daily_cycle(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Add yesterday's features, retrain, publish and forecast. Safe to rerun for the same day."""
    run_daily_cycle(inputs, warehouse, options.today).groupBy("status").count().show()


def _run_stream(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Run a stream on the files that have landed since its last run."""
    streaming_inputs = StreamingInputs(
        inputs.spark, inputs.folder, options.files_per_batch
    )
    while True:
        now = options.now or datetime.now(UTC)
        if options.name == "forecasts":
            stream = forecast_stream(streaming_inputs, warehouse, now.date())
        elif options.name in DAY_CLOSE_STREAMS:
            stream = DAY_CLOSE_STREAMS[options.name](
                streaming_inputs, warehouse, timedelta(seconds=options.landing_delay)
            )
        else:
            stream = STREAMS_BY_NAME[options.name](streaming_inputs, warehouse)
        stream.run(now, options.state_stores)
        if options.every is None:
            return
        time.sleep(options.every)


def _run_query(inputs: Inputs, warehouse: Warehouse, options: Options) -> None:
    """Run a predefined query and write its result as Parquet to OUTPUT, which must not exist yet."""
    get_all_queries()[options.name](inputs.spark, inputs.folder).write.parquet(
        warehouse.root
    )


def _get_serving_model(warehouse: Warehouse) -> RegisteredModel:
    model = load_model(warehouse.registry.versions())
    if model is None:
        raise SystemExit(
            f"The registry holds no model named {SERVED_MODEL_NAME}; run import-models or retrain first."
        )
    return model


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Air-quality features, models and forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input",
            required=command is not _retrain,
            help="folder of the input tables",
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--table", default=Warehouse.feature_table, help="name of the feature table"
        )
        subparser.add_argument(
            "--table-version",
            type=int,
            default=Warehouse.feature_version,
            help="its version",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        return subparser

    today_kwargs = {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "default: today, UTC",
    }
    yesterday_kwargs = {
        **today_kwargs,
        "default": today_kwargs["default"] - timedelta(days=1),
        "help": "default: yesterday, UTC",
    }

    add_command("backfill", _backfill).add_argument(
        "--keep-stored", action="store_true", help="upsert instead of replacing"
    )
    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--source", choices=("archive", "readings", "both"), default="both"
    )
    load_parser.add_argument("--before", **today_kwargs)
    rebuild_parser = add_command("rebuild", _rebuild)
    rebuild_parser.add_argument(
        "--new-version",
        type=int,
        required=True,
        help="the version to create or replace",
    )
    rebuild_parser.add_argument("--today", **today_kwargs)
    add_command("add-day", _add_day).add_argument("--day", **yesterday_kwargs)
    catch_up_parser = add_command("catch-up", _catch_up)
    catch_up_parser.add_argument("--first-day", type=date.fromisoformat, required=True)
    catch_up_parser.add_argument("--last-day", **yesterday_kwargs)
    add_command("repair-late", _repair_late_readings).add_argument(
        "--arrived-since", type=_parse_timestamp, help="skip earlier arrivals"
    )
    add_command("repair-uploads", _repair_uploads)
    add_command("merge-uploads", _merge_uploads)
    add_command("import-models", _import_models)
    add_command("retrain", _retrain).add_argument(
        "--name", default=SERVED_MODEL_NAME, help="name to publish under"
    )
    add_command("forecast", _forecast).add_argument("--today", **today_kwargs)
    add_command("daily-cycle", _daily_cycle).add_argument("--today", **today_kwargs)
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument(
        "name", choices=(*STREAMS_BY_NAME, *DAY_CLOSE_STREAMS, "forecasts")
    )
    stream_parser.add_argument(
        "--now", type=_parse_timestamp, help="default: the wall clock"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most files that a micro-batch takes from each table",
    )
    stream_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep going, with this pause between runs",
    )
    stream_parser.add_argument(
        "--state-stores",
        type=int,
        help="fixed by the first run; default: at least the shuffle partitions",
    )
    delay_kwargs = {
        "type": float,
        "default": LANDING_DELAY.total_seconds(),
        "metavar": "SECONDS",
    }
    stream_parser.add_argument(
        "--landing-delay",
        **delay_kwargs,
        help="how long a closed day waits for files; default: an hour",
    )
    add_command("query", _run_query).add_argument(
        "name", choices=get_all_queries(), metavar="NAME"
    )
    return parser
