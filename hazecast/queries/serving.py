"""Model serving queries: batch predictions, holdout metrics and feature attributions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.columns import DAY_KEY, LABEL
from hazecast.models.attribution import (
    compute_attributions,
    beeswarm_bins,
    rank_feature_importance,
    sample_background,
    summarise_background,
)
from hazecast.models.scoring import with_predictions
from hazecast.operators.evaluation import metrics_by_location, metrics_by_model
from hazecast.operators.features import filter_holdout_rows, training_rows
from hazecast.queries.daily import chronological_split, lag_features
from hazecast.session import create_empty_df
from hazecast.sources.inputs import Inputs
from hazecast.sources.registry import get_latest_versions, load_all_models, load_model
from hazecast.sources.schemas import ATTRIBUTIONS_SCHEMA


def latest_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version to serve for each model name: the highest, regardless of its metrics."""
    return get_latest_versions(_read_model_versions(spark, folder))


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served model's raw and rounded prediction for every archived day; null if a feature is missing."""
    scored_df = _score_with_served_model(lag_features(spark, folder), folder)
    return scored_df.selectExpr(
        *DAY_KEY,
        "version",
        LABEL,
        "prediction",
        "BIGINT(rint(prediction)) AS predicted_aqi",
    )


def holdout_metrics_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the served model's holdout error to a persistence baseline at each location."""
    return metrics_by_location(
        _score_with_served_model(
            filter_holdout_rows(chronological_split(spark, folder)), folder
        )
    )


def holdout_metrics_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every registered model on the current holdout set, to check whether the served model is the best."""
    versions_df = _read_model_versions(spark, folder)
    models = {
        registered.model_id: registered.model
        for registered in load_all_models(versions_df)
    }
    if models:
        metrics_df = metrics_by_model(
            filter_holdout_rows(chronological_split(spark, folder)), models
        )
    else:
        metrics_df = create_empty_df(
            spark, "model BIGINT, n BIGINT, mse DOUBLE, r2 DOUBLE"
        )
    is_latest = "version = max(version) OVER (PARTITION BY name) AS is_latest"
    metadata_df = versions_df.selectExpr("model_id", "name", "version", is_latest)
    joined_df = metadata_df.join(metrics_df, F.expr("model = model_id"), "left")
    return joined_df.selectExpr(
        *metadata_df.columns, "coalesce(n, 0) AS holdout_rows", "mse", "r2"
    )


def feature_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Shapley values for the served model's holdout predictions, with all training rows as the background."""
    return _explain_holdout(spark, folder, training_rows)[0]


def attribution_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the served model's features by mean absolute attribution, with the direction of each effect."""
    ranked_df = rank_feature_importance(feature_attributions(spark, folder))
    return ranked_df.select(
        "feature", "holdout_rows", "mean_abs_phi", "importance_rank", "direction"
    )


def attribution_beeswarm(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's attribution distribution in bins of one AQI point, with the associated feature values."""
    return beeswarm_bins(feature_attributions(spark, folder))


def sampled_attribution_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank feature importance over the full holdout set, using a random background sample of 100 training rows."""
    attributions_df, background_size = _explain_holdout(
        spark, folder, lambda df: sample_background(training_rows(df))
    )
    return rank_feature_importance(attributions_df).selectExpr(
        "feature",
        f"{background_size}L AS background_rows",
        "holdout_rows",
        "mean_abs_phi",
        "importance_rank",
    )


def _read_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("model_versions")


def _score_with_served_model(rows: DataFrame, folder: str) -> DataFrame:
    """Add `prediction` and `version` columns. Return an empty DataFrame if no model is served."""
    served = load_model(_read_model_versions(rows.sparkSession, folder))
    if served is None:
        return rows.selectExpr(
            "*", "DOUBLE(NULL) AS prediction", "BIGINT(NULL) AS version"
        ).limit(0)
    return with_predictions(rows, {"prediction": served.model}).selectExpr(
        "*", f"{served.version}L AS version"
    )


def _explain_holdout(
    spark: SparkSession, folder: str, background_of: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the holdout attributions and background row count; empty and 0 if there is no model or background."""
    if served := load_model(_read_model_versions(spark, folder)):
        # Computing the split twice from the narrow archive is cheaper than materializing its wide rows once.
        split_df = chronological_split(spark, folder)
        if explainer := summarise_background(served.model, background_of(split_df)):
            return (
                compute_attributions(filter_holdout_rows(split_df), explainer),
                explainer.rows,
            )
    return create_empty_df(spark, ATTRIBUTIONS_SCHEMA), 0
