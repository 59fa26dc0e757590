"""Next-day forecasts of conflict and news event counts."""

from collections.abc import Sequence
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfusion.ml import features, regression
from riskfusion.ml.moments import EmptyTrainingSetError
from riskfusion.ml.regression import CountModel
from riskfusion.operators import windows
from riskfusion.operators.cleaning import dedupe_first
from riskfusion.operators.splits import TEST, TRAIN, VAL, filter_splits, temporal_split
from riskfusion.presets import AREA_DAY_KEY, MODEL_FEATURES
from riskfusion.session import map_concurrently, repartition_for_parallelism
from riskfusion.sources.tables import Inputs, read_history
from riskfusion.storage import JobOutput, checkpoint

SAVED_MODELS = "models/event_counts"
TARGET_MEASURES = ("acled_region_n_eventos", "gdelt_n_eventos")
PARAM_GRID = tuple(product(("ridge", "lasso"), (0.01, 0.1, 0.5, 1.0, 5.0, 10.0)))
FORECAST_COLUMNS = (
    *AREA_DAY_KEY,
    "measure",
    "model",
    "split",
    "forecast_day",
    "actual",
    "alpha",
    "predicted",
)

_FORECAST_SCHEMA = "struct<measure string, model string, alpha double, today bigint, actual bigint, predicted double>"


def event_count_forecast(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Forecast each area's next-day conflict and news event counts with ridge and lasso, and evaluate on holdout data.

    Models are shared across areas and fit on rows whose next day is in the training split and has a non-null count.
    Alpha is selected by lowest validation MSE. The best models are compared with a persistence baseline (today's
    count), saved, and reloaded for each area's latest forecasts. Measures with no training data are skipped.
    """
    output = JobOutput(spark, output_dir)
    dataset = checkpoint(_build_forecast_dataset(read_history(spark, inputs)))
    candidates = list(
        chain.from_iterable(
            map_concurrently(
                spark,
                lambda measure: _fit_candidates(dataset, measure),
                TARGET_MEASURES,
            )
        )
    )
    val_groups = _predict_counts(filter_splits(dataset, VAL), candidates).groupBy(
        "measure", "model", "alpha"
    )
    val_errors = output.table(
        "reports/count_alpha_errors", val_groups.agg(*_error_metrics("predicted"))
    )
    best_models = _select_best_models(
        candidates, {row[:3]: row.mse for row in val_errors.collect()}
    )
    model_table = output.table(SAVED_MODELS, regression.as_table(spark, best_models))

    latest_per_area = dedupe_first(dataset, features.AREA_KEY, [F.desc("fecha")])
    output.table(
        "latest_count_forecasts",
        _predict_counts(
            latest_per_area, regression.load_count_models(model_table)
        ).select(*FORECAST_COLUMNS),
    )
    holdout_groups = _predict_counts(
        filter_splits(dataset, VAL, TEST), best_models
    ).groupBy("measure", "model", "split")
    metric_columns = (
        F.count("actual").alias("n_days"),
        *_error_metrics("predicted"),
        *_error_metrics("today", "repeat_"),
    )
    coefficients = F.inline(F.arrays_zip("scaler.features", "coefficients")).alias(
        "feature", "coefficient"
    )
    output.report(
        count_errors=holdout_groups.agg(*metric_columns),
        count_coefficients=model_table.select(
            "measure", "model", "alpha", "intercept", coefficients
        ),
    )
    return _predict_counts(dataset, best_models).select(*FORECAST_COLUMNS)


def _build_forecast_dataset(history: DataFrame) -> DataFrame:
    """Build each area-day's features and ``split``, with the raw (not imputed) next-day counts as targets."""
    next_day_columns = {
        f"next_{measure}": windows.next_day(measure, features.AREA_KEY)
        for measure in TARGET_MEASURES
    }
    next_day_columns["is_example"] = windows.next_day(
        "split", features.AREA_KEY
    ).eqNullSafe(TRAIN)
    df = features.add_area_features(
        temporal_split(
            repartition_for_parallelism(history, *features.AREA_KEY)
        ).withColumns(next_day_columns)
    )
    return df.select(
        *AREA_DAY_KEY,
        "split",
        F.date_add("fecha", 1).alias("forecast_day"),
        *next_day_columns,
        *MODEL_FEATURES,
    )


def _fit_candidates(df: DataFrame, measure: str) -> list[CountModel]:
    train_df = df.filter(f"is_example AND next_{measure} IS NOT NULL")
    try:
        return regression.fit_count_models(
            train_df, MODEL_FEATURES, f"next_{measure}", measure, PARAM_GRID
        )
    except EmptyTrainingSetError:
        return []


def _select_best_models(
    candidates: Sequence[CountModel], errors: dict[tuple, float | None]
) -> list[CountModel]:
    """Return the lowest-error candidate for each measure and model type, breaking ties by smallest alpha."""

    def sort_key(candidate: CountModel) -> tuple[float, float]:
        return (
            round(
                errors.get((candidate.measure, candidate.model, candidate.alpha))
                or 0.0,
                9,
            ),
            candidate.alpha,
        )

    return list(
        {
            (candidate.measure, candidate.model): candidate
            for candidate in sorted(candidates, key=sort_key, reverse=True)
        }.values()
    )


def _predict_counts(df: DataFrame, models: Sequence[CountModel]) -> DataFrame:
    """Return one row per area-day and model, with the ``today`` count and next-day ``actual`` and ``predicted``."""

    def build_forecast_struct(count_model: CountModel) -> Column:
        metadata_columns = map(
            F.lit, (count_model.measure, count_model.model, count_model.alpha)
        )
        return F.struct(
            *metadata_columns,
            count_model.measure,
            f"next_{count_model.measure}",
            count_model.forecast(),
        ).cast(_FORECAST_SCHEMA)

    with_forecasts = df.withColumn(
        "forecasts",
        F.array(*map(build_forecast_struct, models)).cast(f"array<{_FORECAST_SCHEMA}>"),
    )
    return with_forecasts.select(
        *AREA_DAY_KEY, "split", "forecast_day", F.inline("forecasts")
    )


def _error_metrics(prediction_column: str, prefix: str = "") -> list[Column]:
    error = F.col(prediction_column).cast("double") - F.col("actual")
    return [
        F.avg(error * error).alias(f"{prefix}mse"),
        F.avg(F.abs(error)).alias(f"{prefix}mae"),
    ]
