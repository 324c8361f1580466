"""Forecast many price series in one job. Each series is collected into one row, fitted and exploded for prediction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricelens.functions.numbers import percent_change
from pricelens.operators.frames import group_by_with_hash
from pricelens.operators.seasonal_model import (
    DEFAULT_SETTINGS,
    ModelSettings,
    fit,
    predict,
)
from pricelens.operators.series import (
    HORIZON_MONTHS,
    MIN_POINTS,
    month_starts_after,
    filter_points_with_rate,
)

RICE = "Rice (regular, milled)"


def _collect_points(
    series: DataFrame, keys: Sequence[str], min_points: int
) -> DataFrame:
    """Collect each series into a date-sorted `points` array, dropping series with too few points."""
    points = sort_array(collect_list(struct("ds", "y", "rate")))
    collected = (
        group_by_with_hash(series, keys).agg(points.alias("points")).drop("_hash")
    )
    return collected.filter(size("points") >= max(min_points, 2))


def _with_null_rate(series: DataFrame) -> DataFrame:
    return series.withColumn("rate", lit(None).cast("double"))


def fit_models(
    series: DataFrame,
    keys: Sequence[str] = (),
    use_rate: bool = False,
    min_points: int = MIN_POINTS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per series with its `points` and fitted `model`. `use_rate` drops points without a rate."""
    collected = _collect_points(
        filter_points_with_rate(series) if use_rate else _with_null_rate(series),
        keys,
        min_points,
    )
    return collected.withColumn("model", fit(col("points"), settings))


def forecast_from_models(
    models: DataFrame,
    periods: int = HORIZON_MONTHS,
    width: float = 0.95,
    include_history: bool = True,
) -> DataFrame:
    """Predict the next `periods` month starts for each series from `fit_models`, optionally including its history.

    Historical dates use their own exchange rate; the last known rate is carried forward to future dates.
    """
    keys = [name for name in models.columns if name not in ("points", "model")]
    last_point = element_at("points", -1)
    future_points = transform(
        month_starts_after(last_point["ds"], periods),
        lambda day: struct(
            day.alias("ds"),
            lit(None).cast("double").alias("y"),
            last_point["rate"].alias("rate"),
        ),
    )
    extended = models.select(
        *keys,
        "model",
        size("points").cast("long").alias("n_points"),
        last_point["ds"].alias("last_date"),
        last_point["y"].alias("last_actual"),
        (concat("points", future_points) if include_history else future_points).alias(
            "points"
        ),
    )
    exploded = (
        extended.select("*", inline_outer("points"))
        .drop("points")
        .withColumn("is_future", expr("ds > last_date"))
    )
    return predict(exploded, width)


def forecast(
    series: DataFrame,
    keys: Sequence[str] = (),
    periods: int = HORIZON_MONTHS,
    width: float = 0.95,
    use_rate: bool = False,
    include_history: bool = True,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and forecast each series with at least twelve points, including components and a prediction interval."""
    models = fit_models(series, keys, use_rate, settings=settings)
    return forecast_from_models(models, periods, width, include_history)


def outlook(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each forecast: start date, horizon mean and percent change from the last actual price to that mean."""
    return (
        forecasts.filter("is_future")
        .groupBy(*keys)
        .agg(
            F.max("n_points").alias("n_points"),
            F.min("ds").alias("horizon_start"),
            F.max("last_actual").alias("last_actual"),
            avg("yhat").alias("forecast_avg"),
        )
        .withColumn("change_pct", percent_change("last_actual", "forecast_avg"))
    )


def compare_forecasts(
    series: DataFrame, keys: Sequence[str], threshold: float = 2.0
) -> DataFrame:
    """Compare each series' outlook with and without the exchange rate, flagging differences above `threshold` pesos.

    Each point is exploded into both variants, so the prices are read once and both models are fitted in the same job.
    """
    variants = (
        series.withColumn("use_rate", explode(lit([False, True])))
        .filter("NOT use_rate OR rate IS NOT NULL")
        .withColumn("rate", expr("if(use_rate, rate, 0)"))
    )
    outlooks = outlook(
        forecast(variants, [*keys, "use_rate"], use_rate=True, include_history=False),
        [*keys, "use_rate"],
    )

    def get_metric(use_rate: bool, column: str) -> Column:
        return F.max(when(col("use_rate") == use_rate, col(column)))

    difference = F.abs(
        get_metric(True, "forecast_avg") - get_metric(False, "forecast_avg")
    )
    return (
        outlooks.groupBy(*keys)
        .agg(
            get_metric(False, "last_actual").alias("last_actual"),
            get_metric(False, "horizon_start").alias("base_start"),
            get_metric(True, "horizon_start").alias("rate_start"),
            get_metric(False, "forecast_avg").alias("base_avg"),
            get_metric(True, "forecast_avg").alias("rate_avg"),
            get_metric(False, "change_pct").alias("base_change_pct"),
            percent_change(
                get_metric(False, "last_actual"), get_metric(True, "forecast_avg")
            ).alias("rate_change_pct"),
            difference.alias("abs_difference"),
            (difference > threshold).alias("meaningful"),
        )
        .filter("rate_start IS NOT NULL")
    )


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    test_size: int = 12,
    min_points: int = MIN_POINTS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Hold out and predict the last `test_size` points of each series, alongside a naive last-value baseline.

    At least twelve points are reserved for training, so short series may have fewer test points. A series with no test
    points produces a single row with a null `step`.
    """
    n_train = greatest(size("points") - test_size, lit(MIN_POINTS))
    split = _collect_points(
        _with_null_rate(series), keys, max(min_points, MIN_POINTS)
    ).select(
        *keys,
        F.slice("points", 1, n_train).alias("training"),
        F.slice("points", n_train + 1, test_size).alias("testing"),
    )
    models = split.select(
        *keys,
        size("training").cast("long").alias("n_train"),
        element_at("training", -1)["y"].alias("naive_yhat"),
        fit(col("training"), settings).alias("model"),
        "testing",
    )
    test_points = models.select("*", posexplode_outer("testing")).selectExpr(
        "*", "col.*", "pos + 1 AS step"
    )
    return predict(test_points).select(
        *keys,
        "ds",
        "step",
        "n_train",
        "y",
        "naive_yhat",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )


def accuracy_by_step(backtest_results: DataFrame) -> DataFrame:
    """Compute model and baseline MAPE, model win rate and prediction interval coverage for each `backtest` step.

    The row with a null step counts the series too short to test. Adding the count for step 1 gives the total.
    """
    abs_pct_error, naive_abs_pct_error = (
        F.abs(percent_change("y", column)) for column in ("yhat", "naive_yhat")
    )
    return backtest_results.groupBy("step").agg(
        count("*").alias("n_series"),
        avg(abs_pct_error).alias("error_pct"),
        avg(naive_abs_pct_error).alias("naive_error_pct"),
        avg((abs_pct_error < naive_abs_pct_error).cast("int")).alias("win_share"),
        avg(expr("int(y BETWEEN yhat_lower AND yhat_upper)")).alias("covered_share"),
    )
