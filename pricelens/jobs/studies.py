"""Exchange-rate and inflation forecast studies. Each reads the CSV export and overwrites its report tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, max_by

from pricelens.columns import LOOKUP_MEASURES, MEASURES, RATE
from pricelens.functions.numbers import percent_change
from pricelens.operators import (
    comparison,
    correlation,
    gaps,
    profiling,
    regression,
    series,
)
from pricelens.operators.enrichment import filter_for_analysis
from pricelens.operators.forecasting import RICE, forecast
from pricelens.operators.frames import union_by_name
from pricelens.operators.totals import compute_price_totals
from pricelens.sources.export import EXPORTED_RATE, read_export
from pricelens.storage.scratch import materialize, materialize_all, scratch_scope
from pricelens.storage.tables import COMPACT_CODEC, Store, TableSource

ISLAND_INTERVAL_WIDTH = 0.9

_ANALYSED_COLUMNS = (
    "price_date",
    "price_year",
    "region_name",
    "island_group",
    "market_name",
    "commodity_name",
    "commodity_category",
    *MEASURES,
)
# Grouping sets covering every group-by and distinct count in the exchange-rate study.
_RATE_STUDY_GROUPINGS = (
    ("price_date", "commodity_category", "island_group"),
    ("region_name",),
    ("commodity_name",),
    ("market_name",),
)
_FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def _run_study(
    spark: SparkSession,
    export_dir: str,
    report_dir: str,
    results: Callable[[DataFrame], Mapping[str, TableSource]],
) -> dict[str, DataFrame]:
    """Apply `results` to the export's analysis period, then write and return the tables. The CSV is parsed once."""
    exported = read_export(spark, export_dir).withColumnRenamed(EXPORTED_RATE, RATE)
    report = Store(spark, report_dir)
    with scratch_scope(spark):
        prices = materialize(
            filter_for_analysis(exported).select(*_ANALYSED_COLUMNS),
            compression=COMPACT_CODEC,
        )
        report.replace(results(prices))
    return report.read_all()


def run_exchange_rate_study(
    spark: SparkSession,
    export_dir: str,
    report_dir: str,
    islands: Sequence[str] = comparison.ISLAND_GROUPS,
) -> DataFrame:
    """Profile prices, compare regions and categories, test exchange-rate correlation, and return a one-row summary."""
    return _build_summary(
        _run_study(
            spark,
            export_dir,
            report_dir,
            partial(_exchange_rate_results, islands=islands),
        )
    )


def _exchange_rate_results(
    prices: DataFrame, islands: Sequence[str]
) -> dict[str, TableSource]:
    """Build the result tables from totals aggregated in a single pass. Only the quartiles need row-level prices."""
    totals = materialize(
        compute_price_totals(prices, _RATE_STUDY_GROUPINGS, nulls_of=LOOKUP_MEASURES)
    )
    national, trend = materialize_all(
        series.price_series(totals), comparison.category_trend(totals)
    )
    return {
        "dataset_profile": partial(profiling.profile, totals),
        "null_profile": partial(profiling.null_profile, totals, LOOKUP_MEASURES),
        "describe_measures": partial(profiling.describe, prices, MEASURES),
        "region_price_ranking": partial(comparison.region_ranking, totals),
        "region_price_extremes": partial(comparison.region_extremes, totals),
        "category_island_pivot": partial(
            comparison.category_by_island, totals, islands
        ),
        "category_rate_sensitivity": partial(correlation.rate_sensitivity, totals),
        "category_trend": trend,
        "category_growth": partial(comparison.category_growth, trend),
        "rate_price_series": partial(series.rate_and_price, national),
        "rate_depreciation": partial(series.depreciation, national),
        "lag_correlation": partial(correlation.lag_correlation, national),
        "lag_trend_lines": partial(correlation.lag_trend_lines, national),
        "lagged_regression": partial(regression.fitted_values, national),
    }


def _build_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a one-row summary by unioning the result tables and aggregating each metric from its own column."""
    unioned = union_by_name(
        [
            tables["dataset_profile"].select("n_rows"),
            tables["region_price_extremes"].select("price_spread"),
            tables["rate_depreciation"].select("depreciation_pct"),
            tables["lag_correlation"].selectExpr(
                "if(lag_steps = 0, r, NULL) AS same_month_r", "significant"
            ),
            tables["lagged_regression"].select("slope", "r2", "mae"),
            tables["category_rate_sensitivity"]
            .filter("sensitivity_rank = 1")
            .select("commodity_category"),
        ]
    )
    return unioned.agg(
        *(
            F.max(name).alias(name)
            for name in ("n_rows", "price_spread", "depreciation_pct", "same_month_r")
        ),
        count_if("significant").cast("int").alias("significant_lags"),
        *(F.max(name).alias(name) for name in ("slope", "r2", "mae")),
        F.max("commodity_category").alias("most_sensitive_category"),
    )


def national_forecast(
    commodities: DataFrame, commodity: str = RICE, use_rate: bool = False
) -> DataFrame:
    """Return one commodity's national history and forecast, optionally using the exchange rate as a regressor."""
    commodity_series = commodities.filter(col("commodity_name") == commodity)
    rate_columns = ("rate", "rate_effect") if use_rate else ()
    predicted = forecast(commodity_series, ["commodity_name"], use_rate=use_rate)
    return predicted.select("ds", "is_future", "y", *rate_columns, *_FORECAST_COLUMNS)


def commodity_components(commodities: DataFrame) -> DataFrame:
    """Return each commodity's national history and forecast, decomposed into trend and yearly seasonality."""
    predicted = forecast(commodities, ["commodity_name"])
    return predicted.select(
        "commodity_name", "ds", "is_future", "y", "trend", "yearly", "yhat"
    )


def island_forecasts(prices: DataFrame, commodity: str = RICE) -> DataFrame:
    """Forecast one commodity's price for the next twelve months in each island group."""
    by_island = series.price_series(
        prices.filter(col("commodity_name") == commodity), ["island_group"]
    )
    predicted = forecast(
        by_island, ["island_group"], width=ISLAND_INTERVAL_WIDTH, include_history=False
    )
    return predicted.select(
        "island_group", "ds", "n_points", "last_actual", *_FORECAST_COLUMNS
    )


def run_inflation_forecast_study(
    spark: SparkSession, export_dir: str, report_dir: str, staple: str = RICE
) -> DataFrame:
    """Compute the gap to the official index, the staple's forecasts and the key findings, and return the outlook."""
    return _build_staple_outlook(
        _run_study(
            spark,
            export_dir,
            report_dir,
            partial(_build_forecast_results, staple=staple),
        )
    )


def _build_forecast_results(prices: DataFrame, staple: str) -> dict[str, TableSource]:
    with_gap = gaps.add_inflation_gap(prices)
    trend, commodities = materialize_all(
        gaps.compute_gap_trend(with_gap),
        series.price_series(prices, ["commodity_name"]),
    )
    return {
        "rice_forecast": partial(national_forecast, commodities, staple),
        "rice_forecast_with_rate": partial(
            national_forecast, commodities, staple, use_rate=True
        ),
        "forecast_components": partial(commodity_components, commodities),
        "island_forecasts": partial(island_forecasts, prices, staple),
        "key_findings": partial(comparison.key_findings, prices),
        "region_gap": partial(gaps.region_gap, with_gap),
        "top_bottom_gaps": partial(gaps.top_and_bottom, trend),
        "divergent_region_trend": partial(gaps.most_divergent_trend, trend),
        "gap_year_pivot": partial(gaps.gap_by_year, trend),
    }


def _build_staple_outlook(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise each stored forecast in one row. Both national forecasts use the latest national price as baseline."""
    scopes = {
        "rice_forecast": "national",
        "rice_forecast_with_rate": "national_with_rate",
    }
    national = (
        tables[name].withColumn("scope", lit(scope)) for name, scope in scopes.items()
    )
    islands = (
        tables["island_forecasts"]
        .withColumnRenamed("island_group", "scope")
        .withColumn("is_future", lit(True))
    )
    latest_national = (
        tables["rice_forecast"].filter("NOT is_future").agg(max_by("y", "ds")).scalar()
    )
    return (
        union_by_name([*national, islands])
        .groupBy("scope")
        .agg(
            coalesce(F.max("n_points"), count("y")).alias("n_points"),
            expr("min(ds) FILTER (WHERE is_future)").alias("horizon_start"),
            F.max("last_actual").alias("last_actual"),
            expr("avg(yhat) FILTER (WHERE is_future)").alias("forecast_avg"),
        )
        .withColumn("last_actual", coalesce("last_actual", latest_national))
        .withColumn("change_pct", percent_change("last_actual", "forecast_avg"))
    )
