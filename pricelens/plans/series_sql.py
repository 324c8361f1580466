"""DuckDB reference SQL for the time series and correlation queries, run against the archive tables."""

from pricelens.plans.models_sql import ANALYSED_ENRICHED_PRICES, ANALYSED_PRICES

_MARKET_SERIES_KEYS = "region_name, market_name, commodity_name, unit, price_type"

RATE_AND_PRICE = f"""
SELECT price_date AS ds, any_value(current_usd_php_rate) AS rate, avg(price_php) AS avg_price_php, count(*) AS n_obs
FROM ({ANALYSED_ENRICHED_PRICES}) WHERE current_usd_php_rate IS NOT NULL GROUP BY price_date
"""

RATE_DEPRECIATION = f"""
SELECT count(*) AS n_points, min(ds) AS first_date, max(ds) AS last_date,
    first(rate ORDER BY ds) AS first_rate, last(rate ORDER BY ds) AS last_rate, min(rate) AS min_rate,
    max(rate) AS max_rate, (last_rate / nullif(first_rate, 0) - 1) * 100 AS depreciation_pct
FROM ({RATE_AND_PRICE})
"""

COMMODITY_SERIES = f"""
SELECT commodity_name, price_date AS ds, avg(price_php) AS y, any_value(current_usd_php_rate) AS rate, count(*) AS n_obs
FROM ({ANALYSED_ENRICHED_PRICES}) WHERE commodity_name IS NOT NULL GROUP BY commodity_name, price_date
"""

ISLAND_SERIES = f"""
SELECT commodity_name, island_group, price_date AS ds, avg(price_php) AS y,
    count(*) OVER (PARTITION BY commodity_name, island_group) AS n_points
FROM ({ANALYSED_PRICES}) WHERE commodity_name IS NOT NULL GROUP BY commodity_name, island_group, price_date
QUALIFY n_points >= 12
"""

MARKET_SERIES = f"""
SELECT {_MARKET_SERIES_KEYS}, price_date AS ds, avg(price_php) AS y, any_value(current_usd_php_rate) AS rate
FROM ({ANALYSED_ENRICHED_PRICES}) WHERE list_count([{_MARKET_SERIES_KEYS}]) = 5 GROUP BY {_MARKET_SERIES_KEYS}, price_date
QUALIFY count(*) OVER (PARTITION BY {_MARKET_SERIES_KEYS}) >= 12
"""

SERIES_SUMMARY = f"""
SELECT {_MARKET_SERIES_KEYS}, count(*) AS n_points, min(ds) AS first_date, max(ds) AS last_date, min(y) AS min_y, max(y) AS max_y,
    last(y ORDER BY ds) AS last_y, (last_y / first(y ORDER BY ds) - 1) * 100 AS change_pct,
    (date_diff('month', first_date, last_date) + 1 - count(DISTINCT date_trunc('month', ds)))::INT AS missing_months,
    greatest(max(date_diff('month', ds, following)) - 1, 0)::INT AS longest_gap
FROM (SELECT *, lead(ds) OVER (PARTITION BY {_MARKET_SERIES_KEYS} ORDER BY ds) AS following FROM ({MARKET_SERIES}))
GROUP BY {_MARKET_SERIES_KEYS}
"""

LATEST_POINTS = f"""
SELECT commodity_name, rank() OVER (PARTITION BY commodity_name ORDER BY ds DESC)::INT AS recency, ds, y, rate
FROM ({COMMODITY_SERIES}) QUALIFY recency <= 6
"""

FUTURE_FRAME = f"""
WITH series AS ({COMMODITY_SERIES})
SELECT commodity_name, ds, false AS is_future, 0 AS step FROM series
UNION ALL
SELECT commodity_name, (date_trunc('month', last_date) + to_months(step))::DATE, true, step
FROM (SELECT commodity_name, max(ds) AS last_date, unnest(range(1, 13))::INT AS step FROM series GROUP BY 1)
"""

# Price and exchange rate pairs at lags 0 to 6. Placeholders: {0} is the series query, {1} its key columns.
_LAG_PAIRS = """
WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY {1} ORDER BY ds) AS position FROM ({0}) WHERE rate IS NOT NULL
)
SELECT {1}, (later.position - earlier.position)::INT AS lag_steps, later.ds, later.y,
    earlier.ds AS rate_date, earlier.rate AS lagged_rate
FROM points AS later JOIN points AS earlier USING ({1})
WHERE later.position - earlier.position BETWEEN 0 AND 6
"""

_RATE_MOVES = "max(lagged_rate) - min(lagged_rate) > 1e-9"
_PRICE_MOVES = "max(y) - min(y) > 1e-9"
_PEARSON_R = f"if(count(y) >= 3 AND {_RATE_MOVES} AND {_PRICE_MOVES}, greatest(least(corr(y, lagged_rate), 1), -1), NULL)"

# Computes the p-value from n_pairs and r, evaluating Student's t as a sum of cosine powers with gamma-function weights.
_SIGNIFICANCE_TEST = """
SELECT *, CASE WHEN abs(r) = 1 THEN 0 WHEN r IS NOT NULL THEN greatest(0,
    1 - if(n_pairs % 2 = 1, 2 / pi() * asin(abs(r)), 0) - abs(r) / sqrt(pi()) * coalesce(list_sum(list_transform(
        range(n_pairs % 2, n_pairs - 3, 2),
        lambda k: exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(1 - r * r, k / 2))), 0)) END AS p_value,
    coalesce(p_value < 0.05, false) AS significant
FROM ({0})
"""

COMMODITY_LAG_PAIRS = _LAG_PAIRS.format(COMMODITY_SERIES, "commodity_name")

_NATIONAL_PAIRS = _LAG_PAIRS.format(
    f"SELECT 'all' AS scope, *, avg_price_php AS y FROM ({RATE_AND_PRICE})", "scope"
)

_NATIONAL_LAGS = _SIGNIFICANCE_TEST.format(f"""
SELECT lag_steps, count(y) AS n_pairs, {_PEARSON_R} AS r, min(lagged_rate) AS min_rate, max(lagged_rate) AS max_rate,
    if({_RATE_MOVES}, regr_slope(y, lagged_rate), NULL) AS slope,
    if({_RATE_MOVES}, regr_intercept(y, lagged_rate), NULL) AS intercept
FROM (SELECT range::INT AS lag_steps FROM range(7)) LEFT JOIN ({_NATIONAL_PAIRS}) USING (lag_steps)
GROUP BY lag_steps
""")

LAG_CORRELATION = (
    f"SELECT lag_steps, n_pairs, r, p_value, significant FROM ({_NATIONAL_LAGS})"
)

LAG_TREND_LINES = f"""
SELECT lag_steps, n_pairs, slope, intercept, r, p_value, min_rate, max_rate FROM ({_NATIONAL_LAGS}) WHERE lag_steps <= 3
"""

# Lag-1 pairs with each series' regression line and fit metrics. Placeholders: {0} is the pairs query, {1} its key columns.
_FITTED_VALUES = f"""
WITH pairs AS (FROM ({{0}}) WHERE lag_steps = 1),
lines AS (
    SELECT {{1}}, if({_RATE_MOVES}, if({_PRICE_MOVES}, regr_slope(y, lagged_rate), 0), NULL) AS slope,
        avg(y) - slope * avg(lagged_rate) AS intercept,
        if({_RATE_MOVES}, if({_PRICE_MOVES}, regr_r2(y, lagged_rate), 1), NULL) AS r2
    FROM pairs GROUP BY {{1}}
)
SELECT *, intercept + slope * lagged_rate AS predicted, avg(abs(y - predicted)) OVER (PARTITION BY {{1}}) AS mae
FROM pairs JOIN lines USING ({{1}})
"""

NATIONAL_FITTED_VALUES = f"""
SELECT ds, lagged_rate, y AS actual, predicted, slope, intercept, r2, mae
FROM ({_FITTED_VALUES.format(_NATIONAL_PAIRS, "scope")})
"""

_CATEGORY_TESTS = _SIGNIFICANCE_TEST.format(f"""
SELECT commodity_category, count(*) AS n_pairs, {_PEARSON_R} AS r
FROM (
    SELECT commodity_category, price_date, current_usd_php_rate AS lagged_rate, avg(price_php) AS y
    FROM ({ANALYSED_ENRICHED_PRICES}) WHERE lagged_rate IS NOT NULL AND commodity_category IS NOT NULL GROUP BY ALL
)
GROUP BY commodity_category HAVING count(*) >= 12
""")

CATEGORY_RATE_SENSITIVITY = f"""
SELECT commodity_category, n_pairs AS n_points, r, p_value, significant,
    row_number() OVER (ORDER BY r DESC NULLS LAST, commodity_category)::INT AS sensitivity_rank
FROM ({_CATEGORY_TESTS})
"""

_MARKET_PAIRS = _LAG_PAIRS.format(
    f"FROM ({MARKET_SERIES}) QUALIFY count(rate) OVER (PARTITION BY {_MARKET_SERIES_KEYS}) >= 12",
    _MARKET_SERIES_KEYS,
)

_MARKET_TESTS = _SIGNIFICANCE_TEST.format(
    f"SELECT {_MARKET_SERIES_KEYS}, lag_steps, count(*) AS n_pairs, {_PEARSON_R} AS r FROM ({_MARKET_PAIRS}) GROUP BY ALL"
)

MARKET_LAG_CORRELATIONS = f"""
SELECT *, r IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY {_MARKET_SERIES_KEYS} ORDER BY round(abs(r), 9) DESC NULLS LAST, lag_steps
) AS is_strongest
FROM ({_MARKET_TESTS})
"""

MARKET_REGRESSIONS = f"""
SELECT {_MARKET_SERIES_KEYS}, count(*) AS n_pairs, slope, intercept, r2, any_value(mae) AS mae
FROM ({_FITTED_VALUES.format(_MARKET_PAIRS, _MARKET_SERIES_KEYS)}) GROUP BY ALL
"""
