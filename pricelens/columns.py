"""Column names and keys shared across the library."""

RATE = "current_usd_php_rate"
FOOD_INDEX = "regional_food_cpi"
RATIO = "price_to_cpi_ratio"

# Measures used in the analyses, and the subset that depends on a lookup and may therefore be null.
MEASURES = ("price_php", "price_usd", RATE, FOOD_INDEX, RATIO)
LOOKUP_MEASURES = (RATE, FOOD_INDEX, RATIO)

MARKET_KEY = ("region_name", "market_name")
PRODUCT_KEY = ("commodity_name", "unit", "price_type")

# Product and date: the grain for like-for-like comparisons between locations.
ITEM_KEY = (*PRODUCT_KEY, "price_date")

# Keys for a product's time series in one market, and for a single observation in that series.
MARKET_SERIES_KEY = (*MARKET_KEY, *PRODUCT_KEY)
OBSERVATION_KEY = ("price_date", *MARKET_SERIES_KEY)

# Sort key that orders price reports from earliest to latest delivery.
DELIVERY_ORDER = ("landed_at", "source_file", "line_no")
