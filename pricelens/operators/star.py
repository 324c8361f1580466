"""Gold-layer star schema: a price fact table with region, commodity, market and month dimensions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    isnotnull,
    lit,
    sequence,
    unhex,
    when,
)

from pricelens.columns import FOOD_INDEX, RATE
from pricelens.functions.dates import month_name, quarter_label
from pricelens.functions.keys import surrogate_key
from pricelens.operators.dedupe import latest_per_key
from pricelens.operators.enrichment import ENRICHED_COLUMNS, attach_index, attach_rate
from pricelens.operators.frames import union_by_name
from pricelens.operators.regions import RegionRules, add_island_group
from pricelens.parallel import run_concurrently
from pricelens.storage.scratch import lookup_side, materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension derived from prices: its table, surrogate key, natural key (`identity`) and source columns."""

    table: str
    key: str
    identity: tuple[str, ...]
    attributes: tuple[str, ...]

    def key_column(self) -> Column:
        return surrogate_key(*self.identity).alias(self.key)

    def is_identified(self) -> Column:
        """Check that all natural key columns are non-null. A key containing a null matches no dimension member."""
        return reduce(and_, map(isnotnull, self.identity))


REGION = Dimension("dim_region", "region_key", ("region_name",), ("region_name",))
COMMODITY = Dimension(
    "dim_commodity",
    "commodity_key",
    ("commodity_name", "unit"),
    ("commodity_name", "commodity_category", "unit"),
)
MARKET = Dimension(
    "dim_market",
    "market_key",
    ("market_name", "region_name"),
    ("market_name", "region_name", "province_name", "latitude", "longitude"),
)
DATE = Dimension(
    "dim_date", "date_key", ("price_year", "price_month"), ("price_year", "price_month")
)

DIMENSIONS = (REGION, COMMODITY, MARKET, DATE)
FACT_TABLE = "fact_prices"

# These dimensions have non-key attributes, so one key can have several variants (distinct attribute combinations).
DIMENSIONS_WITH_VARIANTS = (COMMODITY, MARKET)


def build_conformed_regions(
    prices: DataFrame, index: DataFrame, national: str
) -> DataFrame:
    """Return the distinct regions across prices and the index, excluding the index's national aggregate."""
    index_regions = index.select("region_name").filter(col("region_name") != national)
    return prices.select("region_name").dropna().union(index_regions).distinct()


def dim_region(prices: DataFrame, index: DataFrame, rules: RegionRules) -> DataFrame:
    """Build the region dimension: one row per region with its island group."""
    regions = build_conformed_regions(prices, index, rules.national).select(
        REGION.key_column(), "region_name"
    )
    return add_island_group(regions, "region_name", rules.islands, rules.default_island)


def dim_commodity(prices: DataFrame, latest_only: bool = False) -> DataFrame:
    """Build the commodity dimension, keyed by name and unit: one row per reported category, or only the latest."""
    return _build_dimension_members(prices, COMMODITY, latest_only)


def dim_market(prices: DataFrame, latest_only: bool = False) -> DataFrame:
    """Build the market dimension, keyed by name and region: one row per province and location, or only the latest."""
    return _build_dimension_members(prices, MARKET, latest_only)


def _build_dimension_members(
    prices: DataFrame, dimension: Dimension, latest_only: bool
) -> DataFrame:
    valid_prices = prices.dropna(subset=dimension.identity[:1])
    if not latest_only:
        return (
            valid_prices.select(*dimension.attributes)
            .distinct()
            .select(dimension.key_column(), "*")
        )
    order_cols = ("price_date", "source_file", "line_no")
    candidates = _get_latest_candidates(
        valid_prices.select(*dimension.attributes, *order_cols), dimension
    )
    latest = latest_per_key(candidates, dimension.identity, order_cols)
    # Different natural keys can collide on the same surrogate key, e.g. ('a-b', 'c') and ('a', 'b-c').
    return latest_per_key(
        latest.select(dimension.key_column(), "*"), [dimension.key], order_cols
    ).drop(*order_cols)


def _get_latest_candidates(prices: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per single-variant key and, for the other keys, the prices on each variant's latest date.

    Selecting the latest row requires a sort, and this pre-filter removes nearly all prices from its input.
    """
    variants = prices.groupBy(*dimension.attributes).agg(
        F.max("price_date").alias("price_date")
    )
    n_variants = count("*").over(Window.partitionBy(surrogate_key(*dimension.identity)))
    with_counts = materialize(variants.withColumn("n_variants", n_variants))
    join_keys = (*dimension.identity, "price_date")
    conflicts = lookup_side(
        with_counts.filter("n_variants > 1").select(
            *(col(c).alias(f"_{c}") for c in join_keys)
        )
    )
    latest_prices = prices.join(
        conflicts, [col(c).eqNullSafe(col(f"_{c}")) for c in join_keys], "left_semi"
    )
    return union_by_name(
        [latest_prices, with_counts.filter("n_variants = 1").drop("n_variants")]
    )


def dim_date(prices: DataFrame) -> DataFrame:
    """Build the date dimension: one row per month in which a price was observed."""
    months = _build_dimension_members(prices, DATE, latest_only=False).toDF(
        DATE.key, "year", "month"
    )
    return months.withColumns(
        {"month_name": month_name("month"), "quarter": quarter_label("month")}
    )


def dimensions(
    prices: DataFrame, index: DataFrame, rules: RegionRules, latest_only: bool = False
) -> dict[str, DataFrame]:
    """Build all four dimensions, keyed by table name."""
    return {
        REGION.table: dim_region(prices, index, rules),
        COMMODITY.table: dim_commodity(prices, latest_only),
        MARKET.table: dim_market(prices, latest_only),
        DATE.table: dim_date(prices),
    }


def get_distinct_members(
    prices: DataFrame, of: Sequence[Dimension] = DIMENSIONS, **aggregates: Column
) -> DataFrame:
    """Compute the member variants of several dimensions in one pass, with `table_name`, `n_prices` and `aggregates`.

    Columns of the other dimensions are null in each row, so the result can be passed to `dimensions` as `prices`.
    """
    columns = list(dict.fromkeys(name for dim in of for name in dim.attributes))
    grouping_ids = {
        dim.table: int("".join("01"[name not in dim.attributes] for name in columns), 2)
        for dim in of
    }
    table_name = coalesce(
        *(
            when(grouping_id() == bitmask, table)
            for table, bitmask in grouping_ids.items()
        )
    )
    agg_exprs = {"table_name": table_name, "n_prices": count("*")} | aggregates
    grouped = prices.groupingSets([list(dim.attributes) for dim in of], *columns)
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def attach_dimension_keys(prices: DataFrame) -> DataFrame:
    """Add the four surrogate keys. Each is a hash of existing price columns, so no dimension join is needed."""
    return prices.withColumns(
        {dim.key: when(dim.is_identified(), dim.key_column()) for dim in DIMENSIONS}
    )


def build_price_facts(
    prices: DataFrame, basket: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build one fact row per price and matching monthly rate, assuming unique dimension keys."""
    facts = attach_dimension_keys(attach_index(attach_rate(prices, rates), basket))
    return facts.select(
        "source_file", "line_no", *(dim.key for dim in DIMENSIONS), *ENRICHED_COLUMNS
    )


def count_variants(dims: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build a lookup of variant counts for the multi-variant members of each dimension that can have them.

    Clean dimensions have few such members, so joining the lookups avoids shuffling the facts regardless of
    dimension size.
    """

    def build_lookup(dimension: Dimension) -> DataFrame:
        variants = (
            dims[dimension.table]
            .groupBy(*dimension.identity)
            .agg(count("*").alias(dimension.table))
        )
        return lookup_side(variants.filter(f"{dimension.table} > 1"))

    return run_concurrently(
        dims[MARKET.table].sparkSession,
        {dim.table: partial(build_lookup, dim) for dim in DIMENSIONS_WITH_VARIANTS},
    )


def add_join_fanout(facts: DataFrame, variants: Mapping[str, DataFrame]) -> DataFrame:
    """Add `copies`, the number of dimension row combinations each fact matches, using the `count_variants` lookups."""
    for dimension in DIMENSIONS_WITH_VARIANTS:
        facts = facts.join(variants[dimension.table], list(dimension.identity), "left")
    return facts.withColumn(
        "copies", reduce(mul, (coalesce(table, lit(1)) for table in variants))
    ).drop(*variants)


def repeat_per_variant(
    facts: DataFrame, variants: Mapping[str, DataFrame]
) -> DataFrame:
    """Replicate each fact row to match the fan-out of joining the dimensions."""
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        add_join_fanout(facts, variants)
        .withColumn("_copy", copy_index)
        .select(facts.columns)
    )


def find_key_conflicts(prices: DataFrame) -> DataFrame:
    """Find the dimension keys with multiple variants, and count the price rows each would fan out in a join."""

    def select_by_dim(expr_fn: Callable[[Dimension], Column]) -> Column:
        return coalesce(
            *(
                when(col("table_name") == dim.table, expr_fn(dim))
                for dim in DIMENSIONS_WITH_VARIANTS
            )
        )

    matched_count = when(
        select_by_dim(Dimension.is_identified), col("n_prices")
    ).otherwise(0)
    return (
        get_distinct_members(prices, DIMENSIONS_WITH_VARIANTS)
        .filter(select_by_dim(lambda dimension: isnotnull(dimension.identity[0])))
        .groupBy("table_name", select_by_dim(Dimension.key_column).alias("dim_key"))
        .agg(count("*").alias("n_variants"), F.sum(matched_count).alias("price_rows"))
        .filter("n_variants > 1")
    )


def build_quarterly_report(star: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the star schema into row, market and commodity counts and mean price per island group and quarter.

    Distinct counts shuffle the keys, so the hex strings are converted to binary to halve their size.
    """
    return (
        star[FACT_TABLE]
        .select(*(dim.key for dim in DIMENSIONS), "price_php")
        .join(star[REGION.table].select(REGION.key, "island_group"), REGION.key)
        .join(star[DATE.table].select(DATE.key, "year", "quarter"), DATE.key)
        .groupBy("island_group", "year", "quarter")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(unhex(MARKET.key)).alias("n_markets"),
            count_distinct(unhex(COMMODITY.key)).alias("n_commodities"),
            avg("price_php").alias("avg_price_php"),
        )
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute monthly row counts and price totals for reconciling two builds of the fact table."""
    return facts.groupBy("price_year", "price_month").agg(
        count("*").alias("fact_rows"),
        count(RATE).alias("rows_with_rate"),
        count(FOOD_INDEX).alias("rows_with_cpi"),
        F.sum("price_php").alias("total_price_php"),
    )
