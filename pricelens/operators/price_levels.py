"""Estimate like-for-like market price levels with a distributed two-way fixed-effects regression on log prices.

Eliminating the item effects leaves a sparse linear system for the market effects. The solver is matrix-free: each
matrix-vector product takes two joins and two aggregations over the links, and conjugate gradient needs only a few
iterations. A link is a market-product pair with one cell per date, so its size is bounded by the number of dates.
Every vector is a DataFrame; each iteration returns only two dot products and the residual error to the driver.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from pricelens.columns import (
    PRODUCT_KEY,
    ITEM_KEY,
    MARKET_KEY,
    MARKET_SERIES_KEY,
    OBSERVATION_KEY,
)
from pricelens.operators.frames import (
    aggregate_non_null_keys,
    union_by_name,
    group_by_with_hash,
)
from pricelens.operators.placement import repartition_by_keys, estimate_partition_count
from pricelens.parallel import run_concurrently
from pricelens.storage.scratch import (
    IterationScratch,
    fits_broadcast,
    keeps_only_result,
    materialize,
    measure,
    weigh,
)

log = logging.getLogger(__name__)

PRICES_PER_KEY = 1_000_000

_VECTOR_ENTRY_BYTES = 24
# Each iteration sends a new broadcast through the driver, so this many must fit within the broadcast limit combined.
_BUDGETED_ITERATIONS = 64
_FLOAT_ERROR_PER_PRICE = 1e-14

# Joins a vector to the market-product links. The vector's `weight` column holds each entry's price count.
_LinkJoin = Callable[[DataFrame], DataFrame]


@keeps_only_result
def market_price_levels(prices: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Estimate each market's price level, where 100 is the geometric mean over all prices in its connected component.

    The fit converges when every market's summed log-price residual is within `tolerance` plus floating-point error.
    Even a market connected by a single price then has a relative error of about `tolerance`, and a chain of a thousand
    such markets about 0.1%. There is no iteration limit; the fit fails only if an iteration makes no progress.
    """
    series = materialize(_build_log_price_series(prices))
    surrogate_key = monotonically_increasing_id()
    market_counts = series.groupBy(*MARKET_KEY).agg(F.sum("n_obs").alias("n_obs"))
    dimension_jobs = {
        "markets": partial(weigh, market_counts.withColumn("market", surrogate_key)),
        "goods": partial(
            weigh, _aggregate_shared_goods(series).withColumn("good", surrogate_key)
        ),
    }
    markets, goods = run_concurrently(prices.sparkSession, dimension_jobs).values()
    links = materialize(_links(series, markets.as_join_side(), goods.as_join_side()))
    n_items, n_prices = goods.table.selectExpr(
        "zeroifnull(sum(size(dates)))", "zeroifnull(sum(good_weight))"
    ).first()
    link_structure = links.drop("n", "excess")
    with (
        _prepare_link_join(
            link_structure, "market", markets.rows, n_prices
        ) as by_markets,
        _prepare_link_join(link_structure, "good", n_items, n_prices) as by_goods,
    ):
        effects = _solve_market_effects(
            links, partial(_add_matrix_vector_product, by_markets, by_goods), tolerance
        )
    price_level = 100 * exp(zeroifnull("effect"))
    return markets.table.join(effects, "market", "left").select(
        *MARKET_KEY, "n_obs", price_level.alias("price_level")
    )


def _build_log_price_series(prices: DataFrame) -> DataFrame:
    """Build one row per market and product, with the price count and sum of log prices for each date."""
    agg_exprs = (F.count("*").alias("n"), F.sum(F.log("price_php")).alias("log_sum"))
    cells = aggregate_non_null_keys(
        repartition_by_keys(prices, MARKET_SERIES_KEY), OBSERVATION_KEY, *agg_exprs
    )
    cell_array = collect_list(struct("price_date", "n", "log_sum")).alias("cells")
    return (
        group_by_with_hash(cells, MARKET_SERIES_KEY)
        .agg(F.sum("n").alias("n_obs"), cell_array)
        .drop("_hash")
    )


def _aggregate_shared_goods(series: DataFrame) -> DataFrame:
    """Return the `dates` each product was sold in multiple markets, their mean log prices and the total price count."""
    return (
        series.select(*PRODUCT_KEY, inline("cells"))
        .groupBy(*ITEM_KEY)
        .agg(
            expr("sum(log_sum) / sum(n) AS log_mean"),
            F.sum("n").alias("n"),
            F.count("*").alias("n_sellers"),
        )
        .filter("n_sellers > 1")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("n").alias("good_weight"),
            expr("sort_array(collect_list(struct(price_date, log_mean))) AS items"),
        )
        .selectExpr(
            *PRODUCT_KEY,
            "good_weight",
            "items.price_date AS dates",
            "items.log_mean AS log_means",
        )
    )


def _links(series: DataFrame, markets: DataFrame, goods: DataFrame) -> DataFrame:
    """Map series to surrogate keys, keeping cells on shared dates. A cell's `slot` indexes its product's `dates`."""
    indexed_cells = "transform(cells, c -> struct(int(array_position(dates, c.price_date)) - 1 AS slot, c.n, c.log_sum))"
    return (
        series.drop("n_obs")
        .join(markets, list(MARKET_KEY))
        .join(goods, list(PRODUCT_KEY))
        .filter("arrays_overlap(dates, cells.price_date)")
        .withColumn(
            "shared", expr(f"sort_array(filter({indexed_cells}, c -> c.slot >= 0))")
        )
        .selectExpr(
            *("market", "good", "n_obs AS market_weight", "good_weight"),
            "transform(shared, c -> struct(c.slot, c.n)) AS cells",
            "aggregate(shared, 0L, (total, c) -> total + c.n) AS n",
            "aggregate(shared, 0D, (total, c) -> total + (c.log_sum - c.n * log_means[c.slot])) AS excess",
        )
    )


@contextmanager
def _prepare_link_join(
    links: DataFrame, key: str, entries: int, n_prices: int = 0
) -> Iterator[_LinkJoin]:
    """Yield a function that joins a vector to `links` without shuffling the links on each iteration.

    The vector is broadcast if it fits. Otherwise the links are partitioned and persisted once for a sort-merge join,
    with hot keys salted and their vector entries replicated for each salt value.
    """
    if fits_broadcast(
        links.sparkSession, entries * _VECTOR_ENTRY_BYTES * _BUDGETED_ITERATIONS
    ):
        yield lambda vector: links.join(broadcast(vector), key)
        return
    salt = pmod(xxhash64(*links.columns), ceil(col(f"{key}_weight") / PRICES_PER_KEY))
    salted = links.withColumn("part", salt).drop(f"{key}_weight")
    partitioned = salted.repartition(
        estimate_partition_count(links.sparkSession, n_prices), key, "part"
    ).sortWithinPartitions(key, "part")
    salt_values = explode(sequence(lit(0), ceil(col("weight") / PRICES_PER_KEY) - 1))
    try:
        # Materialize now: Spark only uses a persisted DataFrame's partitioning once it has been computed.
        partitioned.persist(StorageLevel.DISK_ONLY).count()
        yield lambda vector: partitioned.join(
            vector.withColumn("part", salt_values).hint("merge"), [key, "part"]
        )
    finally:
        partitioned.unpersist()


def _solve_market_effects(
    links: DataFrame, add_matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve for each market's `effect` using single-reduction conjugate gradient (Chronopoulos and Gear, 1989).

    Dividing each market's residual by its price count is the preconditioner. It also gives every update a zero mean
    over the prices in each connected component of markets, so the components never need to be computed.
    """
    state = (
        links.groupBy("market")
        .agg(
            F.max("market_weight").alias("weight"),
            F.sum("n").alias("n_linked"),
            F.sum("excess").alias("residual"),
        )
        .withColumns(dict.fromkeys(("effect", "direction", "response"), lit(0.0)))
    )
    scratch = IterationScratch(links.sparkSession)
    previous_norm = alpha = None
    for iteration in count():
        with scratch.next_pass():
            state, metrics = measure(
                add_matvec(state.withColumn("guess", expr("residual / weight"))),
                error=zeroifnull(
                    F.max(F.abs("residual") - col("weight") * _FLOAT_ERROR_PER_PRICE)
                ),
                norm=expr("sum(guess * residual)"),
                curvature=expr("sum(guess * pull)"),
            )
        log.info(
            "price levels after %d passes: error %.3g", iteration, metrics["error"]
        )
        if metrics["error"] <= tolerance:
            return state.select("market", "effect")
        beta = metrics["norm"] / previous_norm if iteration else 0.0
        curvature = metrics["curvature"] - (
            beta * metrics["norm"] / alpha if iteration else 0.0
        )
        if not curvature > metrics["norm"] * _FLOAT_ERROR_PER_PRICE:
            raise ArithmeticError(
                f"market price levels stalled at an error of {metrics['error']:.3g}"
            )
        alpha = metrics["norm"] / curvature
        previous_norm = metrics["norm"]
        direction = col("guess") + beta * col("direction")
        response = col("pull") + beta * col("response")
        state = state.select(
            *("market", "weight", "n_linked"),
            (col("residual") - alpha * response).alias("residual"),
            (col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            response.alias("response"),
        )


def _add_matrix_vector_product(
    by_markets: _LinkJoin, by_goods: _LinkJoin, state: DataFrame
) -> DataFrame:
    """Add the matrix-vector product `pull`: `guess` minus the item's mean `guess`, summed over each market's prices."""
    item_means = (
        by_markets(state.select("market", "weight", "guess"))
        .select("good", "good_weight", "guess", inline("cells"))
        .groupBy("good", "slot")
        .agg(
            F.max("good_weight").alias("weight"),
            expr("sum(n * guess) / sum(n) AS mean"),
        )
        .groupBy("good")
        .agg(
            F.max("weight").alias("weight"),
            expr("sort_array(collect_list(struct(slot, mean))).mean AS means"),
        )
    )
    market_terms = state.withColumn("pull", expr("n_linked * guess"))
    item_term_sql = (
        "-aggregate(cells, 0D, (total, c) -> total + c.n * means[c.slot]) AS pull"
    )
    # Each market has one state row, so summing preserves its columns and avoids a third join.
    return (
        union_by_name(
            [market_terms, by_goods(item_means).selectExpr("market", item_term_sql)]
        )
        .groupBy("market")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in market_terms.columns
                if name != "market"
            )
        )
    )
