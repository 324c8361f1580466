import re
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from pricelens.columns import ITEM_KEY, MARKET_KEY
from pricelens.operators import price_levels
from pricelens.operators.price_levels import market_price_levels
from pricelens.plans import models_sql, prices
from pricelens.storage.scratch import BROADCAST_LIMIT_SETTING, scratch_folder
from pricelens.storage.tables import literal_table
from tests.comparing import assert_rows, run_sql
from tests.test_plan_shapes import explain_plan


def make_price_table(spark, rows):
    return literal_table(
        spark,
        [
            ("R", market, commodity, "KG", "Retail", date(2020, 1, 15), float(price))
            for market, commodity, price in rows
        ],
        "region_name string, market_name string, commodity_name string, unit string, price_type string, "
        "price_date date, price_php double",
    )


def reference_price_levels(prices_pdf: pd.DataFrame) -> list[tuple]:
    """Fit least squares on the full design matrix.

    The count-weighted minimum-norm solution has a weighted mean of zero in each connected component.
    """
    prices_pdf = prices_pdf.dropna(subset=[*MARKET_KEY, *ITEM_KEY])
    markets = prices_pdf.groupby(list(MARKET_KEY))
    item_ids = prices_pdf.groupby(list(ITEM_KEY)).ngroup()
    counts = markets.size()
    design = pd.get_dummies(markets.ngroup(), dtype=float).assign(
        target=np.log(prices_pdf.price_php)
    )
    demeaned = (design - design.groupby(item_ids).transform("mean")).to_numpy()
    weights = np.sqrt(counts.to_numpy())
    effects = (
        np.linalg.lstsq(demeaned[:, :-1] / weights, demeaned[:, -1], rcond=1e-9)[0]
        / weights
    )
    return [
        (*market, n, float(100 * np.exp(effect)))
        for (market, n), effect in zip(counts.items(), effects)
    ]


def test_market_price_levels_match_reference(spark, odd_dir):
    expected = reference_price_levels(
        run_sql(models_sql.ANALYSED_PRICES, odd_dir).to_pandas()
    )
    assert_rows(prices.market_price_levels(spark, odd_dir), expected, margin=0.005)


def test_fits_chained_disconnected_and_isolated_markets_without_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(price_levels, "PRICES_PER_KEY", 2)
    configure(BROADCAST_LIMIT_SETTING, 0)
    chain = [
        (f"m{n + offset}", f"good {n}", (n + 1) * 2**offset)
        for n in range(4)
        for offset in (0, 1)
    ]
    disconnected = [("p", "tea", 1), ("p", "tea", 1), ("p", "own", 9), ("q", "tea", 16)]
    df = make_price_table(
        spark,
        [
            *chain,
            *disconnected,
            ("alone", "salt", 5),
            (None, "tea", 99),
            ("p", None, 99),
        ],
    )
    expected = [("m0", 25.0), ("m1", 50.0), ("m2", 100.0), ("m3", 200.0), ("m4", 400.0)]
    expected += [("p", 50.0), ("q", 800.0), ("alone", 100.0)]
    assert_rows(
        market_price_levels(df).select("market_name", "price_level"),
        expected,
        margin=1e-6,
    )


def test_empty_input_returns_no_levels(spark):
    assert market_price_levels(make_price_table(spark, [])).isEmpty()


def test_long_chain_converges_and_cleans_up_intermediate_output(spark):
    scratch_dir = Path(scratch_folder(spark, "unused").removeprefix("file:")).parent
    existing_markers = set(scratch_dir.rglob("_SUCCESS"))
    chain = [
        (f"m{n + offset:02d}", f"good {n}", 1.1**offset)
        for n in range(30)
        for offset in (0, 1)
    ]
    levels = market_price_levels(make_price_table(spark, chain)).select(
        "market_name", "price_level"
    )
    assert_rows(
        levels, [(f"m{n:02d}", 100 * 1.1 ** (n - 15)) for n in range(31)], margin=1e-4
    )
    assert len(set(scratch_dir.rglob("_SUCCESS")) - existing_markers) == 1


def test_links_over_broadcast_limit_are_not_reshuffled_per_iteration(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    links = spark.range(100).selectExpr(
        "id % 7 market", "id item", "1L n", "15L market_weight", "1L item_weight"
    )
    with price_levels._prepare_link_join(links, "market", 7) as join_links:
        joined = join_links(spark.range(7).selectExpr("id market", "15L weight"))
        assert len(joined.collect()) == 100
        assert not re.search(
            r"Input \[5].*\nArguments: .*ENSURE_REQUIREMENTS", explain_plan(joined)
        )


def test_stalled_fit_raises_error(spark):
    with pytest.raises(ArithmeticError, match="stalled"):
        market_price_levels(
            make_price_table(spark, [("p", "tea", 1), ("q", "tea", 1)]), tolerance=-1
        )
