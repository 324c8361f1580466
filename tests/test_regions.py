import pytest

from pricelens import presets
from pricelens.operators import regions
from pricelens.operators.cleaning import clean_prices
from pricelens.storage.tables import literal_table
from tests.building import make_reports_table
from tests.comparing import assert_rows

# (sheet label, expected region, region returned by plain substring matching)
LABELS = [
    ("Philippines", "Philippines (National)", "Philippines (National)"),
    ("All Philippines", "All Philippines", "All Philippines"),
    (
        "National Capital Region (NCR)",
        "National Capital Region",
        "National Capital Region",
    ),
    ("barmm", "Bangsamoro Autonomous Region", "Bangsamoro Autonomous Region"),
    (
        "Region II (Cagayan Valley)",
        "Region II - Cagayan Valley",
        "Region II - Cagayan Valley",
    ),
    ("Note:\nRegion III", "Region III - Central Luzon", "Region III - Central Luzon"),
    (
        "Region I and Region II",
        "Region II - Cagayan Valley",
        "Region II - Cagayan Valley",
    ),
    ("MIMAROPA Region", "Region IV-B - MIMAROPA", "Region IV-B - MIMAROPA"),
    ("Region IV-A (CALABARZON)", "Region IV-A - CALABARZON", "Region I - Ilocos"),
    (
        "Region IX (Zamboanga Peninsula)",
        "Region IX - Zamboanga Peninsula",
        "Region I - Ilocos",
    ),
    (
        "Region VII (Central Visayas)",
        "Region VII - Central Visayas",
        "Region V - Bicol",
    ),
    ("Region XIII (Caraga)", "Region XIII - Caraga", "Region X - Northern Mindanao"),
    ("Subregion X1", "Subregion X1", "Region X - Northern Mindanao"),
    ("", "", ""),
]


@pytest.mark.parametrize(
    "inline_limit",
    [regions.MAX_INLINE_PATTERNS, 2],
    ids=["as an expression", "as a join"],
)
def test_label_resolves_to_first_matching_rule(spark, rules, monkeypatch, inline_limit):
    monkeypatch.setattr(regions, "MAX_INLINE_PATTERNS", inline_limit)
    records = literal_table(
        spark, [(None,), *((label,) for label, _, _ in LABELS * 2)], "region string"
    )
    expected = [
        (label, 2, region, substring_region, region != substring_region)
        for label, region, substring_region in LABELS
    ]
    assert_rows(regions.build_label_report(records, rules.patterns), expected)


def test_duplicate_alias_does_not_cause_join_fanout(spark):
    aliases = literal_table(
        spark, [("A", "Second"), ("A", "First")], regions.RULE_SCHEMAS["region_aliases"]
    )
    df = literal_table(spark, [(" a ",), (" b ",), (None,)], "name string")
    assert_rows(
        regions.canonicalize_exact(df, "name", aliases),
        [(" a ", "First"), (" b ", "b"), (None, None)],
    )


@pytest.mark.parametrize(
    ("loose", "capital_island"), [(False, "Luzon"), (True, "Mindanao")]
)
def test_maps_regions_to_island_groups(spark, loose, capital_island):
    raw_names = ["National Capital Region (NCR)", " region vi ", "Atlantis", None]
    records = make_reports_table(spark, *({"adm1_name": name} for name in raw_names))
    prices = clean_prices(records, presets.philippines(spark, loose))
    expected = [
        ("National Capital Region", capital_island),
        ("Region VI - Western Visayas", "Visayas"),
        ("Atlantis", "Mindanao"),
        (None, "Mindanao"),
    ]
    assert_rows(prices.select("region_name", "island_group"), expected)
