"""Built-in region rules for the Philippines, for use without custom rule tables."""

from pyspark.sql import SparkSession

from pricelens.operators.regions import RULE_SCHEMAS, RegionRules
from pricelens.storage.tables import literal_table

NATIONAL = "Philippines (National)"
ISLAND_GROUPS = ("Luzon", "Visayas", "Mindanao")

# Regions in match priority order: (canonical name, island group, price file aliases, index sheet patterns).
REGIONS = (
    (
        "National Capital Region",
        "Luzon",
        ["NATIONAL CAPITAL REGION", "NATIONAL CAPITAL REGION (NCR)"],
        ["NATIONAL CAPITAL"],
    ),
    (
        "Cordillera Administrative Region",
        "Luzon",
        ["CORDILLERA ADMINISTRATIVE REGION"],
        ["CORDILLERA"],
    ),
    (
        "Bangsamoro Autonomous Region",
        "Mindanao",
        ["AUTONOMOUS REGION IN MUSLIM MINDANAO"],
        ["MUSLIM MINDANAO", "BANGSAMORO", "BARMM"],
    ),
    ("Region I - Ilocos", "Luzon", ["REGION I"], ["REGION I"]),
    ("Region II - Cagayan Valley", "Luzon", ["REGION II"], ["REGION II"]),
    ("Region III - Central Luzon", "Luzon", ["REGION III"], ["REGION III"]),
    (
        "Region IV-A - CALABARZON",
        "Luzon",
        ["REGION IV-A"],
        ["REGION IV-A", "CALABARZON"],
    ),
    ("Region IV-B - MIMAROPA", "Luzon", ["REGION IV-B"], ["REGION IV-B", "MIMAROPA"]),
    ("Region V - Bicol", "Luzon", ["REGION V"], ["REGION V"]),
    ("Region VI - Western Visayas", "Visayas", ["REGION VI"], ["REGION VI"]),
    ("Region VII - Central Visayas", "Visayas", ["REGION VII"], ["REGION VII"]),
    ("Region VIII - Eastern Visayas", "Visayas", ["REGION VIII"], ["REGION VIII"]),
    ("Region IX - Zamboanga Peninsula", "Mindanao", ["REGION IX"], ["REGION IX"]),
    ("Region X - Northern Mindanao", "Mindanao", ["REGION X"], ["REGION X"]),
    ("Region XI - Davao", "Mindanao", ["REGION XI"], ["REGION XI"]),
    ("Region XII - SOCCSKSARGEN", "Mindanao", ["REGION XII"], ["REGION XII"]),
    ("Region XIII - Caraga", "Mindanao", ["REGION XIII"], ["REGION XIII", "CARAGA"]),
)

# A pattern (key) does not match a label that also contains the longer pattern (value).
PATTERN_EXCLUSIONS = {"REGION I": "REGION II", "REGION II": "REGION III"}


def philippines(spark: SparkSession, loose: bool = False) -> RegionRules:
    """Return the rules for the 17 regions and their three island groups.

    Use `loose` to reconcile with figures produced by simpler matching. Sheet labels then match on any substring, so
    Regions VI to VIII map to Region V, and the island group lookup for prices uses only each region's first alias.
    """
    aliases = [
        (spelling, name) for name, _, spellings, _ in REGIONS for spelling in spellings
    ]
    contains_rules = [
        ("contains", term, PATTERN_EXCLUSIONS.get(term), name)
        for name, _, _, terms in REGIONS
        for term in terms
    ]
    patterns = [
        (priority, *rule)
        for priority, rule in enumerate(
            [("equals", "PHILIPPINES", None, NATIONAL), *contains_rules], 1
        )
    ]
    island_members = [(name, island) for name, island, _, _ in REGIONS]
    spelling_islands = [(spellings[0], island) for _, island, spellings, _ in REGIONS]
    return RegionRules(
        aliases=literal_table(spark, aliases, RULE_SCHEMAS["region_aliases"]),
        patterns=literal_table(spark, patterns, RULE_SCHEMAS["region_patterns"]),
        islands=literal_table(spark, island_members, RULE_SCHEMAS["island_members"]),
        default_island="Mindanao",
        national=NATIONAL,
        whole_words=not loose,
        spelling_islands=(
            literal_table(spark, spelling_islands, RULE_SCHEMAS["island_members"])
            if loose
            else None
        ),
    )
