"""Canonicalize region names and assign island groups using rule tables maintained by the data team."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    contains,
    count,
    explode,
    expr,
    flatten,
    format_string,
    isnotnull,
    left,
    lit,
    min_by,
    regexp_replace,
    rlike,
    upper,
    when,
)

from pricelens.functions import ColumnOrName, as_column
from pricelens.functions.text import normalize_text
from pricelens.storage.scratch import lookup_side

RULE_SCHEMAS = {
    "region_aliases": "spelling string, region_name string",
    "region_patterns": "rule_no bigint, match_kind string, phrase string, unless_phrase string, region_name string",
    "island_members": "region_name string, island_group string",
}

# Up to this many patterns are inlined into one expression; larger rule sets are matched with a join.
MAX_INLINE_PATTERNS = 128
_JOIN_KEY_LENGTH = 8


@dataclass(frozen=True)
class RegionRules:
    """Region mapping rules for a country.

    `aliases` maps upper-case spellings in price files to canonical names, and `patterns` does the same for index
    sheet labels. `islands` lists the members of each island group; unlisted regions get `default_island`.
    `national` is the name that the patterns assign to the whole country, and `whole_words` controls phrase matching
    (see `canonicalize_patterns`). If `spelling_islands` is set, the island group of a price is looked up there, keyed
    by the source's upper-case spelling of the region instead of its canonical name.
    """

    aliases: DataFrame
    patterns: DataFrame
    islands: DataFrame
    default_island: str = "South"
    national: str = "National"
    whole_words: bool = True
    spelling_islands: DataFrame | None = None


def canonicalize_exact(
    df: DataFrame, spelling_col: str, aliases: DataFrame, output: str = "region_name"
) -> DataFrame:
    """Add the canonical region name, ignoring case and surrounding spaces. Unmatched spellings are only trimmed."""
    alias_lookup = aliases.select("spelling", "region_name")
    return _look_up(
        df,
        normalize_text(spelling_col, "upper"),
        alias_lookup,
        normalize_text(spelling_col),
        output,
    )


def add_island_group(
    df: DataFrame,
    region: ColumnOrName,
    members: DataFrame,
    default: str,
    output: str = "island_group",
) -> DataFrame:
    """Add the region's island group from `members`, using `default` for unmatched or null regions."""
    return _look_up(
        df,
        as_column(region),
        members.select("region_name", "island_group"),
        lit(default),
        output,
    )


def _look_up(
    df: DataFrame, key: Column, lookup: DataFrame, default: Column, output: str
) -> DataFrame:
    # Deduplicating by key prevents join fan-out, and lets Spark eliminate the join if `output` is unused.
    deduplicated = (
        lookup.toDF("_key", "_value")
        .groupBy("_key")
        .agg(F.min("_value").alias("_value"))
    )
    joined = df.join(deduplicated, key == col("_key"), "left")
    return joined.withColumn(output, coalesce("_value", default)).drop("_key", "_value")


def canonicalize_patterns(
    df: DataFrame,
    label_col: str,
    patterns: DataFrame,
    output: str = "region_name",
    whole_words: bool = True,
) -> DataFrame:
    """Add the region name from the first rule that matches the upper-cased label, falling back to the label itself.

    An 'equals' rule requires the label to equal its phrase; any other rule requires it to contain the phrase. A rule
    is skipped if the label contains its `unless_phrase`. With `whole_words`, a phrase matches only when it is not
    adjacent to a letter or digit; otherwise 'REGION I' also matches 'REGION IV-A' and 'REGION IX'.
    """
    rules = patterns.select(
        "rule_no", "phrase", "region_name", _rule_regex(whole_words).alias("regex")
    )
    normalized = df.withColumn("_label", upper(label_col))
    rule_rows = rules.orderBy("rule_no").take(MAX_INLINE_PATTERNS + 1)
    if len(rule_rows) <= MAX_INLINE_PATTERNS:
        matches = [
            _name_if_matched(lit(row.phrase), lit(row.regex), lit(row.region_name))
            for row in rule_rows
        ]
        return normalized.withColumn(output, coalesce(*matches, label_col)).drop(
            "_label"
        )
    joined = normalized.join(
        lookup_side(
            _join_first_matching_rule(normalized.select("_label").distinct(), rules)
        ),
        "_label",
        "left",
    )
    return joined.withColumn(output, coalesce("_name", label_col)).drop(
        "_label", "_name"
    )


def _rule_regex(whole_words: bool) -> Column:
    """Build one regex that tests a rule's match and exclusion conditions against the upper-cased label."""
    contains_template = r".*?(?<![A-Z0-9])%s(?![A-Z0-9])" if whole_words else r".*?%s"
    phrase, exclusion = (
        regexp_replace(name, r"\p{Punct}", r"\\$0")
        for name in ("phrase", "unless_phrase")
    )
    lookahead = when(
        isnotnull(exclusion), format_string(f"(?!{contains_template})", exclusion)
    )
    exact = when(col("match_kind") == "equals", format_string(r"%s\z", phrase))
    return concat_ws(
        "",
        lit(r"(?s)\A"),
        lookahead,
        coalesce(exact, format_string(contains_template, phrase)),
    )


def _name_if_matched(phrase: ColumnOrName, regex: ColumnOrName, name: Column) -> Column:
    # Check the substring first: it is much cheaper than the regex and eliminates nearly every rule.
    return when(contains("_label", phrase), when(rlike("_label", regex), name))


def _join_first_matching_rule(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each label's first matching rule by equi-joining its substrings to the rules' phrase prefixes."""
    keyed_rules = rules.withColumn("_opening", left("phrase", lit(_JOIN_KEY_LENGTH)))
    substrings = expr(
        f"transform(sequence(1, length(_label) + 1), at -> "
        f"transform(sequence(0, {_JOIN_KEY_LENGTH}), width -> substr(_label, at, width)))"
    )
    return (
        labels.withColumn("_opening", explode(array_distinct(flatten(substrings))))
        .join(keyed_rules, "_opening")
        .withColumn("_name", _name_if_matched("phrase", "regex", col("region_name")))
        .filter("_name IS NOT NULL")
        .groupBy("_label")
        .agg(min_by("_name", "rule_no").alias("_name"))
    )


def build_label_report(records: DataFrame, patterns: DataFrame) -> DataFrame:
    """Compare the whole-word and substring match results for each region label in the index records."""
    labels = (
        records.filter("region IS NOT NULL")
        .groupBy("region")
        .agg(count("*").alias("n_records"))
    )
    strict_matches = canonicalize_patterns(labels, "region", patterns)
    comparison = canonicalize_patterns(
        strict_matches, "region", patterns, "loose_region_name", whole_words=False
    )
    return comparison.withColumn(
        "shadowed", col("region_name") != col("loose_region_name")
    )
