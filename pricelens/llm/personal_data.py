"""Detect personal data (PII) in text by bootstrapping from seeds (Brin, 1998; Agichtein and Gravano, 2000).

Seeds are validated matches of strict formats. Any other identifier-like string is a candidate.
Seeds and candidates (instances) are linked to their context words (patterns). Confidence propagates from known
instances to the patterns that match them, from high-confidence patterns to their candidates, and from those to
further patterns. It decays with each iteration, so propagation terminates without an iteration limit.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricelens.llm.arrays import split_text_batches
from pricelens.llm.bulk import in_bulk
from pricelens.llm.rows import column, deduplicate_by_id, get_texts_by_id
from pricelens.storage.scratch import (
    IterationScratch,
    keeps_only_result,
    lookup_side,
    materialize,
    weigh,
)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_domain(text: str) -> bool:
    return "@" in text


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


# Maps each PII kind to a required character, a regex and a validator. The regexes consume non-matching input
# instead of backtracking into it, which keeps matching linear on long runs of letters or digits.
_SEED_FORMATS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        _has_domain,
    ),
    "ip": (".", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_KINDS = tuple(_SEED_FORMATS)

# Matches email addresses (also with "at" and "dot" spelt out), seven or more grouped digits, and alphanumeric codes.
# Dates such as 2020-01-31 are excluded.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<![\w.%+-])(?:
        [\w.%+-]++ (?:@|\ ?[\[(]at[\])]\ ?) [\w-]++ (?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]++)*+
      | (?![0-9]{4}-[0-9]{2}-[0-9]{2}\b) [+(]? [0-9] (?:[ ()./-]{0,2}[0-9]){6,24}+ (?![\w-])
      | (?=(?:[A-Za-z:-]{0,64}+[0-9]){3}) [A-Za-z0-9] (?:[:-]{0,2}[A-Za-z0-9]){6,63}+
        (?<![0-9]{4}-[0-9]{2}-[0-9]{2}) (?!\w)
    )""",
    re.VERBOSE,
)
_AT_SIGN_PATTERN = r"@|[\[(]at[\])]"
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48

_MENTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for scoring context patterns.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided by
    (known instances + `unknown_weight` * unknown instances + `doubt`). A pattern that reaches `min_confidence`
    propagates its confidence, multiplied by `decay`, to its unknown instances.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 3.0
    decay: float = 0.95

    def __post_init__(self):
        if not 0.5 < self.min_confidence <= 1 or not 0 < self.decay < 1:
            raise ValueError(
                "min_confidence must be above 0.5, so that a pattern has one kind, and decay below 1"
            )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's doc_id and `spans`, an array of (start, end, kind, learned).

    Spans are sorted by start, then by kind in `PII_KINDS` order. Offsets are in code points, end exclusive.
    Strict-format matches are always included, and those of different kinds may overlap; learned spans never overlap
    another span. `seeds` (value, kind) can supply additional known identifiers, including new kinds. Null or empty
    text has no spans. Ids are deduplicated with `rows.deduplicate_by_id`.
    """
    texts = get_texts_by_id(docs)
    doc_spans = texts.select("doc_id").join(
        _find_pii_spans(texts, seeds, bootstrap), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", coalesce("spans", array()))


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged into one placeholder, and `n_chars`, if present, is recomputed for redacted text.
    Documents without spans, null texts and all other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                _mask_spans(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans)
            ),
            texts.type,
        )

    spans = lookup_side(_find_pii_spans(get_texts_by_id(docs), seeds, bootstrap))
    deduplicated = deduplicate_by_id(docs).select(
        "doc_id", struct(*map(column, docs.columns)).alias("row")
    )
    text_to_mask = when(col("spans").isNotNull(), col("row.text"))
    redacted_row = col("row").withField("text", coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", coalesce(length("masked"), "row.n_chars")
        )
    joined = deduplicated.join(spans, "doc_id", "left").withColumn(
        "masked", mask_texts(text_to_mask, "spans")
    )
    return joined.select(redacted_row.alias("row")).select("row.*")


@in_bulk
@keeps_only_result
def _find_pii_spans(
    texts: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return (doc_id, spans) for documents with PII. Identifiers and their contexts are stored only as hashes."""
    mentions = materialize(
        texts.mapInArrow(
            _extract_mention_batches, from_arrow_schema(_MENTION_SCHEMA)
        ).withColumns(
            {
                "instance": xxhash64("instance"),
                "patterns": transform("patterns", lambda text: xxhash64(text)),
            }
        )
    )
    strict_matches = mentions.where("kind IS NOT NULL")
    seed_labels = strict_matches.select("instance", "kind")
    if seeds is not None:
        seed_labels = seed_labels.union(
            seeds.select("value", "kind")
            .dropna()
            .select(xxhash64(lower("value")), "kind")
        )
    labels = _propagate_labels(
        mentions.select(explode("patterns").alias("pattern"), "instance"),
        seed_labels,
        bootstrap,
    )
    learned_matches = (
        mentions.where("kind IS NULL").drop("kind").join(labels, "instance")
    )
    span_columns = ["doc_id", "start", "end", "kind"]
    spans = strict_matches.select(*span_columns, lit(False).alias("learned")).union(
        learned_matches.select(*span_columns, lit(True))
    )
    span = struct("start", "end", "kind", "learned").alias("span")
    kind_order = array_position(lit(list(PII_KINDS)), col("kind"))
    sorted_spans = sort_array(collect_list(struct("start", kind_order, span)))
    return spans.groupBy("doc_id").agg(sorted_spans["span"].alias("spans"))


def _propagate_labels(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return (instance, kind, confidence) for seeds and instances learned from them. Duplicate mentions count once."""
    graph = materialize(edges.distinct())
    scratch = IterationScratch(graph.sparkSession)
    with scratch.next_pass():
        labels = weigh(
            seeds.groupBy("instance").agg(
                F.min("kind").alias("kind"), lit(1.0).alias("confidence")
            )
        )
    previous_count = 0
    while labels.rows > previous_count:
        previous_count = labels.rows
        with scratch.next_pass():
            labelled_edges = graph.join(labels.as_join_side(), "instance", "left")
            patterns = lookup_side(
                _select_confident_patterns(labelled_edges, bootstrap)
            )
            candidates = (
                labelled_edges.where("kind IS NULL")
                .select("pattern", "instance")
                .join(patterns, "pattern")
            )
            best_labels = candidates.groupBy("instance").agg(
                F.max(struct("confidence", "kind")).alias("best")
            )
            new_labels = best_labels.select(
                "instance", "best.kind", col("best.confidence") * bootstrap.decay
            )
            labels = weigh(labels.table.union(new_labels))
    return labels.as_join_side()


def _select_confident_patterns(
    labelled_edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return (pattern, kind, confidence) for patterns that reach `min_confidence`.

    Confidences are summed as decimals so that the result does not depend on row order.
    """
    support = F.sum(col("confidence").cast("decimal(7, 6)")).cast("double")
    by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        support.alias("support"), count("*").alias("instances")
    )

    def count_instances(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("instances"))))

    smoothed_count = (
        count_instances(isnotnull("kind"))
        + count_instances(isnull("kind")) * bootstrap.unknown_weight
        + bootstrap.doubt
    )
    scored = by_kind.groupBy("pattern").agg(
        max_by("kind", "support").alias("kind"),
        try_divide(F.max("support"), smoothed_count).alias("confidence"),
    )
    return scored.where(col("confidence") >= bootstrap.min_confidence)


def _extract_mention_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        prefiltered = batch.filter(
            pc.match_substring_regex(batch["text"], f"[0-9]|{_AT_SIGN_PATTERN}")
        )
        rows = [
            dict(
                zip(
                    _MENTION_SCHEMA.names,
                    (
                        doc_id,
                        start,
                        end,
                        kind,
                        text[start:end].lower(),
                        _build_context_patterns(text, start, end),
                    ),
                )
            )
            for doc_id, text in zip(
                prefiltered["doc_id"].to_pylist(), prefiltered["text"].to_pylist()
            )
            for start, end, kind in _find_mentions(text)
        ]
        yield pa.RecordBatch.from_pylist(rows, _MENTION_SCHEMA)


def _find_mentions(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield (start, end, kind) for seeds, then (start, end, None) for candidates that do not overlap a seed."""
    seeds = sorted(
        (*match.span(), kind)
        for kind, (required_char, pattern, is_valid) in _SEED_FORMATS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    yield from seeds
    running_max_ends = [0, *accumulate((end for _, end, _ in seeds), max)]
    for match in _CANDIDATE_PATTERN.finditer(text):
        if running_max_ends[bisect_left(seeds, (match.end(),))] <= match.start():
            yield *match.span(), None


def _build_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Combine the mention's coarse shape with each context: one or two words before, two after, or one on each side."""
    value = text[start:end]
    shape = (
        "<address>"
        if re.search(_AT_SIGN_PATTERN, value)
        else "<code>" if _CONTEXT_WORD.search(value) else "<number>"
    )
    words_before = _CONTEXT_WORD.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2].lower()
    )
    words_after = _CONTEXT_WORD.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )
    return [
        " ".join(
            [
                *words_before[len(words_before) - n_before :],
                shape,
                *words_after[:n_after],
            ]
        )
        for n_before, n_after in ((1, 0), (2, 0), (0, 2), (1, 1))
        if n_before <= len(words_before) and n_after <= len(words_after)
    ]


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
