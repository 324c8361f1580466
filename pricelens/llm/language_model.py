"""An n-gram language model with Katz backoff (Katz, 1987), stored in tables that scale with the corpus.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's total. For an unseen
n-gram it is the context's backoff weight times the lower-order probability; the weight normalizes the context's
distribution. The probability mass discounted from unigrams is assigned to unknown words.

N-grams are sharded by their last two words, or by the last word alone if it is rare, which co-locates all orders ending
at the same token. To avoid skew, the most frequent words and contexts are sent to every task in bounded lookup tables;
all others are joined. Tokens are shuffled in compressed batches, with frequent words dictionary-encoded.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil, log10
from operator import itemgetter
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricelens.llm.arrays import RaggedArray, hash_columns, split_text_batches
from pricelens.llm.bulk import in_bulk
from pricelens.llm.good_turing import (
    MAX_DISCOUNTED,
    count_frequencies,
    discounted,
    reductions,
)
from pricelens.llm.rows import get_texts_by_id
from pricelens.llm.words import split_words
from pricelens.storage.files import Location, literal_path
from pricelens.storage.scratch import (
    keeps_only_result,
    lookup_side,
    materialize,
    measure,
)

# Words are hashes with the sign bit set, which reserves non-negative values for dictionary codes: 0 pads the start of a
# text, and the frequent words follow in descending order of count.
_SIGN_BIT = _END = np.int64(-(2**63))
_START_TOKEN = 0
_SLICE_BYTES, _SLICE_RECORDS = 4 << 20, 600_000
# Maximum number of batches per slice, so that batches stay large enough to compress well at any shard count.
_FAN_OUT = 2_048
_SHARD_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "none",
}
_TABLES = ("grams", "contexts", "frequent_words")
_BATCH_SCHEMA = "shard long, records binary"
_TERMS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "context", "found", "missed", "n_tokens", "n_known"], pa.int64()
    )
    | dict.fromkeys(["log_counts", "score"], pa.float64())
)


class _FrequencyTable:
    """A bounded in-memory table with a key and a `count` column, for lookups inside tasks."""

    def __init__(self, table: DataFrame):
        key, *value_columns = table.columns
        rows = table.toArrow().sort_by([("count", "descending"), (key, "ascending")])
        self.keys = pd.Index(rows[key].to_numpy())
        self.values = {
            name: np.append(0, rows[name].to_numpy()) for name in value_columns
        }

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in `values`, starting at 1, or 0 for a missing key."""
        return self.keys.get_indexer(keys) + 1


class _NgramEncoder:
    """Encodes texts as n-gram matrices with one row per word position, and partitions n-grams by shard."""

    def __init__(self, order: int, num_shards: int, frequent_words: DataFrame):
        self.order = order
        self.shards = num_shards
        self.words = _FrequencyTable(frequent_words)
        self.spans = [1]
        while self.spans[0] * _FAN_OUT < num_shards:
            self.spans.insert(0, self.spans[0] * _FAN_OUT)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and the token offsets of the texts."""
        tokens = _tokenize(texts)
        codes = self.words.codes(tokens.values)
        rows = [np.where(codes > 0, codes, tokens.values)]
        for _ in range(1, self.order):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][tokens.offsets[:-1]] = _START_TOKEN
        return np.stack(rows), tokens.offsets

    def by_shard(self, records: np.ndarray, step: int = 0) -> pa.RecordBatch:
        """Partition (n-gram, value) records into one compressed row per range of `spans[step]` shards."""
        prev_word, last_word = records[-3], records[-2]
        shard = (
            hash_columns([np.where(last_word > 0, prev_word, 0), last_word])
            % self.shards
            // self.spans[step]
        )
        sort_indices = np.argsort(
            shard.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        partitions = np.split(
            sort_indices, np.flatnonzero(np.diff(shard[sort_indices])) + 1
        )
        compressed = [
            _compress_records(records.take(indices, axis=1)) for indices in partitions
        ]
        return pa.record_batch(
            {
                "shard": [shard[indices[0]] for indices in partitions],
                "records": compressed,
            }
        )


class _NgramShard:
    """Counts for one shard's n-grams and all their suffixes."""

    def __init__(self, records: np.ndarray, coding: _NgramEncoder):
        self._word_counts = coding.words.values["count"]
        self.endings = {
            n: _sum_by_key(records[-n - 1 :]) for n in range(1, coding.order)
        }
        self.endings[coding.order] = records
        self._keys = {
            n: pd.Index(hash_columns(suffixes[:-1]))
            for n, suffixes in self.endings.items()
        }
        self._counts = {
            n: np.append(suffixes[-1], 0) for n, suffixes in self.endings.items()
        }

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Look up the counts of the given n-grams, which all have the same order."""
        counts = self._counts[len(grams)][
            self._keys[len(grams)].get_indexer(hash_columns(grams))
        ]
        return (
            counts
            if len(grams) > 1
            else np.where(grams[0] > 0, self._word_counts[grams[0].clip(0)], counts)
        )


@dataclass(frozen=True)
class _ScoringParams:
    """Scoring parameters sent to every task. `reductions[n][r]` is the discount for an n-gram with count r."""

    coding: _NgramEncoder
    contexts: _FrequencyTable
    reductions: dict[int, np.ndarray]
    word_total: float
    unknown_count: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. Unless saved, its tables last only as long as the Spark application.

    `grams` has one row per shard, `contexts` one per context of any length, and `frequent_words` one per word for
    at most `frequent` words. `frequencies[n - 1][r]` is the number of n-grams with count r.
    """

    grams: DataFrame
    contexts: DataFrame
    frequent_words: DataFrame
    frequencies: list[list[int]]
    frequent: int
    shards: int
    tokens: int
    vocabulary_size: int

    def save(self, folder: str) -> None:
        """Write the model to a new folder. Metadata is written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            options = _SHARD_FILE_OPTIONS if name == "grams" else {}
            getattr(self, name).write.options(**options).parquet(f"{folder}/{name}")
        metadata = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        Location(self.grams.sparkSession, f"{folder}/model.json").write_text(
            json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = json.loads(Location(spark, f"{folder}/model.json").read_text())
        return cls(
            *(spark.read.parquet(literal_path(f"{folder}/{name}")) for name in _TABLES),
            **metadata,
        )


@in_bulk
def fit(
    docs: DataFrame,
    order: int = 2,
    shard_tokens: int = 2_000_000,
    frequent: int = 1 << 19,
) -> KatzModel:
    """Count the n-grams in the corpus and compute the discounts and backoff weights.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or empty text yields only
    the end token. IDs are handled as in `rows.deduplicate_by_id`. `shard_tokens` and `frequent` (the maximum number of
    words, and of contexts, sent to every task) bound task memory and do not affect the scores.
    """
    if order < 2:
        raise ValueError("backing off needs an order of 2 or more")
    texts = get_texts_by_id(docs).select("text")
    word_counts = (
        texts.mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    freq_aggs = {
        f"seen_{count}": count_if(col("count") == count)
        for count in range(MAX_DISCOUNTED + 2)
    }
    words, totals = measure(
        word_counts,
        tokens=zeroifnull(F.sum("count")),
        distinct=F.count("*"),
        **freq_aggs,
    )
    frequent_words = _select_most_frequent(words, frequent)
    coding = _NgramEncoder(
        order, max(ceil(totals["tokens"] / shard_tokens), 1), frequent_words
    )

    partial_counts = _shuffle_to_shards(
        texts.mapInArrow(partial(_count_ngrams, coding), _BATCH_SCHEMA), coding
    )
    merged = _repartition_and_sort(partial_counts, ["shard"]).mapInArrow(
        partial(_merge_ngram_counts, coding),
        f"{_BATCH_SCHEMA}, tokens long, frequencies array<array<long>>",
    )
    # Replicate hot shards: a very frequent n-gram receives more lookups than a single task should handle.
    num_replicas = greatest(F.round(col("tokens") / shard_tokens), lit(1)).cast("long")
    grams = materialize(
        merged.withColumn("copies", num_replicas), **_SHARD_FILE_OPTIONS
    )

    frequencies = [
        [totals[name] for name in freq_aggs],
        *_count_ngram_frequencies(grams, order),
    ]
    discounts, word_total, _ = _compute_discounts(frequencies, totals["tokens"])
    contexts = _compute_backoff_weights(grams, coding, discounts, word_total)
    sizes = frequent, coding.shards, totals["tokens"], totals["distinct"]
    return KatzModel(grams, contexts, frequent_words, frequencies, *sizes)


@in_bulk
@keeps_only_result
def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) per document, handling tokens and IDs as in `fit`.

    `score` is the log10 probability of the text and is always finite. `base_score` is the log10 probability under a
    unigram model with add-one smoothing. Both are 0 if the model was fitted on an empty corpus.
    """
    coding = _NgramEncoder(len(model.frequencies), model.shards, model.frequent_words)
    frequent_contexts = _FrequencyTable(
        _select_most_frequent(model.contexts, model.frequent)
    )
    constants = _ScoringParams(
        coding, frequent_contexts, *_compute_discounts(model.frequencies, model.tokens)
    )
    lookups = _shuffle_to_shards(
        get_texts_by_id(docs).mapInArrow(
            partial(_build_lookup_requests, coding), _BATCH_SCHEMA
        ),
        coding,
    )
    hot_shards = lookup_side(model.grams.where("copies > 1").select("shard", "copies"))
    salt = zeroifnull(pmod(xxhash64("records"), "copies")).alias("copy")
    requests = lookups.join(hot_shards, "shard", "left").select(
        "shard", salt, lit(True).alias("asks"), "records"
    )
    all_salts = explode(sequence(lit(0).cast("long"), col("copies") - 1))
    replicas = model.grams.select("shard", all_salts, lit(False), "records")
    colocated = _repartition_and_sort(
        requests.union(replicas), ["shard", "copy"], "asks"
    )
    terms = materialize(
        colocated.mapInArrow(
            partial(_process_lookup_requests, constants),
            from_arrow_schema(_TERMS_SCHEMA),
        )
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "log_counts", "score")
    ]
    rare_terms = terms.where("context IS NOT NULL").join(
        model.contexts.hint("merge"), "context"
    )
    weights = rare_terms.selectExpr(
        "doc_id", "missed * log_weight - found * log_total AS score"
    )
    totals = (
        terms.where("context IS NULL")
        .unionByName(weights, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*sum_aggs)
    )
    base_score = col("log_counts") - col("n_tokens") * log10(
        model.tokens + model.vocabulary_size + 1
    )
    return totals.select(
        "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
    )


def _select_most_frequent(table: DataFrame, limit: int) -> DataFrame:
    """Filter on `count` using the lowest power-of-two threshold that leaves at most `limit` rows."""
    magnitude = floor(log2("count"))
    # Safe to collect: at most one row per bit of a count.
    histogram = table.groupBy(magnitude.alias("magnitude")).count().collect()
    return table.where(
        magnitude.isin(
            [
                cutoff
                for cutoff, _ in histogram
                if sum(n for bucket, n in histogram if bucket >= cutoff) <= limit
            ]
        )
    )


def _compute_discounts(
    frequencies: list[list[int]], tokens: int
) -> tuple[dict[int, np.ndarray], float, float]:
    """Return the discounts for each order, the unigram denominator, and the pseudocount for an unknown word."""
    discounts = {
        n: reductions(np.array(counts)) for n, counts in enumerate(frequencies, 1)
    }
    leftover_mass = float(discounts[1] @ frequencies[0])
    return discounts, tokens + (not leftover_mass), leftover_mass or 1.0


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = split_words(texts)
    return RaggedArray.of_lengths(
        np.insert(words.values | _SIGN_BIT, words.offsets[1:], _END), words.lengths + 1
    )


def _compress_records(records: np.ndarray) -> bytes:
    """Compress an int64 matrix, byte-shuffling it first so that small values compress well."""
    planes = (
        np.ascontiguousarray(records, "<i8")
        .view(np.uint8)
        .reshape(*records.shape, 8)
        .transpose(0, 2, 1)
    )
    return np.array(records.shape, "<i4").tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_records(compressed: bytes) -> np.ndarray:
    rows, columns = np.frombuffer(compressed, "<i4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(compressed[8:], rows * columns * 8, "zstd"), np.uint8
    ).reshape(rows, 8, columns)
    return (
        np.ascontiguousarray(planes.transpose(0, 2, 1))
        .view("<i8")
        .reshape(rows, columns)
    )


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Group the matrix columns by key (all rows but the last) and sum the values in the last row."""
    group_ids, keys = pd.factorize(hash_columns(records[:-1]))
    representatives = np.empty(len(keys), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    merged = records.take(representatives, axis=1)
    merged[-1] = np.bincount(group_ids, records[-1])
    return merged


def _repartition_and_sort(rows: DataFrame, key: list[str], *order: str) -> DataFrame:
    return rows.repartition(*key).sortWithinPartitions(*key, *order)


def _shuffle_to_shards(batches: DataFrame, coding: _NgramEncoder) -> DataFrame:
    """Reshard batches into successively narrower shard ranges, salting each range by its number of shards."""
    for step, span in enumerate(coding.spans[:-1], 1):
        # Batches are partitioned by content hash, so a retried task must combine them in the same order.
        content_hash = xxhash64("records")
        shuffled = batches.repartition(
            "shard", pmod(content_hash, lit(span))
        ).sortWithinPartitions("shard", "records")
        batches = shuffled.mapInArrow(
            partial(_reshard_batches, coding, step), _BATCH_SCHEMA
        )
    return batches


def _reshard_batches(
    coding: _NgramEncoder, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(_rows(batches), itemgetter("shard")):
        buffer, num_buffered = [], 0
        for row in rows:
            if num_buffered >= _SLICE_RECORDS:
                yield coding.by_shard(np.hstack(buffer), step)
                buffer, num_buffered = [], 0
            buffer.append(_decompress_records(row["records"]))
            num_buffered += buffer[-1].shape[1]
        yield coding.by_shard(np.hstack(buffer), step)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        yield pa.record_batch(
            list(np.unique(_tokenize(batch["text"]).values, return_counts=True)),
            ["word", "count"],
        )


def _count_ngrams(
    coding: _NgramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        grams, _ = coding.grams(batch["text"])
        yield coding.by_shard(_sum_by_key(np.vstack([grams, np.ones_like(grams[0])])))


def _merge_ngram_counts(
    coding: _NgramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each shard's partial counts, compacting whenever buffered records exceed twice the merged records."""
    for shard_id, rows in groupby(_rows(batches), itemgetter("shard")):
        buffer, num_buffered = [], 0
        for row in rows:
            buffer.append(_decompress_records(row["records"]))
            num_buffered += buffer[-1].shape[1]
            if num_buffered > 2 * buffer[0].shape[1]:
                buffer = [_sum_by_key(np.hstack(buffer))]
                num_buffered = 0
        records = _sum_by_key(np.hstack(buffer))
        records = records.take(np.argsort(records[-2]), axis=1)
        suffixes = _NgramShard(records, coding).endings
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "records": [_compress_records(records)],
                "tokens": [records[-1].sum()],
                "frequencies": [
                    [
                        count_frequencies(suffixes[n][-1])
                        for n in range(2, coding.order + 1)
                    ]
                ],
            }
        )


def _count_ngram_frequencies(grams: DataFrame, order: int) -> list[list[int]]:
    """Return the counts of counts (how many n-grams occur once, twice and so on) for each order from 2."""
    cells = [
        col("frequencies")[row][count]
        for row in range(order - 1)
        for count in range(MAX_DISCOUNTED + 2)
    ]
    totals = grams.agg(*(zeroifnull(F.sum(cell)) for cell in cells)).first()
    return np.reshape(totals, (order - 1, -1)).tolist()


@keeps_only_result
def _compute_backoff_weights(
    grams: DataFrame,
    coding: _NgramEncoder,
    taken: dict[int, np.ndarray],
    word_total: float,
) -> DataFrame:
    """Return (context, count, log_total, log_weight) per context, given the discounts in `taken`.

    The backoff weight is the probability mass freed by discounting, divided by the lower-order mass of the words unseen
    in this context. If all of a context's counts are too high to discount, one count is reserved and added to its total.
    """
    schema = "context long, shorter long, count long, freed double, covered double"
    partial_sums = grams.select("records").mapInArrow(
        partial(_aggregate_contexts, coding, taken), schema
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("count", "freed", "covered"))
    sums = partial_sums.groupBy("context", "shorter").agg(*sum_aggs)
    pseudocount = (col("freed") == 0).cast("int")
    contexts = materialize(
        sums.withColumns(
            {"total": col("count") + pseudocount, "freed": col("freed") + pseudocount}
        )
    )
    backoff_totals = contexts.select(
        col("context").alias("shorter"), col("total").alias("shorter_total")
    )
    joined = contexts.where("shorter IS NULL").withColumn(
        "shorter_total", lit(word_total)
    )
    if coding.order > 2:
        joined = joined.unionByName(
            contexts.join(backoff_totals.hint("merge"), "shorter")
        )
    weight = col("freed") / col("total") / (1 - col("covered") / col("shorter_total"))
    return joined.select(
        "context",
        "count",
        F.log10("total").alias("log_total"),
        F.log10(weight).alias("log_weight"),
    )


def _aggregate_contexts(
    coding: _NgramEncoder,
    taken: dict[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the counts, discounts and discounted lower-order counts of each context's n-grams, per shard."""
    for row in _rows(batches):
        shard = _NgramShard(_decompress_records(row["records"]), coding)
        for n in range(2, coding.order + 1):
            grams = shard.endings[n][:-1]
            counts = shard.endings[n][-1]
            group_ids, contexts = pd.factorize(hash_columns(grams[:-1]))
            backoff_contexts = np.empty_like(contexts)
            backoff_contexts[group_ids] = hash_columns(grams[1:-1])
            yield pa.record_batch(
                {
                    "context": contexts,
                    "shorter": (
                        backoff_contexts
                        if n > 2
                        else pa.nulls(len(contexts), pa.int64())
                    ),
                    "count": np.bincount(group_ids, counts).astype(np.int64),
                    "freed": np.bincount(
                        group_ids, counts - discounted(counts, taken[n])
                    ),
                    "covered": np.bincount(
                        group_ids, discounted(shard.counts(grams[1:]), taken[n - 1])
                    ),
                }
            )


def _build_lookup_requests(
    coding: _NgramEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        grams, offsets = coding.grams(batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        yield coding.by_shard(np.vstack([grams, doc_ids]))


def _process_lookup_requests(
    constants: _ScoringParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each shard and stream its requests against it. A shard's row sorts first; an empty shard has no row."""
    coding = constants.coding
    for _, rows in groupby(_rows(batches), itemgetter("shard", "copy")):
        shard = _NgramShard(np.empty((coding.order + 1, 0), np.int64), coding)
        for row in rows:
            records = _decompress_records(row["records"])
            if row["asks"]:
                yield from _score_terms(constants, shard, records[:-1], records[-1])
            else:
                shard = _NgramShard(records, coding)


def _score_terms(
    constants: _ScoringParams,
    shard: _NgramShard,
    grams: np.ndarray,
    doc_ids: np.ndarray,
) -> list[pa.RecordBatch]:
    """Return partial sums per document, plus a row per occurrence of a rare context, whose factor is joined in later."""
    terms = []

    def compute_log_probs(grams: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        discounted_counts = discounted(
            shard.counts(grams), constants.reductions[len(grams)]
        )
        found = discounted_counts > 0
        if len(grams) == 1:
            return np.log10(
                np.where(found, discounted_counts, constants.unknown_count)
                / constants.word_total
            )
        contexts = hash_columns(grams[:-1])
        codes = constants.contexts.codes(contexts)
        context_stats = constants.contexts.values
        rare_indices = np.flatnonzero(codes == 0)
        hits = found[rare_indices].astype(np.int64)
        terms.append(
            _build_terms_batch(
                doc_id=doc_ids[rare_indices],
                context=contexts[rare_indices],
                found=hits,
                missed=1 - hits,
            )
        )
        log_probs = np.empty(len(doc_ids))
        log_probs[found] = (
            np.log10(discounted_counts[found])
            - context_stats["log_total"][codes[found]]
        )
        log_probs[~found] = context_stats["log_weight"][
            codes[~found]
        ] + compute_log_probs(grams[1:, ~found], doc_ids[~found])
        return log_probs

    offsets = np.append(
        np.flatnonzero(np.diff(doc_ids, prepend=~doc_ids[0])), len(doc_ids)
    )
    word_counts = shard.counts(grams[-1:])
    per_token = {
        "n_known": (word_counts > 0).astype(np.int64),
        "log_counts": np.log10(word_counts + 1),
        "score": compute_log_probs(grams, doc_ids),
    }
    sums = {
        name: RaggedArray(values, offsets).sums() for name, values in per_token.items()
    }
    return [
        *terms,
        _build_terms_batch(
            doc_id=doc_ids[offsets[:-1]], n_tokens=np.diff(offsets), **sums
        ),
    ]


def _build_terms_batch(**columns: np.ndarray) -> pa.RecordBatch:
    num_rows = len(columns["doc_id"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _TERMS_SCHEMA
        ],
        schema=_TERMS_SCHEMA,
    )
