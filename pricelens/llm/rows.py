"""Row deduplication, filtering and sampling helpers shared by the operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from pricelens.storage.scratch import lookup_side, materialize, weigh


def column(name: str) -> Column:
    """Return the named column, quoting the name so that special characters are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return the row with the greatest `content_col` value for each id, dropping rows with a null id.

    Duplicate detection reads only the id column, and only rows with duplicate ids are aggregated.
    """
    valid_df = df.filter(col(id_col).isNotNull())
    duplicate_ids = weigh(
        valid_df.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    if not duplicate_ids.rows:
        return valid_df
    row_struct = struct(*map(column, df.columns))
    deduplicated_df = (
        valid_df.join(duplicate_ids.as_join_side(), id_col, "left_semi")
        .groupBy(id_col)
        .agg(max_by(row_struct, struct(content_col, to_json(row_struct))).alias("row"))
    )
    return deduplicated_df.select("row.*").unionByName(
        valid_df.join(duplicate_ids.as_join_side(), id_col, "left_anti")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text), deduplicated with `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in `excluded_ids`, preserving column order."""
    filtered_docs = docs.join(
        lookup_side(excluded_ids.select("doc_id")), "doc_id", "left_anti"
    )
    return filtered_docs.select(*map(column, docs.columns))


def sample_training_rows(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to `max_rows` distinct rows in hash order, totalling at most `max_bytes` in `text_col`."""
    hashed_df = materialize(
        df.withColumn("draw", xxhash64(*df.columns)).dropDuplicates(["draw"])
    )
    text_sizes = (
        hashed_df.select("draw", zeroifnull(octet_length(text_col)))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for row_hash, n_bytes in text_sizes:
        if n_bytes <= remaining_bytes:
            sampled_hashes.append(row_hash)
            remaining_bytes -= n_bytes
    sampled_hashes_df = df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    return (
        hashed_df.join(broadcast(sampled_hashes_df), "draw")
        .orderBy("draw")
        .drop("draw")
        .toArrow()
    )
