"""Reconstruct conversation threads from quoted text, using only built-in Spark functions.

A line's quote level is its number of leading ">". The lines and sentences of each level are normalised and hashed, and
each quoted passage is joined to the first message in the conversation that contains it unquoted. A message's parent is
the message it quotes at the lowest level, falling back to the previous message. The first reply to a message continues
its thread; each later reply starts a new thread.

No step collects a whole conversation: messages are numbered with a range-partitioned sort, and threads are resolved by
pointer doubling. Text is parsed without a shuffle and materialized once; threading uses only numbers and hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from pricelens.llm.bulk import in_bulk
from pricelens.storage.scratch import (
    IterationScratch,
    keeps_only_result,
    lookup_side,
    materialize,
    measure,
    weigh,
)

_QUOTE_PREFIX = r"\A(?:[ \t]*+>)++"
_ATTRIBUTION = (
    r"(?iu)\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:\n]{0,80}:\s*\z"
)
# End punctuation before whitespace, or a blank line. The leading character class lets the regex skip ahead quickly.
_SENTENCE_END = r"[.!?\n](?:(?<!\n)(?=\s)|(?<=\n)[ \t]*+(?=\n))"
_MESSAGE_KEY = ["conv", "message_no"]


@in_bulk
def link_replies(messages: DataFrame, min_passage_chars: int = 3) -> DataFrame:
    """Return one row per message (conv_id, turn, role, text), with quotes and attribution lines stripped from `text`.

    Adds `message_no` (zero-based, ordered by turn), `reply_to` (the parent's message_no; null for the first message),
    `by_quote` (whether the parent was inferred from a quote), `quote_depth` (the maximum quote level), `thread` (the
    message_no of the thread's root) and `position` (the index within the thread).

    Identical rows are deduplicated. Messages with the same turn are distinguished and ordered by a content hash, null
    turns sort last, and messages with a null conv_id form one conversation. Null text is treated as empty. ">" inside
    a fenced code block is not a quote marker. Quotes are stripped even if they match no earlier message. If several
    messages are quoted at the lowest level, the parent is the one with the most quoted characters, then the latest.
    """
    parsed = materialize(
        _parsed(_add_digest_and_row_id(messages), min_passage_chars), compression="zstd"
    )
    added_columns = (
        "message_no",
        "reply_to",
        "by_quote",
        "quote_depth",
        "thread",
        "position",
    )
    return parsed.join(lookup_side(_resolve_thread_positions(parsed)), "row").select(
        "conv_id", "turn", "role", "text", *added_columns
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Format the threads from `link_replies` as chat transcripts, splitting long threads into parts to bound row size.

    Returns conv_id, thread, part, replies_to (the parent message_no of the part's first message), turns, n_messages,
    n_quote_links and text. A null role is written as "unknown".
    """
    formatted = concat(
        lit("<|"), coalesce("role", lit("unknown")), lit("|>\n"), "text", lit("<|end|>")
    )
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", formatted.alias("text")))
    )
    part = floor(col("position") / messages_per_part).alias("part")
    return linked.groupBy("conv_id", "thread", part).agg(
        min_by("reply_to", "position").alias("replies_to"),
        sorted_messages["turn"].alias("turns"),
        count("*").alias("n_messages"),
        count_if("by_quote").alias("n_quote_links"),
        array_join(sorted_messages["text"], "\n").alias("text"),
    )


def _add_digest_and_row_id(messages: DataFrame) -> DataFrame:
    """Add a content hash (`digest`) and a unique id (`row`). The id is only stable once the result is materialized."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    typed = messages.select(
        "conv_id", col("turn").cast("long"), col("role").cast("string"), text
    )
    return typed.withColumns(
        {"digest": xxhash64("role", "text"), "row": monotonically_increasing_id()}
    )


@keeps_only_result
def _resolve_thread_positions(parsed: DataFrame) -> DataFrame:
    """Return (row, message_no, reply_to, by_quote, thread, position) for each deduplicated message."""
    numbered = weigh(_assign_message_numbers(parsed))
    quoted = _find_quoted_messages(parsed.join(numbered.as_join_side(), "row"))
    reply_exprs = (
        "coalesce(quoted, nullif(message_no - 1, -1)) reply_to",
        "quoted IS NOT NULL by_quote",
    )
    replies = materialize(
        numbered.table.join(quoted, _MESSAGE_KEY, "left").selectExpr(
            "row", *_MESSAGE_KEY, *reply_exprs
        )
    )
    return replies.join(_assign_threads(replies), _MESSAGE_KEY).drop("conv")


def _assign_message_numbers(parsed: DataFrame) -> DataFrame:
    """Return (row, conv, message_no) per distinct message. `conv` is a non-null surrogate key for conv_id.

    `message_no` is the message's index among its conversation's rows in a sorted range partition, plus that
    conversation's message count in all preceding partitions.
    """
    sort_keys = ["conv_id", asc_nulls_last("turn"), "digest"]
    indexed = materialize(
        parsed.groupBy("conv_id", "turn", "digest")
        .agg(F.min("row").alias("row"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "conv_id",
            "row",
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("place"),
        )
    )
    partition_stats = indexed.groupBy("conv_id", "range").agg(
        count("*").alias("messages"), F.min("place").alias("first")
    )
    running_window = Window.partitionBy("conv_id").orderBy("range")
    offset = F.sum("messages").over(running_window) - col("messages") - col("first")
    # Wrap the join key in a struct so that rows with a null conv_id still match.
    join_key = struct("conv_id", "range").alias("stretch")
    offsets = lookup_side(
        partition_stats.select(
            join_key,
            F.min("first").over(running_window).alias("conv"),
            offset.alias("shift"),
        )
    )
    with_offsets = indexed.select(join_key, "row", "place").join(offsets, "stretch")
    return with_offsets.selectExpr("row", "conv", "place + shift AS message_no")


def _parsed(messages: DataFrame, min_chars: int) -> DataFrame:
    """Parse each message into unquoted `text`, its passage hashes (`said`) and quoted passages by level (`quotes`)."""

    def parse_line(text: Column, is_code: Column) -> Column:
        prefix = when(is_code | ~text.contains(">"), "").otherwise(
            regexp_extract(text, _QUOTE_PREFIX, 0)
        )
        level = length(prefix) - length(replace(prefix, lit(">")))
        return struct(
            level.alias("level"), substr(text, length(prefix) + 1).alias("text")
        )

    def parse_block(block: Column, index: Column) -> Column:
        return transform(
            split(block, "\n"), lambda text: parse_line(text, index % 2 == 1)
        )

    def is_not_attribution(line: Column, index: Column) -> Column:
        next_line = get("lines", index + 1)
        next_is_blank = (next_line["level"] == line["level"]) & (
            trim(next_line["text"]) == ""
        )
        following = when(next_is_blank, get("lines", index + 2)).otherwise(next_line)
        is_candidate = (following["level"] > line["level"]) & rtrim(
            line["text"]
        ).endswith(":")
        return when(is_candidate, ~line["text"].rlike(_ATTRIBUTION)).otherwise(True)

    def extract_passages(level: Column) -> Column:
        text = array_join(
            transform("lines", lambda line: when(line["level"] == level, line["text"])),
            "\n",
            "",
        )
        return _hash_passages(text, min_chars)

    def build_quote(level: Column) -> Column:
        return struct(level.alias("level"), extract_passages(level).alias("passages"))

    # Normalising line endings frees up the carriage return as a delimiter for code fences.
    normalised_text = concat(lit("\n"), regexp_replace("text", "\r\n?", "\n"))
    blocks = split(replace(normalised_text, lit("\n```"), lit("\r```")), "\r")
    unquoted_text = array_join(
        F.filter("lines", lambda line: line["level"] == 0)["text"], "\n"
    )
    return (
        messages.withColumn("lines", flatten(transform(blocks, parse_block)))
        .withColumn("lines", F.filter("lines", is_not_attribution))
        .select(
            *("row", "conv_id", "turn", "digest", "role"),
            btrim(regexp_replace(unquoted_text, "\n\n\n+", "\n\n"), lit(" \t\n")).alias(
                "text"
            ),
            array_max("lines.level").alias("quote_depth"),
            extract_passages(lit(0))["passage"].alias("said"),
            transform(
                array_remove(array_distinct("lines.level"), 0), build_quote
            ).alias("quotes"),
        )
    )


def _hash_passages(text: Column, min_chars: int) -> Column:
    """Return (passage, chars) for each line and sentence: the hash and length of its lowercased letters and digits.

    Sentences match rewrapped text, and lines match unpunctuated text. A carriage return marks each sentence boundary.
    """

    def split_lines_and_sentences(marked: Column) -> Column:
        return concat(
            split(replace(marked, lit("\r")), "\n"),
            split(replace(marked, lit("\n")), "\r"),
        )

    def hash_passage(passage: Column) -> Column:
        return struct(
            xxhash64(passage).alias("passage"), length(passage).alias("chars")
        )

    normalised = regexp_replace(
        regexp_replace(lower(text), _SENTENCE_END, "\r$0"), r"[^\p{L}\p{N}\r\n]++", ""
    )
    passages = array_distinct(
        flatten(transform(array(normalised), split_lines_and_sentences))
    )
    return F.filter(
        transform(passages, hash_passage), lambda passage: passage["chars"] >= min_chars
    )


def _find_quoted_messages(messages: DataFrame) -> DataFrame:
    """Return (conv, message_no, quoted). Each passage has one source, so common phrases cannot fan out the join."""
    unquoted = messages.select(*_MESSAGE_KEY, explode("said").alias("passage"))
    quotes = messages.select(*_MESSAGE_KEY, inline("quotes")).select(
        *_MESSAGE_KEY, "level", inline("passages")
    )
    sources = materialize(
        unquoted.groupBy("conv", "passage").agg(F.min("message_no").alias("quoted"))
    )
    return (
        quotes.join(sources.hint("merge"), ["passage", "conv"])
        .filter("quoted < message_no")
        .groupBy(*_MESSAGE_KEY, "level", "quoted")
        .agg(F.sum("chars").alias("chars"))
        .groupBy(_MESSAGE_KEY)
        .agg(F.max(struct(-col("level"), "chars", "quoted"))["quoted"].alias("quoted"))
    )


def _assign_threads(replies: DataFrame) -> DataFrame:
    """Return (conv, message_no, thread, position), using pointer doubling to find each message's thread root."""
    first_replies = replies.groupBy("conv", "reply_to").agg(
        F.min("message_no").alias("message_no")
    )
    parents = replies.select(_MESSAGE_KEY).join(first_replies, _MESSAGE_KEY, "left")
    state = parents.selectExpr(
        *_MESSAGE_KEY,
        "coalesce(reply_to, message_no) thread",
        "nvl2(reply_to, 1L, 0L) position",
    )
    scratch = IterationScratch(replies.sparkSession)
    max_hops = 1
    while True:
        with scratch.next_pass():
            state, metrics = measure(state, farthest=zeroifnull(F.max("position")))
        if metrics["farthest"] < max_hops:
            return state
        ancestors = state.toDF("conv", "thread", "further", "distance").hint("merge")
        joined = state.join(ancestors, ["conv", "thread"])
        state = joined.selectExpr(
            *_MESSAGE_KEY, "further AS thread", "position + distance AS position"
        )
        max_hops *= 2
