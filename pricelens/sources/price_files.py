"""Reader for tagged price CSV files: a caption on line 1, column tags such as '#date' on line 2, then the records.

Column order varies by file, which Spark's CSV source does not support. Each file is therefore read as a single string
and parsed against its own tag row with native expressions, avoiding joins and Python UDFs. Files too large to read
whole are first split into pieces, each with the same format as a small file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    flatten,
    get,
    isnull,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from pricelens.functions import ColumnOrName
from pricelens.functions.text import column_name
from pricelens.operators.cleaning import drop_tag_rows
from pricelens.operators.frames import union_by_name
from pricelens.sources.archive import PRICE_FIELDS
from pricelens.sources.landing import (
    FileListing,
    file_metadata_columns,
    restore_full_names,
)
from pricelens.storage.files import literal_path
from pricelens.storage.scratch import lookup_side, materialize

# Strings that data providers use for missing values.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

WHOLE_FILE_BYTES = 8 * 1024 * 1024
LINES_PER_PIECE = 4096
_CHUNKS_PER_FILE = 128
_BYTES_PER_TASK = 128 * 1024 * 1024

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear on any input.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = rf'(?:{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"
_FIRST_OF_SEVERAL_RECORDS = rf"\A({_FIELD}(?:,{_FIELD})*+\r?)\n"
_UNTERMINATED_QUOTE = rf"\A(?:{_FIELD}(?:,|\r?\n))*+{_QUOTED_TEXT}\z"

_FILE_KEYS = ["source_file", "landed_at"]
_CHUNK_KEYS = [*_FILE_KEYS, "split", "chunk"]


def _parse_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""
    raw = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return transform(
        raw,
        lambda field: when(
            field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
        ).otherwise(field),
    )


def _parse_tag_row(content: ColumnOrName) -> Column:
    """Return the fields of line 2, or null if the line is missing."""
    return _parse_fields(get(split(substring_index(content, "\n", 2), "\n"), 1))


def build_column_report(files: DataFrame) -> DataFrame:
    """Report each column name's file count, spelling count, position range and number of files that duplicate it."""
    tags = files.select(
        "source_file", posexplode(_parse_tag_row("content")).alias("position", "tag")
    )
    n_occurrences = count("*").over(Window.partitionBy("source_file", "column_name"))
    return (
        tags.withColumn("column_name", column_name("tag"))
        .filter("column_name <> ''")
        .withColumn("colliding_file", when(n_occurrences > 1, col("source_file")))
        .groupBy("column_name")
        .agg(
            count_distinct("source_file").alias("n_files"),
            count_distinct("tag").alias("n_spellings"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            count_distinct("colliding_file").alias("colliding_files"),
        )
    )


def parse_price_files(files: DataFrame) -> DataFrame:
    """Parse files, given as `source_file`, `landed_at` and `content`, into records with string fields.

    A file with no DATE column or a duplicate column name yields a row with `problem` set instead of records.
    `line_no` is the 1-based line number on which a record starts.
    """
    names = array_remove("names", "")
    problem = when(
        ~coalesce(array_contains("names", "DATE"), lit(False)), "no DATE column"
    ).when(size(array_distinct(names)) < size(names), "a column name is repeated")
    body = when(isnull("problem"), get(split("content", "\n", 3), 2))
    fields_by_line = flatten(
        transform(regexp_extract_all(body, lit(_RECORD)), _parse_fields_by_line)
    )
    first_line = col("first_line") if "first_line" in files.columns else lit(3)
    parsed = (
        files.withColumn("names", transform(_parse_tag_row("content"), column_name))
        .withColumn("problem", problem)
        .withColumn(
            "places",
            array(*(array_position("names", name) - 1 for name in PRICE_FIELDS)),
        )
        .select("*", posexplode_outer(fields_by_line).alias("line", "fields"))
        .filter("fields IS NOT NULL OR problem IS NOT NULL")
        .select(
            "source_file",
            (first_line + col("line")).cast("long").alias("line_no"),
            "landed_at",
            *(
                expr(f"get(fields, int(places[{i}])) AS {field}")
                for i, field in enumerate(PRICE_FIELDS.values())
            ),
            "problem",
        )
    )
    return drop_tag_rows(parsed)


def _parse_fields_by_line(record: Column) -> Column:
    """Return one element per line of a record: its fields for the first line, null for continuation or empty lines."""
    fields = when(record != "", transform(_parse_fields(record), _null_if_missing))
    return concat(
        array(fields),
        array_repeat(lit(None).cast("array<string>"), _count_line_breaks(record)),
    )


def _count_line_breaks(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_VALUES), text)


class PriceFiles:
    """Parses the given files and folders, described by `listing`, into `records`."""

    def __init__(self, spark: SparkSession, paths: Sequence[str], listing: FileListing):
        self._parsed = parse_price_files(
            _read_texts(spark, list(map(literal_path, paths)), listing)
        )
        self._listing, self._seen = listing, Observation()
        observed = self._parsed.observe(self._seen, count("problem").alias("problems"))
        self.records = observed.filter("problem IS NULL").drop("problem")

    def unreadable(self) -> DataFrame | None:
        """Return the files with a `problem`, or None if there are none. Blocks until `records` has been computed."""
        if not self._seen.get["problems"]:
            return self._listing.empty
        invalid_files = (
            self._parsed.filter("problem IS NOT NULL")
            .select("source_file", "problem")
            .distinct()
        )
        return self._listing.with_empty(invalid_files)


def _read_texts(
    spark: SparkSession, paths: list[str], listing: FileListing
) -> DataFrame:
    """Read small files whole and split large files into pieces."""
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_df = spark.read.text(paths, wholetext=True).filter(is_small)
    small_df = small_df.select(
        *file_metadata_columns(),
        col("value").alias("content"),
        lit(3).alias("first_line"),
    )
    dfs = [listing.pack(small_df, _BYTES_PER_TASK)]
    if listing.largest > WHOLE_FILE_BYTES:
        dfs.append(
            _pieces(
                _chunk_lines(spark.read.text(paths, lineSep="\n").filter(~is_small))
            )
        )
    return restore_full_names(union_by_name(dfs), listing.folder)


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group consecutive lines of each file split into `text` chunks. The two header lines form their own chunk."""
    indexed_lines = lines.select(
        *file_metadata_columns(),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("order"),
        "value",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_FILE_KEYS, "split").orderBy("order")
    )
    return (
        indexed_lines.withColumn("number", row_number)
        .withColumn(
            "chunk",
            expr(f"if(split = 0 AND number <= 2, -1, number div {LINES_PER_PIECE})"),
        )
        .groupBy(*_CHUNK_KEYS)
        .agg(
            array_join(
                sort_array(collect_list(struct("number", "value")))["value"], "\n"
            ).alias("text"),
            count("*").alias("n_lines"),
        )
    )


def _pieces(chunks: DataFrame) -> DataFrame:
    """Build pieces from chunks, prepending the file header. A record spanning chunks joins the piece it starts in."""
    # Cap the rows per file: Spark reads batches of thousands of rows, which would be gigabytes for rows this large.
    chunks = materialize(chunks, maxRecordsPerFile=_CHUNKS_PER_FILE)
    fragments_expr = """stack(2,
        earlier_piece, if(rest >= 0, left(text, rest), NULL),
        piece, if(chunk >= 0, substr(text, rest + 2), NULL)
    ) AS (first_line, fragment)"""
    sorted_fragments = sort_array(collect_list(struct("split", "chunk", "fragment")))
    return (
        chunks.join(lookup_side(_compute_chunk_layout(chunks)), _CHUNK_KEYS)
        .selectExpr(*_CHUNK_KEYS, "header", fragments_expr)
        .groupBy(*_FILE_KEYS, "first_line", "header")
        .agg(concat_ws("\n", "header", sorted_fragments["fragment"]).alias("content"))
        .drop("header")
    )


def _compute_chunk_layout(chunks: DataFrame) -> DataFrame:
    """Return each chunk's file `header`, `piece` and `earlier_piece`. Pieces are identified by their first line number.

    `rest` is the length of the chunk's leading text that belongs to the previous piece, or -1.
    """
    running_window = Window.partitionBy(*_FILE_KEYS).orderBy("split", "chunk")
    start_line = F.sum("n_lines").over(running_window) - col("n_lines") + 1
    first_record_line = expr(
        "CASE WHEN NOT starts_open THEN line WHEN rest >= 0 THEN line + rest_lines END"
    )
    return (
        _with_quote_state(chunks, running_window)
        .withColumns(
            {"line": start_line, "header": first("header").over(running_window)}
        )
        .withColumn("piece", F.max(first_record_line).over(running_window))
        .withColumn("earlier_piece", lag("piece", default=1).over(running_window))
        .selectExpr(
            *_CHUNK_KEYS,
            "header",
            "piece",
            "earlier_piece",
            "if(starts_open, rest, -1) AS rest",
        )
    )


def _with_quote_state(chunks: DataFrame, window: WindowSpec) -> DataFrame:
    """Summarize each chunk and add `starts_open`, which is true if the chunk starts inside a quoted field.

    This depends on all preceding chunks, so each chunk's end state is computed for both possible start states and
    only those flags are propagated through the file. A chunk either resets the state (same end state in both cases),
    preserves it or flips it. The state at any chunk follows from the last reset and the number of flips since then.
    """
    is_body = col("chunk") >= 0
    quote_prefixed = concat(lit('"'), "text")
    continuation = regexp_extract(quote_prefixed, _FIRST_OF_SEVERAL_RECORDS, 1)
    summaries = chunks.select(
        *_CHUNK_KEYS,
        "n_lines",
        when(~is_body, col("text")).alias("header"),
        (is_body & col("text").rlike(_UNTERMINATED_QUOTE)).alias("open_from_outside"),
        (is_body & quote_prefixed.rlike(_UNTERMINATED_QUOTE)).alias("open_from_inside"),
        (length(continuation) - 1).alias("rest"),
        (_count_line_breaks(continuation) + 1).alias("rest_lines"),
    )
    reset_offset = expr(
        "if(open_from_outside = open_from_inside, int(open_from_outside) - flips, NULL)"
    )
    return (
        summaries.withColumn(
            "flips",
            count_if(expr("open_from_outside AND NOT open_from_inside")).over(window),
        )
        .withColumn(
            "ends_open",
            (
                last(reset_offset, ignorenulls=True).over(window) + col("flips")
            ).bitwiseAND(1),
        )
        .withColumn("starts_open", lag("ends_open", default=0).over(window) == 1)
    )
