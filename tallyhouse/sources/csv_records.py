"""Split source CSV files into numbered records, using the same code path for files of any size.

A quote opens only at the start of a field, and a newline ends a record only outside quotes. Each file is divided
into chunks of whole lines. A chunk's final quote state is computed for both possible initial states (outside and
inside quotes). These summaries determine each chunk's actual initial state, so all chunks can be split in parallel.

The public functions return `file_name`, `record_no`, `record` and `fault`. The header is record 0, which is emitted
even for an empty file. A record that can't be read as text is null, with the reason in `fault`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    expr,
    is_valid_utf8,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.functions.text import count_occurrences
from tallyhouse.operators.combine import union_by_name
from tallyhouse.sources.tables import (
    INPUT_SCHEMAS,
    is_packed,
    scan_files,
    list_skipped_files,
)

CHUNK_LINES = 8_192

_CHUNK_KEY = ["file_name", "piece", "chunk"]
_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_FIELD_PATTERN = r'"(?<![^,\n]")(?:[^"]++|"")*+"?'
_RECORD_PATTERN = (
    rf'(?:\A|(?!\z))((?:[^"\r\n]++|\r(?!\n)|{_QUOTED_FIELD_PATTERN}|")*+)(?:\r?\n|\z)'
)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the .csv files under a directory, or from a Parquet table of packed CSV files."""
    if is_packed(path):
        return unpack_csv_records(
            spark.read.schema(INPUT_SCHEMAS["csv_files"]).parquet(path)
        )
    skipped_files = list_skipped_files(spark, path, ".csv").selectExpr(
        "file_name",
        "bigint(is_hidden) AS record_no",
        "if(is_hidden, 'hidden_name', NULL) AS fault",
    )
    return union_by_name(
        [
            _split_chunks_into_records(
                _group_lines_into_chunks(
                    scan_files(spark, path, ".csv", "text", lineSep="\n")
                )
            ),
            skipped_files,
        ]
    )


def unpack_csv_records(files: DataFrame) -> DataFrame:
    """Extract CSV records from a DataFrame with `file_name` and `file_text` columns."""
    text = substr(
        "file_text", when(col("file_text").startswith(_BYTE_ORDER_MARK), 2).otherwise(1)
    )
    terminated_text = concat(
        text, when(col("file_text").endswith("\n"), "").otherwise("\n")
    )
    chunk_pattern = lit(rf"(?:[^\n]*+\n){{1,{CHUNK_LINES}}}+")
    # Regex matching would silently replace invalid UTF-8, so split such files as Latin-1 and then restore the bytes.
    latin1_chunks = regexp_extract_all(
        decode(terminated_text.cast("binary"), "ISO-8859-1"), chunk_pattern, 0
    )
    raw_chunks = transform(
        latin1_chunks, lambda chunk: encode(chunk, "ISO-8859-1").cast("string")
    )
    utf8_chunks = regexp_extract_all(terminated_text, chunk_pattern, 0)
    chunks = posexplode(
        when(is_valid_utf8("file_text"), utf8_chunks).otherwise(raw_chunks)
    )
    files_with_size = files.select(
        "*", lit(0).alias("piece"), octet_length("file_text").alias("file_size")
    )
    chunked = files_with_size.select(
        "file_name", "piece", "file_size", chunks.alias("chunk", "text")
    )
    return _split_chunks_into_records(chunked.repartition(*_CHUNK_KEY))


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group consecutive lines within each input split into newline-terminated chunks."""
    numbered = lines.select(
        expr(
            "coalesce(url_decode(replace(_metadata.file_path, '+', '%2B')), '') AS file_name"
        ),
        col("_metadata.file_block_start").alias("piece"),
        "_metadata.file_size",
        monotonically_increasing_id().alias("place"),
        "value",
    )
    sorted_lines = sort_array(collect_list(struct("place", "value")))["value"]
    return numbered.groupBy(
        "file_name", "piece", expr(f"coalesce(place div {CHUNK_LINES}, 0) AS chunk")
    ).agg(
        F.max("file_size").alias("file_size"),
        concat(concat_ws("\n", sorted_lines), lit("\n")).alias("text"),
    )


def _restore_opening_quote(starts_in_quotes: Column) -> Column:
    """Prepend an opening quote to a chunk's text if it starts inside a quoted field."""
    return when(starts_in_quotes, concat(lit('"'), "text")).otherwise(col("text"))


def _chunk_positions(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state and record offset. A file's window holds one small row per `CHUNK_LINES` lines."""
    masked_texts = [
        regexp_replace(
            _restore_opening_quote(lit(in_quotes)), _QUOTED_FIELD_PATTERN, "_"
        )
        for in_quotes in (False, True)
    ]
    transitions = chunks.select(
        *_CHUNK_KEY,
        "file_size",
        octet_length("text").alias("bytes"),
        array(*masked_texts).alias("bare"),
    )
    transitions = transitions.withColumns(
        {
            "open_after": transform(
                "bare", lambda text: (~text.endswith("\n")).cast("int")
            ),
            "breaks": transform("bare", lambda text: count_occurrences(text, "\n")),
        }
    ).drop("bare")

    chunk_window = Window.partitionBy("file_name").orderBy("piece", "chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A chunk preserves the quote state, toggles it, or resets it to a fixed value. The latest reset is the anchor.
    toggle_count = count_if(expr("open_after[0] > open_after[1]")).over(
        preceding_window
    )
    anchor = last(
        expr("if(open_after[0] = open_after[1], open_after[0] + swaps, NULL)"), True
    ).over(preceding_window)
    states = (
        transitions.withColumn("swaps", toggle_count)
        .withColumn("anchor", anchor)
        .selectExpr(
            "*",
            "int((coalesce(anchor, 0) + swaps) % 2) AS state",
            "breaks[state] AS records",
            "open_after[state] = 1 AS ends_inside",
        )
    )
    # Total chunk size is the file size, plus 1 byte if a final newline was added, minus 3 if a BOM was stripped.
    is_padded = pmod(F.sum("bytes").over(file_window) - col("file_size"), lit(3)) == 1
    return states.select(
        *_CHUNK_KEY,
        (col("state") == 1).alias("begins_inside"),
        "ends_inside",
        "records",
        coalesce(F.sum("records").over(preceding_window), lit(0)).alias(
            "records_before"
        ),
        when(
            last("ends_inside").over(file_window), F.sum("records").over(file_window)
        ).alias("unclosed_no"),
        (is_padded & lead("chunk").over(chunk_window).isNull()).alias("is_padded"),
    )


def _split_chunks_into_records(chunks: DataFrame) -> DataFrame:
    """Split each chunk into records independently, then reassemble the few that span chunk boundaries."""
    # Regex matching would silently replace invalid UTF-8, so split such chunks as Latin-1 to preserve every byte.
    positioned_chunks = (
        chunks.join(_chunk_positions(chunks), _CHUNK_KEY)
        .withColumn("is_text", is_valid_utf8("text"))
        .withColumn(
            "text", expr("if(is_text, text, decode(binary(text), 'ISO-8859-1'))")
        )
        .withColumn("text", expr("if(is_padded, left(text, length(text) - 1), text)"))
    )
    records = posexplode(
        regexp_extract_all(
            _restore_opening_quote(col("begins_inside")), lit(_RECORD_PATTERN)
        )
    )
    split_records = positioned_chunks.select(
        "*", records.alias("place", "cut")
    ).selectExpr(
        *_CHUNK_KEY,
        "begins_inside OR ends_inside AS is_ragged",
        "records_before + place AS record_no",
        "begins_inside AND place = 0 AS continues",
        "ends_inside AND place = records AS breaks_off",
        "record_no <=> unclosed_no AS is_unclosed",
        "if(is_text, cut, try_validate_utf8(string(encode(cut, 'ISO-8859-1')))) AS record",
    )
    # An unclosed quote turns the rest of the file into one bad record, whose text is not collected.
    fragment = expr(
        "if(is_unclosed, NULL, substr(record, if(continues, 2, 1))) AS text"
    )
    reassembled_records = (
        split_records.where(
            "is_ragged AND (continues OR breaks_off) AND NOT (continues AND is_unclosed)"
        )
        .groupBy("file_name", "record_no", "is_unclosed")
        .agg(
            sort_array(collect_list(struct("piece", "chunk", fragment)))["text"].alias(
                "parts"
            )
        )
        .withColumn(
            "record",
            expr("if(exists(parts, part -> part IS NULL), NULL, concat_ws('', parts))"),
        )
    )
    return union_by_name(
        [split_records.where("NOT continues AND NOT breaks_off"), reassembled_records]
    ).selectExpr(
        "file_name",
        "greatest(record_no, bigint(is_unclosed)) AS record_no",
        "record",
        "CASE WHEN is_unclosed THEN 'unclosed_quote' WHEN record IS NULL THEN 'invalid_utf8' END AS fault",
    )
