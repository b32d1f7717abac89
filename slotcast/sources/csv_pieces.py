"""Split CSV files of any size into pieces that can be parsed in parallel.

Each piece is self-contained CSV text: the file's header followed by complete records. Files on disk are read line by
line in Spark's input splits and grouped into blocks. A block starts inside a quoted field if and only if the preceding
blocks contain an odd number of quotes, so a running count over one narrow row per block finds records that span blocks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from slotcast.functions.csv_text import (
    first_record,
    is_well_formed,
    extract_record_remainder,
    trim_to_complete_records,
)
from slotcast.functions.evaluation import once
from slotcast.operators.joins import broadcast_if_small
from slotcast.session import materialize

LINES_PER_BLOCK = 4096
TEXT_BYTES_PER_TASK = 32 << 20

_BLOCK_KEY = ["uri", "split", "block"]


def split_into_pieces(files: DataFrame) -> DataFrame:
    """Return one or more rows per file, with ``content``, a ``piece`` sequence number and the file's other columns.

    ``files`` either lists each file's ``parts`` on disk or already has its ``content``. Piece 0 contains the part
    file's original header. A part file with malformed quoting yields a single unparseable piece.
    """
    if "content" in files.columns:
        return files if "piece" in files.columns else files.withColumn("piece", lit(0))

    # Spark's reader needs the paths on the driver. Collecting the listing as an Arrow table avoids recomputing it.
    spark = files.sparkSession
    listing = files.select("*", inline("parts")).drop("parts")
    parts = listing.toArrow()
    total_bytes = sum(parts["bytes"].to_pylist())
    tasks = max(
        total_bytes // TEXT_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    blocks = materialize(
        _read_blocks(spark, parts["location"].to_pylist(), tasks), "csv-blocks"
    )
    max_blocks = 2 * len(parts) + total_bytes // LINES_PER_BLOCK
    blocks_with_state = blocks.select(*_BLOCK_KEY, "text").join(
        broadcast_if_small(_resolve_quote_states(blocks), max_blocks), _BLOCK_KEY
    )
    has_spanning_records = blocks.filter("quotes % 2 = 1").count() > 0
    pieces = _with_headers(
        _align_to_record_boundaries(blocks_with_state, has_spanning_records), len(parts)
    )
    part_metadata = broadcast_if_small(
        spark.createDataFrame(parts, listing.schema).drop("location", "bytes"),
        len(parts),
    )
    return part_metadata.join(pieces, "uri").drop("uri")


def _concat_in_order(order_col: str, text: str) -> Column:
    return array_join(sort_array(collect_list(struct(order_col, text)))[text], "")


def _read_blocks(spark: SparkSession, locations: list[str], tasks: int) -> DataFrame:
    """Read lines into blocks and validate each block's quoting for both start states: outside and inside quotes."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations
    ]
    lines = spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    block = call_function("div", col("line"), lit(LINES_PER_BLOCK)).alias("block")
    text = col("text")
    has_odd_quotes = col("quotes") % 2 == 1
    return (
        lines.select("*", block)
        .repartition(tasks, *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY, "file_bytes")
        .agg(_concat_in_order("line", "text").alias("text"))
        .withColumns(
            {"bytes": octet_length(text), "quotes": regexp_count(text, lit('"'))}
        )
        .withColumn(
            "sound_outside",
            is_well_formed(
                concat(lit("\n"), text, when(has_odd_quotes, '"').otherwise(""))
            ),
        )
        .withColumn(
            "sound_inside",
            is_well_formed(
                concat(lit('"'), text, when(has_odd_quotes, "").otherwise('"'))
            ),
        )
    )


def _resolve_quote_states(blocks: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("uri")
    ordered_window = file_window.orderBy("split", "block")
    cumulative_quotes = F.sum("quotes").over(ordered_window)
    is_last = lead("block").over(ordered_window).isNull()
    # A line feed was appended to every line, and the reader strips the three-byte byte order mark if there is one.
    lacks_line_feed = (F.sum("bytes").over(ordered_window) - col("file_bytes")).isin(
        1, 1 - 3
    )
    has_valid_quoting = when(col("starts_inside"), col("sound_inside")).otherwise(
        col("sound_outside")
    )
    state_columns = {
        "number": row_number().over(ordered_window),
        "starts_inside": (cumulative_quotes - col("quotes")) % 2 == 1,
        "ends_inside": cumulative_quotes % 2 == 1,
        "unterminated": is_last & lacks_line_feed,
    }
    is_readable = bool_and(has_valid_quoting).over(file_window) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    return blocks.withColumns(state_columns).select(
        *_BLOCK_KEY, *state_columns, is_readable.alias("readable")
    )


def _align_to_record_boundaries(
    blocks: DataFrame, has_spanning_records: bool
) -> DataFrame:
    """Return each block's complete records, plus the records that span blocks. Only the latter are shuffled."""
    text = col("text")
    head = col("head")
    rest = col("rest")
    block_number = col("number")
    blocks = blocks.withColumn(
        "text", when(col("unterminated"), left(text, length(text) - 1)).otherwise(text)
    )

    def to_pieces(df: DataFrame, body_col: str) -> DataFrame:
        piece_text = when(col("readable"), col(body_col)).otherwise('"')
        return df.select(
            "uri", (2 * block_number).alias("piece"), piece_text.alias("text")
        )

    output_blocks = blocks.filter("readable OR number = 1")
    if not has_spanning_records:
        return to_pieces(output_blocks, "text")

    def split_partial_records(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "head",
                once(
                    when(
                        col("starts_inside"), extract_record_remainder(text)
                    ).otherwise("")
                ),
            )
            .withColumn("rest", substr(text, length(head) + 1))
            .withColumn(
                "body",
                once(
                    when(col("ends_inside"), trim_to_complete_records(rest)).otherwise(
                        rest
                    )
                ),
            )
        )

    fragments = posexplode(array(head, substr(rest, length("body") + 1))).alias(
        "opens", "text"
    )
    piece_number = F.max(when(col("opens") == 1, 2 * block_number + 1)).over(
        Window.partitionBy("uri").orderBy(block_number, "opens")
    )
    spanning_records = (
        split_partial_records(
            blocks.filter("readable AND (starts_inside OR ends_inside)")
        )
        .select("uri", block_number, fragments)
        .filter(text != "")
        .withColumn("piece", piece_number)
        .groupBy("uri", "piece")
        .agg(_concat_in_order("number", "text").alias("text"))
    )
    return to_pieces(split_partial_records(output_blocks), "body").unionByName(
        spanning_records
    )


def _with_headers(pieces: DataFrame, num_parts: int) -> DataFrame:
    # A leading empty line stops the parser from treating a record's first character as a byte order mark.
    piece = col("piece")
    text = concat(lit("\n"), "text")
    first_records = pieces.select(
        "uri", piece, once(first_record(text)).alias("record")
    ).filter(col("record") != "")
    headers = first_records.groupBy("uri").agg(
        F.min(struct(piece, "record")).alias("header")
    )
    # A part file containing only empty lines has no header, so only its first block is kept.
    offset_from_header = coalesce(piece - col("header.piece"), when(piece == 2, 0))
    content = when(
        offset_from_header > 0, concat(lit("\n"), "header.record", lit("\r"), text)
    ).otherwise(text)
    return (
        pieces.join(broadcast_if_small(headers, num_parts), "uri", "left")
        .filter(offset_from_header >= 0)
        .select("uri", content.alias("content"), offset_from_header.alias("piece"))
    )
