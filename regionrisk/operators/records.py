"""Fault-tolerant parsing of CSV files, given as numbered lines, into records that may span multiple lines.

Whether a newline terminates a record depends on every preceding quote, which is why Spark's own reader parses such
a file in a single task. Here each file is split into blocks of lines. Each block is parsed speculatively from both
starting states, outside and inside quotes, and a window over one summary row per block resolves the actual state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.csv_records import decimal_number, strip_bom
from regionrisk.functions.measures import null_to_zero
from regionrisk.functions.text import null_to_empty
from regionrisk.operators.skew import lookup
from regionrisk.operators.uploads import LINES_PER_BLOCK
from regionrisk.sources.scratch import checkpoint

# A quote opens a quoted section only at the start of a cell. Text after the closing quote is appended to the cell.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_LINE_END_PATTERN = r"(?:\r\n?+|\n)"
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+{_LINE_END_PATTERN}"


def read_records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Parse lines into one row per record, numbered from 1 per file, with `status`, `cells` and parsed `numbers`.

    The status is `unclosed` if the file ends inside the record's quotes, `header` for the first record, `overlong`
    if it has more cells than the header, and otherwise `ok`. Blank lines are skipped. Unclosed and overlong records
    retain their raw `text`. An unclosed record may span most of a file, so its text is split across rows with
    increasing `part` numbers; all other rows are part 0.
    """
    fragments = checkpoint(_split_record_fragments(lines, lines_per_block))
    record_key = ["file_id", "record_no"]
    unclosed = F.col("unclosed")
    reassembled = (
        fragments.filter(F.col("cut") & ~unclosed)
        .groupBy(*record_key, "unclosed")
        .agg(_concat_in_order("part", "text"))
    )
    raw_records = (
        fragments.filter(~F.col("cut") | unclosed)
        .drop("cut")
        .unionByName(reassembled.withColumn("part", F.lit(0)))
    )

    raw_cells = F.regexp_extract_all(
        "text", F.lit(rf"({_CELL_PATTERN})(?:,|{_LINE_END_PATTERN})"), 1
    )
    parsed = raw_records.withColumn(
        "cells", F.when(~unclosed, F.transform(raw_cells, _unquote_cell))
    )
    header_widths = parsed.filter((F.col("record_no") == 1) & ~unclosed).select(
        "file_id", F.size("cells").alias("width")
    )
    status = (
        F.when(unclosed, "unclosed")
        .when(F.col("record_no") == 1, "header")
        .when(F.size("cells") > F.col("width"), "overlong")
        .otherwise("ok")
    )
    return lookup(parsed, header_widths, ["file_id"], "left").select(
        *record_key,
        status.alias("status"),
        "cells",
        F.transform("cells", decimal_number).alias("numbers"),
        "part",
        F.when(status.isin("unclosed", "overlong"), F.col("text")).alias("text"),
    )


def get_quarantined_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return unclosed and overlong records with their `text` and `reason`, plus any unreadable files."""
    malformed = records.filter(F.isnotnull("text"))
    malformed = malformed.select(
        "file_id", "record_no", "part", F.col("status").alias("reason"), "text"
    )
    if "fault" not in lines.columns:
        return malformed
    unreadable_files = lines.filter(F.isnotnull("fault")).select(
        "file_id", F.col("fault").alias("reason")
    )
    return malformed.unionByName(unreadable_files, allowMissingColumns=True)


def _split_record_fragments(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Return one `text` fragment per record and block. `cut` flags records that cross a block boundary."""
    block_lines = lines.select(
        "file_id",
        F.floor(F.col("line_no") / lines_per_block).alias("block"),
        "line_no",
        F.concat(null_to_empty("line"), F.lit("\n")).alias("text"),
    )
    blocks = checkpoint(
        block_lines.groupBy("file_id", "block").agg(_concat_in_order("line_no", "text"))
    )
    text = F.col("text")
    starts_in_quotes = F.col("inside")
    parser_input = (
        F.when(starts_in_quotes, _prepend_quote(text))
        .when(F.col("is_first"), strip_bom(text))
        .otherwise(text)
    )
    fragments = blocks.join(_compute_block_states(blocks), ["file_id", "block"])
    fragments = fragments.select(
        "*", F.posexplode(_split_records(parser_input)).alias("index", "piece")
    )

    record_no = (
        F.col("begun_before")
        + F.col("index")
        + F.when(starts_in_quotes, 0).otherwise(1)
    )
    is_continuation = starts_in_quotes & (F.col("index") == 0)
    return fragments.select(
        "file_id",
        record_no.alias("record_no"),
        F.when(is_continuation, F.col("ordinal")).otherwise(0).alias("part"),
        F.when(is_continuation, F.substr("piece", F.lit(2)))
        .otherwise(F.col("piece"))
        .alias("text"),
        (is_continuation | record_no.eqNullSafe(F.col("left_open"))).alias("cut"),
        record_no.eqNullSafe(F.col("never_closed")).alias("unclosed"),
    )


def _compute_block_states(blocks: DataFrame) -> DataFrame:
    """Resolve the parser state of each block.

    `inside` flags blocks that start inside quotes, `begun_before` counts the records started in earlier blocks,
    and `left_open` is the number of the record still unterminated at the end of the block, if any.
    """

    def summarise_block(text: Column) -> Column:
        def summarise_records(records: Column) -> Column:
            ends_in_quotes = ~F.coalesce(
                F.try_element_at(records, F.lit(-1)).rlike(rf"\A{_RECORD_PATTERN}"),
                F.lit(True),
            )
            return F.struct(
                F.size(records).alias("records"),
                ends_in_quotes.cast("int").alias("open"),
            )

        return F.transform(F.array(_split_records(text)), summarise_records)[0]

    text = F.col("text")
    file_window = Window.partitionBy("file_id").orderBy("block")
    states = blocks.select(
        "file_id",
        "block",
        summarise_block(text).alias("plain"),
        summarise_block(_prepend_quote(text)).alias("quoted"),
        F.when(text.startswith("\ufeff"), summarise_block(strip_bom(text))).alias(
            "unmarked"
        ),
    ).withColumn("ordinal", F.row_number().over(file_window) - 1)
    is_first = F.col("ordinal") == 0
    states = states.withColumn(
        "plain", F.coalesce(F.when(is_first, F.col("unmarked")), "plain")
    )

    # If both parses of a block end in the same quote state, that state is known regardless of earlier blocks.
    # Any other block either preserves or toggles the incoming state.
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    plain = F.col("plain")
    quoted = F.col("quoted")
    flips = F.col("flips")
    anchor_state = F.last(
        F.when(plain.open == quoted.open, plain.open + flips), ignorenulls=True
    ).over(preceding_window)
    states = states.withColumn(
        "flips", F.count_if(plain.open > quoted.open).over(preceding_window)
    )
    states = states.withColumn("inside", (null_to_zero(anchor_state) + flips) % 2 == 1)

    resolved = F.when(F.col("inside"), quoted).otherwise(plain)
    records_started = resolved.records - F.col("inside").cast("int")
    states = states.withColumn(
        "begun_before", null_to_zero(F.sum(records_started).over(preceding_window))
    )
    states = states.withColumn(
        "left_open", F.when(resolved.open == 1, F.col("begun_before") + records_started)
    )
    open_at_eof = F.last("left_open").over(
        file_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return states.withColumns({"is_first": is_first, "never_closed": open_at_eof}).drop(
        "plain", "quoted", "unmarked"
    )


def _split_records(text: Column) -> Column:
    """Split newline-terminated text into non-blank records. An unclosed record consumes the remaining text."""
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?s)[ \t]*+{_LINE_END_PATTERN}|({_RECORD_PATTERN}|.++)"), 1
    )
    return F.array_remove(matches, "")


def _prepend_quote(text: Column) -> Column:
    return F.concat(F.lit('"'), text)


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    ).alias(text_col)


def _unquote_cell(cell: Column) -> Column:
    quoted_content = F.regexp_extract(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})"', 1)
    unquoted = F.concat(
        F.replace(quoted_content, F.lit('""'), F.lit('"')),
        F.substr(cell, F.length(quoted_content) + 3),
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
