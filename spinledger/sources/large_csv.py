"""CSV grammar and distributed record parsing for files that are too large for one task.

A quote opens a quoted cell only if it is the cell's first character and a later quote closes it.
Any other quote is literal, as in `Remix 12"`. Quoted cells may contain line breaks, so parsing a
line depends on whether it starts inside quotes. For each line and each *block* (the file split read
by one task), the ending quote state is therefore computed for both possible starting states.
Composing these transitions gives the actual starting state of every line.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from spinledger.toolkit.ranking import with_row_numbers
from spinledger.toolkit.scratch import materialize

# Possessive quantifiers keep matching linear in the input length and avoid stack overflows.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
CELL = rf'(?:"{_QUOTED_TEXT}")?+[^,\r\n]*+'
RECORD = rf"(?=[^\r\n]){CELL}(?:,{CELL})*+"
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+[,\r])*+"{_QUOTED_TEXT}\z'
_HAS_CLOSING_QUOTE = rf'\A{_QUOTED_TEXT}"'

_BLOCK = ["file_path", "block"]
_RECORDS_PER_BLOCK = 2**33


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble lines (`file_path`, `block`, `line`) directly from a scan into one row per `record`.

    `row_no` is 0 for the header. `serial` is unique and increases within each file.
    """
    fragments = materialize(_split_into_fragments(lines))
    fragment_no = col("number")
    full_text = concat_ws(
        "\n", "text", when(fragment_no == col("pieces"), col("continuation"))
    )
    records = posexplode(regexp_extract_all(full_text, lit(RECORD), 0)).alias(
        "place", "record"
    )
    row_no = col("records_before") + col("records_before_piece") + col("place")
    return (
        fragments.filter(fragment_no > 0)
        .join(materialize(_group_fragments_by_block(fragments)), _BLOCK)
        .select("*", records)
        .select(
            "file_path",
            row_no.alias("row_no"),
            (col("first_block") * _RECORDS_PER_BLOCK + row_no).alias("serial"),
            "record",
        )
    )


def _split_into_fragments(lines: DataFrame) -> DataFrame:
    """Split each block at unquoted line feeds. Fragment 0 continues the previous block's text."""
    line = col("line")
    has_closing_quote = line.contains('"') & line.rlike(_HAS_CLOSING_QUOTE)
    lines = lines.withColumns(
        {"closes": has_closing_quote, "line_no": monotonically_increasing_id()}
    )
    lines = lines.withColumns(
        {
            "from_outside": col("closes") & line.rlike(_ENDS_IN_QUOTES),
            "from_inside": ~col("closes")
            | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES),
        }
    )
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_inside = col("inside")
    ends_inside = col("ends_inside")
    block_starts_inside = col("carried")
    is_closed_later = col("closed_later") | _any_following("closes", block_window)
    balanced_line = concat_ws(
        "", when(starts_inside, '"'), line, when(ends_inside, '"')
    )
    return (
        lines.join(materialize(_carried(lines)), _BLOCK)
        .withColumn(
            "ends_inside",
            _ends_in_quotes(block_window, block_starts_inside) & is_closed_later,
        )
        .withColumn(
            "inside", coalesce(lag(ends_inside).over(block_window), block_starts_inside)
        )
        .withColumn(
            "begun",
            regexp_count(balanced_line, lit(RECORD)) - starts_inside.cast("int"),
        )
        .withColumns(
            {
                "number": count_if(~starts_inside).over(running_window),
                "before": F.sum("begun").over(running_window) - col("begun"),
            }
        )
        .groupBy(*_BLOCK, "number")
        .agg(
            _concat_in_order("line", order="line_no").alias("text"),
            F.min("before").alias("records_before_piece"),
            F.sum("begun").alias("begun"),
        )
    )


def _carried(lines: DataFrame) -> DataFrame:
    """Flag whether each block starts inside quotes and whether a later one has a closing quote."""
    transition = when(col("closes"), struct("line_no", "from_outside", "from_inside"))
    transitions = sort_array(collect_list(transition))

    def apply_transition(in_quotes: Column, transition: Column) -> Column:
        return when(in_quotes, transition.from_inside).otherwise(
            transition.from_outside
        )

    file_window = Window.partitionBy("file_path").orderBy("block")
    return (
        lines.groupBy(*_BLOCK)
        .agg(
            aggregate(transitions, lit(False), apply_transition).alias("from_outside"),
            aggregate(transitions, lit(True), apply_transition).alias("from_inside"),
            bool_or("closes").alias("closes"),
        )
        .withColumn("closed_later", _any_following("closes", file_window))
        .withColumn(
            "ends_inside",
            _ends_in_quotes(file_window, lit(False)) & col("closed_later"),
        )
        .select(
            *_BLOCK,
            "closed_later",
            lag("ends_inside", 1, False).over(file_window).alias("carried"),
        )
    )


def _ends_in_quotes(order: WindowSpec, starts_inside: Column) -> Column:
    """Flag lines or blocks that end inside quotes. Each preserves, toggles or resets that state."""
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_toggled = count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    last_reset = last(
        when(from_outside == from_inside, from_inside != is_toggled), ignorenulls=True
    )
    return coalesce(last_reset.over(running_window), starts_inside) != is_toggled


def _any_following(flag_col: str, order: WindowSpec) -> Column:
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_if(flag_col).over(running_window) < count_if(flag_col).over(
        full_window
    )


def _group_fragments_by_block(fragments: DataFrame) -> DataFrame:
    """Return each block's fragment count, record offset and last fragment's `continuation`."""
    blocks = fragments.groupBy(*_BLOCK).agg(
        F.max("number").alias("pieces"),
        _sum_preceding_blocks(F.max("number")).alias("pieces_before"),
        _sum_preceding_blocks(F.sum("begun")).alias("records_before"),
    )
    first_block = F.min("pos").over(Window.partitionBy("file_path"))
    blocks = with_row_numbers(blocks, _BLOCK).withColumn("first_block", first_block)
    continuations = (
        fragments.filter(col("number") == 0)
        .join(blocks, _BLOCK)
        .groupBy("file_path", col("pieces_before").alias("last_piece"))
        .agg(_concat_in_order("text", order="block").alias("continuation"))
    )
    block_ends = blocks.withColumn("last_piece", col("pieces_before") + col("pieces"))
    return block_ends.join(continuations, ["file_path", "last_piece"], "left")


def _sum_preceding_blocks(count: Column) -> Column:
    file_window = Window.partitionBy("file_path").orderBy("block")
    return F.sum(count).over(file_window) - count


def _concat_in_order(text_col: str, order: str) -> Column:
    """Return an aggregate that joins `text_col` values with newlines, sorted by `order`."""
    return array_join(sort_array(collect_list(struct(order, text_col)))[text_col], "\n")
