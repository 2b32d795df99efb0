"""Parallel record boundary detection for multiline CSV files, with one task per file split.

A task that starts mid-file can't tell whether it is inside a quoted field, so Spark's built-in reader uses a single
task for each multiline file. This module evaluates every line under both starting states: ``opens`` means the line
ends inside quotes if it starts a record, and ``stays`` means it ends inside quotes if it starts inside them. When the
two agree, the line is a sync point: its final quote state doesn't depend on earlier lines. From there on, a line
starts inside quotes if the running count of ``opens`` lines is odd.

Only a quote at the start of a field opens a quoted field. An inch mark in an unquoted title is therefore a literal
character, as it is for a sequential parser, and doesn't invert the quote state for the rest of the file.

The running count is a distributed prefix sum. Each split has ``opens`` and ``stays`` flags, just like a line. One scan
computes them, a window over the splits gives each split's initial state, and the same window within a split gives the
state of each line. All lines are shuffled once, by split, and the lines of multiline records are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

_SPLIT_COLUMNS = ["file", "start", "length"]

# A quoted field without its closing quote.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
# A comma followed by a quoted or unquoted field, anchored at the end of the previous match.
_FIELD_PATTERN = rf'\G,({_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'
# Text that ends inside a quoted field. Characters trailing a closing quote count as part of the same field.
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?>{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'
)


def read_records(
    spark: SparkSession, path: str | list[str], line_ending: str
) -> DataFrame:
    """Read each raw CSV ``record`` without its line ending, flagging each file's first record with ``is_header``."""
    value = F.col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        F.monotonically_increasing_id().alias("line"),
        value,
        (_may_end_in_quotes(value) & value.rlike(_ENDS_IN_QUOTES_PATTERN)).alias(
            "opens"
        ),
        (
            ~value.contains('"')
            | (
                _may_end_in_quotes(value)
                & F.concat(F.lit('"'), value).rlike(_ENDS_IN_QUOTES_PATTERN)
            )
        ).alias("stays"),
    )
    is_non_empty = ~value.isin("", line_ending[:-1])
    is_header = (F.col("start") == 0) & (
        F.count_if(is_non_empty).over(_cumulative_window(_SPLIT_COLUMNS, "line", -1))
        == 0
    )
    record_start_split = F.coalesce(
        "home",
        F.raise_error(F.lit("The CSV files were split differently in two scans")),
    )
    joined_df = lines_df.join(
        _find_record_start_splits(lines_df), _SPLIT_COLUMNS, "left"
    ).withColumn("is_header", is_header)
    quote_state_df = _with_quote_state(
        joined_df, _SPLIT_COLUMNS, "line", at_first=record_start_split < F.col("start")
    )

    is_single_line = ~F.col("inside") & ~F.col("opens")
    merged_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "line", "value")))["value"], "\n"
    )
    multiline_groups = (
        quote_state_df.withColumn("record", _record_key())
        .where(~is_single_line)
        .groupBy("file", "record")
    )
    multiline_df = multiline_groups.agg(
        merged_lines.alias("value"), F.bool_or("is_header").alias("is_header")
    ).select("value", "is_header")
    records_df = (
        quote_state_df.where(is_single_line & is_non_empty)
        .select("value", "is_header")
        .union(multiline_df)
    )
    has_trailing_cr = F.lit(line_ending == "\r\n") & value.endswith("\r")
    record = F.when(has_trailing_cr, F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return records_df.select(record.alias("record"), "is_header")


def extract_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes and stopping where the record becomes malformed."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from ``extract_raw_fields``. An unquoted empty field becomes null."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _may_end_in_quotes(line: Column) -> Column:
    """Pre-filter lines so that most skip the regex.

    If the last quote follows an ordinary character, the line ends outside quotes regardless of its starting state.
    """
    from_last_quote = F.concat(F.lit('"'), F.substring_index(line, '"', -1))
    after_comma, after_quote = (
        line.endswith(F.concat(F.lit(prev_char), from_last_quote)) for prev_char in ',"'
    )
    return after_comma | after_quote | (line == from_last_quote)


def _find_record_start_splits(lines_df: DataFrame) -> DataFrame:
    """For each split, compute ``home``: the offset of the split where the record containing its first line starts."""
    line, opens, stays, inside = map(F.col, ("line", "opens", "stays", "inside"))
    splits_df = lines_df.groupBy(_SPLIT_COLUMNS).agg(
        F.max(F.when(opens == stays, line)).alias("settling"),
        F.collect_list(F.when(opens, line)).alias("opening"),
        (F.min(F.when(~stays, line)) < F.max(line)).alias("closes_early"),
    )
    is_odd = (
        F.size(F.filter("opening", lambda line_id: line_id >= F.zeroifnull("settling")))
        % 2
        == 1
    )
    transitions_df = splits_df.withColumns(
        {"opens": is_odd, "stays": is_odd == F.col("settling").isNotNull()}
    )
    last_start_split = F.max(
        F.when(~inside | F.col("closes_early"), F.col("start"))
    ).over(_cumulative_window(["file"], "start", -1))
    record_start_split = F.when(inside, last_start_split).otherwise(F.col("start"))
    return _with_quote_state(
        transitions_df, ["file"], "start", at_first=F.lit(False)
    ).select(*_SPLIT_COLUMNS, record_start_split.alias("home"))


def _with_quote_state(
    df: DataFrame, partition_cols: list[str], order_col: str, at_first: Column
) -> DataFrame:
    """Flag lines or splits that start ``inside`` quotes. ``at_first`` is each window partition's initial state."""
    preceding_window = _cumulative_window(partition_cols, order_col, -1)
    counted_df = df.withColumn("n_opened", F.count_if("opens").over(preceding_window))
    count_at_sync_point = F.max(
        F.when(F.col("opens") == F.col("stays"), F.col("n_opened"))
    ).over(preceding_window)
    return counted_df.withColumn(
        "inside",
        (F.col("n_opened") + F.coalesce(count_at_sync_point, at_first.cast("int"))) % 2
        == 1,
    )


def _record_key() -> Column:
    """Build a grouping key from the split and line where each line's record starts.

    The line is null for a split's last record, so continuation lines in later splits get the same key.
    """
    start_line = F.max(F.when(~F.col("inside"), F.col("line")))
    current_start, last_start = (
        start_line.over(_cumulative_window(_SPLIT_COLUMNS, "line", frame_end))
        for frame_end in (0, Window.unboundedFollowing)
    )
    return F.struct(
        F.nvl2(current_start, "start", "home").alias("split"),
        F.when(current_start < last_start, current_start).alias("line"),
    )


def _cumulative_window(
    partition_cols: list[str], order_col: str, frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
