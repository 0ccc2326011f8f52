"""Split CSV files with one or more header rows into records, from a table of file contents or a directory.

Both readers return one row per record, with ``file_id``, ``file``, ``delivered_at``, the raw ``text``,
the parsed ``fields``, a ``number`` that is unique within the file, and ``header``, the layout
metadata derived from the file's header rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    expr,
    get,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinfold.functions.csv_text import (
    ends_in_quotes,
    split_fields,
    split_records,
    strip_bom,
    without_carriage_return,
)
from kinfold.operators.joins import lookup
from kinfold.operators.ordering import top_per_group
from kinfold.runtime import checkpoint, scratch_table, scratch_table_with_metrics

FILE_COLUMNS = ("file_id", "file", "delivered_at")
# A multi-row header leaves the key column unnamed, but an extra row below the header may name it.
KEY_COLUMN = "track_id"
_KEY_ROW_PATTERN = rf'\A("?){KEY_COLUMN}\1(?:,(?:"")?+)*+\z'


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's header row count and expected column names, with header levels joined by ``_``.

    A ``fixed`` layout requires exactly these columns in this order; otherwise they are resolved by name.
    """

    header_rows: int
    columns: tuple[str, ...]
    fixed: bool = False


def parse_csv_records(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse ``(file_id, delivered_at, content)`` rows into records. A file with no records yields one null record.

    Records are repartitioned before field parsing so that a large file does not become a straggler task.
    """
    if "file" not in files_df.columns:
        files_df = files_df.withColumn("file", lit(None).cast("string"))
    file_rows_df = _with_header(
        files_df.withColumn("rows", split_records(strip_bom(col("content")))), layout
    )
    data_rows = F.slice("rows", col("skipped") + 1, size("rows"))
    records_df = file_rows_df.select(
        *FILE_COLUMNS, "header", posexplode_outer(data_rows).alias("number", "text")
    )
    return _with_fields(records_df.repartition("file_id", "number"))


def read_csv_records(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a CSV file or directory into records with the same columns as ``parse_csv_records``.

    ``file_id`` is a hash of the path and ``delivered_at`` is the modification time. Files are read line
    by line in parallel input splits, so they can be arbitrarily large.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("delivered_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("text"),
        ends_in_quotes(col("value"), starts_in_quotes=False).alias("opens"),
    )
    lines_df, metrics = scratch_table_with_metrics(text_df, opens=bool_or("opens"))
    rows_df = lines_df.drop("opens")
    if metrics["opens"]:
        multiline_files_df = lines_df.filter("opens").select("file_id").distinct()
        reassembled_df = scratch_table(
            _join_multiline_records(
                lookup(lines_df, multiline_files_df, "file_id", "semi")
            )
        )
        rows_df = lookup(rows_df, multiline_files_df, "file_id", "anti").unionByName(
            reassembled_df
        )
    rows_df = rows_df.withColumn("text", without_carriage_return(col("text"))).filter(
        "text != ''"
    )

    position = struct("split", "number").alias("position")
    first_rows_df = top_per_group(
        rows_df, ["file_id"], ["split", "number"], layout.header_rows + 2
    ).groupBy(*FILE_COLUMNS)
    first_rows_df = first_rows_df.agg(
        sort_array(collect_list(struct(position, "text"))).alias("opening")
    )
    headers_df = checkpoint(
        _with_header(first_rows_df.withColumn("rows", col("opening.text")), layout)
    )
    data_starts_df = headers_df.select(
        "file_id", "header", get("opening", "skipped")["position"].alias("start")
    )
    records_df = lookup(rows_df, data_starts_df, "file_id").filter(
        position >= col("start")
    )
    empty_files_df = headers_df.filter(size("rows") <= col("skipped")).selectExpr(
        "*", "NULL AS number", "string(NULL) AS text"
    )
    return _with_fields(records_df).union(_with_fields(empty_files_df))


def read_header_names(spark: SparkSession, path: str, header_rows: int) -> list[str]:
    """Read the column names from the header rows of a file, or of one file in a directory."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    header_lines = lit([row.value for row in lines_df.take(header_rows)]).cast(
        "array<string>"
    )
    return (
        spark.range(1).select(_parse_column_names(header_lines, header_rows)).first()[0]
        or []
    )


def _join_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records with multiline quoted fields. No task needs more than one input split of a file.

    Record boundaries are computed per split for both initial states, inside and outside quotes. The last
    lines of the preceding splits then determine which state applies. Unclosed quotes are treated as literals.
    """
    file_window = Window.partitionBy("file_id").orderBy("split")
    split_keys = ["file_id", "split"]
    split_window = Window.partitionBy(*split_keys).orderBy("number")
    lines_df = lines_df.withColumn(
        "stays_open", ends_in_quotes(col("text"), starts_in_quotes=True)
    )
    lines_df = scratch_table(_accumulate_quote_state(lines_df, split_window))
    end_states_df = lines_df.groupBy(*split_keys).agg(
        *(max_by(name, "number").alias(name) for name in ("opens", "stays_open"))
    )
    start_states_df = _accumulate_quote_state(end_states_df, file_window).select(
        *split_keys, lag("opens", 1, False).over(file_window).alias("starts_open")
    )
    lines_df = lookup(lines_df, start_states_df, split_keys).withColumn(
        "closes", expr("NOT if(starts_open, stays_open, opens)")
    )

    record_end = when(col("closes"), struct("split", "number"))
    later_splits_window = (
        Window.partitionBy("file_id")
        .orderBy(desc("split"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_ends_df = lines_df.groupBy(*split_keys).agg(F.min(record_end).alias("first"))
    next_ends_df = first_ends_df.select(
        *split_keys, F.min("first").over(later_splits_window).alias("later")
    )
    end_in_split = F.min(record_end).over(
        Window.partitionBy(*split_keys).orderBy(desc("number"))
    )
    tagged_lines_df = lookup(lines_df, next_ends_df, split_keys).withColumn(
        "end", coalesce(end_in_split, "later", struct("split", "number"))
    )
    record_text = array_join(
        sort_array(collect_list(struct("split", "number", "text")))["text"], "\n"
    )
    return (
        tagged_lines_df.groupBy(*FILE_COLUMNS, "end")
        .agg(record_text.alias("text"))
        .select(*FILE_COLUMNS, "end.*", "text")
    )


def _accumulate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate the quote state of consecutive segments (lines or splits) over ``window``.

    ``opens`` and ``stays_open`` indicate whether a segment ends inside quotes when it starts outside or inside
    them, respectively. A segment preserves, toggles or resets the state; only toggles after the last reset matter.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    parity_df = segments_df.withColumn(
        "flipped", count_if(opens & ~stays_open).over(window) % 2 == 1
    )
    reset_state = last(
        when(opens == stays_open, opens != col("flipped")), ignorenulls=True
    ).over(window)
    states = {
        name: coalesce(reset_state, lit(name != "opens")) != col("flipped")
        for name in ("opens", "stays_open")
    }
    return parity_df.withColumns(states).drop("flipped")


def _parse_column_names(rows: Column, header_rows: int) -> Column:
    levels = transform(F.slice(rows, 1, header_rows), split_fields)
    if header_rows == 1:
        return get(levels, 0)
    flattened_names = aggregate(
        levels,
        array().cast("array<string>"),
        lambda acc, level: zip_with(acc, level, lambda a, b: concat_ws("_", a, b)),
    )
    return transform(
        flattened_names,
        lambda name, index: when(index == 0, KEY_COLUMN).otherwise(name),
    )


def _with_header(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each file's leading ``rows`` to add ``header`` and ``skipped``, the number of rows before the data."""
    names = col("names")
    if layout.fixed:
        layout_match = coalesce(
            array_join(names, "\n") == "\n".join(layout.columns), lit(False)
        ).alias("matches")
    else:
        column_indices = array(
            *(array_position(names, name) - 1 for name in layout.columns)
        )
        layout_match = column_indices.cast("array<int>").alias("places")
    has_key_row = get("rows", layout.header_rows).rlike(_KEY_ROW_PATTERN)
    return files_df.withColumn(
        "names", _parse_column_names(col("rows"), layout.header_rows)
    ).select(
        *files_df.columns,
        struct(size(names).alias("width"), layout_match).alias("header"),
        when(has_key_row, layout.header_rows + 1)
        .otherwise(layout.header_rows)
        .alias("skipped"),
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        *FILE_COLUMNS,
        "header",
        "number",
        "text",
        split_fields(col("text")).alias("fields"),
    )
