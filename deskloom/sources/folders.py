"""Read a directory of CSV files with arbitrary names and sizes."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    url_decode,
    when,
)

from deskloom.functions.expressions import let
from deskloom.operators.joins import broadcast_if_small, join_streamed
from deskloom.sources import csv_grammar
from deskloom.sources.filesystem import FileSystem, list_input_files, without_wildcards
from deskloom.sources.scratch import new_scratch_path, stage

# Files above ONE_TASK_BYTES are split across tasks by line or byte count. Splitting does not change the records.
ONE_TASK_BYTES = 16 * 1024 * 1024
LINES_PER_PIECE = 5_000
BYTES_PER_PIECE = 1024 * 1024

# File extensions that Spark's text reader treats as compressed.
COMPRESSED = r"\.(?:bz2|deflate|gz|lz4|snappy|zst)"

_SCHEME_AND_HOST = r"\A[^/]*(//[^/]*)?"
_BYTE_ORDER_MARK_BYTES = 3


def is_top_level_csv(file_path: Column) -> Column:
    return file_path.endswith(".csv") & ~file_path.contains("/")


def read_folder(
    spark: SparkSession,
    path: str,
    one_task_bytes: int = ONE_TASK_BYTES,
    lines_per_piece: int = LINES_PER_PIECE,
) -> DataFrame:
    """Return the `file_path` and `body` of each file at `path`, which may be a directory or a single file.

    Only top-level `.csv` files are read; all others are listed with an empty body.
    A file larger than `one_task_bytes` yields one row per split. Each split repeats the header, and
    `records_before` gives its record offset within the file.
    """
    fs = FileSystem(spark, path)
    bodies_df = _read_visible_files(
        spark, path, is_top_level_csv, one_task_bytes, lines_per_piece
    )
    # Spark's readers skip files whose names start with `_` or `.`, so read those from renamed copies.
    if hidden_names := fs.matches(path, "{_*.,.*.,.}csv"):
        scratch_dir = new_scratch_path(spark, "hidden")
        for name in hidden_names:
            fs.copy(f"{path}/{name}", f"{scratch_dir}/x{name}")
        hidden_df = _read_visible_files(
            spark, scratch_dir, is_top_level_csv, one_task_bytes, lines_per_piece
        )
        bodies_df = bodies_df.unionByName(
            hidden_df.withColumn("file_path", substr("file_path", lit(2)))
        )
    return bodies_df


def read_listed_files(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> DataFrame:
    """Like `read_folder`, but read and list only the given full `paths` under `folder`."""
    if not paths:
        return spark.createDataFrame(
            [], "file_path string, body string, records_before bigint"
        )
    return _read_visible_files(
        spark, folder, is_top_level_csv, ONE_TASK_BYTES, LINES_PER_PIECE, paths
    )


def read_whole_files(
    spark: SparkSession, folder: str, opens: Callable[[Column], Column]
) -> DataFrame:
    """Recursively read the `file_path` and full `body` of files in `folder` matching the path filter `opens`."""
    files_df = _read_visible_files(spark, folder, opens, sys.maxsize, LINES_PER_PIECE)
    return files_df.filter(opens(col("file_path"))).drop("records_before")


def read_csv_splits(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like `read_folder`, but read the CSV files at `paths` regardless of name, with full URIs as `file_path`.

    Compressed files are split regardless of size. Only bzip2 can be decompressed in parallel;
    other codecs are streamed line by line through a single task and then parsed in parallel.
    """
    uri = col("_metadata.file_path")
    return _read_file_bodies(
        lambda: spark.read, paths, uri, lit(True), ONE_TASK_BYTES, LINES_PER_PIECE
    )


def build_record_splits(
    lines: DataFrame,
    file_path: Column,
    lines_per_piece: int = LINES_PER_PIECE,
    deal_out: bool = False,
) -> DataFrame:
    """Regroup a text scan of CSV files into record-aligned splits: `file_path`, `records_before` and `body`.

    A chunk of lines starts either at a record boundary or inside a quoted cell. Each chunk is parsed
    for both cases, and the parse state is propagated through the file. If a chunk starts inside a cell,
    its leading fragment is appended to the split where that record began. Only these fragments are
    shuffled as long as the data joined to the chunks is small enough to broadcast. Otherwise the chunks
    are shuffled too, but never sorted.

    `deal_out` rebalances the chunks across tasks first, for files with a non-splittable codec.
    """
    text = col("text")
    record_offset = col("before")
    chunks_df = _chunk_lines(lines, lines_per_piece)
    chunks_df = stage(
        (chunks_df.hint("rebalance") if deal_out else chunks_df)
        .select(
            file_path.alias("file_path"),
            when(~_is_compressed(), col("_metadata.file_size")).alias("file_size"),
            col("_metadata.file_block_start").alias("block"),
            "chunk",
            text.cast("string"),
        )
        .withColumns(
            {
                "bytes": octet_length(text),
                "outside": _get_parse_state(text),
                "inside": _get_parse_state(_prepend_open_quote(text)),
            }
        )
    )
    fragment_length = when(
        col("in_quotes"),
        length(csv_grammar.extract_first_record(_prepend_open_quote(text))) - 1,
    )
    resolved_df = (
        join_streamed(
            chunks_df,
            _propagate_parse_state(chunks_df.drop("text")),
            ["file_path", "block", "chunk"],
        )
        .withColumn(
            "text",
            when(col("added_line_end"), left(text, length(text) - 1)).otherwise(text),
        )
        .withColumn("head_chars", fragment_length.otherwise(0))
    )
    fragments_df = _get_boundary_fragments(resolved_df)
    body = concat_ws(
        "",
        when(record_offset > 0, col("header")),
        substr(text, col("head_chars") + 1),
        "ending",
    )
    return (
        join_streamed(
            resolved_df.filter("is_piece"),
            fragments_df.drop("header"),
            ["file_path", "before"],
            "left",
        )
        .join(
            broadcast_if_small(
                fragments_df.filter(record_offset == 0).select("file_path", "header")
            ),
            "file_path",
        )
        .select(
            "file_path",
            greatest(record_offset - 1, lit(0)).alias("records_before"),
            body.alias("body"),
        )
    )


def _chunk_lines(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    """Concatenate each block's lines into binary `text` chunks, with `_metadata` and a `chunk` sort key.

    Lines are concatenated in the task that reads them. An aggregation cannot exploit that locality
    and would shuffle all the text.
    """

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata, line_ids, text = batch.columns
            buckets = (
                line_ids.to_numpy() // lines_per_piece,
                np.cumsum(pc.binary_length(text)) // BYTES_PER_PIECE,
            )
            chunk_keys = (
                metadata.field("file_path"),
                metadata.field("file_block_start"),
                *map(pa.array, buckets),
            )
            is_boundary = np.any(
                [pc.not_equal(key[1:], key[:-1]) for key in chunk_keys], axis=0
            )
            offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, text), pa.scalar(b"", text.type)
            )
            yield pa.record_batch(
                [metadata.take(offsets[:-1]), line_ids.take(offsets[:-1]), chunks],
                schema=batch.schema,
            )

    metadata = struct(
        *(
            f"_metadata.{name}"
            for name in ("file_path", "file_name", "file_size", "file_block_start")
        )
    )
    line_bytes = concat("value", lit("\n")).cast("binary")
    numbered_df = lines.select(
        metadata, monotonically_increasing_id(), line_bytes
    ).toDF("_metadata", "chunk", "text")
    return numbered_df.mapInArrow(concat_lines, numbered_df.schema)


def _get_boundary_fragments(placed: DataFrame) -> DataFrame:
    """Return the `ending` of each split's last record from later chunks, and the `header` of a file's first split."""
    starts_in_quotes = col("in_quotes")
    text = col("text")
    header = concat(get(csv_grammar.records(concat("opening", text)), 0), lit("\r\n"))
    return stage(
        placed.filter(starts_in_quotes | (col("is_piece") & (col("before") == 0)))
        .select(
            "file_path",
            "block",
            "chunk",
            when(starts_in_quotes, col("unfinished")).otherwise(0).alias("before"),
            when(~starts_in_quotes, text).alias("opening"),
            left(text, "head_chars").alias("text"),
        )
        .groupBy("file_path", "before")
        .agg(_concat_text_in_order("block", "chunk"), F.max("opening").alias("opening"))
        .select("file_path", "before", text.alias("ending"), header.alias("header"))
    )


def _read_visible_files(
    spark: SparkSession,
    path: str,
    opens: Callable[[Column], Column],
    one_task_bytes: int,
    lines_per_piece: int,
    only: Sequence[str] = (),
) -> DataFrame:
    fs = FileSystem(spark, path)
    root = re.sub(_SCHEME_AND_HOST, "", fs.qualified(path))
    depth = root.count("/") - (0 if fs.is_folder(path) else 1)

    def to_relative_path(uri_column: str) -> Column:
        encoded_path = regexp_replace(
            uri_column, rf"{_SCHEME_AND_HOST}(/[^/]*){{{depth}}}/", ""
        )
        return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias(
            "file_path"
        )

    def create_reader() -> DataFrameReader:
        return spark.read.option("recursiveFileLookup", True)

    file_path = to_relative_path("_metadata.file_path")
    escaped_paths = list(map(without_wildcards, only or [path]))
    files_df = create_reader().load(escaped_paths, "binaryFile")
    # Spark lists empty files but returns no rows for them.
    listed_df = list_input_files(files_df).select(
        to_relative_path("uri"), lit("").alias("body"), lit(0).alias("records_before")
    )
    unread_df = listed_df.join(
        files_df.filter(opens(file_path)).select(file_path), "file_path", "left_anti"
    )
    return _read_file_bodies(
        create_reader,
        escaped_paths,
        file_path,
        opens(file_path),
        one_task_bytes,
        lines_per_piece,
    ).unionByName(unread_df)


def _read_file_bodies(
    create_reader: Callable[[], DataFrameReader],
    paths: str | list[str],
    file_path: Column,
    should_read: Column,
    one_task_bytes: int,
    lines_per_piece: int,
) -> DataFrame:
    files_df = create_reader().load(paths, "binaryFile").filter(should_read)
    should_split = _is_compressed() | (
        col("_metadata.file_size") > max(one_task_bytes, _BYTE_ORDER_MARK_BYTES)
    )
    unsplit_df = files_df.filter(~should_split).select(
        file_path, col("content").cast("string"), lit(0).cast("bigint")
    )
    bodies_df = unsplit_df.toDF("file_path", "body", "records_before")
    split_filters = {False: should_split & ~_is_compressed(), True: _is_compressed()}
    for (is_compressed, split_filter), has_files in zip(
        split_filters.items(),
        files_df.agg(*map(bool_or, split_filters.values())).first(),
    ):
        if has_files:
            lines_df = (
                create_reader()
                .text(paths, lineSep="\n")
                .filter(should_read & split_filter)
            )
            bodies_df = bodies_df.unionByName(
                build_record_splits(
                    lines_df, file_path, lines_per_piece, deal_out=is_compressed
                )
            )
    return bodies_df


def _is_compressed() -> Column:
    return col("_metadata.file_name").rlike(f"{COMPRESSED}$")


def _concat_text_in_order(*order: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order, "text")))["text"], ""
    ).alias("text")


def _prepend_open_quote(text: Column) -> Column:
    """Prepend a quote so that `text` parses as if it started inside a quoted cell."""
    return concat(lit('"'), text)


def _get_parse_state(text: Column) -> Column:
    """Return a struct of the record count (`records`) and whether `text` ends inside a quoted cell (`open`)."""

    def summarize(records: Column) -> Column:
        ends_in_quotes = csv_grammar.has_unclosed_quote(
            try_element_at(records, lit(-1))
        )
        return struct(
            size(records).alias("records"),
            coalesce(ends_in_quotes, lit(False)).alias("open"),
        )

    return let(csv_grammar.records(text), summarize)


def _propagate_parse_state(states_df: DataFrame) -> DataFrame:
    """Resolve each chunk's initial `in_quotes` state, record offset (`before`) and split flag (`is_piece`).

    A chunk either resets the quote state to a fixed value, toggles it or leaves it unchanged. A chunk's
    initial state therefore follows from the last reset and the parity of the toggles since then.
    """
    file_window = Window.partitionBy("file_path").orderBy("block", "chunk")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    unquoted_parse = col("outside")
    quoted_parse = col("inside")
    toggle = (unquoted_parse["open"] & ~quoted_parse["open"]).cast("int")
    reset_state = when(
        unquoted_parse["open"] == quoted_parse["open"],
        unquoted_parse["open"].cast("int") + col("flips"),
    )
    quote_state = (
        coalesce(last(reset_state, True).over(preceding_window), lit(0))
        + col("flips")
        - toggle
    )
    # The text scan strips the byte order mark and does not report whether the file had a trailing newline.
    # Compressed files are assumed to have one, since their uncompressed size is unknown.
    extra_bytes = coalesce(
        F.sum("bytes").over(running_window) - col("file_size"), lit(0)
    )
    is_last = lead("chunk").over(file_window).isNull()
    added_line_end = is_last & extra_bytes.isin(1, 1 - _BYTE_ORDER_MARK_BYTES)
    return (
        states_df.withColumn("flips", F.sum(toggle).over(running_window))
        .withColumn("in_quotes", quote_state % 2 == 1)
        .withColumn(
            "started",
            when(col("in_quotes"), quoted_parse["records"] - 1).otherwise(
                unquoted_parse["records"]
            ),
        )
        .withColumn("before", F.sum("started").over(running_window) - col("started"))
        .withColumn(
            "unfinished",
            F.max(when(col("started") > 0, col("before"))).over(preceding_window),
        )
        .withColumn("added_line_end", added_line_end)
        # A final line containing only a CR looks blank with the appended newline, but is still a record.
        .withColumn("is_piece", (col("started") > 0) | is_last)
        .select(
            "file_path",
            "block",
            "chunk",
            "in_quotes",
            "before",
            "unfinished",
            "added_line_end",
            "is_piece",
        )
    )
