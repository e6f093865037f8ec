"""Align the output of two tokenizers on the same texts, e.g. for cross-tokenizer distillation.

A text is split into groups at the byte offsets where both an A token and a B token end. Long texts are
split into byte ranges (chunks) that can be aligned independently. A chunk's complete groups are not
shuffled; only its incomplete prefix and suffix go through a tree reduction, which completes the groups
that span chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from deskloom.llm.batches import (
    get_binary_buffers,
    limit_arrow_batch_size,
    shuffle_partitions,
    utf8,
)
from deskloom.llm.fragments import (
    INITIAL_FRAGMENT,
    SYMBOL_DTYPE,
    Fragment,
    build_fragment,
    side_bounds,
)
from deskloom.llm.tokenizer_pair import TokenizerPair, find_word_starts
from deskloom.operators.joins import broadcast_if_small
from deskloom.sources.scratch import stage

CHUNK_BYTES = 1 << 16
FAN_IN = 32

_RUN_COLUMNS = ("serial", "doc_id", "is_split", "end", "symbols")
_CLOSED_RUNS_TYPE = pa.list_(pa.struct({"end": pa.int64(), "symbols": pa.binary()}))
_FRAGMENT_SCHEMA = pa.schema(
    {
        "prefix": pa.binary(),
        "first_cut": pa.int64(),
        "closed": _CLOSED_RUNS_TYPE,
        "suffix": pa.binary(),
    }
)


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align each full `text`, prefixed with a space, into runs of `symbols` that `with_token_groups` decodes.

    Every row of `docs` gets a unique `serial`, even if its `doc_id` is null or duplicated. A text of up to
    `chunk_bytes` produces one run. A longer text is flagged `is_split` and produces several, ordered by
    their `end` byte offset; chunking does not affect the groups. Special token strings are treated as plain text.

    A text that is null or empty, or whose A or B tokens do not round-trip to its bytes, produces one run
    with no symbols. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", concat(lit(b" "), utf8("text")).alias("window"))
    is_long = octet_length("window") > chunk_bytes
    serial = 2 * monotonically_increasing_id()

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizers.encoder()
        for windows in batches:
            yield encoder.encode(windows).cast(pa.binary())

    # An unsplit text has no incomplete prefix or suffix to merge.
    short_runs = texts.filter(~is_long).select(
        serial, "doc_id", lit(False), octet_length("window"), encode_texts("window")
    )
    short_runs = stage(short_runs.toDF(*_RUN_COLUMNS))
    long_runs = _align_in_chunks(
        texts.filter(is_long).withColumn("serial", serial + 1),
        tokenizers,
        chunk_bytes,
        fan_in,
    )
    return short_runs.union(
        long_runs.withColumn("is_split", lit(True)).select(*_RUN_COLUMNS)
    )


def with_token_groups(runs: DataFrame) -> DataFrame:
    """Replace each run's `symbols` with decoded `groups`, each holding its token ids in `a` and `b`."""

    @arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def decode_groups(encoded_runs: pa.Array) -> pa.Array:
        run_offsets, symbols = flatten_symbols(encoded_runs)
        side_offsets = side_bounds(symbols)
        token_ids = pa.ListArray.from_arrays(
            side_offsets, np.where(symbols < 0, ~symbols, symbols)
        )
        groups = pa.StructArray.from_arrays(
            [token_ids[::2], token_ids[1::2]], ["a", "b"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(side_offsets[::2], run_offsets), groups
        )

    return runs.withColumn("groups", decode_groups("symbols")).drop("symbols")


def flatten_symbols(encoded_runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's run offsets (ending with the total symbol count) and its flattened symbols."""
    byte_offsets, data = get_binary_buffers(encoded_runs)
    return byte_offsets // SYMBOL_DTYPE.itemsize, data.view(SYMBOL_DTYPE)


def _align_in_chunks(
    texts: DataFrame, tokenizers: TokenizerPair, chunk_bytes: int, fan_in: int
) -> DataFrame:
    key_schema = f"serial bigint, doc_id {dict(texts.dtypes)['doc_id']}, chunk bigint"
    split_fn = partial(_split_into_chunks, chunk_bytes=chunk_bytes)
    chunks = stage(
        texts.mapInArrow(
            split_fn,
            f"{key_schema}, origin bigint, start bigint, end bigint, window binary",
        )
    )
    runs_type = "array<struct<end: bigint, symbols: binary>>"
    schema = f"{key_schema}, is_sound boolean, prefix binary, first_cut bigint, closed {runs_type}, suffix binary"
    num_chunks, tree_width = chunks.agg(
        count("*"), coalesce(F.max("chunk"), lit(0)) + 1
    ).first()
    repartitioned_df = chunks.repartition(
        min(num_chunks + 1, shuffle_partitions(texts.sparkSession)), "serial", "chunk"
    )
    fragments = stage(
        repartitioned_df.mapInArrow(
            partial(_align_chunks, tokenizers=tokenizers), schema
        )
    )

    roots = fragments.withColumn("closed", array().cast(runs_type))
    while tree_width > 1:
        siblings = roots.withColumn("parent", expr(f"chunk div {fan_in:d}")).groupBy(
            "serial", "parent"
        )
        roots = siblings.applyInArrow(_merge_fragments, schema)
        tree_width = -(-tree_width // fan_in)
    roots = stage(roots)
    invalid_serials = broadcast_if_small(
        roots.filter(~col("is_sound")).select("serial")
    )
    interior_runs = fragments.join(invalid_serials, "serial", "left_anti").select(
        "serial", "doc_id", inline("closed")
    )
    empty_run = expr("array(named_struct('end', 0L, 'symbols', X''))")
    boundary_runs = when(col("is_sound"), col("closed")).otherwise(empty_run)
    return interior_runs.union(roots.select("serial", "doc_id", inline(boundary_runs)))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into byte ranges, each with the surrounding window of whole words needed to tokenize it.

    A range that ends inside a word longer than a chunk extends to the end of that word, to avoid re-encoding it.
    """
    for text in (
        batch.slice(idx, 1) for batch in batches for idx in range(batch.num_rows)
    ):
        data = get_binary_buffers(text["window"])[1]
        word_offsets = np.concatenate([[0], find_word_starts(data), [len(data)]])
        start = 0
        chunk_idx = 0
        while start < len(data):
            end = min(start + chunk_bytes, len(data))
            window_start = word_offsets[
                np.searchsorted(word_offsets, start, "right") - 1
            ]
            window_end = word_offsets[np.searchsorted(word_offsets, end)]
            end = window_end if window_end - end >= chunk_bytes else end
            row = {
                "chunk": chunk_idx,
                "origin": window_start,
                "start": start,
                "end": end,
                "window": data[window_start:window_end].tobytes(),
            }
            columns = {name: [value] for name, value in row.items()}
            yield pa.record_batch(
                {"serial": text["serial"], "doc_id": text["doc_id"]} | columns
            )
            start, chunk_idx = end, chunk_idx + 1


def _align_chunks(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizers.encoder()
    for batch in batches:
        encoded = encoder.encode(batch["window"]).to_pylist()
        fragments = []
        for symbols, offsets in zip(
            encoded, batch.select(["origin", "start", "end"]).to_pylist()
        ):
            fragment = build_fragment(
                np.frombuffer(symbols, SYMBOL_DTYPE), encoder.lengths, **offsets
            )
            fragments.append(
                fragment if offsets["start"] else INITIAL_FRAGMENT.then(fragment)
            )
        yield _build_fragment_batch(
            batch["serial"],
            batch["doc_id"],
            batch["chunk"],
            list(map(bool, encoded)),
            fragments,
        )


def _merge_fragments(siblings: pa.Table) -> pa.Table:
    fragments = (
        Fragment(
            **row
            | {"closed": tuple((run["end"], run["symbols"]) for run in row["closed"])}
        )
        for row in siblings.sort_by("chunk").select(_FRAGMENT_SCHEMA.names).to_pylist()
    )
    key_arrays = (
        siblings[name][:1].combine_chunks() for name in ("serial", "doc_id", "parent")
    )
    is_valid = all(siblings["is_sound"].to_pylist())
    return pa.table(
        _build_fragment_batch(
            *key_arrays, [is_valid], [reduce(Fragment.then, fragments)]
        )
    )


def _build_fragment_batch(
    serial: pa.Array,
    doc_id: pa.Array,
    chunk: pa.Array,
    is_valid: list[bool],
    fragments: list[Fragment],
) -> pa.RecordBatch:
    columns = {
        field.name: pa.array(values, field.type)
        for field, values in zip(_FRAGMENT_SCHEMA, zip(*fragments))
    }
    return pa.record_batch(
        {"serial": serial, "doc_id": doc_id, "chunk": chunk, "is_sound": is_valid}
        | columns
    )
