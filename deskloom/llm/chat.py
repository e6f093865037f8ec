"""Format conversations as training text with a loss mask, using vectorized operations on Arrow buffers."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    transform,
)

from deskloom.llm.batches import (
    limit_arrow_batch_size,
    list_lengths,
    lengths_to_offsets,
)
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.ordering import with_running_totals

TURNS_PER_PART, BYTES_PER_PART = 1024, 4 << 20

# Scatter indices take eight bytes per byte copied, so copy in chunks to bound memory use.
_COPY_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `before_role`, role, `after_role`, text, `after_text`.

    The three delimiters and the `reserved` strings are control strings. Any occurrence in a role or text
    is escaped by inserting a backslash after its first character, even if backslashes are already there.
    This prevents text from injecting a turn, leaves other backslashes unchanged, and is fully reversible.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        forbidden_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or forbidden_chars & set(control[1:])
            ):
                raise ValueError(
                    f"the control string {control!r} must have two characters or more, no backslash, "
                    "and no first character of a control string inside it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before_role, self.after_role, self.after_text, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"\Q{control[0]}\E(?=\\*\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: str) -> str:
        if "\\" not in text:
            return text
        control_parts = (
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        )
        return re.sub(
            "|".join(rf"(?<={first})\\(?=\\*{rest})" for first, rest in control_parts),
            "",
            text,
        )

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse `formatted` back into its original (role, text) pairs."""
        turns = (
            turn.removesuffix(self.after_text)
            for turn in formatted.split(self.before_role)[1:]
        )
        return [
            tuple(map(self.unescape, turn.split(self.after_role))) for turn in turns
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `part`, `formatted` and `loss_spans`.

    `loss_spans` holds the `start` and `end` code point offsets in `formatted` of each text whose role is in
    `loss_roles`. Most conversations have a single part, numbered 0. Those exceeding `turns_per_part` rows or
    `bytes_per_part` bytes of text are flagged `is_split`. Their parts are formatted in parallel and concatenate
    in order to the full text. An oversized turn is never split and is the last in its part.

    Rows are ordered by turn (nulls last), role and text, and duplicates are kept. A null role or text is
    treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    Empty input yields an empty result.
    """
    limit_arrow_batch_size(turns.sparkSession)
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    min_weight = max(bytes_per_part // turns_per_part, 1)
    weight = greatest(octet_length("text"), lit(min_weight))
    capacity = min_weight * turns_per_part
    df = turns.select("conv_id", turn.alias("turn"), weight.alias("weight"))
    sizes_df = df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("weight").alias("total")
    )
    long_df = broadcast_if_small(sizes_df.filter(col("total") > capacity))
    is_long = expr("conv_id <=> long_id")

    unsplit_df = df.join(long_df, is_long, "left_anti").withColumn(
        "part", lit(0).cast("bigint")
    )
    parts_df = _format_parts(unsplit_df, template, loss_roles).withColumn(
        "is_split", lit(False)
    )
    if long_df.isEmpty():
        return parts_df
    split_df = with_running_totals(
        df.join(long_df, is_long, "left_semi"),
        {"so_far": "weight"},
        ["turn"],
        ["conv_id"],
    )
    split_df = split_df.withColumn("part", expr(f"(so_far - weight) div {capacity:d}"))
    return parts_df.union(
        _format_parts(split_df, template, loss_roles).withColumn("is_split", lit(True))
    )


def _format_parts(
    df: DataFrame, template: ChatTemplate, loss_roles: Sequence[str]
) -> DataFrame:
    def escape_turn(turn: Column) -> Column:
        escaped_fields = (
            template.escape(turn[name]).alias(name) for name in ("role", "text")
        )
        return struct(
            *escaped_fields, turn["role"].isin(list(loss_roles)).alias("in_loss")
        )

    @arrow_udf("formatted string, loss_spans array<struct<start:bigint, end:bigint>>")
    def assemble_parts(parts: pa.Array) -> pa.Array:
        return assemble_conversations(parts, template)

    parts_df = df.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    assembled = assemble_parts(transform("turns", escape_turn))
    return parts_df.select("conv_id", "part", assembled.alias("out")).select(
        "conv_id", "part", "out.*"
    )


def assemble_conversations(
    conversations: pa.Array, template: ChatTemplate
) -> pa.StructArray:
    """Format lists of escaped (`role`, `text`, `in_loss`) structs without converting turns to Python strings."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(list_lengths(conversations))
    before_role, after_role, after_text = (
        pa.repeat(delimiter, len(turns)) for delimiter in template.controls[:3]
    )
    segments = [
        before_role,
        turns.field("role"),
        after_role,
        turns.field("text"),
        after_text,
    ]
    stride, text_index = len(segments), 3

    def compute_offsets(length_fn: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for index, segment in enumerate(segments):
        _scatter(
            segment, byte_offsets[index:-1:stride], np.frombuffer(buffer, np.uint8)
        )
    row_offsets = pa.py_buffer(byte_offsets[turn_offsets * stride])
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), row_offsets, buffer
    ).cast(pa.string())

    in_loss = turns.field("in_loss").to_numpy(zero_copy_only=False)
    base_offsets = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    bounds = [
        (char_offsets[index::stride] - base_offsets)[in_loss]
        for index in (text_index, text_index + 1)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(in_loss)[turn_offsets], spans
    )
    return pa.StructArray.from_arrays(
        [formatted, loss_spans], ["formatted", "loss_spans"]
    )


def _scatter(strings: pa.Array, target_offsets: np.ndarray, out: np.ndarray) -> None:
    """Copy the bytes of each string to its target offset in `out`."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    source_offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    for start in range(source_offsets[0], source_offsets[-1], _COPY_CHUNK_SIZE):
        end = min(start + _COPY_CHUNK_SIZE, source_offsets[-1])
        shifts = np.repeat(
            target_offsets - source_offsets[:-1],
            np.diff(source_offsets.clip(start, end)),
        )
        out[np.arange(start, end) + shifts] = np.frombuffer(data, np.uint8)[start:end]
