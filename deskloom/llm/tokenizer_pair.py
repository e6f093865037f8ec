"""Encode texts with both a byte-level BPE (A) and a SentencePiece BPE (B) into aligned token groups.

Neither tokenizer lets a token extend from a visible character into a following space. Texts can be
split there into words that are encoded independently, so a task encodes each distinct word once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskloom.llm.batches import binary_array, get_binary_buffers, lengths_to_offsets
from deskloom.llm.fragments import SYMBOL_DTYPE, interleave

# Each task caches words and their symbols until the cache reaches this size. Entries are never evicted.
CACHE_BYTES = 8 << 20

# The marker SentencePiece uses for a space.
_SENTENCEPIECE_SPACE = "▁"
_MULTIBYTE_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()
] + ["\u180e", _SENTENCEPIECE_SPACE]
# Lookup table indexed by a text's last two bytes: true if it definitely ends in a visible character.
_ENDS_WITH_VISIBLE_CHAR = np.arange(1 << 16) % 256 > ord(" ")
_ENDS_WITH_VISIBLE_CHAR[
    [int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES]
] = False
_WORDS_PER_STRING, _WORDS_PER_CALL = 16, 8192


def find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow a visible character, excluding the last byte."""
    spaces = np.flatnonzero(data[2:-1] == ord(" "))
    return (
        spaces[
            _ENDS_WITH_VISIBLE_CHAR[
                data[spaces].astype(np.int32) << 8 | data[spaces + 1]
            ]
        ]
        + 2
    )


class TokenizerPair:
    """A `tokenizers` JSON file and a SentencePiece model, broadcast so executors need no local copies."""

    def __init__(
        self, spark: SparkSession, byte_level_file: str, sentencepiece_file: str
    ):
        contents = [
            Path(file).read_bytes() for file in (byte_level_file, sentencepiece_file)
        ]
        self._files = spark.sparkContext.broadcast(contents)

    def encoder(self) -> PairEncoder:
        return PairEncoder(*self._files.value)


class PairEncoder:
    """Per-task encoder for both tokenizers. The model files are parsed lazily on first use."""

    def __init__(self, byte_level_model: bytes, sentencepiece_model: bytes):
        self._files = byte_level_model, sentencepiece_model
        self._words = self._symbols = pa.array([], pa.large_binary())

    def encode(self, windows: pa.Array) -> pa.Array:
        """Encode each text window into symbols. Every window must start with a space.

        The result is empty for a lone space, or if the A or B tokens do not round-trip to the input bytes.
        """
        # Arrow's allocator would otherwise retain memory from earlier batches.
        pa.default_memory_pool().release_unused()
        offsets, data = get_binary_buffers(windows)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[find_word_starts(data)] = True
        is_word_start[offsets[1:] - 1], is_word_start[offsets] = False, True
        word_starts = np.flatnonzero(is_word_start)
        words = binary_array(word_starts, data).dictionary_encode()
        symbol_offsets, symbols = get_binary_buffers(
            self._recall(words.dictionary).take(words.indices)
        )
        first_word_indices = np.searchsorted(word_starts, offsets)
        # A lone space does produce tokens when it is encoded in the same string as the preceding word.
        is_valid = (
            np.minimum.reduceat(np.diff(symbol_offsets), first_word_indices[:-1]) > 0
        ) & (np.diff(offsets) > 1)
        encoded = binary_array(symbol_offsets[first_word_indices], symbols)
        return (
            encoded
            if is_valid.all()
            else pc.if_else(is_valid, encoded, pa.scalar(b"", pa.large_binary()))
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The byte length of each symbol's token."""
        return np.array([*map(len, self._a_bytes), *map(len, reversed(self._b_bytes))])

    @cached_property
    def _a(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._files[0])
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._files[1])

    @cached_property
    def _a_bytes(self) -> list[bytes]:
        """The bytes of each A token. Printable Latin-1 maps to itself; U+0100 and up encode the other bytes."""
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        return [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    @cached_property
    def _b_bytes(self) -> list[bytes]:
        pieces = self._b.id_to_piece(list(range(self._b.vocab_size())))
        if re.search(
            f"[^{_SENTENCEPIECE_SPACE}\0]{_SENTENCEPIECE_SPACE}", "\0".join(pieces)
        ):
            raise ValueError("the SentencePiece model has pieces that span words")
        return [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x[0-9A-F]{2}>", piece)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for piece in pieces
        ]

    def _recall(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words)
        is_cache_miss = cache_indices.is_null()
        uncached = words.filter(is_cache_miss)
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        encoded = list(map(self._encode_words, batches))
        symbols = pa.concat_arrays(
            [self._symbols.take(cache_indices.drop_null()), *encoded]
        )
        if self._symbols.nbytes + self._words.nbytes < CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, uncached])
            self._symbols = pa.concat_arrays([self._symbols, *encoded])
        return symbols.take(pc.sort_indices(pc.sort_indices(is_cache_miss)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating adjacent ones wherever no token can cross the boundary between them."""
        word_offsets, data = get_binary_buffers(words)
        continues_span = np.isin(word_offsets, find_word_starts(data)) & (
            np.arange(len(word_offsets)) % _WORDS_PER_STRING > 0
        )
        sizes = np.diff(word_offsets)
        offsets = word_offsets.tolist()
        text = data.tobytes()
        a_ids, b_ids = array("i"), array("i")
        for start, ids in self._encode_spans(
            text, offsets, list(pairwise(np.flatnonzero(~continues_span).tolist()))
        ):
            if ids:
                a_ids.fromlist(ids[0])
                b_ids.fromlist(ids[1])
            else:
                sizes[start] = 0
        symbols = interleave(np.asarray(a_ids), np.asarray(b_ids), self.lengths)
        # A word's last symbol is the B token that ends at the word boundary.
        symbol_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[symbols] * (symbols < 0)),
            lengths_to_offsets(sizes),
        )
        return binary_array(symbol_offsets * SYMBOL_DTYPE.itemsize, symbols)

    def _encode_spans(
        self, text: bytes, offsets: list[int], spans: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Yield each span's first word index and its A and B ids, retrying word by word if the round trip fails."""
        raw_spans = [text[offsets[start] : offsets[end]] for start, end in spans]
        texts = [raw_span.decode(errors="replace") for raw_span in raw_spans]
        a_encodings = (
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        )
        b_encodings = self._b.encode(
            [span_text[1:] for span_text in texts], num_threads=1
        )
        for (start, end), raw_span, a_ids, b_ids in zip(
            spans, raw_spans, a_encodings, b_encodings
        ):
            a_bytes = map(self._a_bytes.__getitem__, a_ids)
            b_bytes = map(self._b_bytes.__getitem__, b_ids)
            if b"".join(a_bytes) == raw_span == b"".join(b_bytes):
                yield start, (a_ids, b_ids)
            elif end > start + 1:
                yield from self._encode_spans(
                    text, offsets, list(pairwise(range(start, end + 1)))
                )
            else:
                yield start, None
