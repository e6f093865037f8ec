"""Elias-Fano trie for one shard of an n-gram model (Pibiri and Venturini, SIGIR 2017).

Level k has one node per n-gram of k words, in sorted order. Monotone pointers map each context to
its range of children. A child's word id is offset by the last value of the previous range, so each
level is monotonically increasing and a child can be found with a single successor search.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from deskloom.llm.batches import lengths_to_offsets
from deskloom.llm.elias_fano import EliasFano, PackedInts

# The quantiser covers probabilities down to 10 ** -_DECADES.
_DECADES = 16


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation that gives more weight to more frequent contexts.

    P(w | h) = (c(h w) + m P(w | h without its first word)) / (c(h) + m), where
    m = `novelty` * c(h) ** `growth` is the number of distinct successors predicted by Heaps' law.
    Both terms are quantised to `bits` bits, on a logarithmic grid shared by all shards.
    """

    novelty: float = 4.0
    growth: float = 0.75
    bits: int = 10

    def unseen(self, context_counts: np.ndarray) -> np.ndarray:
        return self.novelty * context_counts**self.growth

    def quantise(self, probabilities: np.ndarray) -> np.ndarray:
        """Map probabilities to codes starting at 1. Code 0 is reserved for n-grams missing from the trie."""
        steps = 2**self.bits - 2
        return 1 + np.minimum(
            np.rint(-np.log10(probabilities) * steps / _DECADES), steps
        ).astype(np.int64)

    def values(self, absent: float) -> np.ndarray:
        """Return the code-to-probability lookup table, with `absent` as the value for code 0."""
        return np.append(absent, np.logspace(0, -_DECADES, 2**self.bits - 1))


def distinct_ngrams(columns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row of `columns`, in sorted order, and each row's zero-based dense rank."""
    keys, key_range = np.int64(0), 1
    for column in columns:
        min_value = int(column.min()) if len(column) else 0
        value_range = int(column.max(initial=0)) - min_value + 1
        if key_range * value_range >= 1 << 63:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * value_range + (column - min_value)
        key_range = key_range * value_range
    order = np.argsort(keys)
    is_new = np.diff(keys[order], prepend=-1) != 0
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_new) - 1
    return order[is_new], ranks


def build_trie(ngrams: np.ndarray, counts: np.ndarray, smoothing: Smoothing) -> bytes:
    """Build a serialized trie from sorted, distinct `ngrams`, given as one row of 1-based word ids per position."""
    cumulative_counts = lengths_to_offsets(counts)
    is_new = np.zeros(len(counts), bool)
    context_starts = np.arange(min(len(counts), 1))
    denominators = None
    sections = []
    for depth, words in enumerate(ngrams, start=1):
        is_new |= np.diff(words, prepend=0) != 0
        starts = np.flatnonzero(is_new)
        totals = np.diff(cumulative_counts[np.append(starts, len(counts))])
        pointers = np.append(np.searchsorted(starts, context_starts), len(starts))
        ids = words[starts]
        child_counts = np.diff(pointers)
        ids = ids + np.repeat(
            lengths_to_offsets(ids[pointers[1:] - 1])[:-1], child_counts
        )
        prob_codes = (
            smoothing.quantise(totals / np.repeat(denominators, child_counts))
            if depth > 1
            else totals[:0]
        )
        backoff_codes = totals[:0]
        if depth < len(ngrams):
            pseudo_counts = smoothing.unseen(totals)
            context_starts = starts
            denominators = totals + pseudo_counts
            backoff_codes = smoothing.quantise(pseudo_counts / denominators)
        sections += EliasFano.encode(pointers), EliasFano.encode(np.append(0, ids))
        sections += (
            PackedInts.encode(codes, smoothing.bits)
            for codes in (prob_codes, backoff_codes)
        )
    return (
        np.concatenate([[len(sections)], list(map(len, sections)), *sections])
        .astype("<i8")
        .tobytes()
    )


def memory_map_levels(levels: bytes, temp_dir: str | None) -> mmap.mmap:
    """Memory-map `levels`, backed by a self-deleting file in `temp_dir` if writable, or else by anonymous memory."""
    if not temp_dir or not os.access(temp_dir, os.W_OK):
        anonymous_map = mmap.mmap(-1, len(levels))
        anonymous_map.write(levels)
        return anonymous_map
    with tempfile.TemporaryFile(dir=temp_dir) as file:
        file.write(levels)
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


class NgramTrie:
    """Reads the serialized output of `build_trie` in place."""

    def __init__(self, levels: bytes | mmap.mmap):
        data = np.frombuffer(levels, "<i8")
        sections = np.split(data[1 + data[0] :], np.cumsum(data[1 : data[0]]))
        self.pointers, self.ids = (
            list(map(EliasFano, sections[offset::4])) for offset in (0, 1)
        )
        self.shares, self.weights = (
            list(map(PackedInts, sections[offset::4])) for offset in (2, 3)
        )

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two rows of codes per context length, starting at 1: the backoff weight of each n-gram's
        context of that length, and the discounted probability of the next word given that context.

        If the n-grams are sorted, each shared prefix is searched only once.
        """
        n_ngrams, codes = ngrams.shape[1], []
        is_new = np.zeros(n_ngrams, bool)
        nodes = np.full(n_ngrams, 0 if len(self.ids[0]) > 1 else -1)
        for level, words in enumerate(ngrams):
            is_new |= np.diff(words, prepend=-1) != 0
            prefix_starts = np.flatnonzero(is_new)
            prefix_ids = np.cumsum(is_new) - 1
            children = self._children(level, nodes[prefix_starts], words[prefix_starts])
            matched = np.flatnonzero(children >= 0)
            nodes = children[prefix_ids]
            for packed_codes in [self.shares[level]] * (level > 0) + [
                self.weights[level]
            ] * (level < len(ngrams) - 1):
                prefix_codes = np.zeros(len(prefix_starts), np.int32)
                prefix_codes[matched] = packed_codes[children[matched]]
                codes.append(prefix_codes[prefix_ids])
        return np.array(codes)

    def _children(
        self, level: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node for each (context, word) pair, or -1 if either is missing."""
        children = np.full(len(words), -1)
        valid_indices = np.flatnonzero((contexts >= 0) & (words > 0))
        pointers = self.pointers[level]
        ids = self.ids[level]
        # The ids have a leading zero, so the value at a context's first pointer is the last one before its range.
        positions, is_equal = ids.successor(
            ids[pointers[contexts[valid_indices]]] + words[valid_indices]
        )
        is_child = is_equal & (positions <= pointers[contexts[valid_indices] + 1])
        children[valid_indices[is_child]] = positions[is_child] - 1
        return children
