"""Align two tokenizations over a byte range, and merge the alignments of adjacent ranges.

Aligned groups are encoded as 32-bit *symbols*: the ids of a group's A tokens, followed by the bitwise
complements (`~id`, so negative) of its B tokens. A group therefore ends wherever a B symbol is followed by
an A symbol, and runs of groups can be merged by concatenation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOL_DTYPE = np.dtype("<i4")


class Fragment(NamedTuple):
    """The tokens that end in a byte range. A cut is a shared boundary, where both an A and a B token end.

    The incomplete `prefix` extends to `first_cut`, or covers the whole range if there is no cut. `closed` holds
    runs of complete groups, each with its end offset, and the incomplete `suffix` follows the last cut.
    Fragments form a monoid under `then`, with `Fragment()` as the identity.
    """

    prefix: bytes = b""
    first_cut: int | None = None
    closed: tuple[tuple[int, bytes], ...] = ()
    suffix: bytes = b""

    def then(self, other: Fragment) -> Fragment:
        """Merge this fragment with `other`, which covers the immediately following range."""
        if self.first_cut is None:
            return other._replace(prefix=_sort_by_side(self.prefix + other.prefix))
        merged = _sort_by_side(self.suffix + other.prefix)
        if other.first_cut is None:
            return self._replace(suffix=merged)
        return self._replace(
            closed=(*self.closed, (other.first_cut, merged), *other.closed),
            suffix=other.suffix,
        )


# The start of a text is a cut, so prepending this completes the next fragment's prefix.
INITIAL_FRAGMENT = Fragment(first_cut=0)


def interleave(a_ids: np.ndarray, b_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode two tokenizations of the same bytes as aligned symbols, given the byte `lengths` of all symbols."""
    a_ends = np.cumsum(lengths[a_ids])
    b_ends = np.cumsum(lengths[~b_ids])
    end_counts = np.zeros(a_ends.max(initial=0) + 1, np.int8)
    end_counts[a_ends] += 1
    end_counts[b_ends] += 1
    group_ids = [
        np.cumsum(is_cut) - is_cut
        for is_cut in (end_counts[a_ends] == 2, end_counts[b_ends] == 2)
    ]
    return np.concatenate([a_ids, ~b_ids]).astype(SYMBOL_DTYPE)[
        np.argsort(np.concatenate(group_ids), kind="stable")
    ]


def build_fragment(
    symbols: np.ndarray, lengths: np.ndarray, origin: int, start: int, end: int
) -> Fragment:
    """Build the fragment for bytes `start` to `end` from groups that begin at `origin` and cover that range."""
    is_b, sizes = symbols < 0, lengths[symbols]
    ends = origin + np.where(is_b, np.cumsum(sizes * is_b), np.cumsum(sizes * ~is_b))
    in_range = (ends > start) & (ends <= end)
    cut_indices = np.flatnonzero(in_range & is_b & np.append(~is_b[1:], True))
    if not len(cut_indices):
        return Fragment(symbols[in_range].tobytes())
    first = cut_indices[0] + 1
    last = cut_indices[-1] + 1
    closed = (
        ((int(ends[last - 1]), symbols[first:last].tobytes()),) if last > first else ()
    )
    prefix = symbols[:first][in_range[:first]]
    suffix = symbols[last:][in_range[last:]]
    return Fragment(prefix.tobytes(), int(ends[first - 1]), closed, suffix.tobytes())


def side_bounds(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of each group's A side and B side, followed by the end of the last group."""
    return np.flatnonzero(np.diff(symbols < 0, prepend=True, append=False))


def _sort_by_side(open_group: bytes) -> bytes:
    symbols = np.frombuffer(open_group, SYMBOL_DTYPE)
    return symbols[np.argsort(symbols < 0, kind="stable")].tobytes()
