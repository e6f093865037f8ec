"""Normalize, compare and pair labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    translate,
    upper,
    when,
)

from deskloom.functions.expressions import ColumnOrName, as_column
from deskloom.functions.text import WHITE_SPACE

# Predicted labels that are remapped in reports because older aliases did not normalize them.
LABEL_PATCHES = {"OOS (OUT OF STOCK)": "OOS"}
PAIR_SEPARATOR = " ; "


def normalize_parent(label: ColumnOrName) -> Column:
    """Uppercase a parent label for use in prompts."""
    return upper(label)


def normalize_leaf(label: ColumnOrName) -> Column:
    """Uppercase a leaf label and replace underscores with spaces for use in prompts."""
    return upper(translate(label, "_", " "))


def label_key(label: ColumnOrName) -> Column:
    """Lowercase a label and strip punctuation. Whitespace is neither trimmed nor collapsed."""
    return regexp_replace(lower(label), rf"[^\p{{L}}\p{{N}}_{WHITE_SPACE}]", "")


def patch_label(
    label: ColumnOrName, patches: Mapping[str, str] = LABEL_PATCHES
) -> Column:
    """Remap labels that exactly match a key in `patches`. Replacements are not chained."""
    original = patched = as_column(label)
    for old, new in patches.items():
        patched = when(original == old, new).otherwise(patched)
    return patched


def labels_match(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compare labels for exact equality, returning false if either or both are null."""
    return coalesce(as_column(left) == as_column(right), lit(False))


def pair_label(truth: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Format a label pair as `truth ; prediction`, or return null if either is null."""
    return concat(truth, lit(PAIR_SEPARATOR), prediction)
