"""Shared training utilities: feature hashing and convergence settings."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode

# Pass as Spark ML's `maxIter` so that only the convergence tolerance stops training.
UNBOUNDED_MAX_ITER = 2**31 - 1

MAX_FEATURES = 1 << 17
_MIN_FEATURES = 1 << 12
_FEATURES_PER_TOKEN = 2


def build_hashing_tf(
    df: DataFrame, input_col: str, output_col: str, max_features: int = MAX_FEATURES
) -> HashingTF:
    """Build a HashingTF stage for the token arrays in `input_col`. Unlike a vocabulary, hashing drops no tokens.

    The vector is sized from the distinct token count in `df` to limit hash collisions, up to `max_features`.
    """
    (num_distinct,) = (
        df.select(explode(input_col).alias("token"))
        .agg(approx_count_distinct("token"))
        .first()
    )
    num_features = min(
        max(_FEATURES_PER_TOKEN * num_distinct, _MIN_FEATURES), max_features
    )
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)
