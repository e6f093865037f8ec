"""Inverted index for matching the terms in a text against a list of descriptions.

Spark map and array lookups are linear scans. This module hashes the description terms into an
array of buckets once, so matching a text takes one bucket lookup per query term.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
)

from deskloom.functions.expressions import let
from deskloom.functions.text import terms

MAX_BUCKETS = 1024


def build_term_index(descriptions: Column) -> Column:
    """Build hash buckets of (`term`, `place`) postings, where `place` is the 0-based description index."""

    def build_postings(description: Column, position: Column) -> Column:
        return transform(
            terms(description),
            lambda t: struct(t.alias("term"), position.alias("place")),
        )

    def build_buckets(postings: Column) -> Column:
        num_buckets = least(size(postings) + 1, lit(MAX_BUCKETS))
        return let(
            transform(postings, lambda posting: _bucket(posting["term"], num_buckets)),
            lambda bucket_ids: transform(
                sequence(lit(0), num_buckets - 1),
                lambda bucket_id: F.filter(
                    postings, lambda _, i: bucket_ids[i] == bucket_id
                ),
            ),
        )

    return let(flatten(transform(descriptions, build_postings)), build_buckets)


def _bucket(term: Column, num_buckets: Column) -> Column:
    return pmod(F.hash(term), num_buckets)


def lookup_term_hits(query_terms: Column, index: Column) -> Column:
    """Return the position of each matching description, once per query term it contains."""

    def lookup_positions(term: Column) -> Column:
        bucket = index[_bucket(term, size(index))]
        return F.filter(bucket, lambda posting: posting["term"] == term)["place"]

    return flatten(transform(query_terms, lookup_positions))


def hit_count(hits: Column, position: Column) -> Column:
    return size(hits) - size(array_remove(hits, position))


def best_match_index(hits: Column) -> Column:
    """Return the position with the most hits (the lowest on ties), or null if there are no hits."""
    sort_keys = transform(
        array_distinct(hits),
        lambda pos: struct(-hit_count(hits, pos), pos.alias("place")),
    )
    return array_min(sort_keys)["place"]
