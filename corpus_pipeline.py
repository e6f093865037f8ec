"""From raw documents to token ids: identify languages, drop near duplicates, mix sources, tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns, and empty input produces empty output. No stage
truncates long texts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskloom.llm import queries
from deskloom.llm.language_id import filter_by_language_score, train_language_identifier
from deskloom.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from deskloom.llm.simhash import drop_near_duplicates
from deskloom.session import get_session
from deskloom.sources.scratch import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot classify.

    Null texts and texts with no letters are dropped. If no document has a `lang`, the result is empty.
    """
    return filter_by_language_score(
        docs, train_language_identifier(docs.filter(~expr(queries.HELD_OUT)))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping the smallest id per group.

    Null and empty texts share a fingerprint, so only one of them is kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to give each source its target share of words. Upsampled rows keep their id.

    Null is treated as its own source, null texts count as zero words, and rows with a null id are
    sampled independently.
    """
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        word_count("text"),
        queries.MIX,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text. Null texts produce no tokens."""
    return queries.token_round_trip(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`, saving each result in the shared folder."""
    return stage(_run_last_stage(spark, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    _run_last_stage(get_session(), args.input).write.parquet(args.output)


def _run_last_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    docs = queries.load(spark, sf_dir, "documents")
    for stage_fn in upstream_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
