"""Predefined queries that run the corpus operators on a directory of `<table>.parquet` files."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskloom.llm.batches import get_binary_buffers, utf8
from deskloom.llm.bpe import BytePairCodec
from deskloom.llm.chat import ChatTemplate, format_conversations
from deskloom.llm.embedding_dedup import find_near_duplicate_vectors
from deskloom.llm.filter_audit import audit_filters, quality_filters
from deskloom.llm.html_extraction import extract_main_text
from deskloom.llm.language_id import identify_languages, train_language_identifier
from deskloom.llm.license_templates import BASE_TEMPLATES
from deskloom.llm.licenses import scan_licenses
from deskloom.llm.lm_scoring import train_and_score
from deskloom.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix, word_count
from deskloom.llm.neighbours import nearest_neighbours
from deskloom.llm.sharding import assign_shards
from deskloom.llm.simhash import near_duplicate_classes
from deskloom.llm.token_alignment import align_tokens, flatten_symbols
from deskloom.llm.token_links import MAX_BROADCAST_PAIRS, count_pairs, score_links
from deskloom.llm.tokenizer_pair import TokenizerPair
from deskloom.operators.joins import repartition_if_small
from deskloom.sources.scratch import materialize

SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixConfig(budget=1.5, max_copies=2)
SHARDS, RECORD_OVERHEAD_BYTES = 24, 8
RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Predicates for the documents held out from training the language ID and n-gram models, respectively.
HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"
HELD_OUT_OF_NGRAMS = "coalesce(crc32(CAST(doc_id AS string)) % 7 = 2, false)"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base template match positions and highest notice score."""

    def join_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    scanned_df = scan_licenses(load(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters_df = near_duplicate_classes(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed back from each one.

    SHA-256 is order-dependent, so the parts of a split conversation are formatted separately and then
    streamed through a single task. Unsplit conversations are hashed without an additional shuffle.
    """
    parts_df = format_conversations(turns, template)
    schema = StructType.fromDDL(
        f"conv_id {dict(turns.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    compute_digests = partial(
        _digest_chats, template=template, schema=to_arrow_schema(schema)
    )
    sorted_parts_df = (
        parts_df.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts_df.where("NOT is_split")
        .mapInArrow(compute_digests, schema)
        .union(sorted_parts_df.mapInArrow(compute_digests, schema))
    )


def token_round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and the decoded text.

    `rank_file` defaults to `RANK_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    codec = BytePairCodec.load(docs.sparkSession, rank_file)
    encoded_df = docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id", "coded.*"
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids_sha256", "decoded_sha256", "token_ids"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and keep only the counts and digests."""
    return token_round_trip(load(spark, data_dir, "documents")).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words `taken` from each document."""
    docs = load(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), "size", MIX
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def ten_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    text = utf8("text")
    sizes_df = load(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        materialize(sizes_df), SHARDS, "size", "text_hash", "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs = load(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, train_language_identifier(docs.where(~expr(HELD_OUT)))
    )
    return predictions_df.select(
        "doc_id", expr(HELD_OUT).alias("held_out"), "lang_pred", "score"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(load(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the `held_out` documents."""
    scores_df = train_and_score(
        load(spark, data_dir, "documents"), trains=~expr(HELD_OUT_OF_NGRAMS)
    )
    scores_df = scores_df.withColumn("trains", ~col("trains")).withColumnRenamed(
        "trains", "held_out"
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what four quality filters and exact deduplication remove from each source, in all 120 orderings."""
    return audit_filters(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels"),
        quality_filters(),
    )


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
tallies AS (
    SELECT part, fails, count(*) AS n,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM judged GROUP BY part, fails),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
steps AS (
    SELECT concat(a.f, b.f, c.f, d.f, e.f) AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique([a.f, b.f, c.f, d.f, e.f]) = 5),
met AS (
    SELECT *, contains(fails, filter_order[step]) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM tallies, steps),
counted AS (
    SELECT part, filter_order, step,
           sum(if(NOT fails_here AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails_here AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND gone, n, 0))::BIGINT AS redundant,
           sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(fails_here AND NOT gone, good, 0))::BIGINT AS good_lost,
           sum(if(fails_here AND NOT gone, toxic, 0))::BIGINT AS toxic_lost
    FROM met GROUP BY part, filter_order, step)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM counted"""


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token alignment between the `ALIGNED_TOKENIZERS`, loaded from TOKENIZER_DIR."""
    tokenizers = TokenizerPair(
        spark,
        *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ALIGNED_TOKENIZERS),
    )
    return alignment_report(
        align_tokens(load(spark, data_dir, "documents"), tokenizers)
    )


def alignment_report(
    runs: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Return each text's link scores and the SHA-256 of its groups serialized as `a1,a2|b1;a3|b2,b3` ('' if none).

    SHA-256 is order-dependent, so the runs of a split text are streamed through a single task for hashing.
    """
    sorted_runs_df = (
        runs.where("is_split")
        .repartition("serial")
        .sortWithinPartitions("serial", "end")
    )
    unsplit_df, split_df = (
        df.select("serial", "symbols").mapInArrow(
            _digest_groups, "serial bigint, groups_sha256 string"
        )
        for df in (runs.where("NOT is_split"), sorted_runs_df)
    )
    return (
        score_links(runs, count_pairs(runs), broadcast_pairs)
        .join(unsplit_df.union(split_df), "serial")
        .drop("serial")
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def _digest_chats(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chats = groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    )
    digests = ((conv_id, *_digest_chat(parts, template)) for conv_id, parts in chats)
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _digest_chat(
    parts: Iterator[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.read_turns(part["formatted"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            loss_hasher.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hasher.hexdigest(),
        loss_chars,
        loss_hasher.hexdigest(),
        formatted_chars,
    )


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_runs(runs: Iterator[tuple[int, np.ndarray]]) -> str:
        hasher, separator = hashlib.sha256(), b""
        for _, serialized in runs:
            if len(serialized):
                hasher.update(separator)
                hasher.update(serialized[:-1])
                separator = b";"
        return hasher.hexdigest() if separator else ""

    digests = (
        (serial, hash_runs(runs))
        for serial, runs in groupby(_serialize_runs(batches), itemgetter(0))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(map(list, zip(*rows))), ["serial", "groups_sha256"])


def _serialize_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    @lru_cache
    def build_symbol_table(n_ids: int) -> pa.Array:
        """Serialize each symbol twice, in ascending order: with a comma, and with its side's closing delimiter."""
        entries = (
            b"%d%c" % (max(n, ~n), delimiter)
            for n in range(-n_ids, n_ids)
            for delimiter in (b",;" if n < 0 else b",|")
        )
        return pa.array(entries, pa.large_binary())

    for batch in batches:
        bounds, symbols = flatten_symbols(batch["symbols"])
        n_ids, is_side_end = 1 << int(
            np.abs(symbols).max(initial=0)
        ).bit_length(), np.diff(symbols < 0, append=False)
        offsets, serialized = get_binary_buffers(
            build_symbol_table(n_ids).take(2 * (symbols + n_ids) + is_side_end)
        )
        for serial, (start, end) in zip(
            batch["serial"].to_pylist(), pairwise(offsets[bounds].tolist())
        ):
            yield serial, serialized[start:end]
