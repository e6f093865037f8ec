from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from deskloom.llm import lm_scoring, queries, token_blocks
from deskloom.llm.elias_fano import EliasFano
from deskloom.llm.lm_scoring import (
    LanguageModel,
    NgramSettings,
    train_and_score,
    train_language_model,
    score_texts,
)
from deskloom.llm.ngram_trie import (
    NgramTrie,
    Smoothing,
    build_trie,
    distinct_ngrams,
    memory_map_levels,
)
from deskloom.llm.parcels import pack, unpack
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_table_rows, collect_sorted

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"


def reference_scores(
    train_texts: list[str | None], rows: list[tuple], order: int = 3
) -> list[tuple]:
    """Compute expected scores token by token with a dictionary-based n-gram model."""

    def tokenize(text: str | None) -> tuple:
        return (None, *(text or "").encode().lower().split(), None)

    def quantize(prob: float) -> float:
        return prob and 10 ** (round(math.log10(prob) * 1022 / 16) * 16 / 1022)

    counts, context_counts = Counter(), Counter()
    for words in map(tokenize, train_texts):
        for end in range(1, len(words)):
            for start in range(max(end - order + 1, 0), end + 1):
                counts[words[start : end + 1]] += 1
                context_counts[words[start:end]] += 1
    total = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    scored_rows = []
    for doc_id, text in rows:
        words, base_score, score = tokenize(text), 0.0, 0.0
        for end in range(1, len(words)):
            prob = (counts[words[end : end + 1]] + 1) / (total + vocab_size + 1)
            base_score += math.log10(prob)
            for start in reversed(range(max(end - order + 1, 0), end)):
                if seen := context_counts[words[start:end]]:
                    unseen = 4 * seen**0.75
                    discounted_prob = counts[words[start : end + 1]] / (seen + unseen)
                    backoff = unseen / (seen + unseen)
                    prob = quantize(discounted_prob) + quantize(backoff) * prob
            score += math.log10(min(prob, 1))
        scored_rows.append(
            (
                doc_id,
                len(words) - 1,
                sum(counts[(word,)] > 0 for word in words[1:]),
                total,
                base_score,
                score,
            )
        )
    return scored_rows


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 1 << 40)),
    st.lists(st.integers(0, 1 << 41)),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_equal = sequence.successor(targets)
    assert (
        sequence[np.arange(len(values))].tolist()
        == values.tolist()
        == unpack(pack(b"x", values))[1].tolist()
    )
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_distinct_ngrams_sorts_ngrams_too_wide_for_single_key():
    ngrams = np.random.default_rng(0).integers(0, 3, (4, 500)) << 40
    first_indices, ranks = distinct_ngrams(ngrams)
    assert (ngrams[:, first_indices] == np.unique(ngrams, axis=1)).all() and (
        ngrams[:, first_indices][:, ranks] == ngrams
    ).all()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_memory_mapped_trie_is_compact_and_context_probabilities_sum_to_one(
    tmp_path, is_mounted
):
    ngrams, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, (3, 100_000)) % 5000 + 1,
        axis=1,
        return_counts=True,
    )
    levels = build_trie(ngrams, counts, Smoothing())
    *_, backoff_codes, prob_codes = NgramTrie(
        memory_map_levels(levels, str(tmp_path) if is_mounted else None)
    ).look_up(ngrams)
    first_indices, context_ids = distinct_ngrams(ngrams[:2])
    codebook = Smoothing().values(absent=np.nan)
    assert np.allclose(
        np.bincount(context_ids, codebook[prob_codes])
        + codebook[backoff_codes[first_indices]],
        1,
        atol=0.02,
    )
    assert len(levels) < 6 * len(counts) and not list(tmp_path.iterdir())


def test_text_likelihoods_match_reference_model(spark, usual_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(usual_dir, "documents")
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    expected = reference_scores(
        [text for doc_id, text in rows if not held_out[doc_id]], rows
    )
    actual = collect_sorted(
        queries.text_likelihoods(spark, usual_dir), *SCORE_COLUMNS, "held_out"
    )
    assert_same_rows(actual, [(*row, held_out[row[0]]) for row in expected])


@pytest.mark.parametrize("order, fan_out", [(2, 1024), (4, 1024), (3, 3)])
def test_edge_cases_skewed_contexts_and_long_texts_match_reference_with_small_blocks_and_shards(
    spark, order, fan_out
):
    rng = random.Random(order)
    skewed_text = " ".join(f"of the {prose(rng, 1)}" for _ in range(1500))
    texts = [
        None,
        "",
        " \t\n",
        "END end Été\vA\fb\rc d",
        skewed_text,
        prose(rng, 3000),
        "x" * 9000,
        "a" + " " * 9000,
    ]
    rows = [
        *enumerate(texts + texts[::-1]),
        (None, "of the"),
        (4, "twice"),
        (4, "twice"),
        (9, "never seen"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumn("trains", lit("mine"))
    ngram_settings = NgramSettings(
        order, block_bytes=8000, shard_size=400, fan_out=fan_out
    )
    scored_df = train_and_score(docs_df, col("doc_id") % 3 > 0, ngram_settings)
    expected = reference_scores(
        [text for doc_id, text in rows if doc_id and doc_id % 3], rows, order
    )
    assert_same_rows(collect_sorted(scored_df, *SCORE_COLUMNS), expected)


def test_multi_hop_routing_reduces_shuffle_records_and_vocabulary_stays_partitioned(
    spark, monkeypatch
):
    rng = random.Random(0)
    captured_dfs = []
    original_with_parcels = token_blocks.with_parcels

    def with_parcels_spy(blocks, parcels):
        captured_dfs.append(parcels)
        return original_with_parcels(blocks, parcels)

    monkeypatch.setattr(token_blocks, "with_parcels", with_parcels_spy)
    texts = [
        " ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(100)
    ]
    blocks_df = token_blocks.token_blocks(
        documents(spark, texts), lit(True), overlap=2, block_bytes=2000
    )
    _, blocks_df = token_blocks.count_words(
        blocks_df, words_per_shard=4000, fan_out=1024
    )
    assert set(collect_sorted(captured_dfs[0], "block")) == set(
        collect_sorted(blocks_df, "block")
    )
    boundaries = spark.sparkContext.broadcast(
        lm_scoring._compute_shard_boundaries(blocks_df, NgramSettings(shard_size=420))
    )
    direct, multi_hop = (
        lm_scoring._route_ngrams(blocks_df, boundaries, fan_out)
        for fan_out in (1024, 11)
    )
    assert (len(direct.slips), len(multi_hop.slips)) == (0, 1)
    assert (
        multi_hop.slips[0].count() + multi_hop.parcels.count()
        < direct.parcels.count() / 3
    )


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_saved_model_scores_unseen_texts_and_is_sensitive_to_word_order(
    spark, output, fan_out
):
    rng = random.Random(0)
    phrases = [prose(rng, 5) for _ in range(20)]
    *train_texts, test_text = (" ".join(rng.choices(phrases, k=30)) for _ in range(40))
    rows = [
        (0, test_text),
        (1, " ".join(rng.sample(test_text.split(), 150))),
        (2, "unknown words"),
    ]
    train_language_model(
        documents(spark, train_texts), NgramSettings(shard_size=500, fan_out=fan_out)
    ).save(output)
    actual = collect_sorted(
        score_texts(
            make_df(spark, DOCUMENTS_SCHEMA, rows), LanguageModel.load(spark, output)
        ),
        *SCORE_COLUMNS,
    )
    assert_same_rows(actual, reference_scores(train_texts, rows))
    assert actual[0][-1] > 0.6 * actual[0][-2] and actual[1][-1] < actual[1][-2]


@pytest.mark.parametrize("texts", [[], ["two words"]])
def test_handles_empty_input_and_empty_training_set(spark, texts):
    scored_df = train_and_score(documents(spark, texts), lit(False))
    assert collect_sorted(scored_df, *SCORE_COLUMNS) == [(0, 3, 0, 0, 0, 0)] * len(
        texts
    )
