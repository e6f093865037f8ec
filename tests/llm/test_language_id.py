from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from deskloom.llm import language_id, queries
from deskloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from deskloom.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_identifier,
    ngram_counts,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, collect_sorted


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), [80, 10, 7, 3], k=1000)
    rows = [
        (n, prose(rng, rng.randint(3, 80), lang), lang)
        for n, lang in enumerate(languages)
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        rows + [rows[0]] * 500 + [(None, None, "zz"), (None, "12", "zz"), (None, "ka")],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_identifier(labelled, sample_rows=200)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, usual_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(usual_dir, "documents")
    }
    actual = collect_sorted(queries.predicted_languages(spark, usual_dir))
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                prediction == labels[doc_id]
                for doc_id, held_out, prediction, _ in actual
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in actual)

    corrupted_label = when(expr(queries.HELD_OUT), "xx").otherwise(col("lang"))
    docs_df = spark.read.parquet(f"{usual_dir}/documents.parquet").withColumn(
        "lang", corrupted_label
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(queries.predicted_languages(spark, str(tmp_path))) == actual


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 25
    predictions_df = identify_languages(
        documents(spark, [prose(rng, 8, lang) for lang in languages]), model
    )
    assert model.languages == list(SYLLABLES)
    assert [
        prediction
        for _, prediction in collect_sorted(predictions_df, "doc_id", "lang_pred")
    ] == languages


def test_digits_and_punctuation_do_not_affect_short_text_prediction(spark, model):
    texts = ["Kaki mano", "+1 (235) 555-0100, KAKI... 42\n\nmano!!"]
    clean, noisy = collect_sorted(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert clean == noisy and clean[0] == "aa"


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = "ka " * 150_000 + prose(rng, 100_000, "dd")
    assert ngram_counts(text)[1].sum() == sum(
        len(text) - length + 1 for length in (1, 2, 3)
    )
    assert collect_sorted(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == [("dd",)]


def test_handles_nulls_non_alphabetic_text_duplicates_and_conflicting_columns(
    spark, model
):
    rows = [(1, None), (2, ""), (3, "12 ... 🙂 ²"), *[(None, "kaki mano sata")] * 2]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    actual = collect_sorted(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in actual[:2]] == ["aa", "aa"] and actual[2:] == [
        (n, "und", 0.0) for n in (1, 2, 3)
    ]
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_sorted(filtered_df, "doc_id", "score") == [(None, "mine")] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_identifier(documents(spark, []))
    assert collect_sorted(
        identify_languages(documents(spark, ["word"]), empty_model), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def reference_features(text: str) -> Counter:
    padded, counts = f" {text} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for character in padded[start : start + 3]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 14] += 1
    return counts


def reference_softmax(logits: list[float]) -> list[float]:
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def test_ftrl_weights_match_reference_implementation():
    rng = np.random.default_rng(1)
    learner = Ftrl(tolerance=math.inf)
    examples = [
        Example(rng.permutation(12)[:4], rng.random(4, np.float32), n % 3)
        for n in range(30)
    ]
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)
    shuffle_rng = np.random.default_rng(learner.seed)

    def get_weight(key: tuple[int, int]) -> float:
        thresholded = math.copysign(max(abs(z[key]) - learner.l1, 0), z[key])
        return -thresholded / (
            (learner.beta + math.sqrt(grad_sq_sums[key])) / learner.alpha + learner.l2
        )

    for features, values, label in (
        examples[n] for _ in range(2) for n in shuffle_rng.permutation(len(examples))
    ):
        probs = reference_softmax(
            [
                sum(v * get_weight((f, c)) for f, v in zip(features, values))
                for c in range(3)
            ]
        )
        for key, value in (
            ((f, c), v) for f, v in zip(features, values) for c in range(3)
        ):
            gradient = (probs[key[1]] - (key[1] == label)) * value
            sigma = (
                math.sqrt(grad_sq_sums[key] + gradient**2)
                - math.sqrt(grad_sq_sums[key])
            ) / learner.alpha
            z[key] += gradient - sigma * get_weight(key)
            grad_sq_sums[key] += gradient**2
    assert np.allclose(
        learner.fit(examples, 12, 3),
        [[get_weight((f, c)) for c in range(3)] for f in range(12)],
        atol=1e-5,
    )


def test_multi_batch_training_scores_match_reference_tf_idf(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BATCH_COUNTS", 2500)
    rng = random.Random(3)
    rows = [
        (n, prose(rng, 20, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    model = train_language_identifier(
        make_df(spark, DOCUMENTS_SCHEMA, rows), learner=Ftrl(tolerance=0.1)
    )
    doc_freqs = Counter(
        feature for _, text, _ in rows for feature in reference_features(text)
    )
    weights = defaultdict(
        lambda: [0.0] * 4, zip(model.active.tolist(), model.weights.tolist())
    )
    texts = [prose(rng, 5, lang) + " ka sch" for lang in SYLLABLES]
    for lang, text, actual in zip(
        SYLLABLES, texts, model.predict([text.encode() for text in texts])
    ):
        tf_idf = {
            f: (1 + math.log(n)) * (1 + math.log(41 / (1 + doc_freqs[f])))
            for f, n in reference_features(text).items()
        }
        scale = math.hypot(*tf_idf.values()) * model.temperature
        probs = reference_softmax(
            [
                sum(v * weights[f][c] for f, v in tf_idf.items()) / scale
                for c in range(4)
            ]
        )
        assert actual == (lang, pytest.approx(max(probs), rel=1e-4))


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([label, rng.integers(3, 500)]), np.ones(2, np.float32), label)
        for label in rng.integers(3, size=600)
    ]
    dense, sparse = (
        Ftrl(l1=l1).fit(examples, features=500, classes=3) for l1 in (0, 2)
    )
    assert sparse[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not sparse[3:].any() and np.count_nonzero(dense[3:]) > 500


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((4000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
