"""Language identification by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    create_map,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from deskloom.llm.batches import ModelBroadcast, limit_arrow_batch_size, utf8
from deskloom.llm.ftrl import Example, Ftrl, fit_temperature, log_softmax
from deskloom.llm.rows import packed, deterministic_uniform, unpack_rows
from deskloom.sources.scratch import stage

UNDETERMINED = "und"
LONGEST_NGRAM = 3
# N-grams are hashed into this many features, so the model's size does not depend on the corpus.
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
SAMPLE_ROWS = 6000
# The sample is staged in shared storage and collected to the driver in batches of about this many n-gram counts.
BATCH_COUNTS = 6_000_000

# Every nth sampled text of each language is held out from training to calibrate the scores.
_CALIBRATION_STEP = 5
_WINDOW_CHARS = 1 << 18
# ASCII digits, punctuation and whitespace carry no language signal and are treated as separators.
_GAP = ord(" ")
_LETTERS_AND_GAPS = re.sub(rb"[^A-Za-z\x80-\xff]", b" ", bytes(range(256)))
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. `weights` has one row per `active` feature; all others have zero weight."""

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        """Yield the most likely language of each UTF-8 text with its calibrated probability."""
        feature_to_row = np.zeros(FEATURES, np.int32)
        feature_to_row[self.active] = np.arange(1, len(self.active) + 1)
        weights = np.vstack([np.zeros(len(self.languages), np.float32), self.weights])
        for text in map(words_of, texts):
            if not self.languages or not any(map(str.isalpha, text)):
                yield UNDETERMINED, 0.0
                continue
            features, counts = ngram_counts(text)
            logits = _tf_idf(features, counts, self.idf) @ weights.take(
                feature_to_row[features], axis=0
            )
            probabilities = np.exp(
                log_softmax(logits.astype(np.float64) / self.temperature)
            )
            yield self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_identifier(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier on the rows where `lang` is not null and `text` contains a letter.

    Document frequencies are computed over all of these rows. The weights and temperature are fitted on at
    most `sample_rows` distinct, untruncated texts, split evenly across languages but with at least one each.
    Regardless of text length, the driver holds one batch at a time plus 2 MB per language.
    If no rows qualify, the model has no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labeled_df = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    labeled_df = labeled_df.select(
        col("lang").cast("string"), utf8("text").alias("data")
    )
    language_stats = (
        labeled_df.groupBy("lang")
        .agg(count("*"), approx_count_distinct("data"))
        .collect()
    )
    text_counts = {language: n_distinct for language, _, n_distinct in language_stats}
    languages = sorted(text_counts)
    idf = _inverse_document_frequencies(
        labeled_df, sum(n_docs for _, n_docs, _ in language_stats)
    )

    sample = _sample_per_language(
        labeled_df,
        text_counts,
        max(sample_rows // max(len(languages), 1), 1),
        learner.seed,
    )
    n_batches = math.ceil(
        (sample.agg(F.sum(size("features"))).first()[0] or 0) / BATCH_COUNTS
    )

    @lru_cache(maxsize=1)
    def load_batch(batch_id: int) -> tuple[list[Example], list[Example]]:
        table = sample.filter(
            pmod(xxhash64("lang", "place"), lit(n_batches)) == batch_id
        ).toArrow()
        table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
        train = []
        holdout = []
        for language, row_number, features, counts in zip(*table.columns):
            features = features.values.to_numpy()
            values = _tf_idf(features, counts.values.to_numpy(), idf)
            split = train if row_number.as_py() % _CALIBRATION_STEP else holdout
            split.append(Example(features, values, languages.index(language.as_py())))
        return train, holdout

    weights = learner.fit_in_batches(
        lambda: (load_batch(n)[0] for n in range(n_batches)), FEATURES, len(languages)
    )
    scored = [
        (values @ weights[idx], label)
        for n in range(n_batches)
        for idx, values, label in load_batch(n)[1]
    ]
    logits, labels = (np.array([row[i] for row in scored]) for i in (0, 1))
    temperature = fit_temperature(logits.reshape(len(scored), len(languages)), labels)
    active = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(languages, idf, active, weights[active], temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, based only on each row's full `text`.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has no
    languages. Ties go to the language that sorts first. All rows are preserved, including duplicates, and
    existing `lang_pred` and `score` columns are replaced.
    """
    return unpack_rows(_with_prediction(docs, model), "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language is identified with a score of at least `min_score`."""
    is_confident = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return unpack_rows(_with_prediction(docs, model).filter(is_confident))


def words_of(data: bytes) -> str:
    """Normalize UTF-8 text to lowercase words, with a single space before, between and after them."""
    padded = np.frombuffer(b" %b " % data.translate(_LETTERS_AND_GAPS), np.uint8)
    is_letter = padded != _GAP
    return (
        " "
        + padded[1:][is_letter[1:] | is_letter[:-1]]
        .tobytes()
        .decode(errors="replace")
        .lower()
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of a text and their counts."""
    if len(text) <= _WINDOW_CHARS:
        return np.unique(_window_ngrams(text, 0), return_counts=True)
    starts = range(0, len(text), _WINDOW_CHARS)
    counts = sum(
        np.bincount(_window_ngrams(text, start), minlength=FEATURES) for start in starts
    )
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _window_ngrams(text: str, start: int) -> np.ndarray:
    """Return the feature indices of the n-grams that begin in the window at offset `start`."""
    window = text[start : start + _WINDOW_CHARS + LONGEST_NGRAM - 1]
    code_points = np.frombuffer(window.encode("utf-32-le"), "<u4")
    hashes = [code_points * _HASH_FACTOR]
    for shift in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * _HASH_FACTOR)
    return (
        np.concatenate([h[:_WINDOW_CHARS] for h in hashes]) >> (32 - FEATURE_BITS)
    ).view(np.int32)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return values / np.sqrt(values @ values)


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = ModelBroadcast(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(data: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(
            list(broadcast_model.value.predict(data.to_pylist())), result_type
        )

    return packed(docs, guess=predict_language(utf8("text")))


def _inverse_document_frequencies(rows: DataFrame, n_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of every feature. Each task emits one partial count per feature."""

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for data in batch["data"].to_pylist():
                doc_freq[ngram_counts(words_of(data))[0]] += 1
        yield pa.record_batch(
            [np.flatnonzero(doc_freq), doc_freq[doc_freq > 0]],
            names=["feature", "holders"],
        )

    partial_counts = rows.select("data").mapInArrow(
        count_doc_freq, "feature bigint, holders bigint"
    )
    features, totals = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freq = np.bincount(features.to_numpy(), totals.to_numpy(), minlength=FEATURES)
    return (1 + np.log((1 + n_docs) / (1 + doc_freq))).astype(np.float32)


def _sample_per_language(
    rows: DataFrame, text_counts: dict[str, int], quota: int, seed: int
) -> DataFrame:
    """Sample up to `quota` distinct texts per language and return their n-gram counts, numbered by `place`.

    `text_counts` holds approximate distinct counts per language, so only about twice the quota is shuffled.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(
                *(ngram_counts(words_of(data)) for data in batch["data"].to_pylist())
            )
            features, counts = (
                pa.array([row.astype(np.int32) for row in column]) for column in columns
            )
            yield pa.record_batch(
                dict(
                    lang=batch["lang"],
                    place=batch["place"],
                    features=features,
                    n=counts,
                )
            )

    n_distinct = create_map(*map(lit, chain(*text_counts.items()))).cast(
        "map<string, bigint>"
    )[col("lang")]
    return stage(
        rows.withColumn("draw", deterministic_uniform(seed, "data"))
        .filter(col("draw") * n_distinct < 2 * quota + 20)
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= quota)
        .mapInArrow(
            count_ngrams, "lang string, place int, features array<int>, n array<int>"
        )
    )
