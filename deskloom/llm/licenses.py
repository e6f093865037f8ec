"""Detect license notices in documents using a positional inverted index of rare words.

Each key phrase of a template is indexed by its word with the highest inverse document frequency
(IDF) in the corpus. Postings are looked up for a document's rare words and intersected by position
per template, and only the remaining candidates are compared with the key phrases. Because a match
must contain every key phrase, the index has no false negatives, whichever words are indexed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from deskloom.llm.batches import limit_arrow_batch_size, utf8
from deskloom.llm.license_templates import TEMPLATES
from deskloom.llm.rows import packed, unpack_rows

NOTICE_SCHEMA = "struct<template:int, label:string, first_word:bigint, last_word:bigint, score:double>"

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to spaces.
_WORD_TRANSLATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)
_WINDOW_BYTES = 1 << 20
# Sentinel key for the total document count among the per-word document frequencies.
_ALL = b""


class Phrase(NamedTuple):
    offset: int
    words: list[bytes]


class Template(NamedTuple):
    label: str
    words: list[bytes]
    key_phrases: list[Phrase]


class Posting(NamedTuple):
    """Index entry for a rare word: template index, key phrase index, and position within the phrase."""

    template: int
    phrase: int
    position: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.5,
    drift: int = 3,
) -> DataFrame:
    """Scan the full `text` for matches of `templates`, adding the `n_words` and `notices` columns.

    A match must contain every key phrase within `drift` words of its expected position. Its score is
    the fraction of template words found within that tolerance, and must be at least `min_score`. Each
    notice records its template index and the zero-based word span of its key phrases.

    Matching ignores ASCII case and punctuation. Null or empty text has no words or notices, and long
    text is never truncated. Input rows are preserved, including duplicates, and existing columns with
    either new name are overwritten. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    parsed = [parse_template(label, text) for label, text in templates]
    vocabulary = frozenset(word for template in parsed for word in template.words)
    index = RareWordIndex(
        parsed, inverse_document_frequencies(docs, vocabulary), min_score, drift
    )
    result_schema = StructType.fromDDL(
        f"n_words bigint, notices array<{NOTICE_SCHEMA}>"
    )
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def scan(texts: pa.Array) -> pa.Array:
        tokenized_docs = (_words(data, vocabulary) for data in texts.to_pylist())
        return pa.array(
            [(len(words), index.notices(words)) for words in tokenized_docs], arrow_type
        )

    return unpack_rows(packed(docs, found=scan(utf8("text"))), "found.*")


def parse_template(label: str, text: str) -> Template:
    words, key_phrases = [], []
    for part_idx, part in enumerate(re.split("[{}]", text)):
        part_words = part.encode().translate(_WORD_TRANSLATION_TABLE).split()
        if part_idx % 2 and part_words:
            key_phrases.append(Phrase(len(words), part_words))
        words += part_words
    if not key_phrases:
        raise ValueError(f"the template for '{label}' needs a key phrase in braces")
    return Template(label, words, key_phrases)


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, float]:
    """Compute the corpus-wide IDF of each word in `vocabulary`. Counts are pre-aggregated per task."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = Counter({_ALL: 0})
        for batch in batches:
            doc_counts[_ALL] += batch.num_rows
            for data in batch["data"].to_pylist():
                doc_counts.update(vocabulary.intersection(_words(data, vocabulary)))
        yield pa.record_batch(
            [list(doc_counts), list(doc_counts.values())], names=["word", "documents"]
        )

    counts_df = docs.select(utf8("text").alias("data")).mapInArrow(
        count_documents, "word binary, documents bigint"
    )
    totals = Counter(
        {
            bytes(word): n
            for word, n in counts_df.groupBy("word").sum("documents").collect()
        }
    )
    return {
        word: math.log((1 + totals[_ALL]) / (1 + totals[word])) for word in vocabulary
    }


class RareWordIndex:
    """Positional inverted index keyed by the rarest word of each key phrase."""

    def __init__(
        self,
        templates: list[Template],
        idf: Mapping[bytes, float],
        min_score: float,
        drift: int,
    ):
        self.templates = templates
        self.min_score = min_score
        self.drift = drift
        self.postings: dict[bytes, list[Posting]] = defaultdict(list)
        for template_idx, template in enumerate(templates):
            for phrase_idx, phrase in enumerate(template.key_phrases):
                rarest = max(phrase.words, key=idf.__getitem__)
                self.postings[rarest].append(
                    Posting(template_idx, phrase_idx, phrase.words.index(rarest))
                )
        self.rare_words = frozenset(self.postings)

    def notices(self, words: list[bytes]) -> list[tuple]:
        """Return the template matches in a document, sorted by start position."""
        starts: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for word in self.rare_words.intersection(words):
            position = -1
            for _ in range(words.count(word)):
                position = words.index(word, position + 1)
                for posting in self.postings[word]:
                    starts[posting.template][posting.phrase].add(
                        position - posting.position
                    )
        matches = [
            notice
            for idx in starts
            for notice in self._matches(idx, starts[idx], words)
        ]
        return sorted(matches, key=lambda notice: (notice[2], notice[0]))

    def _matches(
        self, template_idx: int, starts: dict[int, set[int]], words: list[bytes]
    ) -> Iterator[tuple]:
        """Intersect candidate key phrase `starts` by relative position and yield the verified matches."""
        template = self.templates[template_idx]
        anchor, *other_phrases = template.key_phrases
        shifts = sorted(range(-self.drift, self.drift + 1), key=abs)

        def matches_at(start: int, phrase: Phrase) -> bool:
            return (
                start >= 0 and words[start : start + len(phrase.words)] == phrase.words
            )

        for anchor_pos in starts[0]:
            origin, end = anchor_pos - anchor.offset, anchor_pos + len(anchor.words)
            for phrase_idx, phrase in enumerate(other_phrases, start=1):
                nearby_starts = (origin + phrase.offset + shift for shift in shifts)
                candidates = [
                    start
                    for start in nearby_starts
                    if start >= end and start in starts[phrase_idx]
                ]
                start = next(
                    (start for start in candidates if matches_at(start, phrase)), None
                )
                if start is None:
                    break
                end = start + len(phrase.words)
            else:
                if (
                    matches_at(anchor_pos, anchor)
                    and (score := self._score(template, origin, words))
                    >= self.min_score
                ):
                    yield template_idx, template.label, anchor_pos, end - 1, score

    def _score(self, template: Template, origin: int, words: list[bytes]) -> float:
        def get_window(position: int) -> list[bytes]:
            return words[
                max(position - self.drift, 0) : max(position + self.drift + 1, 0)
            ]

        return sum(
            word in get_window(pos) for pos, word in enumerate(template.words, origin)
        ) / len(template.words)


def _words(data: bytes, vocabulary: frozenset[bytes]) -> list[bytes | None]:
    """Tokenize text in windows. To save memory, out-of-vocabulary words become None except in the last window."""
    normalized = data.translate(_WORD_TRANSLATION_TABLE)
    words, start = [], 0
    while (end := normalized.find(b" ", start + _WINDOW_BYTES)) >= 0:
        words += [
            word if word in vocabulary else None
            for word in normalized[start:end].split()
        ]
        start = end
    return words + normalized[start:].split()
