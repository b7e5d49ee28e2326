"""Word-based language identification with backoff to progressively shorter character n-grams.

A word found in any language profile is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its known n-grams, using the highest order that has a match. A word or n-gram
missing from a language's profile gets a floor score. See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for
Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10

from wattloom.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    slice_by_bytes,
    flatten_bytes,
    map_texts,
    ranges,
    split_words,
)
from wattloom.llm.frames import broadcast_if_small, sanitized_text, with_struct_fields
from wattloom.session import set_arrow_byte_limit
from wattloom.sources.scratch import materialize, working_tables

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
# An odd multiplier is invertible modulo 2^64, so any substring's hash can be computed from prefix sums.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def extract_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks. The regex runs once per distinct token."""
    tokens = split_words(texts)
    words = split_words(
        pc.utf8_lower(
            pc.replace_substring_regex(tokens.vocabulary, r"^\pM+|[^\pL\pM]\PL*", " ")
        )
    )
    counts = words.lengths[tokens.ids]
    return TokenizedTexts(
        words.vocabulary,
        words.ids[ranges(words.bounds[tokens.ids], counts)],
        lengths_to_offsets(counts)[tokens.bounds],
    )


class _NgramHasher:
    """Computes 64-bit hash keys for words and their n-grams. Each word is padded with a space on both sides."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        code_points = np.frombuffer(
            flatten_bytes(padded)[0].decode().encode("utf-32-le"), np.uint32
        )
        powers = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER, np.uint64))
        self._sums = np.insert(np.cumsum(code_points * powers), 0, 0)
        self._inverses = np.cumprod(
            np.full(len(code_points), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        self._lengths = pc.utf8_length(padded).to_numpy()
        self._starts = lengths_to_offsets(self._lengths)

    def keys(self, word_ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash keys of the n-grams of the given order (0 for whole words), and each key's word id."""
        if order == _WHOLE_WORD_ORDER:
            starts = self._starts[word_ids]
            ends = self._starts[word_ids + 1]
        else:
            counts = np.maximum(self._lengths[word_ids] - order + 1, 0)
            starts = ranges(self._starts[word_ids], counts)
            word_ids = np.repeat(word_ids, counts)
            ends = starts + order
        keys = ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )
        return ~keys if order == _WHOLE_WORD_ORDER else keys, word_ids


@dataclass(frozen=True)
class LanguageProfiles:
    """Model entries sorted by key: a word or n-gram hash, a language index, and the log10 frequency above the floor.

    ``languages`` is sorted by training word count, descending.
    """

    languages: list[str]
    longest_gram: int
    keys: np.ndarray
    language_of: np.ndarray
    gains: np.ndarray

    def _word_gains(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (word, language, gain) terms that sum to each word's score per language."""
        hasher = _NgramHasher(vocabulary)
        unscored = np.arange(len(vocabulary))
        terms = []
        for order in (_WHOLE_WORD_ORDER, *range(self.longest_gram, 0, -1)):
            keys, word_ids = hasher.keys(unscored, order)
            sort_indices = np.argsort(keys)
            keys = keys[sort_indices]
            word_ids = word_ids[sort_indices]
            starts = np.searchsorted(self.keys, keys)
            counts = np.searchsorted(self.keys, keys, "right") - starts
            match_counts = np.bincount(word_ids[counts > 0], minlength=len(vocabulary))
            entries = ranges(starts, counts)
            word_ids = np.repeat(word_ids, counts)
            terms.append(
                (
                    word_ids,
                    self.language_of[entries],
                    self.gains[entries] / match_counts[word_ids],
                )
            )
            unscored = unscored[match_counts[unscored] == 0]
        return tuple(map(np.concatenate, zip(*terms)))

    def identify(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "language": [UNDETERMINED] * len(texts),
                "confidence": np.zeros(len(texts)),
            }
        words = extract_words(texts)
        word_ids, language_ids, gains = self._word_gains(words.vocabulary)
        scores = np.empty((len(self.languages), len(texts)))
        for language_id, language_scores in enumerate(scores):
            mask = language_ids == language_id
            language_scores[:] = words.sum(
                np.bincount(word_ids[mask], gains[mask], len(words.vocabulary))[
                    words.ids
                ]
            )
        has_letters = words.lengths > 0
        best = np.where(has_letters, scores.argmax(axis=0), len(self.languages))
        return {
            "language": pa.array([*self.languages, UNDETERMINED]).take(best),
            "confidence": has_letters
            / (10 ** (scores - scores.max(axis=0))).sum(axis=0),
        }


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            for language, group in _group_by_language(batch[rows]):
                words = extract_words(group["text"])
                counts = np.bincount(words.ids)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": words.vocabulary,
                        "n": counts,
                    }
                )


def _count_keys(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, group in _group_by_language(batch):
            hasher = _NgramHasher(group["word"])
            for order in range(longest_gram + 1):
                keys, word_ids = hasher.keys(np.arange(group.num_rows), order)
                unique_keys, inverse = np.unique(keys, return_inverse=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_keys)),
                        "size": np.full(len(unique_keys), order),
                        "key": unique_keys,
                        "n": np.bincount(
                            inverse, group["n"].to_numpy()[word_ids]
                        ).astype(np.int64),
                    }
                )


@working_tables()
def fit_language_profiles(
    documents: DataFrame, *, longest_gram: int = 5, max_entries: int = 8_000_000
) -> LanguageProfiles:
    """Fit language profiles from word and n-gram counts. Rows with a null ``lang`` or no letters are ignored.

    Entries below a minimum relative frequency are pruned. The threshold caps the model at ``max_entries`` entries of
    16 bytes each, regardless of corpus size. Pruned words are scored by their n-grams.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    set_arrow_byte_limit(labelled.sparkSession)
    grouped_words = labelled.mapInArrow(
        _count_words, "lang string, word string, n long"
    ).groupBy("lang", "word")
    keys = grouped_words.agg(F.sum("n").alias("n")).mapInArrow(
        partial(_count_keys, longest_gram=longest_gram),
        "lang string, size long, key long, n long",
    )
    counts = materialize(
        keys.groupBy("lang", "size", "key").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    totals = materialize(
        counts.groupBy("lang", "size").agg(F.sum("n").alias("total")), "language-totals"
    )
    word_totals = sorted(
        totals.filter(col("size") == _WHOLE_WORD_ORDER).collect(),
        key=lambda row: (-row.total, row.lang),
    )
    languages = [row.lang for row in word_totals]

    min_frequency = max(len(languages), 1) * (longest_gram + 1) / max_entries
    frequency = col("n") / col("total")
    entries = (
        counts.join(broadcast_if_small(totals, 3), ["lang", "size"])
        .filter(frequency >= min_frequency)
        .select(
            "key",
            "lang",
            log10(frequency / (min_frequency / 10)).cast("float").alias("gain"),
        )
        .toArrow()
        .sort_by([("key", "ascending"), ("lang", "ascending")])
    )
    language_ids = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return LanguageProfiles(
        languages,
        longest_gram,
        entries["key"].to_numpy(),
        language_ids,
        entries["gain"].to_numpy(),
    )


def identify_language(documents: DataFrame, model: LanguageProfiles) -> DataFrame:
    """Add the predicted ``language`` and its ``confidence`` (likelihood normalized over all languages).

    Only the text is read. Ties go to the language with more training words. Null texts and texts without letters are
    labelled ``und`` with confidence 0, as are all texts if the model has no languages.
    """
    return with_struct_fields(
        documents, map_texts(model.identify, "language string, confidence double")
    )
