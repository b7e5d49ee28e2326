"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. Its unary potential is linear in its own features and those of the
previous and next lines, and transition weights couple adjacent labels. A document's quality score is the
length-weighted mean of its lines' marginal probabilities of being good, computed with forward-backward.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from wattloom.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    build_list_array,
    map_texts,
    lengths_to_parent_indices,
    split_words,
)
from wattloom.llm.chains import ChainBatch, Posteriors
from wattloom.llm.frames import let, with_struct_fields

QUALITY_THRESHOLD = 0.3

# Each character class yields one feature: the fraction of the line that belongs to it.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 9
_SHRINKAGE_WORDS = 30
_PASSAGE_LINES = 16
_TRAINING_CHAIN_LINES = 64


@dataclass(frozen=True)
class _LineFeatures:
    """Features and byte lengths of the non-blank lines in a batch of texts, plus the line count per text.

    The first feature is the log of the line's word count.
    """

    features: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def _character_mask(data: bytes, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(chr(byte) in characters for byte in range(256))), np.uint8
    )


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    split_texts = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(split_texts.flatten())
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(non_blank)
    (data, offsets), words = flatten_bytes(lines), split_words(lines)
    line_sizes = np.diff(offsets)
    word_counts = words.lengths
    line_indices = lengths_to_parent_indices(words.lengths)

    vocab_size = len(words.vocabulary)
    word_sizes = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    word_keys = line_indices * vocab_size + words.ids
    bigram_keys = word_keys * vocab_size + np.roll(words.ids, 1) * (
        np.diff(line_indices, prepend=-1) == 0
    )
    word_flags = (
        word_sizes == 1,
        (word_sizes > 1) & (word_sizes <= 3),
        np.diff(word_keys, prepend=-1) == 0,
        np.diff(np.sort(word_keys), prepend=-1) == 0,
        np.diff(np.sort(bigram_keys), prepend=-1) == 0,
    )
    features = [
        np.log(word_counts),
        *(
            np.add.reduceat(_character_mask(data, chars), offsets[:-1], dtype=np.int32)
            / line_sizes
            for chars in _CHARACTER_CLASSES
        ),
        # Fractions of single-character words, short words, consecutive repeats, duplicate words and duplicate bigrams.
        *(words.sum(flags) / word_counts for flags in word_flags),
        np.log(line_sizes / word_counts),
        _character_mask(data, string.ascii_uppercase)[offsets[:-1]],
        _character_mask(data, '.?"')[offsets[1:] - 1],
    ]
    text_indices = lengths_to_parent_indices(split_texts.value_lengths().to_numpy())[
        non_blank
    ]
    return _LineFeatures(
        np.column_stack(features),
        line_sizes,
        np.bincount(text_indices, minlength=len(texts)),
    )


def _build_design_matrix(
    raw_features: np.ndarray, mean: np.ndarray, std: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stack each line's features with those of the previous and next lines, plus an intercept.

    At a chain boundary, the line's own features replace the missing neighbour's. Features are standardised, then
    shrunk towards the mean for short lines, because estimates from only a few words are noisy.
    """
    word_counts = np.exp(raw_features[:, :1])
    features = (
        (raw_features - mean) / std * (word_counts / (word_counts + _SHRINKAGE_WORDS))
    )
    offsets = lengths_to_offsets(lengths)
    line_indices = np.arange(len(features))
    prev_indices = np.maximum(line_indices - 1, np.repeat(offsets[:-1], lengths))
    next_indices = np.minimum(line_indices + 1, np.repeat(offsets[1:] - 1, lengths))
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(features)),
        ]
    )


def _infer(
    chains: ChainBatch, potentials: np.ndarray, transition: np.ndarray
) -> Posteriors:
    """Run forward-backward on per-line log odds of being good, normalising each line's two weights to sum to 1."""
    log_odds = potentials[chains.order]
    return chains.posteriors(
        np.ones(2), np.exp(transition), np.exp(-np.logaddexp(0, [log_odds, -log_odds]))
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF: feature standardisation parameters, feature weights and log transition weights between labels."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transition: np.ndarray

    def judge(self, texts: pa.Array) -> dict:
        lines = _extract_line_features(texts)
        chains = ChainBatch(lines.per_text)
        text_indices = lengths_to_parent_indices(lines.per_text)
        potentials = (
            _build_design_matrix(
                lines.features, self.centre, self.spread, lines.per_text
            )
            @ self.weights
        )
        line_quality = (
            _infer(chains, potentials, self.transition)
            .states[1, chains.place]
            .clip(0, 1)
        )
        total_bytes = np.maximum(np.bincount(text_indices, lines.sizes, len(texts)), 1)
        return {
            "quality": np.bincount(text_indices, line_quality * lines.sizes, len(texts))
            / total_bytes,
            "line_quality": build_list_array(
                line_quality, lengths_to_offsets(lines.per_text)
            ),
        }


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search, starting from zero.

    ``objective`` must return the loss and its gradient.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-5:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )
        step = step / max(1.0, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _fit(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float, max_iter: int
) -> QualityModel:
    """Split a sequence of labelled lines into chains and fit the CRF by maximum conditional likelihood."""
    num_lines = len(labels)
    mean, std = (
        (features.mean(axis=0), np.maximum(features.std(axis=0), 0.05))
        if num_lines
        else (0.0, 1.0)
    )
    chain_indices = np.arange(num_lines) // _TRAINING_CHAIN_LINES
    lengths = np.bincount(chain_indices)
    chains = ChainBatch(lengths)
    design_matrix = _build_design_matrix(features, mean, std, lengths)
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[np.diff(chain_indices) == 0], minlength=4
    )
    observed = np.concatenate([labels @ design_matrix, transition_counts])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = design_matrix @ params[:-4]
        posteriors = _infer(chains, potentials, params[-4:].reshape(2, 2))
        expected = np.concatenate(
            [
                posteriors.states[1, chains.place] @ design_matrix,
                posteriors.transitions.ravel(),
            ]
        )
        log_partition = posteriors.log_total + np.logaddexp(0, potentials).sum()
        loss = log_partition - observed @ params + l2_penalty * params @ params / 2
        return loss / max(num_lines, 1), (
            expected - observed + l2_penalty * params
        ) / max(num_lines, 1)

    best_params = _minimise(objective, len(observed), max_iter)
    return QualityModel(mean, std, best_params[:-4], best_params[-4:].reshape(2, 2))


def _passages() -> Column:
    """Return a document's line features as one flattened array per passage."""
    passage_size = _PASSAGE_LINES * _NUM_FEATURES

    def extract_flat_features(texts: pa.Array) -> dict:
        lines = _extract_line_features(texts)
        return {
            "features": build_list_array(
                lines.features.ravel(),
                lengths_to_offsets(lines.per_text * _NUM_FEATURES),
            )
        }

    def split_into_passages(features: Column) -> Column:
        starts = when(
            size(features) > 0, sequence(lit(1), size(features), lit(passage_size))
        )
        return transform(starts, lambda start: F.slice(features, start, passage_size))

    return let(
        map_texts(extract_flat_features, "features array<double>")["features"],
        split_into_passages,
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 10_000,
    l2_penalty: float = 3.0,
    max_iter: int = 100,
) -> QualityModel:
    """Fit the CRF on ``labels`` (``doc_id``, ``quality`` 0 or 1). Every line inherits its document's label.

    Up to ``sample_size`` labelled documents are sampled by id hash and split into 16-line passages, of which up to
    ``sample_size`` are collected to the driver. The passages are shuffled and concatenated into chains so that the
    training data contains label transitions, like those in a mixed-quality document.

    Labels that are null, conflict, or have no id or matching document are ignored. If no valid labels remain, every
    line scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .filter(col("good").isin(0, 1))
    )
    shuffled_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    passages = (
        documents.select("doc_id", "text")
        .join(broadcast(shuffled_labels.limit(sample_size)), "doc_id")
        .select("doc_id", "good", posexplode(_passages()).alias("part", "lines"))
        .orderBy(xxhash64("doc_id", "part"), "lines")
        .limit(sample_size)
        .toArrow()
    )
    features = passages["lines"].combine_chunks()
    line_labels = np.repeat(
        passages["good"].to_numpy().astype(np.int64),
        features.value_lengths().to_numpy() // _NUM_FEATURES,
    )
    return _fit(
        features.flatten().to_numpy().reshape(-1, _NUM_FEATURES),
        line_labels,
        l2_penalty,
        max_iter,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``line_quality``, the probability that each non-blank line is good.

    Reads only the text column and needs no shuffle. Null, empty or blank text scores 0.
    """
    return with_struct_fields(
        documents, map_texts(model.judge, "quality double, line_quality array<double>")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``, leaving the schema unchanged."""
    return documents.filter(
        map_texts(model.judge, "quality double")["quality"] >= threshold
    )
