"""A document quality classifier based on learned subword embeddings.

A document is represented by the mean embedding of its hashed words, word bigrams and character n-grams,
and a softmax layer predicts the class from that mean. The embeddings and the layer are trained jointly with
stochastic gradient descent (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).

The model has a fixed size, and an executor fits it on a bounded sample. Scoring is one pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.llm.batches import (
    HASH_MULTIPLIER,
    to_code_points,
    hash_strings,
    mix64,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    slice_by_size,
    split_words,
)
from adstitch.llm.training import sample_labelled_documents

# Replaces each line break and is appended to each text, so every text has at least one feature.
_END_OF_LINE = " </s> "
# All repeated-word bigrams share a bucket, so the repetition signal generalises to unseen words.
_DOUBLED_WORD_BUCKET = 0
_PARAMETER_NAMES = ("embeddings", "weights", "bias")


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    Training uses at most `max_examples` untruncated documents totalling at most `max_characters`. It runs
    for `epochs` passes, capped at `max_updates` steps, with a learning rate that decays linearly to zero.
    """

    buckets: int = 2**18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (3, 4)
    max_examples: int = 4000
    max_characters: int = 20_000_000
    epochs: int = 50
    max_updates: int = 24_000
    learning_rate: float = 0.5
    seed: int = 0


class _Features:
    """Hashed features for a batch of texts. Subword features are stored once per distinct word."""

    def __init__(self, texts: pa.Array, settings: QualitySettings):
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("\n", texts.type), pa.scalar("", texts.type)
        )
        self.words = words = split_words(
            pc.replace_substring(terminated, "\n", _END_OF_LINE)
        )
        word_hashes = hash_strings(words.vocabulary)
        word_ids, ngram_hashes = _character_ngrams(
            words.vocabulary, settings.ngram_lengths
        )
        word_ids = np.concatenate([np.arange(len(word_hashes)), *word_ids])
        num_buckets = np.uint64(settings.buckets)
        sort_order = np.argsort(word_ids, kind="stable")
        self.subwords = (
            np.concatenate([word_hashes, *ngram_hashes])[sort_order] % num_buckets
        ).astype(np.int32)
        self.subword_counts = np.bincount(word_ids)
        self.subword_starts = lengths_to_offsets(self.subword_counts)[:-1]
        token_hashes = word_hashes[words.ids]
        prev_hashes = np.roll(token_hashes, 1)
        prev_hashes[words.offsets[:-1]] = 0
        self.pairs = (
            mix64(prev_hashes * HASH_MULTIPLIER + token_hashes) % num_buckets
        ).astype(np.int32)
        self.pairs[prev_hashes == token_hashes] = _DOUBLED_WORD_BUCKET

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of one text and their relative frequencies."""
        span = slice(*self.words.offsets[text_index : text_index + 2])
        ids = self.words.ids[span]
        features = np.append(
            self.subwords[
                concat_ranges(self.subword_starts[ids], self.subword_counts[ids])
            ],
            self.pairs[span],
        )
        buckets, counts = np.unique(features, return_counts=True)
        return buckets, (counts / len(features)).astype(np.float32)

    def mean_vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each text's features."""
        ids = self.words.ids
        starts = self.words.offsets[:-1]
        word_vectors = np.add.reduceat(
            embeddings.take(self.subwords, axis=0), self.subword_starts
        )
        vectors = word_vectors.take(ids, axis=0) + embeddings.take(self.pairs, axis=0)
        feature_counts = np.add.reduceat(self.subword_counts[ids] + 1, starts)
        return (
            np.add.reduceat(vectors, starts, dtype=np.float64) / feature_counts[:, None]
        )


def _character_ngrams(
    vocabulary: pa.Array, lengths: tuple[int, ...]
) -> tuple[list, list]:
    """Return the word ids and hashes of the character n-grams of each `<word>`, one array per n-gram length."""
    code_points, offsets = to_code_points(
        [f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)]
    )
    char_word_ids = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    remaining_chars = offsets[1:][char_word_ids] - np.arange(len(code_points))
    word_ids = []
    hashes = []
    rolling_hash = np.zeros(len(code_points), np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        rolling_hash = (
            rolling_hash + np.roll(code_points, 1 - length)
        ) * HASH_MULTIPLIER
        if length in lengths:
            word_ids.append(char_word_ids[remaining_chars >= length])
            hashes.append(mix64(rolling_hash[remaining_chars >= length]))
    return word_ids, hashes


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class QualityModel(NamedTuple):
    """One embedding per feature bucket, and the softmax layer over the labels 0 and 1."""

    settings: QualitySettings
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        hidden = _Features(texts, self.settings).mean_vectors(self.embeddings)
        return _softmax((hidden[:, :, None] * self.weights).sum(axis=1) + self.bias)[
            :, 1
        ]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `label`: 1 high quality, 0 low quality).

    See `sample_labelled_documents` for null and duplicate handling. With no training examples the model
    scores every text 0.88, so an untrained filter keeps every document.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit_sgd(list(_iter_examples(batches, settings)), settings)
        yield pa.record_batch(
            {name: [getattr(model, name).tobytes()] for name in _PARAMETER_NAMES}
        )

    sample = sample_labelled_documents(documents, labels, settings.max_examples)
    sorted_sample = sample.repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id"
    )
    model_rows = sorted_sample.mapInArrow(
        fit, ", ".join(f"{name} binary" for name in _PARAMETER_NAMES)
    ).collect()
    if not model_rows:
        return _fit_sgd([], settings)
    embeddings, weights, bias = (
        np.frombuffer(values, np.float32) for values in model_rows[0]
    )
    return QualityModel(
        settings,
        embeddings.reshape(-1, settings.dimensions),
        weights.reshape(-1, 2),
        bias,
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch], settings: QualitySettings
) -> Iterator[tuple]:
    """Yield (buckets, frequencies, label) for each document that fits in the remaining `max_characters` budget."""
    remaining_chars = settings.max_characters
    for batch in batches:
        within_budget = []
        for length in pc.utf8_length(batch["text"]).to_pylist():
            within_budget.append(length <= remaining_chars)
            remaining_chars -= length * within_budget[-1]
        batch = batch.filter(within_budget)
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy()):
            features = _Features(batch["text"][rows], settings)
            yield from (
                (*features.bag(index), label)
                for index, label in enumerate(batch["label"][rows].to_pylist())
            )


def _fit_sgd(examples: list[tuple], settings: QualitySettings) -> QualityModel:
    """Minimise cross-entropy with SGD, one example per update."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    bias = np.array([-1, 1], np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )[: settings.max_updates]
    for step, example_index in enumerate(order):
        buckets, frequencies, label = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights + bias)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # L2-normalise so that long texts, whose frequencies are all small, contribute as much as short ones.
        embeddings[buckets] = vectors - np.outer(
            frequencies / np.linalg.norm(frequencies), weights @ error
        )
        weights -= np.outer(hidden, error) / settings.dimensions
        bias -= error / settings.dimensions
    return QualityModel(settings, embeddings, weights, bias)


def score_quality(
    documents: DataFrame, model: QualityModel, score_column: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, based only on its full `text`.

    Null text is scored as an empty string. All rows, including duplicates, and all columns are preserved,
    except that an existing `score_column` is overwritten.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double", F.col("text")
    )
    return documents.withColumn(score_column, score)
