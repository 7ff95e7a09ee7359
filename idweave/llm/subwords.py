"""A fastText-style bag-of-subwords text classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

A word is represented by itself and its character n-grams, each hashed to an embedding bucket. A text is represented
by the mean of its subword embeddings, which a linear softmax layer maps to class probabilities.
An unseen misspelling still shares most of its n-grams, and therefore its embeddings, with the correct spelling.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idweave.llm.batches import (
    as_list,
    count_pairs,
    segment_ids,
    concat_ranges,
    split_words,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Initial AdaGrad learning rates. One subword is about 1/1000 of a short text's bag, so embeddings need a high rate.
_EMBEDDING_STEP = 700
_OUTPUT_STEP = 0.01
_BIAS_STEP = 1.0


@dataclass(frozen=True)
class Subwords:
    """Subword featurizer: hashes the n-grams of ``<word>`` in this length range to ``2 ** bucket_bits`` buckets."""

    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 22

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of every subword."""
        delimited = "".join(f"<{word}>" for word in as_list(words))
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
        offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 2))
        char_to_word = segment_ids(offsets)
        ngrams = []
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for n in range(1, min(self.longest, len(code_points)) + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 29 ^ code_points[n - 1 :]
            ) * _MULTIPLIER
            if n >= self.shortest:
                within_word = char_to_word[: len(hashes)] == char_to_word[n - 1 :]
                ngrams.append((char_to_word[n - 1 :][within_word], hashes[within_word]))
        word_hashes = np.ones(len(words), np.uint64)
        for word_ids, subword_hashes in ngrams[:1]:
            np.add.at(word_hashes, word_ids, subword_hashes ^ subword_hashes >> 29)
        word_ids, subword_hashes = map(
            np.concatenate,
            zip(*ngrams, (np.arange(len(words)), word_hashes * _MULTIPLIER)),
        )
        return word_ids, (subword_hashes >> 64 - self.bucket_bits).astype(np.int64)

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bucket and relative subword frequency for each distinct bucket in each text."""
        words, offsets = split_words(texts)
        word_ids, subword_buckets = self.of_words(words.dictionary)
        rows, codes, word_counts = count_pairs(
            segment_ids(offsets), words.indices.to_numpy()
        )
        n_subwords = np.bincount(word_ids)
        text_buckets = subword_buckets[np.argsort(word_ids, kind="stable")][
            concat_ranges(
                (np.cumsum(n_subwords) - n_subwords)[codes], n_subwords[codes]
            )
        ]
        keys, inverse = np.unique(
            np.repeat(rows, n_subwords[codes]) << self.bucket_bits | text_buckets,
            return_inverse=True,
        )
        rows, buckets = np.divmod(keys, 1 << self.bucket_bits)
        counts = np.bincount(inverse, np.repeat(word_counts, n_subwords[codes]))
        return rows, buckets, counts / np.bincount(rows, counts)[rows]


class Minibatch(NamedTuple):
    """Texts with their binary labels (0 or 1) and sample weights."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


class Gradients(NamedTuple):
    """A minibatch's weighted cross-entropy loss and gradients. ``embeddings`` covers only the ``rows`` it uses."""

    loss: float
    rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class Scorer:
    """Inference-only model for executors. Logits are linear in the mean embedding, so buckets need only a margin."""

    subwords: Subwords
    margins: np.ndarray
    bias: float

    def scores(
        self, texts: pa.Array, window_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class 1 probability and the maximum over sliding windows of ``window_words`` words.

        A shorter text is scored as a single window. A text without words has a zero mean embedding.
        """
        words, offsets = split_words(texts)
        word_ids, buckets = self.subwords.of_words(words.dictionary)
        word_stats = np.bincount(word_ids, self.margins[buckets]), np.bincount(word_ids)
        rows, (margin_sums, n_subwords) = segment_ids(offsets), (
            values[words.indices.to_numpy()] for values in word_stats
        )
        text_margins = np.bincount(rows, margin_sums, len(texts)) / np.bincount(
            rows, n_subwords, len(texts)
        ).clip(1)

        margin_sums, n_subwords = (
            np.append(0, np.cumsum(values)) for values in (margin_sums, n_subwords)
        )
        window_margins = (margin_sums[window_words:] - margin_sums[:-window_words]) / (
            n_subwords[window_words:] - n_subwords[:-window_words]
        )
        max_margins = text_margins.copy()
        for row in np.flatnonzero(np.diff(offsets) > window_words):
            max_margins[row] = window_margins[
                offsets[row] : offsets[row + 1] - window_words + 1
            ].max()
        # Floating-point error in the cumulative sums varies by batch, so round it out of the window scores.
        return _positive_class_probability(
            text_margins + self.bias
        ), _positive_class_probability(max_margins + self.bias).round(6)


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """Binary softmax classifier with ``embeddings`` for the sorted ``buckets`` seen in training; others are zero."""

    subwords: Subwords
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def scorer(self) -> Scorer:
        """Inference-only version of the fully trained model."""
        margins = np.zeros(1 << self.subwords.bucket_bits, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return Scorer(self.subwords, margins, self.bias[1] - self.bias[0])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.scorer.scores(texts, 1)[0]

    def gradients(self, batch: Minibatch) -> Gradients:
        """Compute gradients, featurizing each distinct word only once. All subwords must be in ``buckets``."""
        words, offsets = split_words(batch.texts)
        text_ids = segment_ids(offsets)
        codes = words.indices.to_numpy()
        n_texts = len(batch.texts)
        word_ids, buckets = self.subwords.of_words(words.dictionary)
        encoded_buckets = pa.array(buckets).dictionary_encode()
        rows = np.searchsorted(self.buckets, encoded_buckets.dictionary.to_numpy())
        bucket_codes = encoded_buckets.indices.to_numpy()
        n_subwords = np.bincount(text_ids, np.bincount(word_ids)[codes], n_texts).clip(
            1
        )

        sign = np.array([-1.0, 1.0])
        embeddings = self.embeddings[rows]
        direction = self.output @ sign
        # Unlike matmul, einsum starts no threads, which would only busy-wait between such small operations.
        row_margins = np.einsum("rd,d", embeddings, direction)
        margin_sums = np.bincount(
            text_ids, np.bincount(word_ids, row_margins[bucket_codes])[codes], n_texts
        )
        margins = margin_sums / n_subwords + self.bias @ sign
        loss = batch.weights @ np.logaddexp(0, -margins * sign[batch.labels])
        errors = (_positive_class_probability(margins) - batch.labels) * batch.weights
        row_margin_grads = np.bincount(
            bucket_codes, np.bincount(codes, (errors / n_subwords)[text_ids])[word_ids]
        )
        output_grad = np.outer(np.einsum("r,rd", row_margin_grads, embeddings), sign)
        return Gradients(
            loss,
            rows,
            np.outer(row_margin_grads, direction),
            output_grad,
            errors.sum() * sign,
        )


def _positive_class_probability(margin: np.ndarray) -> np.ndarray:
    """Return the sigmoid of ``margin``, equivalent to the softmax of two logits that differ by that amount."""
    return np.exp(-np.logaddexp(0, -margin))


def fit(
    subwords: Subwords,
    buckets: np.ndarray,
    lr_multipliers: np.ndarray,
    class_priors: np.ndarray,
    batches: Iterable[Minibatch],
    dimensions: int = 8,
    seed: int = 0,
) -> SubwordClassifier:
    """Jointly train the embeddings, output weights and bias with one AdaGrad step per minibatch.

    Each bucket's learning rate is scaled by its entry in ``lr_multipliers``, from 0 to 1. Embedding updates are damped
    so that the predicted loss reduction never exceeds the loss (Polyak, 1987). Otherwise, a single n-gram of an easily
    learned word would come to dominate a short text. The bias is initialized to the log of ``class_priors``.
    """
    direction = np.random.default_rng(seed).normal(size=dimensions)
    output, bias = np.outer(direction / np.linalg.norm(direction), [-0.5, 0.5]), np.log(
        class_priors
    )
    embeddings = np.zeros((len(buckets), dimensions), np.float32)
    model = SubwordClassifier(subwords, buckets, embeddings, output, bias)
    embedding_acc, output_acc, bias_acc = (
        np.full(shape, 1e-30) for shape in (len(buckets), output.shape, bias.shape)
    )

    for grads in map(model.gradients, batches):
        squared_norms = np.square(grads.embeddings).sum(axis=1)
        embedding_acc[grads.rows] += squared_norms
        output_acc += np.square(grads.output)
        bias_acc += np.square(grads.bias)
        step_sizes = (
            _EMBEDDING_STEP
            * lr_multipliers[grads.rows]
            / np.sqrt(embedding_acc[grads.rows])
        )
        step_sizes *= grads.loss / (
            grads.loss + np.sum(step_sizes * squared_norms) + 1e-30
        )
        embeddings[grads.rows] -= step_sizes[:, None] * grads.embeddings
        output -= _OUTPUT_STEP * grads.output / np.sqrt(output_acc)
        bias -= _BIAS_STEP * grads.bias / np.sqrt(bias_acc)
    return model
