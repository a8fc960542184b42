"""Pseudo-log-likelihood scoring of documents with a masked language model over context windows.

The network sums one embedding per context word and position, applies tanh, and outputs a softmax
over word classes. A word's probability is its class probability times its relative corpus
frequency within that class. The target word is masked: it is never an input to its own prediction.
Summing the log-probabilities of all words gives a document's pseudo-log-likelihood.

Training uses parameter averaging: each task trains on its partition from the same initial weights.
Tasks hold counts only for frequent words. Rare words are joined against a word count table, so
every word has its own probability regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.llm.arrays import lengths_to_offsets
from spokework.llm.texts import (
    map_texts,
    slices,
    repartition_if_small,
    sanitize_text,
    select_id_and_text,
)
from spokework.storage.scratch import staged

_PUNCTUATION = ".,;:?\"'()"
_SLICE_BYTES = 2 * 2**20
_WORD_COUNT_SLICE_BYTES = 8 * 2**20
_BATCH_TOKENS = 1024
_OUTPUT_LEARNING_RATE = 1.0
_EMBEDDING_LEARNING_RATE = 0.1
# Scale down embedding updates so that a word counts at most this many times per mini-batch.
_MAX_OCCURRENCES = 8


@dataclass(frozen=True)
class Shape:
    """Network dimensions, which fully determine its memory footprint.

    The network keeps the `vocabulary` most frequent words; all others are *rare* (out of
    vocabulary) and share one class. As context, the `embedded` most frequent words have their own
    embeddings and the rest use their class embedding. The context is `radius` words on each side.
    """

    vocabulary: int = 200_000
    embedded: int = 8192
    classes: int = 64
    hidden: int = 16
    radius: int = 2

    @property
    def inputs(self) -> int:
        """Number of embeddings per context position: words, classes, and one for padding."""
        return self.embedded + self.classes + 1


@dataclass(frozen=True)
class Network:
    """A vocabulary in descending frequency order, three per-word lookup tables, and the weights.

    The last row of each lookup table represents a rare word with a count of 1.
    """

    shape: Shape
    words: pa.Array
    class_of: np.ndarray
    input_of: np.ndarray
    log_share: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, base score (rare word counts set to 1) and rare words."""
        words, text_indices = _tokenize(texts)
        tokens, contexts = self._examples(words, text_indices)
        log_probs = self.log_share[tokens]
        for start in range(0, len(tokens), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            classes = self.class_of[tokens[batch_slice]]
            logits = self._forward(contexts[:, batch_slice])[1]
            log_probs[batch_slice] += logits[classes, np.arange(len(classes))]
            log_probs[batch_slice] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        token_counts = np.bincount(text_indices, minlength=len(texts))
        base_scores = np.bincount(text_indices, log_probs, len(texts)).astype(
            np.float64
        )
        is_rare = tokens == len(self.words)
        rare_offsets = lengths_to_offsets(
            np.bincount(text_indices[is_rare], minlength=len(texts))
        ).astype(np.int32)
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, words.filter(is_rare).cast(pa.string())
        )
        return pa.StructArray.from_arrays(
            [token_counts, base_scores, rare_words], ["n_tokens", "base", "rare"]
        )

    def learn(self, texts: pa.Array, rng: np.random.Generator) -> int:
        """Update the weights in place with one mini-batch SGD pass and return the token count."""
        tokens, contexts = self._examples(*_tokenize(texts))
        shuffled_indices = rng.permutation(len(tokens))
        for start in range(0, len(tokens), _BATCH_TOKENS):
            batch_indices = shuffled_indices[start : start + _BATCH_TOKENS]
            self._descend(
                contexts.take(batch_indices, axis=1),
                self.class_of[tokens[batch_indices]],
            )
        return len(tokens)

    def _layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings, output weights and output bias."""
        # An unpickled array has its own dtype instance, which makes `ufunc.at` much slower.
        num_classes = self.shape.classes
        weights = self.weights.view(np.float32)
        matrix = weights[:-num_classes].reshape(-1, self.shape.hidden)
        return (
            matrix[:-num_classes],
            matrix[-num_classes:],
            weights[-num_classes:, None],
        )

    def _forward(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return hidden activations (tokens x hidden) and logits (classes x tokens)."""
        embeddings, output_weights, bias = self._layers()
        hidden = np.tanh(embeddings.take(contexts, axis=0).sum(axis=0))
        logits = output_weights @ hidden.T
        logits += bias
        logits -= logits.max(axis=0)
        return hidden, logits

    def _descend(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        embeddings, output_weights, bias = self._layers()
        hidden, logit_grads = self._forward(contexts)
        np.exp(logit_grads, out=logit_grads)
        logit_grads /= logit_grads.sum(axis=0)
        logit_grads[targets, np.arange(len(targets))] -= 1
        hidden_grads = (logit_grads.T @ output_weights) * (1 - hidden * hidden)
        output_weights -= _OUTPUT_LEARNING_RATE / len(targets) * (logit_grads @ hidden)
        bias -= _OUTPUT_LEARNING_RATE * logit_grads.mean(axis=1, keepdims=True)

        occurrences = np.bincount(contexts.ravel()).take(contexts).astype(np.float32)
        learning_rates = _EMBEDDING_LEARNING_RATE * np.minimum(
            1, _MAX_OCCURRENCES / occurrences
        )
        flat_indices = contexts[:, :, None] * self.shape.hidden + np.arange(
            self.shape.hidden
        )
        updates = learning_rates[:, :, None] * hidden_grads
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())

    def _examples(
        self, words: pa.Array, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and their context embedding indices (positions x tokens)."""
        tokens = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        radius = self.shape.radius
        num_inputs = self.shape.inputs
        positions = np.arange(len(tokens)) + radius * (text_indices + 1)
        padded = np.full(
            positions.max(initial=0) + radius + 1, num_inputs - 1, np.int32
        )
        padded[positions] = self.input_of[tokens]
        shifts = [shift for shift in range(-radius, radius + 1) if shift]
        contexts = [
            padded[positions + shift] + slot * num_inputs
            for slot, shift in enumerate(shifts)
        ]
        return tokens, np.stack(contexts)


class WindowModel(NamedTuple):
    """A trained network and a materialized table of each corpus `word` and its count `n`."""

    network: Network
    word_counts: DataFrame


def train_window_model(
    docs: DataFrame, shape: Shape = Shape(), epochs: int = 1, text_column: str = "text"
) -> WindowModel:
    """Compute corpus word counts, then train on every token once per epoch.

    Text is lowercased and split on whitespace, and surrounding punctuation is stripped from each
    token. Null and empty texts are ignored, and duplicate rows count each time. An empty corpus
    produces a model that gives all words the same score.
    """
    texts = repartition_if_small(docs).select(sanitize_text(text_column).alias("text"))
    word_counts = texts.mapInArrow(_count_words, "word string, n long")
    word_counts = staged(word_counts.groupBy("word").agg(F.sum("n").alias("n")))
    network = _init_network(word_counts, shape)
    for epoch in range(epochs):
        network = _train_epoch(network, texts, epoch)
    return WindowModel(network, word_counts)


def score_documents(
    docs: DataFrame,
    model: WindowModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `pseudo_perplexity` for each input row.

    Texts are never truncated, and words unseen in training get a count of 1. A text without
    tokens, such as a null or empty one, has log-likelihood 0 and a null perplexity. Null IDs and
    duplicate rows are preserved, and empty input returns no rows.
    """
    score_schema = "n_tokens long, base double, rare array<string>"
    score = map_texts(model.network.score, score_schema, F.col("text"), _SLICE_BYTES)
    scored_df = staged(
        select_id_and_text(docs, id_column, text_column)
        .select("doc_id", score.alias("score"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "score.*")
    )
    # Decimal sums are order-independent, so identical texts get identical scores.
    log_count = F.log("n").cast("decimal(8, 6)").alias("log_count")
    # Both join sides are plain scans, so AQE can split partitions skewed by a hot word.
    rare_adjustments = (
        scored_df.select("row", F.explode("rare").alias("word"))
        .join(model.word_counts.filter("n > 1").select("word", log_count), "word")
        .groupBy("row")
        .agg(F.sum("log_count").cast("double").alias("log_counts"))
    )
    log_likelihood = F.col("base") + F.coalesce("log_counts", F.lit(0.0))
    return (
        scored_df.join(rare_adjustments, "row", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn(
            "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )
    )


def _init_network(word_counts: DataFrame, shape: Shape) -> Network:
    """Initialize the network as a unigram model with small random output weights."""
    [total_tokens] = word_counts.agg(F.sum("n")).first()
    top_words = (
        word_counts.orderBy(F.desc("n"), "word").limit(shape.vocabulary).toArrow()
    )

    # The last row aggregates all rare words, plus a pseudocount of 1 for unseen words.
    counts = top_words["n"].to_numpy()
    counts = np.append(counts, (total_tokens or 0) - counts.sum() + 1)
    class_of = _assign_frequency_classes(counts, shape.classes)
    class_counts = np.bincount(class_of, counts, shape.classes)
    log_share = np.log(np.append(counts[:-1], 1) / class_counts[class_of])
    ranks = np.arange(len(counts))
    input_of = np.where(
        ranks < shape.embedded, ranks, shape.embedded + class_of
    ).astype(np.int32)

    embeddings = np.zeros(2 * shape.radius * shape.inputs * shape.hidden)
    output_weights = np.random.default_rng(0).normal(
        0, shape.hidden**-0.5, shape.classes * shape.hidden
    )
    bias = np.log(
        np.maximum(class_counts / counts.sum(), np.finfo(np.float32).eps ** 2)
    )
    weights = np.concatenate((embeddings, output_weights, bias)).astype(np.float32)
    words = top_words["word"].combine_chunks().cast(pa.large_string())
    return Network(shape, words, class_of, input_of, log_share, weights)


def _assign_frequency_classes(counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Bin frequency-ranked words into classes, each with an equal share of the remaining tokens."""
    prefix_sums = lengths_to_offsets(counts)
    class_of = np.zeros(len(counts), np.int32)
    start = 0
    for class_id in range(num_classes):
        class_of[start:] = class_id
        target_count = -(
            (prefix_sums[start] - prefix_sums[-1]) // (num_classes - class_id)
        )
        start = np.searchsorted(prefix_sums, prefix_sums[start] + target_count)
    return class_of


def _train_epoch(model: Network, texts: DataFrame, epoch: int) -> Network:
    """Train one epoch, permuting documents and averaging weights over time to avoid recency bias."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = replace(model, weights=model.weights.copy())
        rng = np.random.default_rng(epoch)
        weighted_sum = np.zeros(len(local_model.weights) + 1, np.float32)
        for batch in batches:
            for _, chunk in slices(
                batch["text"].take(rng.permutation(len(batch))), _SLICE_BYTES
            ):
                token_count = local_model.learn(chunk, rng)
                weighted_sum += token_count * np.append(local_model.weights, 1)
        if weighted_sum[-1]:
            yield pa.record_batch({"weighted": [weighted_sum.tobytes()]})

    # Use tree aggregation so that no node receives more than a few weight vectors.
    total = texts.mapInArrow(train_partition, "weighted binary").rdd.treeAggregate(
        0, lambda acc, row: acc + np.frombuffer(row[0], np.float32), np.add, depth=3
    )
    if not np.ndim(total):
        return model
    return replace(model, weights=(total[:-1] / total[-1]).astype(np.float32))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in slices(batch["text"], _WORD_COUNT_SLICE_BYTES):
            words, counts = _tokenize(texts)[0].value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.string()), "n": counts})


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in order, along with the index of each token's source text."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string())))
    words = pc.ascii_trim(word_lists.flatten(), _PUNCTUATION)
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )
