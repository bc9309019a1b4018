"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's byte
embeddings and max-pooled, and a softmax layer produces language probabilities. The prediction for a text is the
mean over all its windows, weighted by byte length.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
)

from rxtally.llm.arrays import get_byte_buffers, take_unchecked, concat_ranges
from rxtally.llm.frames import sample_labelled_documents
from rxtally.llm.texts import map_texts, sanitized_text

UNDETERMINED = "und"
WINDOW_BYTES = 96
FILTER_WIDTHS = (1, 2, 3, 5)
MAX_TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS_PER_DOCUMENT = 6

_EMBEDDING_SIZE = 8
_FILTERS_PER_WIDTH = 12
_WIDEST = max(FILTER_WIDTHS)
_BATCH_WINDOWS = 96
_LEARNING_RATE = 0.02


class Network(NamedTuple):
    """Network weights. Narrower filters are right-padded with zeros to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Return the byte embeddings in a filter's receptive field, for each window and position."""
        embedded = self.embedding.take(_pad_windows(windows), axis=0).reshape(
            len(windows), -1
        )
        return np.ascontiguousarray(
            sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::_EMBEDDING_SIZE
            ]
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute hidden activations and language probabilities from the max-pooled filter responses."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def lookups(self) -> list[list[np.ndarray]]:
        """Build response lookup tables per filter width: by byte pair for the first two taps, then one per tap.

        There are only 256 byte values, so responses can be precomputed. The convolution then becomes a sum of
        lookups, and narrow filters avoid the cost of their padding taps.
        """
        by_tap = self.embedding @ self.filters.reshape(_WIDEST, _EMBEDDING_SIZE, -1)
        return [
            [
                (taps[0, :, None] + taps[1]).reshape(256 * 256, -1),
                *np.ascontiguousarray(taps[2:width]),
            ]
            for width, taps in zip(
                FILTER_WIDTHS, np.split(by_tap, len(FILTER_WIDTHS), axis=2)
            )
        ]

    def chances(
        self, windows: np.ndarray, lookups: list[list[np.ndarray]] | None = None
    ) -> np.ndarray:
        """Return the language probabilities for each window. Pass precomputed ``lookups`` to reuse them."""
        lookups = lookups or self.lookups()
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            by_position = np.ascontiguousarray(
                _pad_windows(windows[batch]).T, dtype=np.intp
            )
            bigrams = (by_position[:-1] << 8 | by_position[1:])[: windows.shape[1]]
            pooled[batch] = np.hstack(
                [_conv_max_pool(tables, bigrams, by_position) for tables in lookups]
            )
        return self.classify(pooled)[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss. Only each filter's argmax position contributes."""
        patches = self.patches(windows)
        responses = patches @ self.filters
        rows = np.arange(len(windows))[:, None]
        max_positions = responses.argmax(axis=1)
        hidden, logit_grad = self.classify(responses.max(axis=1))
        logit_grad[rows[:, 0], labels] -= 1
        logit_grad /= len(windows)
        hidden_grad = (logit_grad @ self.output.T) * (hidden > 0)

        patch_bytes = sliding_window_view(_pad_windows(windows), _WIDEST, axis=1)[
            rows, max_positions
        ].ravel()
        patch_grad = (hidden_grad[:, :, None] * self.filters.T).reshape(
            len(patch_bytes), _EMBEDDING_SIZE
        )
        return Network(
            embedding=np.column_stack(
                [np.bincount(patch_bytes, grad, 256) for grad in patch_grad.T]
            ),
            filters=np.einsum("wft,wf->tf", patches[rows, max_positions], hidden_grad)
            * _filter_mask(),
            filter_bias=hidden_grad.sum(axis=0),
            output=hidden.T @ logit_grad,
            output_bias=logit_grad.sum(axis=0),
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        windows, text_indices, lengths = split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            totals,
            text_indices,
            self.network.chances(windows, self._lookups) * lengths[:, None],
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        language = pc.if_else(
            has_letter,
            pa.array(self.languages).take(totals.argmax(axis=1)),
            UNDETERMINED,
        )
        probability = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        score = pc.if_else(pc.equal(language, UNDETERMINED), 0.0, probability)
        return pa.StructArray.from_arrays([language, score], ["language", "score"])

    @cached_property
    def _lookups(self) -> list[list[np.ndarray]]:
        return self.network.lookups()


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's confidence from 0 to 1. Requires no shuffle.

    A text that is null or has no letters is labelled ``und`` with score 0. Ties between languages are broken
    alphabetically. Rows are scored independently, including duplicates.
    """
    prediction = _predict_language(model)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    A model with no training data cannot score texts, so it keeps every row whose text contains a letter.
    """
    if model.languages == (UNDETERMINED,):
        return documents.filter(_has_letter())
    prediction = _predict_language(model)
    return documents.filter(
        (prediction["language"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def train_language_model(
    documents: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_documents`` documents.

    Up to ``TRAINING_WINDOWS_PER_DOCUMENT`` evenly spaced windows are collected from each text. Rows without a
    language or without letters are skipped; if no rows remain, the model always predicts ``und``.
    """
    sample = sample_labelled_documents(
        documents, documents, "lang", max_documents
    ).filter(_has_letter())
    sample = sample.withColumn("text", sanitized_text().cast("binary"))
    stride = greatest(
        ceil(length("text") / TRAINING_WINDOWS_PER_DOCUMENT), lit(WINDOW_BYTES)
    ).cast("int")
    starts = sequence(lit(1), length("text"), stride)
    chunks = transform(starts, lambda start: substring("text", start, WINDOW_BYTES))
    table = sample.select(
        "doc_id", "label", posexplode(chunks).alias("place", "piece")
    ).toArrow()

    rng = np.random.default_rng(seed)
    if not len(table):
        return LanguageModel((UNDETERMINED,), init_network(1, rng))
    table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    windows, _, _ = split_into_windows(table["piece"].combine_chunks())
    return LanguageModel(
        tuple(languages),
        _train(init_network(len(languages), rng), windows, labels, steps, rng),
    )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into zero-padded byte windows; return the windows, their text indices and unpadded lengths."""
    data, offsets = get_byte_buffers(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_BYTES
    lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    return windows * (np.arange(WINDOW_BYTES) < lengths[:, None]), text_indices, lengths


def init_network(num_languages: int, rng: np.random.Generator) -> Network:
    """Initialize a network with random weights and zero biases."""
    mask = _filter_mask()
    num_filters = mask.shape[1]
    weights = Network(
        embedding=rng.normal(size=(256, _EMBEDDING_SIZE)) / 2,
        filters=rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        filter_bias=np.zeros(num_filters),
        output=rng.normal(size=(num_filters, num_languages)) / np.sqrt(num_filters),
        output_bias=np.zeros(num_languages),
    )
    return Network(*[weight.astype(np.float32) for weight in weights])


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(model, "struct<language:string,score:double>")


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _filter_mask() -> np.ndarray:
    """Return a boolean mask of the filter matrix entries that lie within each filter's width."""
    return np.repeat(np.arange(_WIDEST), _EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, _FILTERS_PER_WIDTH
    )


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    """Right-pad windows with zeros so the widest filter can start at the last byte."""
    return np.concatenate(
        [windows, np.zeros((len(windows), _WIDEST - 1), windows.dtype)], axis=1
    )


def _conv_max_pool(
    tables: list[np.ndarray], bigrams: np.ndarray, by_position: np.ndarray
) -> np.ndarray:
    """Apply convolution and max pooling using lookup tables.

    ``by_position`` holds one padded window per column, and ``bigrams`` packs each of its bytes with the next.
    """
    responses = take_unchecked(tables[0], bigrams)
    for tap, table in enumerate(tables[1:], 2):
        responses += take_unchecked(table, by_position[tap : tap + len(bigrams)])
    return responses.max(axis=0)


def _train(
    network: Network,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    """Train with Adam on random mini-batches, decaying the learning rate linearly towards zero."""
    moments1 = [np.zeros_like(weight) for weight in network]
    moments2 = [np.zeros_like(weight) for weight in network]
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradient(windows[batch], labels[batch])
        for weight, gradient, moment1, moment2 in zip(
            network, gradients, moments1, moments2
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (gradient**2 - moment2)
            weight -= learning_rate * moment1 / (np.sqrt(moment2) + 1e-8)
    return network
