"""A small byte-level convolutional network and its training loop, in numpy.

A text is split into overlapping chunks. Learned filters are convolved over a chunk's bytes and
max-pooled over each half. A hidden layer takes the larger of the two maxima, and whether they are
equal, which is the case in repetitive text. Its output gives the chunk's logit. The text's logit is
the mean over all chunks, so its length does not matter and no part of it is ignored.
"""

from typing import NamedTuple

import numpy as np

FILTER_WIDTH = 4
N_FILTERS = 32
N_HIDDEN = 32

# Padding token for texts shorter than one chunk.
PADDING = 256

# Chunks overlap so that every window of FILTER_WIDTH bytes lies within one of them.
_STRIDE = 64
CHUNK_BYTES = _STRIDE + FILTER_WIDTH - 1

_CHUNK_BATCH_SIZE = 32

# Each training step samples this many texts per class, and this many chunks per text.
_TEXTS_PER_CLASS = 16
_CHUNKS_PER_TEXT = 8
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


def split_into_chunks(data: bytes) -> np.ndarray:
    """Split bytes into overlapping chunks, one per row, with the last aligned to the data's end."""
    tokens = np.full(max(len(data), CHUNK_BYTES), PADDING, np.uint16)
    tokens[: len(data)] = np.frombuffer(data, np.uint8)
    last_start = len(tokens) - CHUNK_BYTES
    starts = np.minimum(np.arange(0, last_start + _STRIDE, _STRIDE), last_start)
    return np.lib.stride_tricks.sliding_window_view(tokens, CHUNK_BYTES)[starts]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _pool_responses(responses: np.ndarray) -> np.ndarray:
    half_maxima = responses.reshape(2, _STRIDE // 2, -1, N_FILTERS).max(axis=1)
    return np.hstack([np.maximum(*half_maxima), half_maxima[0] == half_maxima[1]])


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, b]`` is each filter's weight for byte ``b`` at offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize random weights with a zeroed output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.1, (FILTER_WIDTH, PADDING + 1, N_FILTERS)),
            rng.normal(0, 0.1, (2 * N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def is_trained(self) -> bool:
        """Whether any output weight is nonzero, so that the score depends on the text."""
        return bool(self.output.any())

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution, indexed by position, chunk and filter."""
        columns = chunks.T.astype(np.intp, order="C")
        responses = self.filters[0].take(columns[:_STRIDE], axis=0)
        for offset in range(1, FILTER_WIDTH):
            responses += self.filters[offset].take(
                columns[offset : offset + _STRIDE], axis=0
            )
        return responses

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probability(self, data: bytes) -> float:
        """Return the probability that the text has label 1."""
        chunks, logit_sum = split_into_chunks(data), 0.0
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            pooled = _pool_responses(
                self._responses(chunks[start : start + _CHUNK_BATCH_SIZE])
            )
            logit_sum += float((self._features(pooled) @ self.output).sum())
        return float(_sigmoid(logit_sum / len(chunks) + float(self.output_bias[0])))

    def gradient(self, texts: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy for texts with equal chunk counts."""
        n_texts, n_chunks, _ = texts.shape
        chunks = texts.reshape(-1, CHUNK_BYTES)
        responses = self._responses(chunks)
        pooled = _pool_responses(responses)
        max_positions = responses.argmax(axis=0)
        features = self._features(pooled)
        logits = (features @ self.output).reshape(n_texts, -1).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat((_sigmoid(logits) - labels) / len(chunks), n_chunks)
        grad_hidden = grad_logits[:, None] * self.output * (1 - features**2)
        grad_pooled = grad_hidden @ self.hidden[:N_FILTERS].T
        grad_filters = np.zeros_like(self.filters)
        for offset, grad in enumerate(grad_filters):
            indices = np.take_along_axis(
                chunks, max_positions + offset, 1
            ) * N_FILTERS + np.arange(N_FILTERS)
            grad.flat = np.bincount(indices.ravel(), grad_pooled.ravel(), grad.size)
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )


def fit_network(
    texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train on chunked texts with labels 0 and 1, using Adam with weight decay.

    Batches are class-balanced, and the prior log-odds are added to the output bias afterwards.
    If either class is missing, the network predicts the smoothed share of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        sampled = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        batch = np.stack(
            [rng.choice(texts[index], _CHUNKS_PER_TEXT) for index in sampled]
        )
        grads = network.gradient(batch, labels[sampled].astype(np.float32))
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * (
                m / (1 - 0.9**step) / denom + _WEIGHT_DECAY * param
            )
    network.output_bias[0] += np.log(
        (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 0.5)
    )
    return network
