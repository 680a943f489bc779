"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The prediction vector is the position-weighted sum of the preceding units' embeddings. A unit's score is the dot product
of the prediction and its target embedding, plus its bias and log frequency, so an untrained model approximates the
unigram distribution.
"""

from dataclasses import dataclass
from operator import getitem

import numpy as np

# Pads the context before the first token of a text. As an index, it selects the extra last context embedding.
START_ID = -1

_TOKENS_PER_SEQUENCE = 32
_SEQUENCES_PER_STEP = 32
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.2
_INITIAL_ACCUMULATOR = 4.0
_ROW_BATCH_SIZE = 512
# The largest exponent for which each dtype can sum the exponentials of all units without overflow.
_MAX_SAFE_EXPONENTS = {np.float32: 75, np.float64: 690}


@dataclass
class LogBilinearModel:
    """A model whose ``state`` holds the weights in row 0 and Adagrad's sums of squared gradients in row 1."""

    frequencies: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinearModel":
        """Initialize a model from the units' relative ``frequencies``, which must all be positive."""
        n_params = (2 * len(frequencies) + 1 + context) * dimensions + len(frequencies)
        state = np.stack(
            [
                np.random.default_rng(seed).normal(0, 0.1, n_params),
                np.full(n_params, _INITIAL_ACCUMULATOR),
            ]
        )
        model = cls(frequencies, context, dimensions, state.astype(np.float32))
        _, position_weights, _, biases = model._parts(model.state[0])
        position_weights[:], biases[:] = 1 / context**0.5, 0
        return model

    def stream(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Left-pad each text in ``units`` with ``context`` copies of ``START_ID``, given the text ``lengths``."""
        return np.insert(
            units, np.repeat(np.cumsum(lengths) - lengths, self.context), START_ID
        )

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit in a stream except ``START_ID``, using a full softmax."""
        embeddings, position_weights, target_embeddings, biases = self._parts(
            self.state[0]
        )
        # Scores are sums over context positions, so one matrix product per position precomputes every possible term.
        terms = (embeddings * position_weights[:, None]) @ target_embeddings.T
        terms[0] += biases + np.log(self.frequencies)
        token_indices = np.flatnonzero(stream != START_ID)
        contexts = stream[token_indices + np.arange(-self.context, 0)[:, None]] % len(
            embeddings
        )
        scores = sum(
            table[units, stream[token_indices]].astype(float)
            for table, units in zip(terms, contexts)
        )
        return scores - _log_normalizers(terms, contexts)

    def train(self, stream: np.ndarray, rng: np.random.Generator) -> None:
        """Run one Adagrad pass over a stream, in mini-batches of short, shuffled sequences."""
        padded = np.append(
            stream, np.full(_TOKENS_PER_SEQUENCE, START_ID, stream.dtype)
        )
        starts = rng.permutation(
            np.arange(0, len(stream) - self.context, _TOKENS_PER_SEQUENCE)
        )
        noise = rng.choice(
            len(self.frequencies), (len(starts), _NOISE_SAMPLES), p=self.frequencies
        )
        offsets = np.arange(self.context + _TOKENS_PER_SEQUENCE)
        weights, squared_grad_sums = self.state
        for batch_start in range(0, len(starts), _SEQUENCES_PER_STEP):
            batch = slice(batch_start, batch_start + _SEQUENCES_PER_STEP)
            gradient = self.gradient(
                padded[starts[batch, None] + offsets], noise[batch]
            )
            squared_grad_sums += gradient * gradient
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(self, sequences: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood of classifying each sequence's tokens against its noise.

        Noise is sampled by frequency, so the log frequency in the scores cancels with the noise log probability.
        """
        embeddings, position_weights, target_embeddings, biases = self._parts(
            self.state[0]
        )
        labels = sequences[:, self.context :]
        loss_mask = (labels != START_ID).astype(embeddings.dtype)
        logit_offsets = biases - float(np.log(noise.shape[1]))
        inputs = embeddings.take(sequences, axis=0)
        label_embeddings = target_embeddings.take(labels, axis=0)
        noise_embeddings = target_embeddings.take(noise, axis=0)
        position_weights = _tile_position_weights(position_weights, labels.shape[1])
        predictions = _predict(inputs, position_weights)

        label_logits = (
            np.einsum("rtd,rtd->rt", predictions, label_embeddings)
            + logit_offsets[labels]
        )
        noise_logits = (
            predictions @ noise_embeddings.transpose(0, 2, 1)
            + logit_offsets[noise][:, None]
        )
        grad_label_logits = loss_mask * _sigmoid(-label_logits)
        grad_noise_logits = -loss_mask[..., None] * _sigmoid(noise_logits)
        grad_predictions = (
            grad_label_logits[..., None] * label_embeddings
            + grad_noise_logits @ noise_embeddings
        )

        gradient = np.zeros_like(self.state[0])
        grad_embeddings, grad_positions, grad_targets, grad_biases = self._parts(
            gradient
        )
        grad_inputs = np.zeros_like(inputs)
        for shift, position_weight in enumerate(position_weights):
            window = slice(shift, shift + labels.shape[1])
            grad_inputs[:, window] += grad_predictions * position_weight
            grad_positions[shift] = np.einsum(
                "rtd,rtd->td", grad_predictions, inputs[:, window]
            ).sum(axis=0)
        _scatter_add_rows(grad_embeddings, sequences, grad_inputs)
        _scatter_add_rows(
            grad_targets, labels, grad_label_logits[..., None] * predictions
        )
        _scatter_add_rows(
            grad_targets, noise, grad_noise_logits.transpose(0, 2, 1) @ predictions
        )
        np.add.at(grad_biases, labels.ravel(), grad_label_logits.ravel())
        np.add.at(grad_biases, noise.ravel(), grad_noise_logits.sum(axis=1).ravel())
        return gradient

    def _parts(
        self, flat_params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the context embeddings, position weights, target embeddings and biases."""
        n_units = len(self.frequencies)
        rows = flat_params[:-n_units].reshape(-1, self.dimensions)
        return (
            rows[: n_units + 1],
            rows[n_units + 1 : -n_units],
            rows[-n_units:],
            flat_params[-n_units:],
        )


def _log_normalizers(terms: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of all unit scores for each context.

    Since exp(a + b) = exp(a) * exp(b), each term is exponentiated once, avoiding an exponential per token and unit.
    Falls back to ``logaddexp`` if the weights are large enough for a product to overflow.
    """
    max_exponent = np.abs(terms).max(axis=(1, 2)).sum()
    safe_dtype = next(
        (dtype for dtype, limit in _MAX_SAFE_EXPONENTS.items() if max_exponent < limit),
        None,
    )
    batches = np.split(
        contexts, range(_ROW_BATCH_SIZE, contexts.shape[1], _ROW_BATCH_SIZE), axis=1
    )
    if safe_dtype is None:
        return np.concatenate(
            [
                np.logaddexp.reduce(sum(map(getitem, terms, batch)), axis=1)
                for batch in batches
            ]
        )
    (first_factors, *other_factors), ones, sums = (
        np.exp(terms, dtype=safe_dtype),
        np.ones(terms.shape[2], safe_dtype),
        [],
    )
    for batch in batches:
        exp_scores = first_factors.take(batch[0], axis=0)
        for factors, units in zip(other_factors, batch[1:]):
            exp_scores *= factors.take(units, axis=0)
        sums.append(exp_scores @ ones)
    return np.log(np.concatenate(sums))


def _tile_position_weights(position_weights: np.ndarray, length: int) -> np.ndarray:
    """Repeat the position weights for ``length`` tokens, which is faster to multiply than broadcasting short rows."""
    return position_weights[:, None].repeat(length, axis=1)


def _predict(inputs: np.ndarray, position_weights: np.ndarray) -> np.ndarray:
    """Compute the prediction vector for each position with a full context, along the second-to-last axis."""
    length = position_weights.shape[1]
    predictions = inputs[..., :length, :] * position_weights[0]
    for shift in range(1, len(position_weights)):
        predictions += inputs[..., shift : shift + length, :] * position_weights[shift]
    return predictions


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
