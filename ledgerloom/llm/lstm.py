"""A bidirectional LSTM for sequence labelling in NumPy, trained with backpropagation through time.

Sequences are concatenated into one matrix without padding. At each timestep, both directions of all active
sequences advance in one matrix product.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from ledgerloom.llm.batches import sizes_to_offsets
from ledgerloom.llm.logistic import sigmoid

_DIRECTIONS = np.arange(2)[:, None]


class BiLstm:
    """Binary sequence labeller that classifies each item from its embedding and its forward and backward states."""

    def __init__(
        self, n_inputs: int, n_embedded: int = 40, n_hidden: int = 16, seed: int = 0
    ):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.n_hidden = n_hidden
        self.parameters = {
            "embedding": init_weights(n_inputs, n_embedded),
            "embedding_bias": np.zeros(n_embedded, np.float32),
            "input": init_weights(2, n_embedded, 4 * n_hidden),
            "recurrent": init_weights(2, n_hidden, 4 * n_hidden),
            # Order: input, forget and output gates, then the cell candidate. The forget gate bias starts at 1.
            "gate_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), n_hidden), (2, 1, 1)
            ),
            "output": init_weights(2 * n_hidden + n_embedded, 1)[:, 0],
            "output_bias": np.zeros(1, np.float32),
        }

    def probabilities(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``inputs``. Sequence ``i`` starts at row ``offsets[i]``."""
        return self._label(self._context(inputs, offsets, tape=None))

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        weights = self.parameters
        n_hidden = self.n_hidden
        tape = []
        context = self._context(inputs, offsets, tape)
        embedded = context[:, 2 * n_hidden :]
        d_logits = (self._label(context) - labels) / len(labels)
        d_context = np.outer(d_logits, weights["output"])
        d_states = np.stack(
            [d_context[:, :n_hidden], d_context[:, n_hidden : 2 * n_hidden]]
        )

        d_gates = np.zeros((2, len(inputs), 4 * n_hidden), context.dtype)
        prev_states = np.zeros_like(d_states)
        d_state, d_cell = np.zeros((2, 2, len(offsets), n_hidden), context.dtype)
        for rows, state, cell, gates, candidate, cell_tanh in reversed(tape):
            active = np.s_[:, : rows.shape[1]]
            d_out = d_states[_DIRECTIONS, rows] + d_state[active]
            d_next_cell = d_cell[active] + d_out * gates[..., 2 * n_hidden :] * (
                1 - cell_tanh**2
            )
            d_gate_logits = (
                np.concatenate(
                    [d_next_cell * candidate, d_next_cell * cell, d_out * cell_tanh], -1
                )
                * gates
                * (1 - gates)
            )
            d_step = np.concatenate(
                [
                    d_gate_logits,
                    d_next_cell * gates[..., :n_hidden] * (1 - candidate**2),
                ],
                -1,
            )
            d_gates[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = d_step, state
            d_state[active], d_cell[active] = (
                d_step @ weights["recurrent"].mT,
                d_next_cell * gates[..., n_hidden : 2 * n_hidden],
            )

        d_embedded = (
            d_context[:, 2 * n_hidden :] + (d_gates @ weights["input"].mT).sum(axis=0)
        ) * (1 - embedded**2)
        return {
            "embedding": inputs.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": embedded.T @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ context,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        epochs: int,
        batch_size: int = 32,
        learning_rate: float = 0.02,
    ) -> "BiLstm":
        """Train with Adam on ``(inputs, labels)`` pairs, batching sequences of similar length together."""
        by_length = sorted(
            (example for example in examples if len(example[1])),
            key=lambda example: len(example[1]),
        )
        batches = [
            by_length[start : start + batch_size]
            for start in range(0, len(by_length), batch_size)
        ]
        rng = np.random.default_rng(0)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        first_moments = dict.fromkeys(self.parameters, 0)
        second_moments = dict.fromkeys(self.parameters, 0)
        for step, batch_index in enumerate(batch_order, 1):
            inputs, labels = zip(*batches[batch_index], strict=True)
            offsets = sizes_to_offsets(np.array([len(sequence) for sequence in labels]))
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(batch_order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                np.concatenate(inputs), offsets, np.concatenate(labels)
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.parameters[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return self

    def _label(self, context: np.ndarray) -> np.ndarray:
        return sigmoid(
            context @ self.parameters["output"] + self.parameters["output_bias"]
        )

    def _context(
        self, inputs: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> np.ndarray:
        """Return each row's forward state, backward state and embedding.

        If ``tape`` is given, the activations needed for backpropagation are appended to it.
        """
        weights, n_hidden = self.parameters, self.n_hidden
        embedded = np.tanh(inputs @ weights["embedding"] + weights["embedding_bias"])
        states = np.zeros((2, len(inputs), n_hidden), embedded.dtype)
        state = cell = np.zeros((2, len(offsets), n_hidden), embedded.dtype)
        for rows in _iter_timestep_indices(offsets):
            state = state[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preactivations = (
                embedded[rows] @ weights["input"]
                + state @ weights["recurrent"]
                + weights["gate_bias"]
            )
            gates = sigmoid(preactivations[..., : 3 * n_hidden])
            candidate = np.tanh(preactivations[..., 3 * n_hidden :])
            next_cell = (
                gates[..., n_hidden : 2 * n_hidden] * cell
                + gates[..., :n_hidden] * candidate
            )
            cell_tanh = np.tanh(next_cell)
            if tape is not None:
                tape.append((rows, state, cell, gates, candidate, cell_tanh))
            state = gates[..., 2 * n_hidden :] * cell_tanh
            cell = next_cell
            states[_DIRECTIONS, rows] = state
        return np.hstack([*states, embedded])


def _iter_timestep_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices for each timestep, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(n_active):
        yield endpoints[:, :count] + [[step], [-step]]
