"""A NumPy GRU language model with a class-factored softmax.

The cell follows Cho et al. (EMNLP 2014). Symbol s is member `s % members` of class
`s // members`, and its probability is P(class) * P(member | class) (Goodman, ICASSP 2001), which
reduces the cost to the square root of a full softmax's. Sequences are concatenated into one
stream, each terminated by `END`. Hidden state matrices have one column per sequence in the batch.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from closewatch.llm.ragged import lengths_to_offsets, concat_ranges, find_runs

END = 0

_SCORING_BATCH_SIZE = 8192
_MAX_BATCH_SEQUENCES = 384
_MIN_UPDATES = 64


@dataclass(frozen=True)
class NetworkShape:
    classes: int = 32
    members: int = 32
    embedding: int = 16
    hidden: int = 24

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    @property
    def matrices(self) -> list[tuple[int, ...]]:
        """Shapes of the parameter arrays. Output matrices store their biases in the last column."""
        gates_dim = 3 * self.hidden
        return [
            (self.symbols, self.embedding),
            (gates_dim, self.embedding),
            (gates_dim, 1),
            (gates_dim, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.members, self.hidden + 1),
        ]


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log probability of each target."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    np.exp(logits, out=logits)
    totals = logits.sum(axis=0)
    logits *= 1 / totals
    return target_logits - np.log(totals)


class Network:
    """GRU parameters, or their gradients, stored as views into one flat `weights` vector."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        sizes = [math.prod(param_shape) for param_shape in shape.matrices]
        self.shape = shape
        self.weights = np.zeros(sum(sizes), np.float32)
        if weights is not None:
            self.weights[:] = weights
        params = map(
            np.reshape, np.split(self.weights, np.cumsum(sizes)[:-1]), shape.matrices
        )
        self.embedding, self.inward, self.bias, self.recurrent, *output_params = params
        self.to_class, self.to_member = output_params

    def __reduce__(self) -> tuple:
        return Network, (self.shape, self.weights)

    @classmethod
    def initial(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int = 0
    ) -> "Network":
        """Create a randomly initialized network that predicts the unigram distribution.

        Initial predictions do not depend on the hidden state. All `counts` must be positive.
        """
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embedding[:] = rng.normal(0, 0.3, network.embedding.shape)
        for matrix in (network.inward, network.recurrent):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Initialize the update gate biases to cover short to long memory timescales.
        network.bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(
            -1, 3, shape.hidden
        )
        by_class = counts.reshape(shape.classes, shape.members)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / counts.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def _step(
        self, gates: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one GRU step and return the next hidden state and the candidate's recurrent term.

        `gates` holds the input projections for the reset gate, update gate and candidate, and is
        overwritten with their activations.
        """
        dim = self.shape.hidden
        hidden_proj = self.recurrent @ state
        sigmoid_gates = gates[: 2 * dim]
        candidate = gates[2 * dim :]
        sigmoid_gates += hidden_proj[: 2 * dim]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[:dim] * hidden_proj[2 * dim :]
        np.tanh(candidate, out=candidate)
        return (
            candidate + sigmoid_gates[dim:] * (state - candidate),
            hidden_proj[2 * dim :],
        )

    def _output(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> np.ndarray:
        """Return the log probability of each target given its row of `states`.

        If `gradient` is provided, fill its output matrices with the gradients of the summed
        negative log-likelihood, and overwrite `states` with the hidden state gradients.
        """
        order = np.argsort(targets, kind="stable")
        classes, members = np.divmod(targets[order], self.shape.members)
        augmented = np.ones((len(order), self.shape.hidden + 1), np.float32)
        augmented[:, :-1] = states.take(order, axis=0)
        groups = [
            (classes[start], slice(start, start + n))
            for start, n in zip(*find_runs(classes))
        ]

        class_scores = self.to_class @ augmented.T
        member_scores = np.empty((self.shape.members, len(order)), np.float32)
        for class_id, rows in groups:
            member_scores[:, rows] = self.to_member[class_id] @ augmented[rows].T
        log_probs = np.empty(len(order))
        log_probs[order] = _softmax(class_scores, classes) + _softmax(
            member_scores, members
        )

        if gradient is not None:
            class_scores[classes, np.arange(len(order))] -= 1
            member_scores[members, np.arange(len(order))] -= 1
            gradient.to_class[:] = class_scores @ augmented
            d_states = class_scores.T @ self.to_class[:, :-1]
            for class_id, rows in groups:
                gradient.to_member[class_id] = member_scores[:, rows] @ augmented[rows]
                d_states[rows] += (
                    member_scores[:, rows].T @ self.to_member[class_id, :, :-1]
                )
            states[order] = d_states
        return log_probs

    def log_likelihoods(self, stream: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence in `stream`.

        Sequences are sorted longest first and scored together in windows of time steps. The hidden
        state carries over between windows, so the result does not depend on window boundaries.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((self.shape.hidden, len(lengths)), np.float32)
        totals = np.zeros(len(lengths))
        for step, n_steps in zip(
            *find_runs(np.cumsum(active_counts) // _SCORING_BATCH_SIZE)
        ):
            batch_sizes = active_counts[step : step + n_steps]
            seq_ids = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
            pos = starts[seq_ids] + np.repeat(
                np.arange(step, step + n_steps), batch_sizes
            )
            gates = (
                self.inward @ self.embedding.take(stream[pos - 1], axis=0).T + self.bias
            )
            states = np.empty((len(pos), self.shape.hidden), np.float32)
            for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist()):
                state, _ = self._step(
                    gates[:, start:end].copy(), state[:, : end - start]
                )
                states[start:end] = state.T
            totals[order[: batch_sizes[0]]] += np.bincount(
                seq_ids, self._output(states, stream[pos])
            )
        return totals

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple["Network", np.ndarray]:
        """Return the gradient of the summed loss over a (steps, batch) window, and the final state.

        Gradients are truncated at the window's start, and the state resets at each sequence start.
        """
        dim = self.shape.hidden
        gradient = Network(self.shape)
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.inward @ embedded.mT
        gates += self.bias
        state_mask = (inputs != END).astype(np.float32)
        states = np.empty((*inputs.shape, dim), np.float32)
        cache = []
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            state, recurrent_term = self._step(gates[step], prev_state)
            states[step] = state.T
            cache.append((prev_state, recurrent_term))
        self._output(states.reshape(-1, dim), targets.ravel(), gradient)

        d_state = np.zeros_like(state)
        for step, (prev_state, recurrent_term) in reversed(list(enumerate(cache))):
            reset, update, candidate = gates[step].reshape(3, dim, -1)
            d_state += states[step].T
            d_prev_direct = d_state * update
            d_candidate = d_state - d_prev_direct
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_recurrent_term = d_candidate_preact * reset
            update *= d_candidate * (prev_state - candidate)
            reset[:] = d_recurrent_term * recurrent_term * (1 - reset)
            candidate[:] = d_recurrent_term
            gradient.recurrent += gates[step] @ prev_state.T
            d_state = (d_prev_direct + self.recurrent.T @ gates[step]) * state_mask[
                step
            ]
            candidate[:] = d_candidate_preact

        gradient.bias[:, 0] = gates.sum(axis=0).sum(axis=1)
        gradient.inward[:] = (gates @ embedded).sum(axis=0)
        symbols = inputs.ravel().astype(np.intp)
        d_embedded = self.inward.T @ gates
        for axis in range(self.shape.embedding):
            d_component = d_embedded[:, axis].ravel()
            gradient.embedding[:, axis] = np.bincount(
                symbols, d_component, self.shape.symbols
            )
        return gradient, state


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float, bptt_steps: int) -> None:
        self.network = Network(network.shape, network.weights)
        self._rate = learning_rate
        self._window = bptt_steps
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)

    def learn(self, stream: np.ndarray) -> None:
        """Train for one epoch on `stream`, split into a batch of equal-length sequences.

        The last sequence is padded by wrapping around to the start of the stream.
        """
        n_seqs = int(
            np.clip(
                len(stream) // (self._window * _MIN_UPDATES), 1, _MAX_BATCH_SEQUENCES
            )
        )
        n_steps = math.ceil(len(stream) / n_seqs)
        inputs = np.resize(np.roll(stream, 1), (n_seqs, n_steps)).T.copy()
        targets = np.resize(stream, (n_seqs, n_steps)).T.copy()
        state = np.zeros((self.network.shape.hidden, n_seqs), np.float32)
        for start in range(0, n_steps, self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.backpropagate(
                inputs[window], targets[window], state
            )
            self._update(gradient.weights / (self._window * n_seqs))

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(1, float(np.linalg.norm(gradient)))
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        )
        self.network.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)
