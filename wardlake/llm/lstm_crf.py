"""A small bidirectional LSTM with a linear-chain CRF layer, in NumPy (after Lample et al., 2016).

Gate activations are piecewise linear and the cell state is clipped, so inference needs no
exponentials and the state can't drift on windows longer than those seen in training. Arrays are
laid out as ``[step, feature, window]``, so each step is a few operations on contiguous blocks.
Tag 0 means "outside any span".
"""

from __future__ import annotations

import numpy as np

from wardlake.llm.words import lengths_to_offsets, concat_ranges

OUTSIDE = 0

# Weight of the hinge loss that encourages non-span positions to be decodable without neighbours.
_MARGIN_WEIGHT = 0.05


class BiLstmCrf:
    def __init__(
        self,
        symbols: int,
        tags: int,
        embedding: int = 5,
        hidden: int = 10,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        # Each direction's weights map [hidden state, input, 1] to the input, forget and output
        # gates and the candidate cell state.
        gate_weights = rng.normal(0, 0.12, (2, 4 * hidden, hidden + embedding + 1))
        gate_weights[:, :, -1] = np.repeat([0.5, 0.8, 0.7, 0.0], hidden)
        params = {
            "embedding": rng.normal(0, 0.5, (embedding, symbols)),
            "gates": gate_weights,
            "output": rng.normal(0, 0.3, (2, tags, hidden)),
            "bias": 2.0 * (np.arange(tags) == OUTSIDE)[:, None],
            "transitions": np.zeros((tags, tags)),
        }
        self.parameters = {
            name: values.astype(np.float32) for name, values in params.items()
        }

    def emissions(
        self, symbols: np.ndarray, tapes: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Compute emission scores ``[step, tag, window]`` for ``symbols[step, window]``.

        If given, ``tapes`` record each direction's activations for backpropagation.
        """
        hidden, (n_steps, n_windows) = self.hidden, symbols.shape
        embedding = self.parameters["embedding"]
        bias = self.parameters["bias"]
        inputs = np.empty((n_steps, len(embedding), n_windows), embedding.dtype)
        for step in range(n_steps):
            embedding.take(symbols[step], axis=1, out=inputs[step], mode="clip")
        scores = np.empty((n_steps, len(bias), n_windows), embedding.dtype)
        scores[:] = bias
        zero = embedding.dtype.type(0)
        one = embedding.dtype.type(1)
        for direction, steps in enumerate((range(n_steps), range(n_steps - 1, -1, -1))):
            w_gates, w_output = (
                self.parameters[name][direction] for name in ("gates", "output")
            )
            state = np.ones((w_gates.shape[1], n_windows), embedding.dtype)
            state[:hidden] = cell = np.zeros((hidden, n_windows), embedding.dtype)
            for step in steps:
                state[hidden:-1] = inputs[step]
                gates = (w_gates @ state).reshape(4, hidden, n_windows)
                gates[:3].clip(zero, one, out=gates[:3])
                gates[3].clip(-one, one, out=gates[3])
                prev_cell, cell = cell, gates[0] * gates[3]
                cell += gates[1] * prev_cell
                cell.clip(-one, one, out=cell)
                if tapes:
                    tapes[direction].append(
                        (step, state.copy(), gates, prev_cell, cell)
                    )
                np.multiply(gates[2], cell, out=state[:hidden])
                scores[step] += w_output @ state[:hidden]
        return scores

    def gradients(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        margin_weight: float = _MARGIN_WEIGHT,
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the CRF negative log-likelihood of ``tags[step, window]`` and the gradients.

        The gradients also include a hinge term that pushes ``OUTSIDE`` to lead by more than
        ``margins`` at non-span positions.
        """
        tapes = [], []
        scores = self.emissions(symbols, tapes)
        loss, d_scores, d_transitions = _crf_gradients(
            scores, self.parameters["transitions"], tags
        )
        excess_margin = scores[:, :1] - scores[:, 1:] - self.margins()[1:, None]
        hinge_grad = margin_weight * ((excess_margin < 1) & (tags == OUTSIDE)[:, None])
        d_scores[:, 1:] += hinge_grad
        d_scores[:, OUTSIDE] -= hinge_grad.sum(axis=1)
        d_scores = d_scores.astype(scores.dtype)
        grads = {
            name: np.zeros_like(values) for name, values in self.parameters.items()
        }
        grads["transitions"] += d_transitions
        grads["bias"] += d_scores.sum(axis=(0, 2))[:, None]
        d_inputs = np.zeros((len(grads["embedding"]), *symbols.shape), scores.dtype)
        for direction, tape in enumerate(tapes):
            self._back_propagate(direction, tape, d_scores, d_inputs, grads)
        for grad_row, d_feature in zip(grads["embedding"], d_inputs):
            grad_row += np.bincount(symbols.ravel(), d_feature.ravel(), len(grad_row))
        return loss, grads

    def _back_propagate(
        self,
        direction: int,
        tape: list,
        d_scores: np.ndarray,
        d_inputs: np.ndarray,
        grads: dict,
    ) -> None:
        w_gates, w_output = (
            self.parameters[name][direction] for name in ("gates", "output")
        )
        steps, states, gates, prev_cells, cells = (
            np.array(values) for values in zip(*tape)
        )
        in_gate, forget_gate, out_gate, candidate = gates.transpose(1, 0, 2, 3)
        # Start with the local derivative of the cell state (the hidden state for the output gate)
        # with respect to each gate's pre-activation.
        d_gates = np.stack([candidate, prev_cells, cells, in_gate], axis=1)
        d_gates[:, :3] *= (gates[:, :3] > 0) & (gates[:, :3] < 1)
        d_gates[:, 3] *= np.abs(candidate) < 1
        unclipped = np.abs(cells) < 1
        d_scores = d_scores[steps]
        d_lstm_output = w_output.T @ d_scores
        d_hidden = d_cell = 0
        for t in reversed(range(len(steps))):
            d_hidden = d_hidden + d_lstm_output[t]
            d_cell = (d_cell + d_hidden * out_gate[t]) * unclipped[t]
            d_gates[t] *= (d_cell, d_cell, d_hidden, d_cell)
            d_state = w_gates.T @ d_gates[t].reshape(len(w_gates), -1)
            d_inputs[:, steps[t]] += d_state[self.hidden : -1]
            d_hidden = d_state[: self.hidden]
            d_cell = d_cell * forget_gate[t]
        d_gates_flat = d_gates.reshape(len(steps), len(w_gates), -1)
        grads["gates"][direction] = (d_gates_flat @ states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads["output"][direction] = (
            d_scores @ (out_gate * cells).transpose(0, 2, 1)
        ).sum(axis=0)

    def margins(self) -> np.ndarray:
        """Return each tag's maximum gain over ``OUTSIDE`` in incoming plus outgoing transitions."""
        transitions = self.parameters["transitions"]
        incoming_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
        return incoming_gain + (transitions - transitions[OUTSIDE]).max(axis=1)

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode ``scores[tag, position]`` with ``OUTSIDE`` as the start and end state.

        Wherever ``OUTSIDE`` leads by more than ``margins``, it is on every optimal path. Those
        positions split the sequence into short independent segments, which are decoded as a batch.
        """
        transitions = self.parameters["transitions"].astype(float)
        is_ambiguous = np.zeros(scores.shape[1], bool)
        for tag_scores, margin in zip(scores[1:], self.margins()[1:]):
            is_ambiguous |= tag_scores + margin >= scores[OUTSIDE]
        bounds = np.flatnonzero(np.diff(is_ambiguous, prepend=False, append=False))
        lengths = bounds[1::2] - bounds[0::2]
        longest_first = np.argsort(-lengths, kind="stable")
        starts = bounds[0::2][longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        viterbi = np.where(
            np.arange(len(scores)) == OUTSIDE, 0, np.full((len(starts), 1), -np.inf)
        )
        backpointers = np.empty((lengths.sum(), len(scores)), np.int8)
        positions = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)[:-1]
        segment_scores = scores[:, positions].T
        for step, count in enumerate(active_counts):
            path_scores = viterbi[:count, :, None] + transitions
            backpointers[offsets[:count] + step] = path_scores.argmax(axis=1)
            viterbi[:count] = (
                path_scores.max(axis=1) + segment_scores[offsets[:count] + step]
            )
        tags = np.zeros(scores.shape[1], np.int8)
        current_tags = (viterbi + transitions[:, OUTSIDE]).argmax(axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            tags[starts[:count] + step] = current_tags[:count]
            current_tags[:count] = backpointers[
                offsets[:count] + step, current_tags[:count]
            ]
        return tags


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients using scaled forward-backward."""
    n_tags = len(transitions)
    scores = scores.astype(float) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transitions.astype(float))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for step in range(len(exp_scores)):
        if step:
            alpha[step] *= exp_trans.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    exp_scores /= scales[:, None]
    for step in range(len(exp_scores) - 1, 0, -1):
        beta[step - 1] = exp_trans @ (exp_scores[step] * beta[step])
    one_hot = tags[:, None] == np.arange(n_tags)[:, None]
    observed = np.bincount((tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2)
    observed = observed.reshape(n_tags, n_tags)
    expected = exp_trans * (
        alpha[:-1] @ (exp_scores * beta)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    loss = np.log(scales).sum() - scores[one_hot].sum() - (observed * transitions).sum()
    return float(loss), alpha * beta - one_hot, expected - observed
