"""Forward and backward passes of a small bidirectional GRU with attention pooling and one logit per sequence.

Arrays have time as the first axis and batch as the last. The two directions are stacked on an extra axis and computed
together, the second on the reversed sequence. The cell follows Cho et al., "Learning Phrase Representations using RNN
Encoder-Decoder for Statistical Machine Translation" (2014).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderloom.llm.labelled import sigmoid


class Weights(NamedTuple):
    """Model parameters. Rows of ``inputs``, ``recurrent`` and ``bias`` are ordered update gate, reset gate, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Weights:
        def lecun_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        # Initialize the update gates from open to nearly closed so that the units cover short and long timescales.
        bias = np.zeros((2, 3 * hidden_size, 1), np.float32)
        bias[:, :hidden_size, 0] = np.linspace(1, -4, hidden_size)
        gate_shape = (2, 3 * hidden_size)
        intercept = np.zeros(1, np.float32)
        return cls(
            lecun_normal(*gate_shape, input_size),
            lecun_normal(*gate_shape, hidden_size),
            bias,
            *lecun_normal(2, 2 * hidden_size),
            intercept,
        )


class ForwardPass:
    """Forward pass over ``inputs`` of shape (time, batch, features). Attends only where ``attention_mask`` is true."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
    ):
        hidden_size = weights.recurrent.shape[2]
        self._weights, self._hidden = weights, hidden_size
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._gates = weights.inputs @ self._inputs.swapaxes(2, 3)
        self._states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[1]), inputs.dtype
        )

        gate_weights, candidate_weights = np.split(
            weights.recurrent, [2 * hidden_size], axis=1
        )
        for step, gates in enumerate(self._gates):
            state = self._states[step]
            gates += weights.bias
            gates[:, : 2 * hidden_size] = sigmoid(
                gates[:, : 2 * hidden_size] + gate_weights @ state
            )
            update, reset, candidate = self._parts(gates)
            np.tanh(candidate + candidate_weights @ (reset * state), out=candidate)
            self._states[step + 1] = state + update * (candidate - state)

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(attention_mask, weights.attention @ self._outputs, -1e9)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._votes = weights.output @ self._outputs
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights.intercept

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights, hidden_size = self._weights, self._hidden
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self._pooled)
        grad_output = (
            grad_step_logits[:, None] * weights.output[:, None]
            + grad_scores[:, None] * weights.attention[:, None]
        )
        grad_output = np.stack(
            [grad_output[:, :hidden_size], grad_output[::-1, hidden_size:]], axis=1
        )

        gate_weights_t, candidate_weights_t = np.split(
            weights.recurrent.swapaxes(1, 2), [2 * hidden_size], axis=2
        )
        grad_gates = np.empty_like(self._gates)
        grad_state = np.zeros_like(self._states[0])
        for step in reversed(range(len(grad_gates))):
            state, (update, reset, candidate) = self._states[step], self._parts(
                self._gates[step]
            )
            grad_update, grad_reset, grad_candidate = self._parts(grad_gates[step])
            grad_state = grad_state + grad_output[step]
            grad_candidate[:] = grad_state * update * (1 - candidate**2)
            grad_update[:] = grad_state * (candidate - state) * update * (1 - update)
            grad_reset_state = (candidate_weights_t @ grad_candidate) * reset
            grad_reset[:] = grad_reset_state * state * (1 - reset)
            grad_state = (
                grad_state * (1 - update)
                + grad_reset_state
                + gate_weights_t @ grad_gates[step, :, : 2 * hidden_size]
            )

        states = self._states[:-1]
        reset_states = self._gates[:, :, hidden_size : 2 * hidden_size] * states
        grad_recurrent = [
            (grad_gates[:, :, : 2 * hidden_size] @ states.swapaxes(2, 3)).sum(axis=0),
            (grad_gates[:, :, 2 * hidden_size :] @ reset_states.swapaxes(2, 3)).sum(
                axis=0
            ),
        ]
        grad_weights = Weights(
            inputs=(grad_gates @ self._inputs).sum(axis=0),
            recurrent=np.concatenate(grad_recurrent, axis=1),
            bias=grad_gates.sum(axis=0).sum(axis=2, keepdims=True),
            attention=np.einsum("thb,tb->h", self._outputs, grad_scores),
            output=np.einsum("thb,tb->h", self._outputs, grad_step_logits),
            intercept=grad_logits.sum(keepdims=True),
        )
        grad_inputs = grad_gates.swapaxes(2, 3) @ weights.inputs
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    def _parts(self, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_size = self._hidden
        return (
            gates[:, :hidden_size],
            gates[:, hidden_size : 2 * hidden_size],
            gates[:, 2 * hidden_size :],
        )


class Adam:
    """Adam optimizer. Updates weights in place using moving averages of the gradients and squared gradients."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means, self._squares = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for param, grad, exp_avg, exp_avg_sq in zip(
            self._weights, gradients, self._means, self._squares
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
