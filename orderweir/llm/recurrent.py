"""A small bidirectional GRU with attention pooling and backpropagation, in NumPy.

Arrays have shape (step, direction, unit, window), so each operation is vectorised over both
directions and a batch of windows. The second direction processes the steps in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

HIDDEN_UNITS = 8
# Hidden states lie in [-1, 1], so this gain lets one word dominate a window without large weights.
ATTENTION_GAIN = 4

Weights = dict[str, np.ndarray]


def init_weights(input_size: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights with a zero output layer, so every window's logit starts at 0."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * HIDDEN_UNITS, input_size),
        "recurrent": sample_normal(2, 3 * HIDDEN_UNITS, HIDDEN_UNITS) / 2,
        "gate_bias": np.zeros((2, 3 * HIDDEN_UNITS, 1), np.float32),
        "attention": np.zeros(2 * HIDDEN_UNITS, np.float32),
        "output": np.zeros(2 * HIDDEN_UNITS, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over `inputs[step, window]`, where `mask` marks the non-padding steps.

    `logits` has one value per window. Calling `backward` requires `keep_gates=True`.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        keep_gates: bool = False,
    ):
        num_steps, num_windows = mask.shape
        self.weights, self.gates = weights, []
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        self.states = np.empty((num_steps, 2 * HIDDEN_UNITS, num_windows), inputs.dtype)

        state = np.zeros((2, HIDDEN_UNITS, num_windows), inputs.dtype)
        for step in range(num_steps):
            x_proj = (
                weights["input"] @ self.inputs[step].swapaxes(1, 2)
                + weights["gate_bias"]
            )
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, HIDDEN_UNITS:] + h_proj[:, HIDDEN_UNITS:])
            update = gates[:, :HIDDEN_UNITS]
            reset = gates[:, HIDDEN_UNITS:]
            candidate = np.tanh(
                x_proj[:, :HIDDEN_UNITS] + reset * h_proj[:, :HIDDEN_UNITS]
            )
            if keep_gates:
                self.gates.append(
                    (state, h_proj[:, :HIDDEN_UNITS], update, reset, candidate)
                )
            state = (state + update * (candidate - state)) * self.mask[step]
            self.states[step, :HIDDEN_UNITS], self.states[-1 - step, HIDDEN_UNITS:] = (
                state
            )

        attn_scores = np.where(
            mask, ATTENTION_GAIN * weights["attention"] @ self.states, -np.inf
        )
        self.attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.values = weights["output"] @ self.states
        self.pooled = (self.attention * self.values).sum(axis=0)
        self.logits = self.pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the gradients of the weights and the inputs."""
        weights = self.weights
        d_values = d_logits * self.attention
        d_attn_scores = ATTENTION_GAIN * d_values * (self.values - self.pooled)
        d_states = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_attn_scores[:, None]
        )
        d_states = np.stack(
            [d_states[:, :HIDDEN_UNITS], d_states[::-1, HIDDEN_UNITS:]], axis=1
        )

        d_state, d_recurrent, d_x_proj_steps = 0, 0, []
        for step in reversed(range(len(self.gates))):
            prev_state, h_proj, update, reset, candidate = self.gates[step]
            d_state = (d_state + d_states[step]) * self.mask[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj_steps.append(
                np.concatenate([d_candidate, d_update, d_reset], axis=1)
            )
            d_h_proj = np.concatenate([d_candidate * reset, d_update, d_reset], axis=1)
            d_recurrent = d_recurrent + d_h_proj @ prev_state.swapaxes(1, 2)
            d_state = (
                d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_h_proj
            )

        d_x_proj = np.stack(d_x_proj_steps[::-1])
        d_inputs = d_x_proj.swapaxes(2, 3) @ weights["input"]
        gradients = {
            "input": (d_x_proj @ self.inputs).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_x_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("suw,sw->u", self.states, d_attn_scores),
            "output": np.einsum("suw,sw->u", self.states, d_values),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one update, using a separate learning rate for each weight array."""
        self.steps += 1
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            m, v = self.moments.get(name, (0, 0))
            m = 0.9 * m + 0.1 * gradient
            v = 0.99 * v + 0.01 * gradient**2
            self.moments[name] = m, v
            self.weights[name] -= (
                learning_rates[name] * bias_correction * m / (np.sqrt(v) + 1e-6)
            )
