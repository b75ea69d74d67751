"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Internally, both directions are computed together,
with the windows (the batch dimension) on the last axis so that each gate is a contiguous array.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Gates are stacked in the order reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A single forward pass. `mask[t, w]` is true if step t of window w is not padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._weights, self._steps = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._open = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        hidden_size = weights["recurrent"].shape[-1]
        state = np.zeros((2, hidden_size, inputs.shape[1]), inputs.dtype)
        self._states = np.empty(
            (len(inputs), 2 * hidden_size, inputs.shape[1]), inputs.dtype
        )
        for step, (step_inputs, step_mask) in enumerate(
            zip(self._inputs, self._open, strict=True)
        ):
            input_proj = weights["input"] @ step_inputs.mT + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            candidate = np.tanh(
                input_proj[:, -hidden_size:]
                + gates[:, :hidden_size] * hidden_proj[:, -hidden_size:]
            )
            if training:
                self._steps.append(
                    (state, gates, candidate, hidden_proj[:, -hidden_size:])
                )
            state = state + gates[:, hidden_size:] * step_mask * (candidate - state)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )
        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the weight and input gradients."""
        weights = self._weights
        hidden_size = self._weights["recurrent"].shape[-1]
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        gradients = {
            "output": np.einsum("thw,tw->h", self._states, d_step_logits),
            "attention": np.einsum("thw,tw->h", self._states, d_scores),
            "output_bias": d_logits.sum(keepdims=True),
            **{
                name: np.zeros_like(weights[name])
                for name in ("input", "recurrent", "gate_bias")
            },
        }
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_state, d_inputs = 0, np.empty_like(self._inputs)
        for step, (prev_state, gates, candidate, candidate_proj) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
            )
            update_gate = gates[:, hidden_size:] * self._open[step]
            d_candidate = d_state * update_gate * (1 - candidate**2)
            d_update_gate = d_state * self._open[step] * (candidate - prev_state)
            d_gates = (
                np.hstack([d_candidate * candidate_proj, d_update_gate])
                * gates
                * (1 - gates)
            )
            d_input_proj = np.hstack([d_gates, d_candidate])
            d_hidden_proj = np.hstack([d_gates, d_candidate * gates[:, :hidden_size]])
            gradients["input"] += d_input_proj @ self._inputs[step]
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            gradients["recurrent"] += d_hidden_proj @ prev_state.mT
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = (
                d_state * (1 - update_gate) + weights["recurrent"].mT @ d_hidden_proj
            )
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """Adam optimizer with the standard decay rates (beta1=0.9, beta2=0.999)."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step, updating the weights in place."""
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self.moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            self.moments[name] = exp_avg, exp_avg_sq
            self.weights[name] -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
