"""A bidirectional GRU with attention pooling that outputs one logit per sequence.

Inputs have shape (step, sequence, feature). The last feature is a constant 1 for the bias terms; padding is all zeros
and has no effect. Both directions run as one batched matrix multiplication, with sequences along the last axis.
"""

import numpy as np

from ticketrail.llm.support.adam import Weights, init_random_weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class AttentiveGru:
    """The network weights, with forward and backward passes."""

    def __init__(
        self, num_features: int, hidden: int, rng: np.random.Generator
    ) -> None:
        self.hidden = hidden
        self.weights = {
            "input": init_random_weights(rng, 2, 3 * hidden, num_features),
            "recurrent": 0.5 * init_random_weights(rng, 2, 3 * hidden, hidden),
            "attention": init_random_weights(rng, hidden // 2, 2 * hidden),
            "query": init_random_weights(rng, hidden // 2),
            "output": init_random_weights(rng, 2 * hidden),
            "bias": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logit of each sequence."""
        return self._pool(self._recur(inputs), inputs)[0]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights and the inputs."""
        weights, cache = self.weights, []
        states = self._recur(inputs, cache)
        logits, keys, attn_weights, step_logits = self._pool(states, inputs)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
        d_step_logits = attn_weights * d_logits
        d_attn_scores = d_step_logits * (step_logits - (logits - weights["bias"]))
        d_keys = weights["query"][:, None] * d_attn_scores[:, None] * (1 - keys * keys)
        d_states = (
            weights["output"][:, None] * d_step_logits[:, None]
            + weights["attention"].T @ d_keys
        )

        gradients, d_inputs = self._unroll(inputs, cache, d_states)
        gradients["attention"] = (d_keys @ states.mT).sum(axis=0)
        gradients["query"] = np.einsum("tkb,tb->k", keys, d_attn_scores)
        gradients["output"] = np.einsum("thb,tb->h", states, d_step_logits)
        gradients["bias"] = d_logits.sum(keepdims=True)
        return gradients, d_inputs

    def _recur(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return both directions' hidden states at every step. Gates use `sigmoid(2x)`, computed with one `tanh`."""
        num_steps, batch_size, _ = inputs.shape
        hidden = self.hidden
        state = np.zeros((2, hidden, batch_size), inputs.dtype)
        states = np.empty((num_steps, 2, hidden, batch_size), inputs.dtype)
        for step in range(num_steps):
            x_proj = self.weights["input"] @ inputs[[step, -1 - step]].mT
            h_proj = self.weights["recurrent"] @ state
            gates = np.tanh(x_proj[:, : 2 * hidden] + h_proj[:, : 2 * hidden])
            gates *= 0.5
            gates += 0.5
            candidate = np.tanh(
                gates[:, hidden:] * h_proj[:, 2 * hidden :] + x_proj[:, 2 * hidden :]
            )
            if cache is not None:
                cache.append((state, gates, h_proj[:, 2 * hidden :], candidate))
            state = state + gates[:, :hidden] * (candidate - state)
            states[step, 0], states[-1 - step, 1] = state
        return states.reshape(num_steps, 2 * hidden, batch_size)

    def _pool(self, states: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        keys = np.tanh(self.weights["attention"] @ states)
        attn_weights = np.exp(self.weights["query"] @ keys) * (inputs[..., -1] != 0)
        attn_weights /= attn_weights.sum(axis=0)
        step_logits = self.weights["output"] @ states
        return (
            (attn_weights * step_logits).sum(axis=0) + self.weights["bias"],
            keys,
            attn_weights,
            step_logits,
        )

    def _unroll(
        self, inputs: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Run backpropagation through time."""
        hidden, weights = self.hidden, self.weights
        gradients = {
            name: np.zeros_like(weights[name]) for name in ("input", "recurrent")
        }
        d_inputs, d_state = np.zeros_like(inputs), 0
        for step, (prev_state, gates, h_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :hidden], d_states[-1 - step, hidden:]]
            )
            update = gates[:, :hidden]
            reset = gates[:, hidden:]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_gates = np.hstack(
                [d_state * (candidate - prev_state), d_candidate * h_proj]
            ) * (2 * gates * (1 - gates))
            d_x_proj = np.hstack([d_gates, d_candidate])
            d_h_proj = np.hstack([d_gates, d_candidate * reset])
            gradients["input"] += d_x_proj @ inputs[[step, -1 - step]]
            gradients["recurrent"] += d_h_proj @ prev_state.mT
            d_forward, d_backward = d_x_proj.mT @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_h_proj
        return gradients, d_inputs
