"""A bidirectional gated recurrent unit (GRU) network that classifies each byte in a window.

The cell follows Cho et al. (2014). Each step is vectorized over both directions and all windows in
a batch, so the axis order is (time, gate, direction, window, hidden unit).
"""

import numpy as np

from barmill.llm.training import Parameters

# Padding token. Its input weights stay zero, so the backward state remains zero over the padding.
PAD = 256

_VOCAB_SIZE = PAD + 1
_UPDATE, _RESET, _CANDIDATE = range(3)


def init_parameters(
    hidden_size: int, n_classes: int, rng: np.random.Generator
) -> Parameters:
    """Initialize the network with small, normally distributed weights."""
    shapes = {
        "inputs": (3, 2 * _VOCAB_SIZE, hidden_size),
        "recurrent": (3, 2, hidden_size, hidden_size),
        "output": (2, n_classes, hidden_size),
        "bias": (n_classes, 1),
    }
    parameters = {
        name: rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    parameters["inputs"][:, PAD::_VOCAB_SIZE] = 0
    return parameters


def predict_byte_probabilities(
    parameters: Parameters, windows: np.ndarray
) -> np.ndarray:
    """Return probabilities of shape (time, class, window) for input of shape (window, time)."""
    input_ids = _bidirectional_indices(windows)
    state = _initial_state(parameters, windows)
    logits = np.empty(
        (len(input_ids), 2, len(parameters["bias"]), len(windows)), state.dtype
    )
    for t, step_ids in enumerate(input_ids):
        state, _, _ = _gru_step(parameters, state, step_ids)
        np.matmul(parameters["output"], state.mT, out=logits[t])
    return _softmax(parameters, logits)


def loss_gradient(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
    input_ids = _bidirectional_indices(windows)
    activations = []
    state = _initial_state(parameters, windows)
    for step_ids in input_ids:
        prev_state = state
        state, gates, hidden_proj = _gru_step(parameters, prev_state, step_ids)
        activations.append((prev_state, state, gates, hidden_proj))
    prev_state, states, gates, hidden_proj = map(np.stack, zip(*activations))

    valid_mask = (windows.T != PAD)[:, None, :]
    d_logits = _softmax(parameters, parameters["output"] @ states.mT)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    d_directions = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_directions.mT @ parameters["output"]

    # Derivatives of the new state w.r.t. each gate's input, scaled by the state gradient below.
    update, reset, candidate = gates.swapaxes(0, 1)
    d_inputs = np.empty_like(gates)
    d_inputs[:, _UPDATE] = (candidate - prev_state) * update * (1 - update)
    d_inputs[:, _CANDIDATE] = update * (1 - candidate * candidate)
    d_inputs[:, _RESET] = d_inputs[:, _CANDIDATE] * hidden_proj * reset * (1 - reset)
    d_recurrent = np.zeros_like(parameters["recurrent"])
    d_state = np.zeros_like(state)
    for t in reversed(range(len(input_ids))):
        d_state += d_states[t]
        d_inputs[t] *= d_state
        d_hidden_proj = d_inputs[t].copy()
        d_hidden_proj[_CANDIDATE] *= reset[t]
        d_recurrent += prev_state[t].mT @ d_hidden_proj
        d_state = d_state * (1 - update[t]) + (
            d_hidden_proj @ parameters["recurrent"].mT
        ).sum(0)

    return {
        "inputs": _sum_by_symbol(d_inputs, input_ids),
        "recurrent": d_recurrent,
        "output": (d_directions @ states).sum(0),
        "bias": d_logits.sum((0, 2))[:, None],
    }


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input table, where backward rows follow the forward rows."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _initial_state(parameters: Parameters, windows: np.ndarray) -> np.ndarray:
    input_weights = parameters["inputs"]
    return np.zeros((2, len(windows), input_weights.shape[-1]), input_weights.dtype)


def _gru_step(
    parameters: Parameters, state: np.ndarray, input_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one step and return the new state, the gates and the candidate's hidden projection.

    Uses in-place operations because it runs for every byte of the corpus.
    """
    hidden_proj = state @ parameters["recurrent"]
    gates = parameters["inputs"].take(input_ids, axis=1)
    sigmoid_gates = gates[:_CANDIDATE]
    candidate = gates[_CANDIDATE]
    sigmoid_gates += hidden_proj[:_CANDIDATE]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
    np.tanh(candidate, out=candidate)
    new_state = candidate - state
    new_state *= gates[_UPDATE]
    new_state += state
    return new_state, gates, hidden_proj[_CANDIDATE]


def _softmax(parameters: Parameters, logits: np.ndarray) -> np.ndarray:
    combined_logits = logits[:, 0] + logits[::-1, 1] + parameters["bias"]
    exp_logits = np.exp(combined_logits - combined_logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_by_symbol(d_inputs: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
    hidden_size = d_inputs.shape[-1]
    flat_idx = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    sums = [
        np.bincount(flat_idx, gate.ravel(), 2 * _VOCAB_SIZE * hidden_size)
        for gate in d_inputs.swapaxes(0, 1)
    ]
    d_weights = (
        np.stack(sums).reshape(3, 2 * _VOCAB_SIZE, hidden_size).astype(d_inputs.dtype)
    )
    d_weights[:, PAD::_VOCAB_SIZE] = 0
    return d_weights
