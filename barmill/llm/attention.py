"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of rows in ``instances``. ``bag_sizes`` holds the number of rows in
each bag, which must be positive.
"""

from typing import NamedTuple

import numpy as np

from barmill.llm.kernels import counts_to_offsets
from barmill.llm.training import Parameters, sigmoid


class PoolingOutput(NamedTuple):
    """Forward pass activations. The first four fields are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def init_parameters(
    input_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Parameters:
    """Initialize the model parameters with small, normally distributed values."""
    shapes = {
        "encoder": (input_dim, hidden_dim),
        "encoder_bias": hidden_dim,
        "content": (hidden_dim, hidden_dim),
        "gate": (hidden_dim, hidden_dim),
        "attention": hidden_dim,
        "classifier": hidden_dim,
        "bias": 1,
    }
    return {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}


def attention_pool(
    parameters: Parameters, instances: np.ndarray, bag_sizes: np.ndarray
) -> PoolingOutput:
    """Encode the instances, pool each bag by attention weight, and score the pooled vectors."""
    bag_offsets = counts_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(instances @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    scores = (content * gate) @ parameters["attention"]
    exp_scores = np.exp(
        scores - np.maximum.reduceat(scores, bag_offsets).repeat(bag_sizes)
    )
    attention = exp_scores / np.add.reduceat(exp_scores, bag_offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    probability = sigmoid(pooled @ parameters["classifier"] + parameters["bias"])
    return PoolingOutput(encoded, content, gate, attention, pooled, probability)


def loss_gradient(
    parameters: Parameters,
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Compute the gradient of the cross-entropy loss averaged over bags."""
    encoded, content, gate, attention, pooled, probability = attention_pool(
        parameters, instances, bag_sizes
    )
    d_logit = (probability - labels) / len(labels)
    weighted_d_logit = d_logit.repeat(bag_sizes) * attention
    d_scores = weighted_d_logit * (
        (encoded - pooled.repeat(bag_sizes, axis=0)) @ parameters["classifier"]
    )
    d_gated = np.outer(d_scores, parameters["attention"])
    d_content = d_gated * gate * (1 - content * content)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (1 - encoded * encoded) * (
        np.outer(weighted_d_logit, parameters["classifier"])
        + d_content @ parameters["content"].T
        + d_gate @ parameters["gate"].T
    )
    return {
        "encoder": instances.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_scores @ (content * gate),
        "classifier": d_logit @ pooled,
        "bias": d_logit.sum(keepdims=True),
    }
