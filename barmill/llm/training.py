"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable, Collection

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def adam(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    learning_rate: float,
    non_negative: Collection[str] = (),
) -> Parameters:
    """Run ``steps`` Adam updates (Kingma and Ba, 2015) with linear learning rate decay to zero."""
    parameters = {name: value.copy() for name, value in parameters.items()}
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(parameters).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
            if name in non_negative:
                np.maximum(parameters[name], 0, out=parameters[name])
    return parameters
