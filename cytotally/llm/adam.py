"""The Adam optimizer (Kingma and Ba, 2015), used to train this package's small models."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_FLOOR = 1e-8


class Adam:
    """Adam optimizer that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        for param, first_moment, second_moment, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + _FLOOR)
            )
