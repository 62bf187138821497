"""The Adam optimizer (Kingma and Ba, 2015), used to train the small models in this package."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer that updates its own copy of `weights` on each step, using `rate` as the learning rate."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.rate, self.steps = rate, 0

    def step(self, gradients: Weights) -> None:
        self.steps += 1
        step_size = (
            self.rate
            * (1 - _SQUARE_DECAY**self.steps) ** 0.5
            / (1 - _MEAN_DECAY**self.steps)
        )
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
            )
