"""Limited-memory BFGS (L-BFGS), for fitting small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Find a local minimum of ``objective``, which returns a non-negative loss and its gradient.

    There is no iteration limit. The search stops once the relative loss decrease over ten
    iterations is below ``tolerance``, which must happen because the loss is bounded below.
    """
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=_HISTORY_SIZE)
    while recent_losses[0] - loss > tolerance * max(loss, 1.0) and gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        else:
            history.clear()
        recent_losses.append(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
