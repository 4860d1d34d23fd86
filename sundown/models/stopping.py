"""Early stopping: training ends once the validation loss has not improved for a set number of steps."""

from collections.abc import Iterable, Sequence
from itertools import islice
from typing import NamedTuple

PATIENCE = 10
MOST_STEPS = 100


class Losses(NamedTuple):
    """Mean squared errors, in squared days, after one epoch or boosting iteration."""

    train_mse: float
    validation_mse: float


def best_step(history: Sequence[Losses]) -> int:
    """Return the earliest step (1-based) with the lowest validation loss."""
    return 1 + min(range(len(history)), key=lambda step: history[step].validation_mse)


def run_with_early_stopping(
    steps: Iterable[Losses], patience: int = PATIENCE, max_steps: int = MOST_STEPS
) -> list[Losses]:
    """Run up to ``max_steps`` steps, stopping after ``patience`` in a row without a new lowest validation loss."""
    history = []
    for losses in islice(steps, max_steps):
        history.append(losses)
        if len(history) - best_step(history) >= patience:
            break
    return history


def build_learning_curve(history: Sequence[Losses], step_name: str) -> list[dict]:
    best = best_step(history)
    return [
        {step_name: step, **losses._asdict(), "is_best": step == best}
        for step, losses in enumerate(history, 1)
    ]
