"""Tree ensemble types. Each tree is fitted to residuals and adds `weight` times its leaf mean to the prediction."""

import logging
import math
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np

log = logging.getLogger(__name__)

# A random forest tree samples the rows whose unsigned 64-bit random value is below this limit.
SAMPLE_LIMIT = int((1 - 1 / math.e) * 2.0**64)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss. Each tree fits the previous trees' residuals on all rows."""

    depth: int
    min_leaf: int
    trees: int = 2000
    learning_rate: float = 0.1

    corrects_residuals: ClassVar[bool] = True
    samples_rows: ClassVar[bool] = False
    grown_together: ClassVar[int] = 1

    @property
    def weight(self) -> float:
        """The weight of each tree in the prediction."""
        return self.learning_rate

    def sample(self, random_keys: np.ndarray, tree: int) -> np.ndarray:
        """Return the indices of all rows, since boosting does not subsample."""
        return np.arange(len(random_keys))


@dataclass(frozen=True)
class Forest:
    """A random forest that considers every feature at every split."""

    depth: int
    min_leaf: int
    trees: int = 1500

    corrects_residuals: ClassVar[bool] = False
    samples_rows: ClassVar[bool] = True
    grown_together: ClassVar[int] = 25

    @property
    def weight(self) -> float:
        """The weight of each tree in the prediction."""
        return 1 / self.trees

    def sample(self, random_keys: np.ndarray, tree: int) -> np.ndarray:
        """Return the indices of a tree's training rows, about as many as the distinct rows in a bootstrap sample.

        Sampling is without replacement, because duplicates would inflate leaf sizes. Each tree multiplies the per-row
        random keys by its own odd number, so whether a row is sampled does not depend on any other row.
        """
        return np.flatnonzero(
            random_keys.view(np.uint64) * sampling_multiplier(tree) < SAMPLE_LIMIT
        )


Ensemble = Boosting | Forest


def sampling_multiplier(tree: int) -> np.ndarray:
    """Return the odd multiplier that maps per-row random keys to this tree's sampling values."""
    return np.random.SeedSequence(tree).generate_state(1, np.uint64) | np.uint64(1)


def limit_trees(ensemble: Ensemble, max_trees: int | None) -> Ensemble:
    """Return the ensemble capped at `max_trees` trees."""
    if max_trees is None or max_trees >= ensemble.trees:
        return ensemble
    log.warning(
        "Growing only %d of %d trees, as max_trees asks", max_trees, ensemble.trees
    )
    return replace(ensemble, trees=max_trees)
