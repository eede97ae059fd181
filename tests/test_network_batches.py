"""Test that networks in a grid search share mini-batches and match networks trained separately."""

from unittest.mock import patch

import numpy as np

from ticketrail.models import network
from ticketrail.models.task import SparseRows

ROWS, WIDTH = 600, 5


def test_each_batch_is_densified_once_for_all_networks() -> None:
    rng = np.random.default_rng(0)
    schedule = network.TrainingSchedule(block_rows=ROWS)
    rows = SparseRows(
        np.tile(np.arange(WIDTH), (ROWS, 1)), rng.normal(size=(ROWS, WIDTH)), WIDTH
    )
    batches = network._BatchLoader(
        rows,
        rows.values.sum(axis=1),
        np.zeros(WIDTH + 1),
        np.ones(WIDTH + 1),
        schedule,
        rng,
    )

    def train_networks(*hidden_sizes: int) -> list[list[float]]:
        all_weights = [
            network._initial_weights(WIDTH, hidden_units, 0)
            for hidden_units in hidden_sizes
        ]
        errors = network._train_epoch(
            [network._NetworkTrainer(weights, WIDTH, 0.5) for weights in all_weights],
            batches,
            0.01,
        )
        return [[error, *weights] for error, weights in zip(errors, all_weights)]

    separate_results = [*train_networks(3), *train_networks(8), *train_networks(20)]
    with patch.object(
        SparseRows, "dense", autospec=True, side_effect=SparseRows.dense
    ) as dense_spy:
        assert train_networks(3, 8, 20) == separate_results
    assert dense_spy.call_count == ROWS // schedule.batch_rows
