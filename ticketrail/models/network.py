"""A neural network regressor with one hidden ReLU layer, which MLlib lacks, trained by parameter averaging.

In each epoch, every block of rows independently updates the current weights with mini-batch Adam, and Spark averages
the results weighted by block size (McMahan et al., 2017). Only weights leave the executors. Multiple networks can train
in the same pass over the data, which is how a grid of layer sizes and L2 penalties is cross-validated. Rows are
shuffled and cached in sparse form, with feature indices instead of names, and are densified one batch at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.errors import ConvergenceError
from ticketrail.functions.numbers import MIN_STDDEV
from ticketrail.models.blocks import Blocks, matrix_to_list_array, unpack_array
from ticketrail.models.task import Inputs, SparseRows, PredictionTask
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.sources.outputs import read_json, write_json

# Number of values held in memory at once when sparse rows are densified for scoring.
_SCORING_BATCH_VALUES = 1 << 18


@dataclass(frozen=True)
class NetworkConfig:
    """Hyperparameters: the hidden layer size and `alpha`, the L2 penalty relative to a batch's sum of squared errors."""

    hidden_units: int
    alpha: float


@dataclass(frozen=True)
class TrainingSchedule:
    """Training settings. The learning rate decays linearly over the first `passes` epochs.

    Training then continues at the final rate while each epoch explains at least another `tolerance` of the target's
    variance. A network that has not converged after `max_passes` epochs raises `ConvergenceError`.
    """

    passes: int = 10
    block_rows: int = 8_000
    batch_rows: int = 200
    learning_rate: float = 0.01
    tolerance: float = 0.005
    max_passes: int = 200

    def rate(self, epoch: int) -> float:
        """Return the learning rate for a zero-based epoch."""
        return self.learning_rate * (1 - min(epoch, self.passes - 1) / self.passes)


@dataclass(frozen=True)
class Network:
    """A fitted network. `means` and `deviations` standardize the features in `names`, followed by the target."""

    inputs: Inputs
    names: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `predicted_seconds` column."""
        return rows.withColumn("predicted_seconds", _predictions([self])[0])

    def seconds(self, rows: SparseRows) -> np.ndarray:
        """Predict seconds for in-memory rows within a Spark task."""
        means = np.array(self.means)
        stddevs = np.array(self.deviations)
        w_hidden, w_output, b_hidden, b_output = _layers(
            np.array(self.weights), len(self.names)
        )
        outputs = np.empty(len(rows.values))
        batch_size = 1 + _SCORING_BATCH_VALUES // max(w_hidden.shape)
        for start in range(0, len(outputs), batch_size):
            batch = _standardize(
                rows.dense(slice(start, start + batch_size)), means[:-1], stddevs[:-1]
            )
            # Multiply row by row so identical inputs give identical results regardless of their position in the batch.
            outputs[start : start + batch_size] = (
                np.maximum(batch[:, None, :] @ w_hidden + b_hidden, 0) @ w_output
                + b_output
            )[:, 0]
        return outputs * stddevs[-1] + means[-1]

    def restricted_to(self, names: Iterable[str]) -> "Network":
        """Return a network limited to these features. The others are fixed at 0 and folded into the hidden biases."""
        mask = np.isin(np.array(self.names, object), np.array(list(names), object))
        means = np.array(self.means)
        stddevs = np.array(self.deviations)
        w_hidden, w_output, b_hidden, b_output = _layers(
            np.array(self.weights), len(self.names)
        )
        b_hidden = (
            b_hidden
            + _standardize(0, means[:-1], stddevs[:-1])[~mask] @ w_hidden[~mask]
        )
        scaling = [
            values[np.append(mask, True)].tolist() for values in (means, stddevs)
        ]
        weights = np.concatenate(
            [w_hidden[mask].ravel(), w_output, b_hidden, b_output]
        ).tolist()
        return Network(
            self.inputs,
            [name for name, keep in zip(self.names, mask) if keep],
            *scaling,
            weights,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network, including its feature names and scaling statistics, to a new directory."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        """Load a network written by `save`."""
        saved = read_json(spark, path)
        return cls(**{**saved, "inputs": Inputs(**saved["inputs"])})


def fit_network(
    rows: DataFrame,
    task: PredictionTask,
    config: NetworkConfig,
    seed: int,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> Network:
    """Fit a single network on all rows."""
    return _fit_networks(
        rows.withColumn("fold", F.lit(-1)), task, [config], 1, seed, schedule
    )[0][0]


def predict_out_of_fold(
    rows: DataFrame,
    task: PredictionTask,
    configs: Sequence[NetworkConfig],
    n_folds: int,
    seed: int,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Predict each row once per (`hidden_units`, `alpha`) pair, using the network fitted with its `fold` held out."""
    networks = _fit_networks(rows, task, configs, n_folds, seed, schedule)
    predictions_df = union_by_name(
        rows.filter(f"fold = {fold}").select(
            "fold",
            task.target,
            F.posexplode(_predictions(networks[fold])).alias(
                "shape", "predicted_seconds"
            ),
        )
        for fold in range(n_folds)
    )
    return predictions_df.withColumns(
        {
            "hidden_units": F.get(
                F.lit([config.hidden_units for config in configs]), "shape"
            ),
            "alpha": F.get(F.lit([config.alpha for config in configs]), "shape"),
        }
    )


def _fit_networks(
    rows: DataFrame,
    task: PredictionTask,
    configs: Sequence[NetworkConfig],
    n_sets: int,
    seed: int,
    schedule: TrainingSchedule,
) -> list[list[Network]]:
    """Fit one network per config and training set. Set `n` contains all rows outside `fold` n and may be empty.

    Each fold is cached once and reused by every training set that includes it. Early stopping is applied per network,
    so a network's result does not depend on which others are trained alongside it.
    """
    target = F.col(task.target).cast("double").alias("target")
    features_df = rows.select(
        "fold", task.row_id, task.inputs.sparse().alias("inputs"), target
    )
    names, scaling_stats = _compute_scaling_stats(
        features_df, list(task.inputs.columns), n_sets
    )
    indexed_df = features_df.select(
        "fold",
        task.row_id,
        _input_indices(names).alias("positions"),
        "inputs.values",
        "target",
    )

    initial_weights = [
        _initial_weights(len(names), config.hidden_units, seed) for config in configs
    ]
    weight_counts = [len(weights) for weights in initial_weights]
    boundaries = np.cumsum(weight_counts)[:-1]
    global_weights = np.tile(np.concatenate(initial_weights), (n_sets, 1))
    prev_losses, is_training = np.full((n_sets, len(configs)), np.inf), np.ones(
        (n_sets, len(configs)), bool
    )
    # Per training set, a block returns its row count, then each network's loss and all weights, scaled by that count.
    update_shape = (n_sets, 1 + len(configs) + sum(weight_counts))

    with Blocks.of(
        indexed_df, ["fold"], task.row_id, schedule.block_rows
    ).cached() as blocks:
        for epoch in range(schedule.max_passes):

            def train_block(table: pa.Table, epoch: int = epoch) -> np.ndarray:
                fold = table["fold"][0].as_py()
                block_id = table["block"][0].as_py()
                features = SparseRows.at(
                    pc.list_flatten(table["positions"]), table["values"], len(names)
                )
                raw_data = features, table["target"].to_numpy()
                update = np.zeros(update_shape, np.float32)
                for set_idx in set(range(n_sets)) - {fold}:
                    batches = _BatchLoader(
                        *raw_data,
                        *scaling_stats[set_idx],
                        schedule,
                        np.random.default_rng([seed, epoch, block_id]),
                    )
                    local_weights, block_losses = np.split(
                        global_weights[set_idx].copy(), boundaries
                    ), np.zeros(len(configs))
                    active_indices = np.flatnonzero(is_training[set_idx])
                    trainers = [
                        _NetworkTrainer(local_weights[i], len(names), configs[i].alpha)
                        for i in active_indices
                    ]
                    block_losses[active_indices] = _train_epoch(
                        trainers, batches, schedule.rate(epoch)
                    )
                    update[set_idx] = len(table) * np.concatenate(
                        [[1.0], block_losses, *local_weights]
                    )
                return update

            fold_updates = [
                unpack_array(packed)
                for _, packed in sorted(blocks.total(train_block).collect())
            ]
            row_counts, weighted_sums = np.hsplit(
                sum(fold_updates, np.zeros(update_shape)), [1]
            )
            losses, averaged_weights = np.hsplit(
                weighted_sums / np.maximum(row_counts, 1), [len(configs)]
            )
            is_training &= row_counts > 0
            np.copyto(
                global_weights,
                averaged_weights,
                where=np.repeat(is_training, weight_counts, axis=1),
            )
            if epoch + 1 >= schedule.passes:
                is_training &= prev_losses - losses >= schedule.tolerance
            if not is_training.any():
                break
            prev_losses = losses
        else:
            unconverged = [configs[i] for i in np.flatnonzero(is_training.any(axis=0))]
            raise ConvergenceError(
                f"These networks have not settled after {schedule.max_passes} passes: {unconverged}."
            )

    return [
        [
            Network(task.inputs, names, *scaling.tolist(), part.tolist())
            for part in np.split(weights, boundaries)
        ]
        for scaling, weights in zip(scaling_stats, global_weights)
    ]


def _compute_scaling_stats(
    rows: DataFrame, columns: list[str], n_sets: int
) -> tuple[list[str], np.ndarray]:
    """Return all feature names and, per training set, the mean and standard deviation of each feature and the target.

    Missing features count as zeros. Rounding to single precision removes the effect of Spark's summation order.
    """
    entries_expr = "arrays_zip(array_append(inputs.names, NULL), array_append(inputs.values, target))"
    entries_df = rows.selectExpr(
        "fold", f"inline({entries_expr}) AS (name, value)"
    ).fillna({"value": 0})
    moments = {
        moment: F.array(
            *[
                F.expr(f"coalesce({moment}(value) FILTER (WHERE fold <> {n}), 0D)")
                for n in range(n_sets)
            ]
        )
        for moment in ("count", "avg", "var_pop")
    }
    stats_by_name = {
        name: stats
        for name, *stats in aggregate_by_key(entries_df, ["name"], **moments).collect()
    }
    names = columns + sorted(stats_by_name.keys() - {None, *columns})
    counts, means, variances = np.dstack(
        [stats_by_name.get(name, np.zeros((3, n_sets))) for name in (*names, None)]
    )
    densities = counts / np.maximum(counts[:, -1:], 1)
    stddevs = np.sqrt(densities * (variances + (1 - densities) * means**2))
    return names, np.stack([densities * means, stddevs], axis=1).astype(
        np.float32
    ).astype(float)


def _input_indices(names: list[str]) -> Column:
    """Encode the feature names in `inputs` as indices, since names take several times the space of the values."""

    @F.arrow_udf("array<int>")
    def lookup_indices(row_names: pa.Array) -> pa.Array:
        offsets = np.append(
            0, pc.list_value_length(row_names).to_numpy().cumsum()
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pc.index_in(pc.list_flatten(row_names), pa.array(names, pa.string())),
        )

    return lookup_indices("inputs.names")


def _standardize(
    data: np.ndarray | float, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    return (data - means) / np.where(stddevs < MIN_STDDEV, np.inf, stddevs)


def _layers(
    weights: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split a flat parameter vector into views: hidden weights, output weights, hidden biases and output bias."""
    hidden_units = (len(weights) - 1) // (width + 2)
    w_hidden, w_output, b_hidden, b_output = np.split(
        weights, [width * hidden_units, (width + 1) * hidden_units, -1]
    )
    return w_hidden.reshape(width, hidden_units), w_output, b_hidden, b_output


def _initial_weights(width: int, hidden_units: int, seed: int) -> np.ndarray:
    weights = np.zeros((width + 2) * hidden_units + 1, dtype=np.float32)
    w_hidden, w_output, _, _ = _layers(weights, width)
    rng = np.random.default_rng(seed)
    w_hidden[:] = rng.normal(
        scale=np.sqrt(2 / (width + hidden_units)), size=w_hidden.shape
    )
    w_output[:] = rng.normal(scale=1 / hidden_units, size=hidden_units)
    return weights


class _BatchLoader:
    """Shuffled, standardized mini-batches covering every row. Small blocks are repeated to even out the step count."""

    def __init__(
        self,
        rows: SparseRows,
        targets: np.ndarray,
        means: np.ndarray,
        stddevs: np.ndarray,
        schedule: TrainingSchedule,
        rng: np.random.Generator,
    ) -> None:
        values = _standardize(
            rows.values, means[rows.positions], stddevs[rows.positions]
        )
        self.rows = replace(rows, values=values.astype(np.float32))
        self._absent = _standardize(0, means[:-1], stddevs[:-1]).astype(np.float32)
        self._targets = _standardize(targets, means[-1], stddevs[-1]).astype(np.float32)
        repeats = max(schedule.block_rows // len(targets), 1)
        order = np.concatenate([rng.permutation(len(targets)) for _ in range(repeats)])
        self._members = np.array_split(order, max(len(order) // schedule.batch_rows, 1))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.rows.dense(indices, self._absent), self._targets[indices])
            for indices in self._members
        )


class _NetworkTrainer:
    """Updates a network's weights in place with Adam (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, width: int, alpha: float) -> None:
        self._weights, self._alpha = weights, alpha
        self._gradient, self._momentum, self._energy = np.zeros(
            (3, len(weights)), dtype=np.float32
        )
        self._layers, self._d_layers = _layers(weights, width), _layers(
            self._gradient, width
        )

    def learn(
        self, features: np.ndarray, targets: np.ndarray, step: int, learning_rate: float
    ) -> float:
        """Take one Adam step on the batch's sum of squared errors (SSE) plus the L2 penalty, and return the SSE."""
        w_hidden, w_output, b_hidden, b_output = self._layers
        dw_hidden, dw_output, db_hidden, db_output = self._d_layers
        hidden = features @ w_hidden
        hidden += b_hidden
        hidden_grad = (hidden > 0).astype(np.float32)
        hidden *= hidden_grad
        error = hidden @ w_output + b_output - targets
        hidden_grad *= w_output
        hidden_grad *= error[:, None]
        np.add(features.T @ hidden_grad, self._alpha * w_hidden, out=dw_hidden)
        np.add(error @ hidden, self._alpha * w_output, out=dw_output)
        db_hidden[:], db_output[:] = hidden_grad.sum(axis=0), error.sum()
        self._momentum += 0.1 * (self._gradient - self._momentum)
        self._energy += 0.001 * (self._gradient**2 - self._energy)
        self._weights -= (
            learning_rate
            * (self._momentum / (1 - 0.9**step))
            / (np.sqrt(self._energy / (1 - 0.999**step)) + 1e-6)
        )
        return float(error @ error)


def _train_epoch(
    trainers: Sequence[_NetworkTrainer], batches: _BatchLoader, learning_rate: float
) -> np.ndarray:
    """Run one epoch, densifying each batch once for all trainers, and return each network's training MSE."""
    squared_errors = np.zeros(len(trainers))
    n_rows = 0
    for step, (features, targets) in enumerate(batches, start=1):
        squared_errors += [
            trainer.learn(features, targets, step, learning_rate)
            for trainer in trainers
        ]
        n_rows += len(targets)
    return squared_errors / n_rows


def _predictions(networks: Sequence[Network]) -> Column:
    """Return an array column with one prediction per network. All networks must use the same features."""

    @F.arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        rows = SparseRows.of(features, pa.array(networks[0].names, pa.string()))
        return matrix_to_list_array(
            np.column_stack([network.seconds(rows) for network in networks])
        )

    return predict(networks[0].inputs.sparse())
