"""Fit one ensemble per key, in checkpointed stages that can be resumed after an interruption.

Each stage grows the next trees of all models from the stored residuals, then writes those trees and the updated
residuals. The number of Spark jobs depends on the trees, never on the number of stores, folds or leaf sizes. No
training rows are collected to the driver, which only handles one stage of trees for the few largest models.
"""

import hashlib
import logging
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.keys import STORE_KEYS
from ticketrail.models.blocks import BLOCK_ROWS, keyed_schema
from ticketrail.models.task import PredictionTask
from ticketrail.models.trees import compiled
from ticketrail.models.trees.binning import BINNED_ROWS_SCHEMA, MAX_BINS, TrainingSets
from ticketrail.models.trees.ensembles import Ensemble
from ticketrail.models.trees.many_blocks import grow_by_level
from ticketrail.models.trees.models import TreeModels, with_chain_key
from ticketrail.models.trees.nodes import NODE_COLUMNS, NODE_SCHEMA
from ticketrail.models.trees.single_block import grow_in_tasks
from ticketrail.operators.grouping import union_by_name
from ticketrail.sources.folders import Folder, OwnFolder
from ticketrail.sources.scratch import get_application_folder, materialize, workspace

log = logging.getLogger(__name__)

_STAGE_NAME_PATTERN = re.compile(r"trees-(\d+)-(\d+)-\w+")
_COMPLETE = "_COMPLETE"

# Use several tasks per core so that short fits keep the cores busy while long fits finish.
_TASKS_PER_CORE = 8

# Short stages are sized in trees. Long stages are sized in nodes per key, which take 15 MB in the task that grows them.
_SHORT_STAGE_TREES = 250
_LONG_STAGE_NODES = 1 << 18


@dataclass(frozen=True)
class ExecutionConfig:
    """Controls how training is split into stages and blocks. Neither setting affects the fitted trees.

    `stage_trees` overrides the number of trees per stage. A model with more than `block_rows` rows is distributed
    across tasks, at the cost of one Spark aggregation per tree level. A full block with 30 features takes about 400 MB.
    A model of up to two blocks still trains in a single task if enough other models keep the remaining cores busy.
    """

    stage_trees: int | None = None
    block_rows: int = 1_000_000

    def trees_for(self, n_parallel_trees: int, depth: int, is_short: bool) -> int:
        """Return the number of trees per stage. Longer stages are cheaper, as each shuffles and rewrites all rows."""
        long_stage_trees = (
            0
            if is_short
            else _LONG_STAGE_NODES // (n_parallel_trees * 2 ** (depth + 1))
        )
        return self.stage_trees or max(_SHORT_STAGE_TREES, long_stage_trees)

    def rows_for(self, n_parallel_trees: int) -> int:
        """Return the rows per block when growing trees in parallel. Four trees use as much memory as the rows."""
        return math.ceil(self.block_rows / math.ceil(n_parallel_trees / 4))


def fit_trees(
    rows: DataFrame,
    task: PredictionTask,
    ensemble: Ensemble,
    seed: int,
    keys: Sequence[str] = STORE_KEYS,
    leaf_sizes: Sequence[int] = (),
    progress: Folder | None = None,
    pace: ExecutionConfig = ExecutionConfig(),
) -> TreeModels:
    """Fit a separate ensemble per key, and per leaf size if `leaf_sizes` is given. `keys=CHAIN_KEYS` pools all rows.

    With a `progress` checkpoint folder, a fit with the same rows and settings resumes from the last saved stage and
    produces the same trees as an uninterrupted fit. This also allows extending a boosted model with more rounds.
    """
    spark = rows.sparkSession
    min_leaf_sizes = sorted(set(leaf_sizes or [ensemble.min_leaf]))
    if min(ensemble.depth, ensemble.trees, *min_leaf_sizes) < 1:
        raise ValueError(
            "An ensemble needs at least one tree, one level, and one row in a leaf."
        )
    with workspace(spark) as scratch:
        training_sets = TrainingSets.of(
            with_chain_key(rows, keys),
            task,
            list(keys),
            seed,
            scratch,
            resumable=progress is not None,
        )
        block_rows = pace.rows_for(
            len(min_leaf_sizes) * min(ensemble.grown_together, ensemble.trees)
        )
        is_large = f"n_rows > {max(block_rows, _max_rows_per_task(training_sets, pace.rows_for(len(min_leaf_sizes))))}"
        summary_df = training_sets.sizes.selectExpr(
            f"count_if(NOT {is_large})", f"count_if({is_large})", "bit_xor(fingerprint)"
        )
        n_small, n_large, fingerprint = summary_df.first()
        fit_signature = repr(
            (
                fingerprint,
                type(ensemble).__name__,
                ensemble.depth,
                ensemble.weight,
                min_leaf_sizes,
                MAX_BINS,
            )
        )
        checkpoint_root = progress or get_application_folder(spark).unique_child(
            "tree-stages"
        )
        stages = _Stages(
            checkpoint_root
            / f"fit-{hashlib.sha256(fit_signature.encode()).hexdigest()[:16]}",
            training_sets,
        )
        grow_single_block = (
            compiled.grow_in_tasks if compiled.is_available(spark) else grow_in_tasks
        )
        # Short stages lose less work if interrupted, and limit the splits sent to each task of a distributed model.
        stage_trees = pace.trees_for(
            len(min_leaf_sizes), ensemble.depth, is_short=bool(progress or n_large)
        )

        while stages.trees < ensemble.trees:
            trees = range(
                stages.trees + 1, min(stages.trees + stage_trees, ensemble.trees) + 1
            )
            n_tasks = max(
                min(n_small, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism), 2
            )
            with workspace(spark) as folder:
                small_data = _filter_training_sets(
                    stages,
                    training_sets,
                    f"NOT {is_large}" if n_large else None,
                    len(min_leaf_sizes),
                )
                result_dfs = [
                    grow_single_block(
                        *small_data, ensemble, min_leaf_sizes, trees, n_tasks
                    )
                ]
                if n_large:
                    large_data = _filter_training_sets(
                        stages, training_sets, is_large, len(min_leaf_sizes)
                    )
                    result_dfs.append(
                        _grow_multi_block(
                            *large_data,
                            ensemble,
                            min_leaf_sizes,
                            trees,
                            block_rows,
                            folder,
                        )
                    )
                stage_df = union_by_name(result_dfs)
                if not progress and trees[-1] == ensemble.trees:
                    stage_df = stage_df.filter("tree IS NOT NULL").select(
                        *keys, *NODE_COLUMNS
                    )
                stages.save(stage_df, trees)

        models_df = training_sets.sizes.withColumn(
            "min_leaf", F.explode(F.lit(min_leaf_sizes))
        )
        base_nodes_df = models_df.selectExpr(
            *keys, "min_leaf", "0 AS tree", "1 AS node", "n_rows", "start AS value"
        )
        stored_base_nodes_df, known_inputs_df = run_concurrently(
            spark,
            lambda: materialize(base_nodes_df, "tree-starts"),
            lambda: materialize(
                training_sets.bins.filter("threshold = double('inf')").select(
                    *keys, "input"
                ),
                "tree-inputs",
            ),
        )
    nodes_df = union_by_name(
        [stages.nodes.filter(F.col("tree") <= ensemble.trees), stored_base_nodes_df]
    ).select(*keys, *NODE_COLUMNS)
    if progress:
        # Copy the nodes, since the caller may delete the checkpoint folder while the models are still in use.
        nodes_df = materialize(nodes_df, "tree-nodes", compact=True)
    return TreeModels(
        nodes_df, known_inputs_df, list(keys), task.inputs, ensemble, min_leaf_sizes
    )


def predict_across_folds(
    rows: DataFrame,
    task: PredictionTask,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    folds: int,
    seed: int,
    keys: Sequence[str] = STORE_KEYS,
    pace: ExecutionConfig = ExecutionConfig(),
) -> DataFrame:
    """Return one out-of-fold prediction per row and `min_leaf`, from the model fitted without the row's `fold`."""
    models = fit_trees(
        build_fold_training_rows(rows, folds),
        task,
        ensemble,
        seed,
        [*keys, "fold"],
        leaf_sizes,
        pace=pace,
    )
    return models.predict_by_leaf_size(rows).select(
        "min_leaf", "fold", task.target, "predicted_seconds"
    )


def build_fold_training_rows(rows: DataFrame, folds: int) -> DataFrame:
    """Build the training rows for all folds by replicating each row into every `fold` except its own."""
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold").cast("int")
    )
    return rows.withColumn("fold", F.explode(other_folds))


def _max_rows_per_task(training_sets: TrainingSets, block_rows: int) -> int:
    """Return the maximum number of rows a single task should train on while other cores train the other models.

    A distributed model needs a Spark job per tree level and blocks all other models. That costs more than one task with
    twice the average rows per core. Only the Java implementation has the memory for it, as it grows one tree at a time.
    """
    spark = training_sets.sizes.sparkSession
    if not compiled.is_available(spark):
        return 0
    rows_per_core = (
        training_sets.sizes.agg(F.sum("n_rows")).first()[0] or 0
    ) // spark.sparkContext.defaultParallelism
    return 2 * min(rows_per_core, block_rows)


def _grow_multi_block(
    rows: DataFrame,
    training_sets: TrainingSets,
    ensemble: Ensemble,
    leaf_sizes: Sequence[int],
    trees: range,
    block_rows: int,
    folder: Folder,
) -> DataFrame:
    """Grow models that span multiple blocks. Selecting splits in Spark too only pays off for very many models."""
    spark = rows.sparkSession
    if compiled.is_available(spark) and compiled.can_grow_across_blocks(
        training_sets, ensemble, leaf_sizes, len(trees)
    ):
        return compiled.grow_across_blocks(
            rows, training_sets, ensemble, leaf_sizes, trees, block_rows, folder
        )
    return grow_by_level(
        rows, training_sets, ensemble, leaf_sizes, trees, block_rows, folder
    )


def _filter_training_sets(
    stages: "_Stages",
    training_sets: TrainingSets,
    condition: str | None,
    n_leaf_sizes: int,
) -> tuple[DataFrame, TrainingSets]:
    """Return the latest binned rows and training sets, limited to keys whose sizes match `condition` if given."""
    keys = list(training_sets.keys)
    if condition:
        sizes_df = training_sets.sizes.filter(condition)
        training_sets = replace(
            training_sets,
            sizes=sizes_df,
            bins=training_sets.bins.join(sizes_df, keys, "left_semi"),
        )
    if not stages.trees:
        return training_sets.binned(n_leaf_sizes, BLOCK_ROWS), training_sets
    return (
        stages.rows.join(training_sets.sizes, keys, "left_semi")
        if condition
        else stages.rows
    ), training_sets


class _Stages:
    """Stage checkpoints for one fit. Each attempt writes its own folder, which is ignored until marked complete."""

    def __init__(self, folder: Folder, training_sets: TrainingSets) -> None:
        self._folder = folder
        self._sets = training_sets
        self._saved = []
        self.trees = 0
        attempts = filter(None, map(_STAGE_NAME_PATTERN.fullmatch, folder.children()))
        completed_by_first_tree = {
            int(stage[1]): stage
            for stage in attempts
            if (folder / stage[0] / _COMPLETE).exists()
        }
        while stage := completed_by_first_tree.get(self.trees + 1):
            self._saved.append(folder / stage[0])
            self.trees = int(stage[2])
        if self.trees:
            log.info("Resuming after the %d trees saved in %s", self.trees, folder.path)

    @property
    def rows(self) -> DataFrame:
        """The binned rows with their residuals as of the latest stage."""
        return self._read(self._saved[-1:], "rows", BINNED_ROWS_SCHEMA)

    @property
    def nodes(self) -> DataFrame:
        """The tree nodes from all saved stages."""
        return self._read(self._saved, "nodes", NODE_SCHEMA)

    def save(self, stage_df: DataFrame, trees: range) -> None:
        """Write a stage's nodes and any rows, then discard the previous stage's rows if this run wrote them."""
        stage_folder = self._folder.create_child(f"trees-{trees[0]}-{trees[-1]}")
        if "residuals" in stage_df.columns:
            partitioned_df = stage_df.withColumn(
                "part", F.expr("if(tree IS NULL, 'rows', 'nodes')")
            )
            partitioned_df.write.parquet(
                stage_folder.path, mode="append", partitionBy="part", compression="zstd"
            )
        else:
            stage_df.write.parquet(
                (stage_folder / "part=nodes").path, compression="zstd"
            )
        stage_folder.mark(_COMPLETE)
        log.info("Saved trees %d to %d", trees[0], trees[-1])
        if self._saved and isinstance(self._saved[-1], OwnFolder):
            self._saved[-1].own_child("part=rows").discard()
        self._saved.append(stage_folder)
        self.trees = trees[-1]

    def _read(
        self, stages: Sequence[Folder], partition: str, columns: str
    ) -> DataFrame:
        reader = self._folder.spark.read.schema(
            keyed_schema(self._sets.sizes, self._sets.keys, columns)
        )
        partition_folders = [stage / f"part={partition}" for stage in stages]
        return reader.parquet(
            *[folder.path for folder in partition_folders if folder.exists()]
        )
