"""Fitted ensembles stored as DataFrames: scoring, feature importances, and saving and loading by store."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ticketrail.concurrency import run_concurrently
from ticketrail.models.blocks import BLOCK_ROWS, Blocks, matrix_to_list_array
from ticketrail.models.task import Inputs, SparseRows
from ticketrail.models.trees.ensembles import Boosting, Ensemble, Forest
from ticketrail.models.trees.nodes import NODE_SCHEMA, Trees
from ticketrail.models.trees.routes import TreeRoutes
from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.sources.outputs import read_json, read_parquet, write_json
from ticketrail.sources.scope import ALL_STORES, Stores
from ticketrail.sources.scratch import materialize

# Grouping key for a chain-wide model, fitted on all stores together.
CHAIN_KEYS = ["chain"]

_ENSEMBLE_TYPES = {
    ensemble_type.__name__: ensemble_type for ensemble_type in (Boosting, Forest)
}


def with_chain_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the constant `CHAIN_KEYS` column if it is one of `keys`."""
    return rows.withColumns({name: F.lit(0) for name in CHAIN_KEYS if name in keys})


@dataclass(frozen=True)
class TreeModels:
    """One model per key and leaf size. `nodes` holds the trees, and `known` lists each `input` seen in training.

    Trees need no feature scaling, and splits reference features by name. Rows to be scored are read twice, so they
    should be materialized first. The output is materialized and omits the `labor` map column. Rows whose key has no
    model get null predictions.
    """

    nodes: DataFrame
    known: DataFrame
    keys: list[str]
    inputs: Inputs
    ensemble: Ensemble
    leaf_sizes: list[int]

    def predict(self, rows: DataFrame, variations_col: str | None = None) -> DataFrame:
        """Add a `predicted_seconds` column.

        `variations_col` names an array of structs whose fields override the columns of the same name. Each row is then
        returned once per struct, with those fields, but is shuffled only once.
        """
        scored_df = self._score(rows, [self.ensemble.trees], variations_col)
        return scored_df.withColumn("predicted_seconds", F.get("predictions", 0)).drop(
            "predictions"
        )

    def predict_after(self, rows: DataFrame, rounds: Sequence[int]) -> DataFrame:
        """Add `after_<n>` for each n in `rounds`: the prediction of the first n trees. `after_0` is the target mean."""
        if not all(0 <= n_trees <= self.ensemble.trees for n_trees in rounds):
            raise ValueError(f"The models have {self.ensemble.trees} trees.")
        columns = {
            f"after_{n_trees}": F.get("predictions", i)
            for i, n_trees in enumerate(rounds)
        }
        return self._score(rows, rounds).withColumns(columns).drop("predictions")

    def predict_by_leaf_size(self, rows: DataFrame) -> DataFrame:
        """Return `predicted_seconds` for each row and `min_leaf`. Rows without a model are dropped."""
        scored_df = self._score(rows, [self.ensemble.trees])
        exploded_cols = F.inline(
            F.arrays_zip(F.lit(self.leaf_sizes), "predictions")
        ).alias("min_leaf", "predicted_seconds")
        return scored_df.select("*", exploded_cols).drop("predictions")

    def predict_by_setting(self, rows: DataFrame, rounds: Sequence[int]) -> DataFrame:
        """Return `predicted_seconds` for each row, `min_leaf` and `rounds` value. Rows without a model are dropped."""
        param_grid = [
            F.lit(list(values)) for values in zip(*product(self.leaf_sizes, rounds))
        ]
        exploded_cols = F.inline(F.arrays_zip(*param_grid, "predictions")).alias(
            "min_leaf", "rounds", "predicted_seconds"
        )
        return (
            self._score(with_chain_key(rows, self.keys), rounds)
            .select("*", exploded_cols)
            .drop("predictions")
        )

    def importances(
        self, by: Sequence[str] = (), extra_inputs_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each `feature` with its share of the total gain (`importance`) and its 1-based rank (`place`).

        Gains are summed across models, grouped by the keys in `by`. `extra_inputs_df` lists additional features to
        include, in an `input` column.
        """
        features_df = union_by_name(
            [
                self.nodes.filter("input IS NOT NULL"),
                self.known,
                *([] if extra_inputs_df is None else [extra_inputs_df]),
            ]
        )
        gains_df = aggregate_by_key(
            features_df,
            [*by, "input"],
            gain="coalesce(sum(CAST(gain AS DECIMAL(28, 6))), 0)",
        )
        window = Window.partitionBy(*by)
        gain_share = F.try_divide(
            F.col("gain").cast("double"), F.sum("gain").over(window).cast("double")
        )
        importances_df = gains_df.select(
            *by,
            F.col("input").alias("feature"),
            F.coalesce(gain_share, F.lit(0.0)).alias("importance"),
        )
        return importances_df.withColumn(
            "place",
            F.row_number().over(window.orderBy(F.desc("importance"), "feature")),
        )

    def unknown_inputs(self, rows: DataFrame) -> DataFrame:
        """Return each key and `input` in `rows` that the key's model did not see in training and therefore ignores."""
        present_inputs_df = self.inputs.named_in(
            with_chain_key(rows, self.keys), self.keys
        )
        return present_inputs_df.join(self.known, [*self.keys, "input"], "left_anti")

    def stamp(self, report_df: DataFrame) -> DataFrame:
        """Add a `trees` column with the ensemble size to a report on these models."""
        return report_df.withColumn("trees", F.lit(self.ensemble.trees))

    def bound_to(self, inputs: Inputs) -> "TreeModels":
        """Return a copy of the models that reads its features, matched by name, from another input spec."""
        inputs.require(self.inputs.columns)
        return replace(self, inputs=inputs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes and feature lists to a new folder, partitioned by key.

        The metadata is written last and marks the save as complete.
        """

        def write_table(name: str, df: DataFrame) -> None:
            df.hint("rebalance", *self.keys).write.parquet(
                f"{path}/{name}", partitionBy=self.keys
            )

        run_concurrently(
            spark,
            lambda: write_table("nodes", self.nodes),
            lambda: write_table("inputs", self.known),
        )
        metadata = {
            "kind": type(self.ensemble).__name__,
            **asdict(self.ensemble),
            "leaf_sizes": self.leaf_sizes,
            "keys": self.known.select(*self.keys).schema.toNullable().toDDL(),
            "inputs": asdict(self.inputs),
        }
        write_json(spark, f"{path}/description", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, stores: Stores = ALL_STORES
    ) -> "TreeModels":
        """Load models written by `save`. For per-store models, only the partitions of the given stores are read."""
        metadata = read_json(spark, f"{path}/description")
        ensemble_type, leaf_sizes, keys_ddl, inputs = map(
            metadata.pop, ("kind", "leaf_sizes", "keys", "inputs")
        )

        def read_table(name: str, columns_ddl: str) -> DataFrame:
            df = read_parquet(
                spark,
                f"{path}/{name}",
                StructType.fromDDL(f"{keys_ddl}, {columns_ddl}"),
            )
            return df.filter(stores.condition()) if "store_key" in df.columns else df

        tables = read_table("nodes", NODE_SCHEMA), read_table("inputs", "input string")
        return cls(
            *tables,
            StructType.fromDDL(keys_ddl).names,
            Inputs(**inputs),
            _ENSEMBLE_TYPES[ensemble_type](**metadata),
            leaf_sizes,
        )

    def _score(
        self, rows: DataFrame, rounds: Sequence[int], variations_col: str | None = None
    ) -> DataFrame:
        """Add `predictions`, ordered by leaf size and then by rounds. Each key's trees are replicated to its blocks."""
        variation_schema = (
            rows.schema[variations_col].dataType.elementType
            if variations_col
            else StructType()
        )
        overridden_inputs = {
            name: column
            for name, column in self.inputs.columns.items()
            if column in variation_schema.names
        }
        fixed_inputs = {
            name: column
            for name, column in self.inputs.columns.items()
            if name not in overridden_inputs
        }
        passthrough_cols = [
            name
            for name in rows.columns
            if name not in ("labor", variations_col, *variation_schema.names)
        ]
        shape = (len(self.leaf_sizes), self.ensemble.trees + 1)
        depth = self.ensemble.depth

        def score_block(block: pa.Table, nodes: pa.Table) -> pa.Table:
            row_indices = (
                pc.list_parent_indices(block[variations_col]).to_numpy()
                if variations_col
                else np.arange(len(block))
            )
            scored = block.select(passthrough_cols).take(row_indices)
            for name in variation_schema.names:
                scored = scored.append_column(
                    name, pc.struct_field(pc.list_flatten(block[variations_col]), name)
                )
            predictions = pa.nulls(len(scored), pa.list_(pa.float64()))
            if len(nodes):
                overrides = {
                    name: scored[column].to_numpy()
                    for name, column in overridden_inputs.items()
                }
                predictions = matrix_to_list_array(
                    _traverse_trees(
                        nodes,
                        shape,
                        depth,
                        rounds,
                        block["_inputs"],
                        row_indices,
                        overrides,
                    )
                )
            return scored.append_column("predictions", predictions)

        keyed_df = with_chain_key(rows, self.keys).withColumn(
            "_inputs", replace(self.inputs, columns=fixed_inputs).sparse()
        )
        keyed_df = keyed_df.withColumns(
            {key: F.col(key).cast(self.nodes.schema[key].dataType) for key in self.keys}
        )
        sizes_df = aggregate_by_key(
            keyed_df,
            self.keys,
            n_rows=f"1 + sum(size({variations_col}))" if variations_col else "count(*)",
        )
        hashable_cols = ", ".join(
            f"`{name}`" for name, dtype in keyed_df.dtypes if "map<" not in dtype
        )
        blocks = Blocks.sized(
            keyed_df.drop("labor"),
            materialize(sizes_df, "block-counts"),
            self.keys,
            hashable_cols,
            BLOCK_ROWS,
        )
        output_fields = [
            *keyed_df.select(passthrough_cols).schema,
            *variation_schema,
            StructField("predictions", ArrayType(DoubleType())),
        ]
        scored_df = blocks.beside(self.nodes.drop("gain", "n_rows")).applyInArrow(
            score_block, StructType(output_fields)
        )
        return materialize(scored_df, "predictions", compact=True)


def _traverse_trees(
    nodes: pa.Table,
    shape: tuple[int, int],
    depth: int,
    rounds: Sequence[int],
    sparse: pa.ChunkedArray,
    row_indices: np.ndarray,
    overrides: dict[str, np.ndarray],
) -> np.ndarray:
    """Predict the rows at `row_indices`, applying the feature `overrides`. Tree outputs are summed in order."""
    feature_names = sorted(
        {"", *overrides, *nodes["input"].drop_null().unique().to_pylist()}
    )
    trees = Trees.of(nodes, pa.array(feature_names))
    rows = SparseRows.of(sparse, pa.array(feature_names))
    roots = trees.roots
    if len(roots) != shape[0] * shape[1]:
        raise ValueError(
            f"A model is incomplete: it has {len(roots) - shape[0]} of {shape[1] - 1} trees."
        )
    predictions = np.empty((len(row_indices), shape[0], len(rounds)))
    routes = TreeRoutes(trees, depth)
    output_indices_by_tree = [[] for _ in range(shape[1])]
    for output_index, n_trees in enumerate(rounds):
        output_indices_by_tree[n_trees].append(output_index)
    chunk_size = routes.rows_at_a_time(len(feature_names))
    for start in range(0, len(row_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        features = rows.dense(row_indices[chunk]).copy()
        for name, column in overrides.items():
            features[:, feature_names.index(name)] = column[chunk]
        sums = np.zeros((shape[0], len(features)))
        for (model, tree), (leaves, route_indices) in zip(
            product(*map(range, shape)), routes.follow(features)
        ):
            total = sums[model]
            total += trees.values.take(leaves).take(route_indices)
            for output_index in output_indices_by_tree[tree]:
                predictions[chunk, model, output_index] = total
    return predictions.reshape(len(row_indices), shape[0] * len(rounds))
