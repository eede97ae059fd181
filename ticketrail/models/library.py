"""A library of per-store linear, long-order and network models, saved as one table with a row and partition per store.

Weights are keyed by term or input name, so a store's models can score orders whose labor variables are reordered,
missing or new. Saving and scoring take a small, fixed number of Spark jobs regardless of the number of stores.
"""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketrail.keys import STORE_KEYS
from ticketrail.models.blocks import Blocks
from ticketrail.models.classifiers import probability
from ticketrail.models.design import DesignSpec
from ticketrail.models.network import Network
from ticketrail.models.task import (
    Inputs,
    SparseRows,
    PredictionTask,
    string_array_literal,
)
from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.outputs import read_parquet
from ticketrail.sources.scope import ALL_STORES, Stores

_NETWORK_TYPE = "struct<names: array<string>, means: array<double>, deviations: array<double>, weights: array<double>>"

# If all or none of a store's training orders were long, it has `only_label` instead of `long_order` weights.
_MODELS_SCHEMA = (
    "store_key bigint, labor_variables array<string>, linear map<string, double>, long_order map<string, double>, "
    f"only_label int, network {_NETWORK_TYPE}"
)


@dataclass(frozen=True)
class ModelLibrary:
    """Per-store `models` that score orders using the terms of `design` and the inputs of `task`."""

    models: DataFrame
    design: DesignSpec
    task: PredictionTask

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        design: DesignSpec,
        task: PredictionTask,
        linear: DataFrame,
        long_order: DataFrame,
        network: Network,
    ) -> "ModelLibrary":
        """Build a library from models fitted to `rows`, keying their weights by name.

        Each store gets a copy of the network restricted to its own inputs.
        """

        @F.arrow_udf(_NETWORK_TYPE)
        def restrict_network(variables: pa.Array) -> pa.Array:
            subnetworks = [
                asdict(network.restricted_to([*task.inputs.columns, *store_vars]))
                for store_vars in variables.to_pylist()
            ]
            fields = ["names", "means", "deviations", "weights"]
            return pa.StructArray.from_arrays(
                [
                    pa.array([subnetwork[name] for subnetwork in subnetworks])
                    for name in fields
                ],
                fields,
            )

        terms = F.concat(string_array_literal(design.terms), "labor_terms")
        fitted = (
            design.own_terms(rows)
            .join(linear.selectExpr(*STORE_KEYS, "weights AS linear"), STORE_KEYS)
            .join(
                long_order.selectExpr(
                    *STORE_KEYS, "weights AS long_order", "only_label"
                ),
                STORE_KEYS,
            )
        )
        models = fitted.select(
            *STORE_KEYS,
            F.col("labor_terms").alias("labor_variables"),
            *[
                F.map_from_arrays(terms, model_col).alias(model_col)
                for model_col in ("linear", "long_order")
            ],
            F.col("only_label").cast("int"),
            restrict_network("labor_terms").alias("network"),
        )
        return cls(models, design, task)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        design: DesignSpec,
        task: PredictionTask,
        stores: Stores = ALL_STORES,
    ) -> "ModelLibrary":
        """Load the saved models for `stores`. Raises `ValueError` if the data lacks a required non-labor input."""
        models = read_parquet(spark, path, StructType.fromDDL(_MODELS_SCHEMA)).filter(
            stores.condition()
        )
        available_inputs = F.concat(
            string_array_literal([*design.terms, *task.inputs.columns]),
            "labor_variables",
        )
        missing_inputs = F.array_except(
            F.concat(F.map_keys("linear"), "network.names"), available_inputs
        ).alias("lacking")
        if (
            invalid_row := models.select(*STORE_KEYS, missing_inputs)
            .filter("size(lacking) > 0")
            .first()
        ):
            names = ", ".join(invalid_row["lacking"])
            raise ValueError(
                f"The data lacks these inputs of the models of store {invalid_row['store_key']}: {names}."
            )
        return cls(models, design, task)

    def unknown_inputs(self, rows: DataFrame) -> DataFrame:
        """Return each labor variable (`input`) that a store's models have not learned, with its nonzero count `n_orders`.

        A variable is unknown if the models do not list it, or if it is listed (`is_saved`) and used but has no weight
        in the linear and long-order models, for example when a station opened after the training period.
        """
        weighted_sql = "filter(labor_variables, name -> linear[name] <> 0 OR coalesce(long_order[name], 0) <> 0)"
        labor_entries = rows.select(
            *STORE_KEYS, F.explode("labor").alias("input", "hours")
        )
        order_counts = aggregate_by_key(
            labor_entries, [*STORE_KEYS, "input"], n_orders="count_if(hours <> 0)"
        )
        joined = order_counts.join(
            self.models.selectExpr(
                *STORE_KEYS, "labor_variables", f"{weighted_sql} AS weighted"
            ),
            STORE_KEYS,
        )
        flagged = joined.withColumn(
            "is_saved", F.expr("array_contains(labor_variables, input)")
        )
        unknown = flagged.filter(
            "NOT is_saved OR (n_orders > 0 AND NOT array_contains(weighted, input))"
        )
        return unknown.select(*STORE_KEYS, "input", "is_saved", "n_orders")

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `linear_seconds`, `long_probability` and `network_seconds`, keeping only rows of stores that have models.

        Labor variables unknown to a model are ignored, and those missing from a row default to 0 before any scaling.
        `rows` is read twice, so it should be materialized. The `labor` map column is dropped from the output.
        """
        passthrough_cols = rows.drop("labor").columns
        inputs = self.task.inputs
        weight_cols = [
            self._in_order(model_col).alias(f"{model_col}_weights")
            for model_col in ("linear", "long_order")
        ]
        joined = rows.join(
            self.models.select(
                *STORE_KEYS, "labor_variables", "only_label", *weight_cols
            ),
            STORE_KEYS,
        )
        aligned = joined.withColumn(
            "hours",
            F.expr("transform(labor_variables, name -> coalesce(labor[name], 0D))"),
        )
        scored = aligned.select(
            *passthrough_cols,
            F.expr(self.design.weighted_sum("linear_weights", "hours")).alias(
                "linear_seconds"
            ),
            probability(self.design.weighted_sum("long_order_weights", "hours")).alias(
                "long_probability"
            ),
            inputs.sparse().alias("inputs"),
        )

        def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
            seconds = (
                _predict_network_seconds(block, model, inputs)
                if len(block)
                else pa.array([], pa.float64())
            )
            return block.drop_columns(["inputs", "block"]).append_column(
                "network_seconds", seconds
            )

        blocks = Blocks.of(scored, STORE_KEYS, self.task.row_id)
        schema = (
            scored.drop("inputs")
            .withColumn("network_seconds", F.lit(0.0))
            .schema.toNullable()
        )
        return blocks.beside(self.models.select(*STORE_KEYS, "network")).applyInArrow(
            score_block, schema
        )

    def _in_order(self, model_col: str) -> Column:
        terms = F.concat(string_array_literal(self.design.terms), "labor_variables")
        return F.transform(
            terms, lambda term: F.coalesce(F.col(model_col)[term], F.lit(0.0))
        )


def _predict_network_seconds(
    block: pa.Table, model: pa.Table, inputs: Inputs
) -> pa.Array:
    network = Network(inputs, **model["network"][0].as_py())
    return pa.array(
        network.seconds(
            SparseRows.of(block["inputs"], pa.array(network.names, pa.string()))
        )
    )
