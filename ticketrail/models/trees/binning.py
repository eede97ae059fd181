"""Build per-key training sets by discretizing each feature into bins computed from all of the key's rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.concurrency import run_concurrently
from ticketrail.models.blocks import (
    Blocks,
    matrix_to_list_array,
    keyed_schema,
    build_result_table,
)
from ticketrail.models.task import SparseRows, PredictionTask
from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.folders import Folder
from ticketrail.sources.scratch import materialize

MAX_BINS = 64

# Per row: a seeded hash of its ID (`ticket`), its features' bin indices (`cells`), and one residual per leaf size.
BINNED_ROWS_SCHEMA = "ticket long, cells array<int>, residuals array<double>"


@dataclass(frozen=True)
class TrainingSets:
    """Per-key training `rows`, summary statistics (`sizes`, with the mean target as `start`) and `bins`.

    A bin covers the values of an `input` up to its `threshold`. Residuals are rounded to the key's `quantum`, a power
    of two chosen so that all their sums are exact, which makes the trees independent of summation order.
    `columns` lists the features that are not labor variables.
    """

    keys: Sequence[str]
    rows: DataFrame
    sizes: DataFrame
    bins: DataFrame
    columns: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        task: PredictionTask,
        keys: Sequence[str],
        seed: int,
        folder: Folder,
        resumable: bool = True,
    ) -> "TrainingSets":
        """Compute statistics and bins for rows with a non-null target. Materialize `df` first, as it is read repeatedly.

        Only a `resumable` fit has to verify its data later, so only then does `fingerprint` hash all the features.
        """
        features_df = df.filter(F.col(task.target).isNotNull()).select(
            *keys,
            F.xxhash64(F.lit("tree"), F.lit(seed), task.row_id).alias("ticket"),
            F.col(task.target).cast("double").alias("target"),
            task.inputs.sparse().alias("inputs"),
        )
        stats_df = aggregate_by_key(
            features_df,
            keys,
            n_rows="count(*)",
            start="double(sum(CAST(target AS DECIMAL(28, 12)))) / count(*)",
            quantum="pow(2, ceil(log2(1 + count(*) * (max(target) - min(target)))) - 50)",
            fingerprint=f"bit_xor(xxhash64({', '.join(features_df.columns) if resumable else 'ticket'}))",
        )
        entries_df = features_df.selectExpr(
            *keys, "inline(arrays_zip(inputs.names, inputs.values)) AS (input, value)"
        )
        counts_df = aggregate_by_key(
            entries_df.fillna({"value": 0}),
            [*keys, "input", "value"],
            weight="count(*)",
        )
        stats_df, counts_df = run_concurrently(
            df.sparkSession,
            lambda: materialize(stats_df, "training-sets", folder),
            lambda: materialize(counts_df, "value-counts", folder),
        )
        bins_df = materialize(_compute_bins(counts_df, stats_df, keys), "bins", folder)
        return cls(keys, features_df, stats_df, bins_df, list(task.inputs.columns))

    def binned(self, n_leaf_sizes: int, block_rows: int) -> DataFrame:
        """Return the keys and `BINNED_ROWS_SCHEMA` columns, with the initial residuals before the first tree."""
        keys = self.keys

        def bin_block(rows: pa.Table, bins: pa.Table) -> pa.Table:
            residuals = np.repeat(
                rows["target"].to_numpy()[:, None] - bins["start"][0].as_py(),
                n_leaf_sizes,
                axis=1,
            )
            bin_indices = Bins.of(bins).cells(rows["inputs"])
            return build_result_table(
                rows,
                keys,
                ticket=rows["ticket"],
                cells=bin_indices,
                residuals=matrix_to_list_array(residuals),
            )

        blocks = Blocks.sized(self.rows, self.sizes, keys, "ticket", block_rows)
        return blocks.beside(self.bins).applyInArrow(
            bin_block, keyed_schema(self.sizes, keys, BINNED_ROWS_SCHEMA)
        )


def _compute_bins(
    counts: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute bin thresholds as midpoints between adjacent distinct values.

    Features with at most `MAX_BINS` distinct values get one bin per value; others get equal-frequency bins.
    Missing features count as zeros, so sparse and dense rows produce the same bins.
    """
    group_cols = [*keys, "input", "n_rows", "start", "quantum"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    joined_df = counts.join(stats_df, list(keys)).repartition(*keys, "input")
    with_zeros_df = joined_df.selectExpr(
        "*",
        f"n_rows - sum(if(value = 0, 0, weight)) OVER ({partition_clause}) AS zeros",
    )
    entries_df = with_zeros_df.selectExpr(
        *group_cols, "stack(2, value, weight, 0D, zeros) AS (value, weight)"
    ).filter("weight > 0")
    cumulative_df = aggregate_by_key(
        entries_df, [*group_cols, "value"], weight="max(weight)"
    ).selectExpr(
        "*",
        f"count(*) OVER ({partition_clause}) AS n_values",
        f"sum(weight) OVER ({partition_clause} ORDER BY value) AS through",
        f"lead(value, 1, double('inf')) OVER ({partition_clause} ORDER BY value) AS following",
    )
    is_quantile_boundary = (
        f"through * {MAX_BINS} div n_rows > (through - weight) * {MAX_BINS} div n_rows"
    )
    boundaries_df = cumulative_df.filter(
        f"n_values <= {MAX_BINS} OR {is_quantile_boundary}"
    )
    return boundaries_df.selectExpr(
        *keys, "input", "(value + following) / 2 AS threshold", "start", "quantum"
    )


@dataclass(frozen=True)
class Bins:
    """In-memory bins for one key, ordered by feature name and threshold. `inputs` holds indices into `names`."""

    names: pa.Array
    inputs: np.ndarray
    thresholds: np.ndarray
    quantum: float

    @classmethod
    def of(cls, bins: pa.Table) -> "Bins":
        """Build from one key's rows of `TrainingSets.bins`."""
        sorted_bins = bins.sort_by([("input", "ascending"), ("threshold", "ascending")])
        encoded_names = sorted_bins["input"].combine_chunks().dictionary_encode()
        feature_indices = encoded_names.indices.to_numpy().astype(np.intp)
        return cls(
            encoded_names.dictionary,
            feature_indices,
            sorted_bins["threshold"].to_numpy(),
            bins["quantum"][0].as_py(),
        )

    def __len__(self) -> int:
        return len(self.inputs)

    def find(
        self, feature_indices: np.ndarray, values: np.ndarray | float
    ) -> np.ndarray:
        """Return the bin index of each (feature, value) pair.

        Pairs are encoded as complex numbers, which sort by real part first, so one binary search covers all features.
        """
        bounds = self.inputs.astype(complex)
        bounds.imag = self.thresholds
        return np.searchsorted(bounds, feature_indices + 1j * values)

    def cells(self, features: pa.ChunkedArray) -> pa.Array:
        """Return the sorted bin indices of the features present in each row."""
        rows = SparseRows.of(features, self.names)
        bin_indices = np.sort(
            self.find(rows.positions, rows.values).astype(np.int32), axis=1
        )
        is_present = bin_indices < len(self)
        offsets = pc.cast(np.append(0, np.cumsum(is_present.sum(axis=1))), pa.int32())
        return pa.ListArray.from_arrays(offsets, bin_indices[is_present])
