"""Prediction task definitions and the sparse feature format used by tree ensembles and networks.

Each row stores only its own feature names and values, so its size scales with its store's labor variables rather than
the whole chain's. Models look up features by name: missing features are 0, and unknown features are ignored.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Inputs:
    """A model's features: `columns` keyed by feature name and, if `labor` is set, every entry of the `labor` map."""

    columns: Mapping[str, str]
    labor: bool = False

    def sparse(self) -> Column:
        """Return each row's features as a struct of `names` and `values` arrays. Consumers treat null values as 0."""
        names = F.array(*map(F.lit, self.columns)).cast("array<string>")
        values = F.array(*self.columns.values()).cast("array<double>")
        if self.labor:
            labor = F.coalesce("labor", F.create_map())
            names = F.concat(names, F.map_keys(labor))
            values = F.concat(values, F.map_values(labor))
        return F.struct(names.alias("names"), values.alias("values"))

    def named_in(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the distinct feature names present for each key, one row per key and `input`."""
        name_lists_df = df.select(
            *keys, self.sparse()["names"].alias("names")
        ).distinct()
        return name_lists_df.select(*keys, F.explode("names").alias("input")).distinct()

    def require(self, names: Iterable[str]) -> None:
        """Raise `ValueError` if any name is not in `columns`. Only labor variables may be missing from the data."""
        missing = [name for name in names if name not in self.columns]
        if missing:
            raise ValueError(
                f"The data lacks these inputs of the model: {', '.join(missing)}."
            )


@dataclass(frozen=True)
class PredictionTask:
    """Predict `target` from `inputs`. `row_id` names a unique integer column that determines row order."""

    inputs: Inputs
    target: str
    row_id: str

    def narrowed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select only the task's columns and `extra_cols`, since scoring shuffles and materializes every column."""
        labor_cols = ["labor"] if self.inputs.labor else []
        return df.select(
            *dict.fromkeys(
                [
                    *extra_cols,
                    self.row_id,
                    self.target,
                    *self.inputs.columns.values(),
                    *labor_cols,
                ]
            )
        )


@dataclass(frozen=True)
class SparseRows:
    """Each row's `values` and their `positions` among `width` features. Index `width` marks padding or unknown names."""

    positions: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(
        cls, features: pa.Array | pa.ChunkedArray, feature_names: pa.Array
    ) -> "SparseRows":
        """Build from an `Inputs.sparse` column by looking up its names in `feature_names`."""
        names, values = (
            pc.struct_field(features, field) for field in ("names", "values")
        )
        return cls.at(
            pc.index_in(pc.list_flatten(names), feature_names),
            values,
            len(feature_names),
        )

    @classmethod
    def at(
        cls,
        positions: pa.Array | pa.ChunkedArray,
        values: pa.Array | pa.ChunkedArray,
        width: int,
    ) -> "SparseRows":
        """Build from per-row value lists and their flattened positions. A null position marks an unknown feature."""
        lengths = pc.list_value_length(values).to_numpy()
        flat_values = pc.list_flatten(values).fill_null(0).to_numpy()
        return cls(
            pad_runs(positions.fill_null(width).to_numpy(), lengths, width),
            pad_runs(flat_values, lengths, 0),
            width,
        )

    def dense(
        self, row_indices: np.ndarray | slice, fill_value: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the selected rows as a dense matrix with one column per feature."""
        positions = self.positions[row_indices]
        matrix = np.empty((len(positions), self.width + 1), self.values.dtype)
        matrix[:, :-1] = fill_value
        np.put_along_axis(matrix, positions, self.values[row_indices], axis=1)
        return matrix[:, :-1]


def pad_runs(
    flat_values: np.ndarray, lengths: np.ndarray, fill_value: float
) -> np.ndarray:
    """Split a flat array into rows of the given lengths and right-pad them to form a matrix."""
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.full(mask.shape, fill_value, flat_values.dtype)
    matrix[mask] = flat_values
    return matrix


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` column from a single literal, regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
