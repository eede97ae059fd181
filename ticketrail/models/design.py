"""Design matrix specification for the linear models, with helpers to apply and list per-store weights."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.keys import STORE_KEYS
from ticketrail.models.blocks import columns_to_matrix
from ticketrail.models.task import string_array_literal
from ticketrail.operators.grouping import aggregate_by_key

INTERCEPT = "intercept"


@dataclass(frozen=True)
class DesignSpec:
    """A model's terms: an intercept, the `plain` columns keyed by term name, and interaction terms per time class.

    Each class has the `per_class` columns, their squares and, if `indicator` is set, an indicator term. These are 0
    for rows with a different or null class. Only the source columns are shuffled; terms are expanded inside a task.

    If `labor` is set, the store-specific variables in the `labor` map column are appended as the last terms. Variables
    in `labor` that a store lacks are excluded from its fit, but are still listed with its terms.
    """

    plain: Mapping[str, str]
    per_class: Sequence[str] = ()
    classes: int = 0
    indicator: bool = True
    labor: Sequence[str] | None = None

    @property
    def columns(self) -> list[Column | str]:
        """The source columns needed to build the terms."""
        labor_cols = (
            [] if self.labor is None else [F.map_values("labor").alias("labor")]
        )
        return [
            *self.plain.values(),
            *self.per_class,
            *(["time_class"] if self.classes else []),
            *labor_cols,
        ]

    @property
    def terms(self) -> list[str]:
        """The names of the terms shared by all stores, in weight order."""
        class_terms = [
            f"class{class_id}:{name}"
            for class_id in range(self.classes)
            for name in self._class_terms
        ]
        return [INTERCEPT, *self.plain, *class_terms]

    @property
    def _class_terms(self) -> dict[str, str]:
        terms = {name: name for name in self.per_class}
        terms |= {f"{name}_sq": f"pow({name}, 2)" for name in self.per_class}
        return {**terms, "indicator": "1"} if self.indicator else terms

    def matrix(self, table: pa.Table) -> np.ndarray:
        """Build the design matrix, with one column per term, from the `columns` of a single store's rows."""
        columns = [
            np.ones((table.num_rows, 1)),
            columns_to_matrix(table, list(self.plain.values())),
        ]
        if self.classes:
            values = columns_to_matrix(table, self.per_class)
            class_features = np.hstack(
                [values, values**2, np.ones((table.num_rows, int(self.indicator)))]
            )
            time_class = table["time_class"].fill_null(-1).to_numpy()
            columns += [
                class_features * (time_class == class_id)[:, None]
                for class_id in range(self.classes)
            ]
        if self.labor is not None:
            columns.append(
                table["labor"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(table.num_rows, -1)
            )
        return np.hstack(columns)

    def own_terms(self, rows: DataFrame) -> DataFrame:
        """Return each store's `labor_terms` and the time `classes` that occur in its rows.

        Rows are deduplicated first because collecting sets for over 128 stores makes Spark fall back to sort-based
        aggregation, which sorts all of its input.
        """
        names_sql = (
            "CAST(array() AS ARRAY<STRING>)"
            if self.labor is None
            else "map_keys(labor)"
        )
        observed = rows.selectExpr(
            *STORE_KEYS,
            f"{names_sql} AS labor_terms",
            "time_class" if self.classes else "0 AS time_class",
        )
        return aggregate_by_key(
            observed.distinct(),
            [*STORE_KEYS, "labor_terms"],
            classes="collect_list(time_class)",
        )

    def score(self, rows: DataFrame, models: DataFrame, output_col: str) -> DataFrame:
        """Join each row to its store's model and add the dot product of its terms and `weights` as `output_col`."""
        return rows.join(models, STORE_KEYS).selectExpr(
            "*", f"{self.weighted_sum()} AS {output_col}"
        )

    def weighted_sum(
        self, weights: str = "weights", labor: str = "map_values(labor)"
    ) -> str:
        """Build SQL for the dot product of a row's terms and a weight array. `labor` gives the hours in weight order."""
        sum_sql = _weighted_terms_sql(["1", *self.plain.values()], weights, 0)
        if self.classes:
            offset = f"{1 + len(self.plain)} + time_class * {len(self._class_terms)}"
            sum_sql += f" + coalesce({_weighted_terms_sql(self._class_terms.values(), weights, offset)}, 0)"
        if self.labor is not None:
            sum_sql += f" + {_weighted_array_sql(labor, weights, len(self.terms))}"
        return sum_sql

    def by_term(self, models: DataFrame, rows: DataFrame) -> DataFrame:
        """Explode each store's model into one row per `term` and `weight`, omitting classes absent from its `rows`.

        `position` is the term's index in the model's arrays, or null for a labor variable that the store lacks.
        """
        names = string_array_literal(self.terms)
        term_filter = "true"
        if self.classes or self.labor is not None:
            models = models.join(self.own_terms(rows), STORE_KEYS)
            names = F.concat(
                names,
                F.array_union("labor_terms", string_array_literal(self.labor or ())),
            )
            first = 1 + len(self.plain)
            last = len(self.terms) - 1
            time_class = f"(position - {first}) div {len(self._class_terms)}"
            term_filter = f"position NOT BETWEEN {first} AND {last} OR array_contains(classes, {time_class})"
        exploded = models.select(
            "*", F.posexplode(names).alias("position", "term")
        ).filter(term_filter)
        indexed = exploded.withColumn(
            "position", F.expr("if(position < size(weights), position, NULL)")
        )
        return indexed.withColumn("weight", F.expr("coalesce(weights[position], 0D)"))


def _weighted_terms_sql(terms: Iterable[str], weights: str, offset: int | str) -> str:
    """Build SQL for the dot product of `terms` and the `weights` starting at `offset`."""
    products = [
        f"{term} * get({weights}, int({offset} + {i}))" for i, term in enumerate(terms)
    ]
    return f"({' + '.join(['0D', *products])})"


def _weighted_array_sql(values: str, weights: str, offset: int) -> str:
    """Build SQL for the dot product of an array of `values` and the `weights` starting at `offset`.

    Weights are read by index because a slice would copy all of them for every row.
    """
    products = (
        f"transform({values}, (x, place) -> x * get({weights}, {offset} + place))"
    )
    return f"aggregate({products}, 0D, (total, product) -> total + product)"
