"""Dynamic pivots with one column per measure and distinct pivot value.

Pivot values are arbitrary strings and are compared exactly, whereas column names allow only some characters and are
case-insensitive in Spark and most other readers. Each name therefore combines the measure, a slug of the value and a
hash of the exact value. It depends on nothing else, so it is stable across tables and runs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.errors import TooManyColumnsError
from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.scratch import materialize

MAX_COLUMNS = 1000

_READABLE_LENGTH = 32
_DIGEST_LENGTH = 10


@dataclass(frozen=True)
class WideTable:
    """The pivoted `rows` and their `columns` metadata, as returned by `find_pivot_columns`."""

    rows: DataFrame
    columns: DataFrame


def column_name(measure: Column, value: Column) -> Column:
    """Build the column name for a measure and pivot value, e.g. `open_items_pizza_salad_` plus ten hex digits."""
    text = value.cast("string")
    slug = F.lower(
        F.regexp_replace(F.substring(text, 1, _READABLE_LENGTH), "[^A-Za-z0-9]+", "_")
    )
    return F.concat_ws(
        "_",
        measure,
        F.coalesce(slug, F.lit("null")),
        F.sha2(text, 256).substr(1, _DIGEST_LENGTH),
    )


def find_pivot_columns(
    df: DataFrame,
    pivot_column: str,
    measures: Sequence[str],
    fixed_columns: Sequence[str],
    table_keys: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Materialize one row per pivot value and `measure`, with its `column_name` and 1-based `position`.

    Each combination of `table_keys` identifies a table with its own pivot columns, placed after `fixed_columns`.
    Null is a valid pivot value. Raises `TooManyColumnsError` instead of dropping columns beyond `max_columns`, and
    `ValueError` on a column name collision.
    """
    distinct_values = materialize(
        df.select(*table_keys, pivot_column).distinct(), "pivot-values"
    )
    widths = aggregate_by_key(
        distinct_values,
        table_keys,
        width=f"{len(fixed_columns)} + {len(measures)} * count(*)",
    )
    if (
        widest := widths.filter(F.col("width") > max_columns)
        .orderBy(F.desc("width"), *table_keys)
        .first()
    ):
        label = "".join(f" of {name} {widest[name]}" for name in table_keys)
        raise TooManyColumnsError(
            f"The table{label} needs {widest['width']} columns, but max_columns is {max_columns}."
        )

    exploded = distinct_values.select(
        "*", F.posexplode(F.lit(list(measures))).alias("position", "measure")
    )
    position = len(fixed_columns) + F.row_number().over(
        Window.partitionBy(*table_keys).orderBy(pivot_column, "position")
    )
    named = exploded.withColumns(
        {
            "column_name": column_name(F.col("measure"), F.col(pivot_column)),
            "position": position,
        }
    )
    metadata = materialize(named, "pivot-columns")
    name_counts = aggregate_by_key(
        metadata.withColumn("folded", F.lower("column_name")),
        [*table_keys, "folded"],
        uses="count(*)",
    )
    if collision := name_counts.filter(
        (F.col("uses") > 1)
        | F.col("folded").isin([name.lower() for name in fixed_columns])
    ).first():
        raise ValueError(f"Two columns would be named {collision['folded']}.")
    return metadata


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    measures: Mapping[str, Column | str],
    empty: float | None = None,
    max_columns: int = MAX_COLUMNS,
) -> WideTable:
    """Pivot the `measures` aggregates on `pivot_column`, returning one row per key with nulls filled by `empty`.

    Rows are aggregated in long format before pivoting. Only the validated column metadata is collected to the driver.
    """
    aggregated = materialize(
        aggregate_by_key(df, [*keys, pivot_column], **measures),
        "pivot-cells",
        compact=True,
    )
    metadata = find_pivot_columns(
        aggregated, pivot_column, list(measures), keys, max_columns=max_columns
    )
    pivot_exprs = []
    for value, measure, name in (
        metadata.orderBy("position")
        .select(pivot_column, "measure", "column_name")
        .collect()
    ):
        cell = F.any_value(
            F.when(F.col(pivot_column).eqNullSafe(value), F.col(measure)),
            ignoreNulls=True,
        )
        pivot_exprs.append(F.coalesce(cell, F.lit(empty)).alias(name))
    return WideTable(
        (
            aggregated.groupBy(*keys).agg(*pivot_exprs)
            if pivot_exprs
            else aggregated.select(*keys)
        ),
        metadata,
    )
