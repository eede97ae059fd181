"""Missing-value imputation with a custom aggregate over progressively coarser groups.

A custom aggregate may read any column, so it cannot run on value counts like the built-in statistics in `imputation`.
Instead, each step runs one Spark aggregation over the input rows, without rewriting them. All nulls in a *cell* (the
rows that match on every column the steps use) get the same value, so only a cell-level table is passed between steps.
Its counts also identify the groups a step can fill, so only the rows of those groups are aggregated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.operators.imputation import FillStep, apply_fills, cell_columns
from ticketrail.sources.scratch import materialize, workspace

# A function that builds an aggregate from the target column, or a SQL aggregate expression that references it by name.
Aggregate = Callable[[Column], Column] | str


def fill_by_group(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    steps: Sequence[FillStep],
    aggregate: Aggregate,
) -> DataFrame:
    """Fill nulls in `column` step by step, using `aggregate` over each group's rows with a non-null value.

    The aggregate overrides each step's statistic and may read other columns. Rows filled by earlier steps count as
    known and keep their other column values. Thresholds apply to row counts. If the aggregate is null, the group's
    nulls are left for later steps. Rows with a null in a key or in a column used by a step are ignored.

    Adds `fill_step`: 0 for an original value, the step number for an imputed value, or null if still missing.
    """
    return apply_fills(
        df, column, plan_aggregate_fills(df, column, keys, steps, aggregate)
    )


def plan_aggregate_fills(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    steps: Sequence[FillStep],
    aggregate: Aggregate,
) -> DataFrame:
    """Materialize the `fill_by_group` fills for `apply_fills`. Each step scans `df`, so it should be materialized."""
    cell_cols = cell_columns(keys, steps)
    agg_expr = (
        F.expr(aggregate) if isinstance(aggregate, str) else aggregate(F.col(column))
    )
    valid_df = df.dropna(subset=cell_cols)
    known_df = valid_df.filter(F.col(column).isNotNull())
    missing_df = valid_df.filter(F.col(column).isNull())
    fill_defaults = {
        "fill_value": F.lit(None).cast(df.agg(agg_expr).schema[0].dataType),
        "fill_step": F.lit(0),
    }

    with workspace(df.sparkSession) as scratch_dir:
        counts_df = aggregate_by_key(
            valid_df, cell_cols, n_rows="count(*)", n_known=F.count(column)
        )
        cells_df = materialize(
            counts_df.withColumns(fill_defaults), "cells", scratch_dir
        )
        for step_number, step in enumerate(steps, start=1):
            group_cols = list(dict.fromkeys([*keys, *step.among, *step.by]))
            fillable_df = materialize(
                _fillable_groups(cells_df, group_cols, step), "groups", scratch_dir
            )
            if fillable_df.isEmpty():
                continue
            filled_df = missing_df.join(
                cells_df.filter("fill_step > 0").select(*cell_cols, "fill_value"),
                cell_cols,
            )
            donors_df = known_df.unionByName(
                filled_df.drop(column).withColumnRenamed("fill_value", column)
            )
            aggregated_df = aggregate_by_key(
                donors_df.join(fillable_df, group_cols, "left_semi"),
                group_cols,
                measured=agg_expr,
            )
            fill_condition = "n_known < n_rows AND measured IS NOT NULL"
            new_values = {
                "fill_value": "measured",
                "fill_step": step_number,
                "n_known": "n_rows",
            }
            updates = {
                name: F.expr(f"if({fill_condition}, {value}, {name})")
                for name, value in new_values.items()
            }
            updated_df = (
                cells_df.join(aggregated_df, group_cols, "left")
                .withColumns(updates)
                .drop("measured")
            )
            cells_df = materialize(updated_df, "cells", scratch_dir)
        return materialize(
            cells_df.filter("fill_step > 0").select(*cell_cols, *fill_defaults), "fills"
        )


def _fillable_groups(
    cells_df: DataFrame, group_cols: Sequence[str], step: FillStep
) -> DataFrame:
    for name, value in step.among.items():
        cells_df = cells_df.filter(F.col(name) == value)
    counts_df = aggregate_by_key(
        cells_df, group_cols, n_rows="sum(n_rows)", n_known="sum(n_known)"
    )
    meets_thresholds = f"n_known >= {max(step.min_known, 1)} AND n_known / n_rows >= {float(step.min_share)!r}D"
    return counts_df.filter(f"n_known < n_rows AND {meets_thresholds}")
