"""Missing-value imputation with medians or other statistics over progressively coarser groups.

Each step treats earlier fills as known values, so steps must run sequentially. At row level, every step would re-sort
the whole table. However, all nulls in a *cell* (the rows that match on every column the steps use) get the same value.
The steps therefore run on per-cell value counts, whose size is bounded by cells times distinct values regardless of
row count. Consecutive steps that share the same sub-partitioning of a key run in a single pass, and sub-partitions
without nulls never leave the JVM. Keys known to be small need no sub-partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key, join_for_missing
from ticketrail.operators.weighted import SortedGroups
from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec

_VALUE_STATISTICS: dict[str, Callable[[SortedGroups], np.ndarray]] = {
    "median": lambda groups: groups.quantile(0.5),
    "mean": SortedGroups.mean,
    "min": lambda groups: groups.quantile(0),
    "max": lambda groups: groups.quantile(1),
    "sum": SortedGroups.total,
    "count": lambda groups: groups.sizes,
    "var": SortedGroups.sample_variance,
    "std": lambda groups: np.sqrt(groups.sample_variance()),
}
# Select the value with the lowest or highest row ID. Bitwise NOT (`~`) reverses the ID order without overflow.
_POSITIONAL_STATISTICS = {"first": "min({})", "last": "min(~{})"}

STATISTICS = (*_VALUE_STATISTICS, *_POSITIONAL_STATISTICS)


@dataclass(frozen=True)
class FillStep:
    """An imputation step that fills each `by` group whose non-null values meet `min_known` and `min_share` of its rows.

    `among` restricts the step to rows with the given column values; other rows are neither used nor filled. `statistic`
    is one of `STATISTICS`; sample variance and standard deviation require two non-null values. `within` lists columns
    that are constant in each group, such as the hour of a half-hour slot, used to partition a large key across tasks.
    """

    by: tuple[str, ...]
    min_known: int
    min_share: float
    among: Mapping[str, int] = field(default_factory=dict)
    statistic: str = "median"
    within: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _check_statistic(self.statistic)


def cell_columns(keys: Sequence[str], steps: Sequence[FillStep]) -> list[str]:
    """Return the keys and every column used by a step, deduplicated."""
    return list(
        dict.fromkeys(
            [
                *keys,
                *(
                    name
                    for step in steps
                    for name in (*step.among, *step.by, *step.within)
                ),
            ]
        )
    )


def plan_fills(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    steps: Sequence[FillStep],
    row_id: str | None = None,
    compare: Mapping[str, str] | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Return one row per filled key and cell, with its `fill_value` and 1-based `fill_step`.

    Rows with a null in a key or in a column used by a step are ignored. The `first` and `last` statistics order by the
    integer column `row_id`. `compare` maps output columns to statistics: the steps run on the same counts once per
    statistic, overriding their own, and those columns replace `fill_value`. `tasks` sets the number of partitions per
    pass; 0 lets Spark choose.
    """
    outputs = compare or {"fill_value": None}
    used_statistics = {
        _check_statistic(statistic or step.statistic)
        for step in steps
        for statistic in outputs.values()
    }
    order_exprs = {
        name: template.format(row_id)
        for name, template in _POSITIONAL_STATISTICS.items()
        if name in used_statistics
    }
    if order_exprs and row_id is None:
        raise ValueError("Filling with the first or the last value needs a row id.")

    cell_cols = cell_columns(keys, steps)
    values_df = df.dropna(subset=cell_cols).withColumn(
        "value", F.col(column).cast("double")
    )
    counts = aggregate_by_key(
        values_df, [*cell_cols, "value"], weight="count(*)", **order_exprs
    )
    counts = counts.withColumns(
        {"fill_step": F.lit(0), **dict.fromkeys(outputs, F.col("value"))}
    ).drop("value")

    passes = [
        dict(group)
        for _, group in groupby(
            enumerate(steps, start=1), lambda numbered_step: numbered_step[1].within
        )
    ]
    for pass_steps in passes:
        counts = _run_fill_pass(
            counts, keys, pass_steps, outputs, tasks, is_last=pass_steps is passes[-1]
        )
    return counts.where("fill_step > 0").select(*cell_cols, *outputs, "fill_step")


def plan_fills_single_shuffle(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    steps: Sequence[FillStep],
    tasks: int = 0,
) -> DataFrame:
    """Run `plan_fills` with one shuffle for the value counts and all steps. Each key's rows must fit in one task."""
    unpartitioned_steps = [replace(step, within=()) for step in steps]
    return plan_fills(
        _repartition_by_keys(df, keys, tasks),
        column,
        keys,
        unpartitioned_steps,
        tasks=tasks,
    )


def apply_fills(
    df: DataFrame, column: str, fills_df: DataFrame, buckets: BucketSpec = NO_BUCKETS
) -> DataFrame:
    """Fill `column` from the output of `plan_fills`. `fill_step` is 0 for original values and null if still missing."""
    cell_cols = [
        name for name in fills_df.columns if name not in ("fill_value", "fill_step")
    ]
    fill_exprs = {
        column: F.coalesce(column, "fill_value"),
        "fill_step": F.expr(f"if({column} IS NULL, fill_step, 0)"),
    }
    return (
        join_for_missing(df, column, fills_df, cell_cols, buckets)
        .withColumns(fill_exprs)
        .drop("fill_value")
    )


def _repartition_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def _check_statistic(statistic: str) -> str:
    if statistic not in STATISTICS:
        raise ValueError(
            f"Cannot fill with {statistic!r}. Choose from {', '.join(STATISTICS)}."
        )
    return statistic


def _run_fill_pass(
    counts: DataFrame,
    keys: Sequence[str],
    steps: dict[int, FillStep],
    outputs: Mapping[str, str | None],
    tasks: int,
    is_last: bool,
) -> DataFrame:
    """Apply one pass of numbered steps to the value counts. The last pass may drop rows that are no longer needed."""
    first_step = next(iter(steps.values()))
    partition_cols = [*keys, *first_step.within]

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches, partition_cols):
            columns = {
                name: table[name].to_numpy()
                for name in table.column_names
                if name not in keys
            }
            for name, values in _run_fill_steps(
                _assign_key_ids(table, partition_cols), columns, steps, outputs
            ).items():
                table = table.set_column(
                    table.column_names.index(name),
                    name,
                    pa.array(values, from_pandas=True),
                )
            yield from (
                table.filter(table["fill_step"].to_numpy() > 0) if is_last else table
            ).to_batches()

    shared_filters = set.intersection(
        *(set(step.among.items()) for step in steps.values())
    )
    predicate = " AND ".join(
        ["true", *(f"{name} = {value}" for name, value in sorted(shared_filters))]
    )
    was_missing = F.col(next(iter(outputs))).isNull() | (F.col("fill_step") > 0)
    sorted_df = _repartition_by_keys(
        counts.where(predicate), partition_cols, tasks
    ).sortWithinPartitions(*partition_cols)
    if is_last and first_step.within:
        sorted_df = sorted_df.withColumn(
            "has_gap", F.bool_or(was_missing).over(Window.partitionBy(*partition_cols))
        )
        sorted_df = sorted_df.where("has_gap").drop("has_gap")
    return sorted_df.mapInArrow(fill_partition, counts.schema.toNullable()).union(
        counts.where(f"NOT ({predicate})")
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup key-sorted batches into tables that never split a key. Small keys share a table for bulk processing."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        key_ids = _assign_key_ids(batch, keys)
        last_key_offset = int(np.searchsorted(key_ids, key_ids[-1]))
        if last_key_offset > 0:
            yield pa.Table.from_batches([*pending, batch[:last_key_offset]])
            pending = []
        pending.append(batch[last_key_offset:])
    if pending:
        yield pa.Table.from_batches(pending)


def _assign_key_ids(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    is_new_key = np.zeros(len(table), dtype=bool)
    for name in keys:
        values = table[name].to_numpy(zero_copy_only=False)
        is_new_key[1:] |= values[1:] != values[:-1]
    return np.cumsum(is_new_key)


def _run_fill_steps(
    key_ids: np.ndarray,
    counts: Mapping[str, np.ndarray],
    steps: dict[int, FillStep],
    outputs: Mapping[str, str | None],
) -> dict[str, np.ndarray]:
    """Apply the steps and return the output columns and `fill_step`. Missing values are NaN in every output column."""
    filled = {name: counts[name].copy() for name in (*outputs, "fill_step")}
    weights = counts["weight"]
    missing = np.isnan(counts[next(iter(outputs))])
    group_cols = {name for step in steps.values() for name in step.by}
    codes = {
        name: np.unique(counts[name], return_inverse=True)[1] for name in group_cols
    }
    for step_number, step in steps.items():
        in_scope = np.ones(len(key_ids), dtype=bool)
        for name, value in step.among.items():
            in_scope &= counts[name] == value
        group_ids = key_ids
        for name in step.by:
            group_ids = group_ids * (codes[name].max() + 1) + codes[name]

        statistics = {
            name: statistic or step.statistic for name, statistic in outputs.items()
        }
        min_known = max(
            step.min_known, 2 if {"var", "std"} & set(statistics.values()) else 1
        )
        n_known = np.bincount(group_ids, weights * (in_scope & ~missing))
        n_rows = np.bincount(group_ids, weights * in_scope)
        meets_thresholds = (n_known >= min_known) & (
            n_known / np.maximum(n_rows, 1) >= step.min_share
        )
        fillable = in_scope & (meets_thresholds & (n_known < n_rows))[group_ids]
        if not fillable.any():
            continue

        donors = fillable & ~missing
        recipients = fillable & missing
        group_indices = np.searchsorted(
            np.unique(group_ids[donors]), group_ids[recipients]
        )
        for name, statistic in statistics.items():
            weights_or_order = (
                counts[statistic] if statistic in _POSITIONAL_STATISTICS else weights
            )
            filled[name][recipients] = _compute_group_statistic(
                statistic,
                group_ids[donors],
                filled[name][donors],
                weights_or_order[donors],
            )[group_indices]
        filled["fill_step"][recipients], missing[recipients] = step_number, False
    return filled


def _compute_group_statistic(
    statistic: str,
    group_ids: np.ndarray,
    values: np.ndarray,
    weights_or_order: np.ndarray,
) -> np.ndarray:
    """Compute the statistic per group, in ID order. `weights_or_order` holds value counts or positional sort keys."""
    if statistic in _VALUE_STATISTICS:
        return _VALUE_STATISTICS[statistic](
            SortedGroups.from_labels(group_ids, values, weights_or_order)[1]
        )
    order = np.lexsort((weights_or_order, group_ids))
    return values[order[np.flatnonzero(np.diff(group_ids[order], prepend=-1))]]
