"""Iterative outlier removal.

Each pass keeps the values within bounds that depend only on the group's own value counts. The bounds for all passes
are therefore precomputed from those counts, and Spark then determines how many passes apply to each population. The
input is scanned only twice: once to count values and once to label rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.operators.quantiles import count_values
from ticketrail.operators.weighted import SortedGroups
from ticketrail.sources.scratch import materialize


@dataclass(frozen=True)
class TrimRules:
    """Outlier thresholds and stopping criteria.

    Each pass removes values more than `deviations` standard deviations from the mean or outside `quantiles`. For each
    (quantile, deviations) pair in `low_tails`, it also removes values below the quantile if the quantile is more than
    that many standard deviations below the mean. Passes continue, up to `max_passes`, while more than `min_share_left`
    of the population remains. Values within `tolerance` of each other are treated as equal.
    """

    deviations: float = 2.58
    quantiles: tuple[float, float] = (0.005, 0.995)
    low_tails: tuple[tuple[float, float], ...] = ((0.025, 1.96), (0.05, 1.65))
    min_share_left: float = 0.7
    max_passes: int = 11
    tolerance: float = 1e-6


@dataclass(frozen=True)
class TrimResult:
    """The `rows` labeled with `removed_in_pass` (null if retained) and a `passes` summary per population and pass."""

    rows: DataFrame
    passes: DataFrame


def trim_outliers(
    df: DataFrame,
    column: str,
    population_keys: Sequence[str],
    group_keys: Sequence[str],
    tail_min_rows: str = "0",
    rules: TrimRules = TrimRules(),
) -> TrimResult:
    """Label outliers in `column` within each group of each population. The column and all keys must be non-null.

    `tail_min_rows` is a SQL expression over the keys: the minimum remaining group size for the low-tail rules to apply.
    """
    keys = [*population_keys, *group_keys]
    bounds = materialize(
        _compute_trim_bounds(df, column, keys, tail_min_rows, rules), "trim-ranges"
    )
    passes = materialize(
        _summarize_executed_passes(bounds, population_keys, rules), "trim-passes"
    )
    limits = bounds.join(
        aggregate_by_key(passes, population_keys, last_pass="max(pass)"),
        list(population_keys),
        "left",
    )
    when_clauses = " ".join(
        f"WHEN {pass_index} < last_pass AND {column} NOT BETWEEN lows[{pass_index}] AND highs[{pass_index}] THEN {pass_index + 1}"
        for pass_index in range(rules.max_passes)
    )
    labeled = df.join(materialize(limits.drop("removed", "size"), "trim-limits"), keys)
    return TrimResult(
        labeled.selectExpr(*df.columns, f"CASE {when_clauses} END AS removed_in_pass"),
        passes,
    )


def _compute_trim_bounds(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    tail_min_rows: str,
    rules: TrimRules,
) -> DataFrame:
    """Compute each group's `size` and its per-pass bounds (`lows`, `highs`) and `removed` row counts."""
    groups = aggregate_by_key(
        count_values(df, keys, f"CAST({column} AS DOUBLE)"),
        keys,
        size="sum(weight)",
        counts="sort_array(collect_list(struct(value, weight)))",
    ).withColumn("tail_min_rows", F.expr(tail_min_rows))
    schema = groups.select(*keys, "size").schema
    schema.add("lows", ArrayType(DoubleType())).add("highs", ArrayType(DoubleType()))
    schema.add("removed", ArrayType(LongType()))

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            value_counts = batch["counts"].flatten()
            sample = SortedGroups(
                batch["counts"].value_parent_indices().to_numpy(),
                value_counts.field("value").to_numpy(),
                value_counts.field("weight").to_numpy(),
            )
            pass_results = zip(
                *_iter_trim_passes(sample, batch["tail_min_rows"].to_numpy(), rules)
            )
            result_arrays = [
                pa.array(np.column_stack(result).tolist()) for result in pass_results
            ]
            yield pa.record_batch(
                [*batch.select([*keys, "size"]).columns, *result_arrays],
                names=schema.names,
            )

    return groups.mapInArrow(compute_batch_bounds, schema)


def _iter_trim_passes(
    sample: SortedGroups, tail_min_rows: np.ndarray, rules: TrimRules
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the per-group lower bounds, upper bounds and removed row counts for each pass."""
    for _ in range(rules.max_passes):
        mean, stddev = sample.mean(), sample.deviation()
        lower = np.maximum(
            mean - rules.deviations * stddev, sample.quantile(rules.quantiles[0])
        )
        upper = np.minimum(
            mean + rules.deviations * stddev, sample.quantile(rules.quantiles[1])
        )
        for quantile, z_threshold in rules.low_tails:
            cutoff = sample.quantile(quantile)
            has_long_tail = (sample.sizes >= tail_min_rows) & (
                cutoff < mean - z_threshold * stddev - rules.tolerance
            )
            lower = np.where(has_long_tail, np.maximum(lower, cutoff), lower)
        lower = lower - rules.tolerance
        upper = upper + rules.tolerance

        in_bounds = (sample.values >= lower[sample.group]) & (
            sample.values <= upper[sample.group]
        )
        trimmed = SortedGroups(sample.group, sample.values, sample.weights * in_bounds)
        yield lower, upper, (sample.sizes - trimmed.sizes).astype(np.int64)
        sample = trimmed


def _summarize_executed_passes(
    bounds: DataFrame, population_keys: Sequence[str], rules: TrimRules
) -> DataFrame:
    removals = bounds.selectExpr(
        *population_keys, "size", "posexplode(removed) AS (done, rows_removed)"
    )
    pass_totals = aggregate_by_key(
        removals,
        [*population_keys, "done"],
        size="sum(size)",
        rows_removed="sum(rows_removed)",
    )
    cumulative_window = Window.partitionBy(*population_keys).orderBy("done")
    return (
        pass_totals.withColumn(
            "rows_left", F.col("size") - F.sum("rows_removed").over(cumulative_window)
        )
        .filter(F.expr("(rows_left + rows_removed) / size") > rules.min_share_left)
        .selectExpr(
            *population_keys,
            "done + 1 AS pass",
            "rows_removed",
            "rows_left",
            "rows_left / size AS share_left",
        )
    )
