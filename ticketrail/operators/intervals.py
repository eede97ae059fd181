"""Sweep-line counting of the intervals open at given times, without a range join.

Each interval emits a positive delta at its start and a negative one at its end, so the running sum is the open weight.
`count_open_intervals` works on exact timestamps, and `with_running_totals` on a coarse grid of ticks.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key, union_by_name
from ticketrail.sources.scratch import materialize

# Keys with more rows than this are treated as skewed: too large for a single task.
SKEW_THRESHOLD_ROWS = 50_000

# Maximum time slices per shuffle partition for skewed keys; enough for hash partitioning to balance the load.
_SLICES_PER_PARTITION = 8

# Tie-breaker for events with the same timestamp. A probe includes deltas that sort before it, but not those after.
_PROBE_SORT_ORDER = 1


@dataclass(frozen=True)
class IntervalCount:
    """The sum of `weight`, a SQL expression, over open intervals that also match the probe on the `same` columns."""

    weight: str = "1"
    same: tuple[str, ...] = ()


def crowded_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys with their row counts in `size`, or None if no key is skewed."""
    skewed_df = aggregate_by_key(df, keys, size="count(*)").filter(
        f"size > {SKEW_THRESHOLD_ROWS}"
    )
    return None if skewed_df.isEmpty() else materialize(skewed_df, "crowded-keys")


def count_open_intervals(
    probes_df: DataFrame,
    timestamp_col: str,
    intervals_df: DataFrame,
    bounds: tuple[str, str],
    keys: Sequence[str],
    counts: Mapping[str, IntervalCount],
    *,
    include_start: bool,
    crowded: DataFrame | None,
) -> DataFrame:
    """Add the named counts to each probe row, over the intervals with the same key that are open at `timestamp_col`.

    Intervals are [start, end) if `include_start` is set and (start, end) otherwise. Null timestamps and reversed
    intervals match nothing.

    Each key is summed in one task, except for the skewed keys in `crowded` (see `crowded_keys`). Their events are
    range-partitioned into equal-sized time slices and summed independently, each starting from the earlier slices' sum.
    """
    match_cols = list(
        dict.fromkeys(name for count in counts.values() for name in count.same)
    )
    group_cols = [*keys, *match_cols]
    delta_by_weight = {
        weight: f"_change{n}"
        for n, weight in enumerate(dict.fromkeys(c.weight for c in counts.values()))
    }
    delta_by_count = {
        name: delta_by_weight[count.weight] for name, count in counts.items()
    }

    payload = ", ".join(name for name in probes_df.columns if name not in group_cols)
    probe_events_df = probes_df.selectExpr(
        *group_cols,
        f"{timestamp_col} AS _at",
        f"{_PROBE_SORT_ORDER} AS _turn",
        f"struct({payload}) AS _probe",
    )
    deltas_df = intervals_df.selectExpr(
        *group_cols, _boundary_events_sql(*bounds, delta_by_weight, include_start)
    )
    timeline_df = union_by_name([probe_events_df, deltas_df])

    def count_at_probes(
        events_df: DataFrame,
        partition_cols: Sequence[str],
        delta_exprs: Mapping[str, str],
    ) -> DataFrame:
        # Apply the coarsest windows first so that finer ones can reuse their shuffle, if one is needed.
        for same_cols in sorted(
            dict.fromkeys(count.same for count in counts.values()), key=len
        ):
            window = Window.partitionBy(*partition_cols, *same_cols).orderBy(
                "_at", "_turn"
            )
            running_window = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            names = [name for name, count in counts.items() if count.same == same_cols]
            events_df = events_df.withColumns(
                {
                    name: F.expr(f"sum({delta_exprs[name]})").over(running_window)
                    for name in names
                }
            )
        count_exprs = [f"coalesce({name}, 0) AS {name}" for name in counts]
        return events_df.filter(f"_turn = {_PROBE_SORT_ORDER}").selectExpr(
            *group_cols, "_probe.*", *count_exprs
        )

    if crowded is None:
        return count_at_probes(timeline_df, keys, delta_by_count)
    skewed_probes_df, skewed_deltas_df = (
        df.join(crowded, list(keys), "left_semi") for df in (probe_events_df, deltas_df)
    )
    net_deltas_df = aggregate_by_key(
        skewed_deltas_df,
        [*group_cols, "_at", "_turn"],
        **{c: f"sum({c})" for c in delta_by_weight.values()},
    )
    slices_df = _assign_time_slices(
        union_by_name([skewed_probes_df, net_deltas_df]), keys, match_cols, crowded
    )
    skewed_df = union_by_name(
        [slices_df, *_slice_initial_counts(slices_df, keys, counts, delta_by_count)]
    )
    delta_or_initial = {
        name: f"coalesce({delta_col}, {name})"
        for name, delta_col in delta_by_count.items()
    }
    non_skewed_df = timeline_df.join(crowded, list(keys), "left_anti")
    return union_by_name(
        [
            count_at_probes(non_skewed_df, keys, delta_by_count),
            count_at_probes(skewed_df, [*keys, "_slice"], delta_or_initial),
        ]
    )


def _boundary_events_sql(
    start: str, end: str, delta_by_weight: Mapping[str, str], include_start: bool
) -> str:
    """Build SQL that expands an interval into a start event adding its weights and an end event subtracting them."""

    def event_sql(timestamp: str, sort_order: int, sign: int) -> str:
        fields = ", ".join(
            f"'{delta_col}', {sign}L * ({weight})"
            for weight, delta_col in delta_by_weight.items()
        )
        return f"named_struct('_at', {timestamp}, '_turn', {sort_order}, {fields})"

    start_event = event_sql(
        start, _PROBE_SORT_ORDER - 1 if include_start else _PROBE_SORT_ORDER + 1, 1
    )
    return f"inline(if({start} < {end}, array({start_event}, {event_sql(end, _PROBE_SORT_ORDER - 1, -1)}), NULL))"


def _assign_time_slices(
    events_df: DataFrame,
    keys: Sequence[str],
    match_cols: Sequence[str],
    crowded: DataFrame,
) -> DataFrame:
    """Materialize the events with a time-ordered `_slice` ID. Even probes with the same timestamp can span slices."""
    target_slices = crowded.selectExpr(
        f"sum(size) * {_SLICES_PER_PARTITION} div {SKEW_THRESHOLD_ROWS}"
    ).first()[0]
    max_slices = _SLICES_PER_PARTITION * int(
        events_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = events_df.repartitionByRange(
        min(target_slices, max_slices),
        *keys,
        "_at",
        "_turn",
        F.xxhash64(*match_cols, "_probe"),
    )
    return materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "time-slices"
    )


def _slice_initial_counts(
    slices_df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, IntervalCount],
    delta_by_count: Mapping[str, str],
) -> Iterator[DataFrame]:
    """Yield the open counts at the start of each slice. These rows have no timestamp, so they sort first in a slice."""
    for same_cols in dict.fromkeys(count.same for count in counts.values()):
        names = [name for name, count in counts.items() if count.same == same_cols]
        preceding_window = (
            Window.partitionBy(*keys, *same_cols)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals_df = aggregate_by_key(
            slices_df,
            [*keys, *same_cols, "_slice"],
            **{name: f"sum({delta_by_count[name]})" for name in names},
        )
        initial_counts_df = slice_totals_df.withColumns(
            {name: F.sum(name).over(preceding_window) for name in names}
        )
        yield initial_counts_df.filter(" OR ".join(f"{name} <> 0" for name in names))


def intervals_to_deltas(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: Column,
    stop: Column,
    weights: Mapping[str, str],
) -> DataFrame:
    """Expand each interval into two delta rows: its weights at tick `start` and their negation at tick `stop`.

    An interval covers the ticks in [start, stop). Empty intervals and those with a null bound produce no rows.
    Weights are SQL expressions.
    """

    def delta_sql(tick: str, sign: int) -> str:
        fields = ", ".join(
            f"'{name}', {sign}L * ({weight})" for name, weight in weights.items()
        )
        return f"named_struct('tick', {tick}, {fields})"

    inline_sql = f"inline(if(_first < _stop, array({delta_sql('_first', 1)}, {delta_sql('_stop', -1)}), NULL))"
    return intervals_df.withColumns({"_first": start, "_stop": stop}).selectExpr(
        *keys, inline_sql
    )


def sum_deltas(
    deltas_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the deltas into one row per key and tick."""
    return aggregate_by_key(
        deltas_df, [*keys, "tick"], **{name: f"sum({name})" for name in measures}
    )


def with_running_totals(
    probes_df: DataFrame,
    deltas_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add to each probe row the running total of each measure for its key as of its `tick`, defaulting to 0.

    Probes should be unique per key and tick, and deltas pre-aggregated, so that the window processes only a few rows
    per tick regardless of how many intervals the key has.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("tick", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline_df = union_by_name(
        [
            probes_df.withColumn("_is_probe", F.lit(True)),
            deltas_df.select(*keys, "tick", *measures),
        ]
    )
    totals_df = timeline_df.withColumns(
        {
            name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
            for name in measures
        }
    )
    return totals_df.filter("_is_probe").drop("_is_probe")
