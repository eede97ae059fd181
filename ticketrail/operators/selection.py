"""Selection by rank in large groups without a full sort, used for exact sampling, fold assignment and quantiles.

Rows are counted in order-preserving buckets. Cumulative counts identify the bucket containing each target rank, and
only those buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key, unpivot_measures
from ticketrail.sources.scratch import materialize

# Number of leading hash bits used to bucket rows for random sampling.
_DRAW_BITS = 12

# Continuous values use log-scale buckets, each about 0.1% of the value's magnitude wide.
_VALUE_STEPS = 1000


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket: Column,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return each key's `size` and the value at each named zero-based rank, or null for an out-of-range rank.

    Ranks are SQL expressions over `size`. `bucket` must be non-null and monotonically non-decreasing in `value`.
    The input is scanned twice.
    """
    bucketed = rows.select(*keys, value.alias("_value"), bucket.alias("_bucket"))
    window = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_counts = aggregate_by_key(
        bucketed, [*keys, "_bucket"], _rows="count(*)"
    ).withColumns(
        {
            "_through": F.sum("_rows").over(window),
            "size": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    contains_rank = " OR ".join(
        f"({rank}) BETWEEN _through - _rows AND _through - 1" for rank in ranks.values()
    )
    target_buckets = materialize(bucket_counts.filter(contains_rank), "rank-buckets")

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy("_value")
    )
    ranked = bucketed.join(target_buckets, [*keys, "_bucket"]).withColumn(
        "_rank", F.expr("_through - _rows - 1") + rank_in_bucket
    )
    value_exprs = {
        name: f"max(if(_rank = ({rank}), _value, NULL))" for name, rank in ranks.items()
    }
    return aggregate_by_key(ranked, keys, size="max(size)", **value_exprs)


def flag_exact_sample(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    sample_size: str,
    seed: int,
    among: str = "true",
) -> DataFrame:
    """Add a `drawn` flag for a uniform random sample of exactly `sample_size` rows per key from those matching `among`.

    `sample_size` is a SQL expression over `size`, the number of eligible rows. The sample depends only on the seed and
    the unique `row_id`, so it is deterministic regardless of row order, partitioning or task retries.
    """
    row_hash = F.xxhash64(F.lit(seed), row_id)
    sort_key = F.struct(row_hash.alias("ticket"), row_id)
    bucket = F.shiftright(row_hash, 64 - _DRAW_BITS)
    cutoffs = values_at_ranks(
        rows.filter(among),
        keys,
        sort_key,
        bucket,
        {"_last_drawn": f"least({sample_size}, size) - 1"},
    )
    cutoffs = materialize(cutoffs.drop("size"), "draw-cuts")
    with_cutoff = (
        rows.join(cutoffs, list(keys), "left")
        if keys
        else rows.withColumn("_last_drawn", cutoffs.scalar())
    )
    is_sampled = F.expr(among) & (sort_key <= F.col("_last_drawn"))
    return with_cutoff.withColumn("drawn", is_sampled.eqNullSafe(True)).drop(
        "_last_drawn"
    )


def sample_exactly(
    rows: DataFrame, row_id: str, sample_size: int, seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of exactly `sample_size` rows, or all rows if there are fewer."""
    if rows.count() <= sample_size:
        return rows
    return (
        flag_exact_sample(rows, [], row_id, str(sample_size), seed)
        .filter("drawn")
        .drop("drawn")
    )


def assign_consecutive_folds(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    bucket: Column,
    num_folds: int,
    among: str = "true",
) -> DataFrame:
    """Add `fold` by splitting each key's rows matching `among` into contiguous, equal-sized folds.

    Rows are ordered by `sort_key`, which must be unique. Non-matching rows get null. If the rows do not divide evenly,
    the first folds each get one extra row.
    """
    start_ranks = {
        f"_start{n}": f"{n} * (size div {num_folds}) + least({n}, size % {num_folds})"
        for n in range(1, num_folds)
    }
    boundaries = materialize(
        values_at_ranks(rows.filter(among), keys, sort_key, bucket, start_ranks).drop(
            "size"
        ),
        "fold-cuts",
    )
    fold = sum(
        (F.when(sort_key >= F.col(start), 1).otherwise(0) for start in start_ranks),
        F.lit(0),
    )
    return (
        rows.join(boundaries, list(keys), "left")
        .withColumn("fold", F.when(F.expr(among), fold))
        .drop(*start_ranks)
    )


def continuous_quantiles(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, str], quantile: float
) -> DataFrame:
    """Compute an exact interpolated quantile of each named SQL expression per key, ignoring nulls.

    Intended for high-cardinality measures such as predictions, where value counts would not reduce a group's size.
    Buckets of values are sorted independently, in parallel.
    """
    group_keys = [*keys, "_measure"]
    unpivoted = unpivot_measures(rows, "_measure", "_value", measures, "DOUBLE").filter(
        "_value IS NOT NULL"
    )
    counts = materialize(
        aggregate_by_key(unpivoted, [*group_keys, "_value"], _rows="count(*)"),
        "value-counts",
    ).withColumn(
        "_bucket",
        F.expr(f"floor(signum(_value) * log1p(abs(_value)) * {_VALUE_STEPS})"),
    )
    window = Window.partitionBy(*group_keys).orderBy("_bucket")
    group_size = F.sum("_held").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target_buckets = (
        aggregate_by_key(counts, [*group_keys, "_bucket"], _held="sum(_rows)")
        .withColumns(
            {
                "_before": F.sum("_held").over(window) - F.col("_held"),
                "_position": quantile * (group_size - 1),
            }
        )
        .filter("ceil(_position) >= _before AND floor(_position) < _before + _held")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_keys, "_bucket").orderBy("_value")
    )
    ranked = counts.join(target_buckets, [*group_keys, "_bucket"]).withColumn(
        "_through", F.col("_before") + running_count
    )
    lower = "min(if(_through > floor(_position), _value, NULL))"
    upper = "min(if(_through > ceil(_position), _value, NULL))"
    quantiles = aggregate_by_key(
        ranked,
        group_keys,
        _quantile=f"{lower} + max(_position - floor(_position)) * ({upper} - {lower})",
    )
    return aggregate_by_key(
        quantiles,
        keys,
        **{name: f"max(if(_measure = '{name}', _quantile, NULL))" for name in measures},
    )
