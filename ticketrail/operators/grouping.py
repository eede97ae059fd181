"""Skew-tolerant helpers for grouping, joining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ticketrail.sources.buckets import NO_BUCKETS, BucketSpec


def named(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column or SQL expression with its key in the mapping."""
    return [
        (
            F.expr(f"{column} AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Group by `keys` and compute the named measures, given as columns or SQL expressions."""
    return rows.groupBy(*keys).agg(*named(measures))


def aggregate_for_join(
    rows: DataFrame, keys: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Aggregate like `aggregate_by_key`, for a result that will be joined to a fact table on the same keys.

    Spark would reuse the aggregation's partitioning for the join, which prevents adaptive query execution (AQE) from
    splitting skewed partitions. Grouping by a redundant hash forces a separate join shuffle that AQE can split.
    """
    hashed_df = rows.withColumn("_spread", F.xxhash64(*keys))
    return aggregate_by_key(hashed_df, [*keys, "_spread"], **measures).drop("_spread")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **measures: Column | str
) -> DataFrame:
    """Return the row with the greatest `order` for each key, plus measures aggregated over all of the key's rows.

    Partial aggregation discards most rows before the shuffle.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    last_df = aggregate_by_key(
        rows, keys, _last=F.max_by(F.struct(*non_key_cols), order), **measures
    )
    return last_df.select(*keys, "_last.*", *measures)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1 in `place`. Spark also applies the limit before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(f"place <= {limit}")


def top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows overall, ranked from 1 in `place`. Only those rows reach the single ranking task."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def group_without_coalescing(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group a small but compute-heavy DataFrame, preventing Spark from coalescing it into a single partition."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *keys).groupBy(*keys)


def join_preserving_buckets(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    buckets: BucketSpec,
    needed_by: str = "true",
) -> DataFrame:
    """Left-join a materialized lookup table while preserving the bucketing of `rows`.

    If the lookup is too large to broadcast, the keys of `rows` may be scanned a second time so that each bucket
    receives the lookup entries for its rows that match the `needed_by` predicate.
    """
    if not buckets or _fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), "left")
    join_keys = list(dict.fromkeys([*keys, *buckets.keys]))
    if len(join_keys) > len(keys):
        lookup_df = (
            rows.filter(needed_by)
            .select(*join_keys)
            .distinct()
            .join(lookup_df, list(keys))
        )
    return rows.join(buckets.deal(lookup_df).hint("shuffle_hash"), join_keys, "left")


def join_for_missing(
    rows: DataFrame,
    column: str,
    lookup_df: DataFrame,
    keys: Sequence[str],
    buckets: BucketSpec = NO_BUCKETS,
) -> DataFrame:
    """Left-join a materialized lookup table, unique per key, that is only needed where `column` is null.

    A lookup within the session's broadcast threshold is joined to all rows. A larger one is joined only to rows with a
    null `column`, to avoid shuffling the rest. If `buckets` is set, all rows stay in their buckets and each bucket
    receives the lookup entries it needs.
    """
    if buckets or _fits_broadcast(lookup_df):
        return join_preserving_buckets(
            rows, lookup_df, keys, buckets, needed_by=f"{column} IS NULL"
        )
    joined_df = rows.filter(f"{column} IS NULL").join(lookup_df, list(keys), "left")
    return union_by_name([rows.filter(f"{column} IS NOT NULL"), joined_df])


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_segments(
    rows: DataFrame, segment_col: str, segments: Mapping[str, Column | str]
) -> DataFrame:
    """Emit each row once per segment whose condition it matches, so overlapping segments need only one scan."""
    labels = [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in segments.items()
    ]
    return rows.withColumn(segment_col, F.explode(F.array(*labels))).filter(
        f"{segment_col} IS NOT NULL"
    )


def unpivot_measures(
    rows: DataFrame,
    name_col: str,
    value_col: str,
    measures: Mapping[str, str],
    data_type: str,
) -> DataFrame:
    """Emit each row once per measure (a SQL expression), with its label in `name_col` and result in `value_col`."""
    structs_sql = ", ".join(
        f"named_struct('{name_col}', '{label}', '{value_col}', CAST({expression} AS {data_type}))"
        for label, expression in measures.items()
    )
    return rows.selectExpr("*", f"inline(array({structs_sql}))")
