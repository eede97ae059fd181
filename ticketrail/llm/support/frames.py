"""DataFrame helpers for lookups, training samples and result columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.sources.scratch import materialize

BROADCAST_ROWS = 500_000


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a table of small, fixed-width rows for joining to the corpus.

    Tables of up to `BROADCAST_ROWS` rows are broadcast to avoid shuffling the texts. Larger ones use a shuffle join.
    """
    lookup_df = materialize(rows, label)
    return F.broadcast(lookup_df) if lookup_df.count() <= BROADCAST_ROWS else lookup_df


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names. The struct is evaluated once."""
    field_names = rows.select(struct).schema[0].dataType.names
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def sample_per_label(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most `size` distinct rows per `label` value, adding their 1-based random rank as `draw`.

    The sample depends on the row contents and the seed, not on row order. Each label is downsampled to about twice
    `size` before the shuffle, so the task that ranks its rows stays small.
    """
    hashed = rows.withColumn("ticket", F.xxhash64(F.lit(seed), *rows.columns))
    fractions = hashed.groupBy("label").agg(
        (2 * size / F.approx_count_distinct("ticket")).alias("share")
    )
    sampled = hashed.join(materialize_lookup_table(fractions, "label-shares"), "label")
    sampled = sampled.filter(
        F.col("ticket") / 2.0**64 + 0.5 <= F.col("share")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("ticket"))
    return sampled.select(*rows.columns, rank.alias("draw")).filter(
        F.col("draw") <= size
    )
