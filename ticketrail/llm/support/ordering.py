"""Row numbering for groups too large for a single task, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.sources.scratch import materialize, workspace

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, a consecutive 0-based row number within each group, ordered by `order_by`.

    Range partitioning spreads each group, including tied rows, over as many partitions as needed. Rows are numbered
    within each partition and then shifted by an offset per partition and group. Both steps read materialized rows, so
    task retries produce the same numbers. `group_col` must not contain nulls.
    """
    sort_keys = ["group", "order", "tie"]
    keyed = df.select(
        F.struct("*").alias("row"),
        F.col(group_col).alias("group"),
        F.struct(*order_by).alias("order"),
        F.monotonically_increasing_id().alias("tie"),
    )
    with workspace(df.sparkSession) as folder:
        sorted_df = (
            materialize(keyed, "unsorted", folder)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        indexed = materialize(
            sorted_df.select(
                "row", "group", F.monotonically_increasing_id().alias("place")
            ),
            "sorted",
        )

    indexed = indexed.withColumn("task", F.shiftright("place", _ROW_BITS))
    partition_stats = indexed.groupBy("group", "task").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group").orderBy("task")
    ) - F.col("size")
    offsets = materialize(
        partition_stats.select(
            "group", "task", (preceding_count - F.col("first")).alias("shift")
        ),
        "shifts",
    )
    numbered_row = F.col("row").withField(output_col, F.col("place") + F.col("shift"))
    return (
        indexed.join(offsets, ["group", "task"])
        .select(numbered_row.alias("row"))
        .select("row.*")
    )
