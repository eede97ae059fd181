"""Row numbering within groups, including groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.sources.scratch import materialize


def row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    numbers: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add a 1-based row number column for each entry in `numbers`, partitioned by `keys` and the entry's columns."""
    windows = {
        name: Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        for name, extra_keys in numbers.items()
    }
    return rows.repartition(*keys).withColumns(
        {name: F.row_number().over(window) for name, window in windows.items()}
    )


def row_numbers_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    numbers: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute `row_numbers` for groups of any size, at the cost of materializing the rows once.

    Rows are range-partitioned and numbered within each partition. The few groups that span a partition boundary are
    then offset by their row count in the preceding partitions. Grouping columns must not be null.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranked-slices")
    numbered = row_numbers(materialized, [*keys, "_slice"], order, numbers)
    for name, extra_keys in numbers.items():
        group_keys = [*keys, *extra_keys]
        offset_window = (
            Window.partitionBy(*group_keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        counts = aggregate_by_key(
            materialized, [*group_keys, "_slice"], _rows="count(*)"
        )
        offsets = counts.select(
            *group_keys, "_slice", F.sum("_rows").over(offset_window).alias("_before")
        ).filter("_before > 0")
        numbered = numbered.join(
            materialize(offsets, "rank-offsets"), [*group_keys, "_slice"], "left"
        )
        numbered = numbered.withColumn(
            name, F.expr(f"CAST({name} + coalesce(_before, 0) AS INT)")
        ).drop("_before")
    return numbered.select(*rows.columns, *numbers)
