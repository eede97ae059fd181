"""Response curves: mean or median duration at each load or labor level with a sufficient sample size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key
from ticketrail.operators.quantiles import describe_by_key


def mean_curve(
    rows: DataFrame,
    keys: Sequence[str],
    response: str,
    *,
    count_as: str,
    mean_as: str,
    more_than: Column | int = 0,
) -> DataFrame:
    """Return the count and mean of non-null responses for each key whose count exceeds `more_than`."""
    stats_df = aggregate_by_key(
        rows, keys, **{count_as: f"count({response})", mean_as: f"avg({response})"}
    )
    return stats_df.filter(F.col(count_as) > more_than)


def median_curve(
    rows: DataFrame,
    keys: Sequence[str],
    response: str,
    *,
    count_as: str,
    median_as: str,
    more_than: Column | int = 0,
) -> DataFrame:
    """Return the count and exact median of non-null responses for each key whose count exceeds `more_than`."""
    stats_df = describe_by_key(rows, keys, response, {median_as: 0.5}).filter(
        F.col("n_values") > more_than
    )
    return stats_df.selectExpr(*keys, f"n_values AS {count_as}", median_as)
