"""Exact medians and percentiles from value counts.

Durations in whole seconds, head counts and hours have low cardinality regardless of row count. Pre-aggregating to
value counts distributes a large group across all tasks and leaves only its distinct values to sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketrail.operators.grouping import aggregate_by_key, unpivot_measures, named


def count_values(
    rows: DataFrame, keys: Sequence[str], value: Column | str, weight: str = "1"
) -> DataFrame:
    """Return the frequency of each `value` per key, including null, in a `weight` column.

    The `weight` argument is a SQL expression for the number of observations each row represents.
    """
    weighted = rows.select(*keys, *named({"value": value, "weight": weight}))
    return aggregate_by_key(weighted, [*keys, "value"], weight="sum(weight)")


def describe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute `n_rows`, `n_values`, `mean`, `sd`, `min`, `max` and the named quantiles per key.

    All statistics except `n_rows` ignore nulls. `sd` is the population standard deviation. Quantile q is linearly
    interpolated at position q * (n_values - 1).
    """
    value_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_weight = F.expr("if(value IS NULL, 0, weight)")
    cumulative_counts = (
        count_values(rows, keys, value, weight)
        .withColumn("value", F.expr("CAST(value AS DOUBLE)"))
        .withColumns(
            {
                "_through": F.sum(non_null_weight).over(cumulative_window),
                "_size": F.sum(non_null_weight).over(full_window),
                "_total": F.expr("sum(value * weight)").over(full_window),
            }
        )
    )
    return aggregate_by_key(
        cumulative_counts,
        keys,
        n_rows="sum(weight)",
        n_values="max(_size)",
        mean="try_divide(max(_total), max(_size))",
        sd="sqrt(try_divide(sum(weight * pow(value - try_divide(_total, _size), 2)), max(_size)))",
        min="min(value)",
        max="max(value)",
        **{
            name: _interpolated_quantile_sql(quantile)
            for name, quantile in quantiles.items()
        },
    )


def _interpolated_quantile_sql(quantile: float) -> str:
    position = f"{quantile!r}D * (_size - 1)"
    lower = f"min(if(_through > floor({position}), value, NULL))"
    upper = f"min(if(_through > ceil({position}), value, NULL))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def quantile_of_each(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    quantile: float = 0.5,
) -> DataFrame:
    """Compute `n_rows` and an exact quantile (the median by default) of each named SQL expression per key."""
    indexed_measures = {
        str(index): expression for index, expression in enumerate(measures.values())
    }
    unpivoted = unpivot_measures(rows, "_measure", "_value", indexed_measures, "DOUBLE")
    measure_stats = describe_by_key(
        unpivoted, [*keys, "_measure"], "_value", {"_quantile": quantile}
    )
    pivot_exprs = {
        name: f"max(if(_measure = '{index}', _quantile, NULL))"
        for index, name in enumerate(measures)
    }
    return aggregate_by_key(measure_stats, keys, n_rows="max(n_rows)", **pivot_exprs)
