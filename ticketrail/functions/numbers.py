"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation below this threshold is treated as floating-point noise in a constant column.
MIN_STDDEV = 1e-9


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.expr(f"if(isnan({column}), NULL, {column})")


def rounded_quotient(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two integers and round half to even at `decimals` places. Returns null for a zero divisor.

    Scaling before dividing preserves exact ties, which floating-point error could lose if the quotient came first.
    """
    scale = 10**decimals
    return F.rint(F.try_divide(dividend * scale, divisor)).cast("long") / scale


def z_score(value: str, mean: str, stddev: str) -> Column:
    """Return the standardized value, or 0 if the variable is constant."""
    return F.expr(z_score_sql(value, mean, stddev))


def z_score_sql(value: str, mean: str, stddev: str) -> str:
    """Return the SQL expression for `z_score`."""
    return f"if({stddev} < {MIN_STDDEV}, 0D, ({value} - {mean}) / {stddev})"
