"""Period-over-period comparison of per-seller metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compare_consecutive_periods(
    metrics: DataFrame, metric_col: str, months: int
) -> DataFrame:
    """Return the metric's previous (``was``) and current (``became``) value per seller and period.

    ``metrics`` has one row per ``seller_id`` and active period, which begins at ``start`` and lasts
    ``months`` months. The value for an inactive period is null, and a seller that becomes inactive
    gets an extra row for the following period. ``is_first`` marks a seller's first active period.
    """
    seller_window = Window.partitionBy("seller_id").orderBy("start")
    prev_start = F.add_months("start", -months)
    next_start = F.add_months("start", months)
    prev_active_start = F.lag("start").over(seller_window)
    lagged_metrics = metrics.select(
        "seller_id",
        "start",
        F.when(
            prev_active_start == prev_start, F.lag(metric_col).over(seller_window)
        ).alias("was"),
        F.col(metric_col).alias("became"),
        prev_active_start.isNull().alias("is_first"),
        F.lead("start").over(seller_window).eqNullSafe(next_start).alias("stays"),
    )
    active_row = F.struct("start", "was", "became", "is_first")
    lapsed_row = F.struct(
        next_start.alias("start"),
        F.col("became").alias("was"),
        F.lit(None).alias("became"),
        F.lit(False).alias("is_first"),
    )
    transitions = F.when(F.col("stays"), F.array(active_row)).otherwise(
        F.array(active_row, lapsed_row)
    )
    return lagged_metrics.select("seller_id", F.inline(transitions))
