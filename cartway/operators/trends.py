"""Linear trends for monthly time series, with x measured in days since 1970-01-01."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, regr_intercept, regr_slope, unix_date


def linear_trend_aggs(
    amount_col: str, date_col: str = "month_start"
) -> dict[str, Column]:
    """Return least-squares ``slope`` and ``intercept`` aggregates; null with fewer than two points."""
    x, y = unix_date(date_col), col(amount_col)
    return {"slope": regr_slope(y, x), "intercept": regr_intercept(y, x)}


def with_trend(
    series: DataFrame, amount_col: str, date_col: str = "month_start"
) -> DataFrame:
    """Add ``slope``, ``intercept`` and the fitted ``trend_amount`` to a series with one row per month."""
    global_window = Window.partitionBy()
    fitted = series.withColumns(
        {
            name: agg.over(global_window)
            for name, agg in linear_trend_aggs(amount_col, date_col).items()
        }
    )
    return fitted.withColumn(
        "trend_amount", col("intercept") + col("slope") * unix_date(date_col)
    )
