"""Date truncation and date part expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, month, quarter, to_date, trunc, year

GRAINS = ("year", "quarter", "month", "day")


def truncate_date(date_col: Column | str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its year, quarter, month or day."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return to_date(date_col) if grain == "day" else trunc(date_col, grain)


def month_start(date_col: Column | str = "invoice_date") -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return truncate_date(date_col, "month").alias("month_start")


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return year, quarter, month and English month name expressions for ``withColumns``."""
    return {
        "year_no": year(date_col),
        "quarter_no": quarter(date_col),
        "month_no": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
    }
