"""Filters shared by the sales reports."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cartway.functions.dates import month_start
from cartway.functions.predicates import in_range, is_member, all_not_null
from cartway.operators.filters import cross_filter, flag_selected


@dataclass(frozen=True)
class ReportScope:
    """A report's filters on invoice lines and outlets. ``None`` disables a filter.

    Ranges are inclusive, and a list of allowed values matches null only if it contains ``None``.
    A list may also be given as a single-column DataFrame.
    """

    days: tuple[date, date] | None = None
    categories: Collection[str | None] | DataFrame | None = None
    dc_range: tuple[str, str] | None = None
    provinces: Collection[str | None] | DataFrame | None = None
    local_province_range: tuple[str, str] | None = None
    known_province_only: bool = False

    def covers_line(self) -> Column:
        """Return the invoice line predicate for the date and category filters."""
        return in_range("invoice_date", self.days) & is_member(
            "category", self.categories
        )

    def covers_outlet(self) -> Column:
        """Return the outlet predicate for the distribution centre and province filters."""
        return (
            in_range("dc_code", self.dc_range)
            & is_member("province", self.provinces)
            & in_range("province_local", self.local_province_range)
            & (all_not_null("province") if self.known_province_only else lit(True))
        )

    def lines(self, lines: DataFrame) -> DataFrame:
        """Filter lines by date and category, regardless of customer, and add ``month_start``."""
        return lines.filter(self.covers_line()).select("*", month_start())

    def outlets(self, outlets: DataFrame) -> DataFrame:
        """Return the in-scope outlets."""
        return outlets.filter(self.covers_outlet())

    def sales(self, lines: DataFrame, outlets: DataFrame) -> DataFrame:
        """Return the in-scope lines whose customer has an in-scope outlet, without duplicating lines."""
        return cross_filter(
            self.lines(lines), self._customers(outlets), ["customer_code"]
        )

    def marked(self, lines: DataFrame, outlets: DataFrame) -> DataFrame:
        """Return all lines, with ``in_scope`` true for those that :meth:`sales` keeps."""
        flagged_lines = flag_selected(
            lines, self._customers(outlets), ["customer_code"], "in_scope"
        )
        return flagged_lines.withColumn(
            "in_scope", col("in_scope") & self.covers_line()
        )

    def _customers(self, outlets: DataFrame) -> DataFrame:
        return (
            self.outlets(outlets)
            .filter(all_not_null("customer_code"))
            .select("customer_code")
            .distinct()
        )


# The saved filter settings that the dashboards use by default.
SAVED_SCOPE = ReportScope(
    days=(date(2022, 2, 1), date(2022, 7, 31)),
    dc_range=("ACH", "YSR"),
    known_province_only=True,
)
