"""Reports driven by the saved member lists of the dashboards' filter controls."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartway.functions.predicates import in_range
from cartway.operators.filters import (
    cascading_filter_options,
    cross_filter,
    flag_selected,
    get_list_members,
)
from cartway.operators.measures import aggregate_sales_by_dims
from cartway.reports.scope import SAVED_SCOPE, ReportScope

# In these reports, the province member list controls whether outlets with a null province are included.
MEMBER_LIST_SCOPE = replace(SAVED_SCOPE, known_province_only=False)


def _listed(member_lists: DataFrame, column: str) -> DataFrame:
    return get_list_members(member_lists, f"{column}_filter", column)


def member_filtered_sales(
    lines: DataFrame,
    outlets: DataFrame,
    member_lists: DataFrame,
    scope: ReportScope = MEMBER_LIST_SCOPE,
) -> DataFrame:
    """Aggregate sales by province and category, filtered by both saved member lists."""
    filtered_lines = cross_filter(
        scope.lines(lines), _listed(member_lists, "category"), ["category"]
    )
    filtered_outlets = cross_filter(
        scope.outlets(outlets), _listed(member_lists, "province"), ["province"]
    )
    sales = aggregate_sales_by_dims(
        filtered_lines, filtered_outlets, ["province"], ["category"]
    )
    return sales.select("province", "category", "line_count", "sales_amount")


def filter_choices(
    lines: DataFrame,
    outlets: DataFrame,
    member_lists: DataFrame,
    scope: ReportScope = MEMBER_LIST_SCOPE,
) -> DataFrame:
    """Return the category, province and DC filter options that have sales under the other two filters."""
    all_dc_outlets = replace(scope, dc_range=None).outlets(outlets)
    combinations = aggregate_sales_by_dims(
        scope.lines(lines), all_dc_outlets, ["province", "dc_code"], ["category"]
    )
    predicates = {"dc_code": in_range("dc_code", scope.dc_range)}
    for column in ("category", "province"):
        flag_col = f"{column}_listed"
        combinations = flag_selected(
            combinations, _listed(member_lists, column), [column], flag_col
        )
        predicates[column] = col(flag_col)
    return cascading_filter_options(combinations, predicates)
