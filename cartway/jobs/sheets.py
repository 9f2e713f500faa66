"""Run a sales sheet by name with user-supplied filters."""

from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartway.operators.catalog import product_catalog
from cartway.operators.filters import get_list_members
from cartway.operators.product_graph import product_graph
from cartway.operators.recommendations import product_recommendations
from cartway.reports import centres, products, regions
from cartway.reports.scope import SAVED_SCOPE, ReportScope
from cartway.sources.folders import publish_table
from cartway.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class Sheet:
    """A report function with its default filters and any extra input tables and settings."""

    report: Callable[..., DataFrame]
    scope: ReportScope = SAVED_SCOPE
    tables: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()


def _recommendation_table(
    lines: DataFrame,
    outlets: DataFrame,
    scope: ReportScope,
    input_code: int | None = None,
    recommendations: DataFrame | None = None,
) -> DataFrame:
    if recommendations is None:
        recommendations = product_recommendations(
            product_graph(lines), product_catalog(lines)
        )
    return products.recommendation_table(
        recommendations, lines, outlets, scope, input_code
    )


SHEETS = {
    "sales_scorecards": Sheet(products.sales_scorecards),
    "monthly_sales": Sheet(products.monthly_sales),
    "category_share": Sheet(products.category_share),
    "monthly_category_sales": Sheet(products.monthly_category_sales),
    "category_period_crosstab": Sheet(products.category_period_crosstab),
    "product_table": Sheet(products.product_table),
    "recommendation_table": Sheet(
        _recommendation_table,
        products.RECOMMENDATION_SCOPE,
        settings=("input_code", "recommendations"),
    ),
    "province_map": Sheet(regions.province_map),
    "region_table": Sheet(regions.region_table),
    "salesman_sales": Sheet(centres.salesman_sales),
    "dc_sales": Sheet(centres.dc_sales, tables=("member_lists",)),
    "dc_rank_by_district": Sheet(centres.dc_rank_by_district, centres.DISTRICT_SCOPE),
    "top_dcs_by_sales": Sheet(centres.top_dcs_by_sales),
    "top_dcs_by_qty": Sheet(centres.top_dcs_by_qty),
}
# Maps each filter that names a saved list in ``member_lists`` to the member filter it populates.
_SAVED_LIST_FILTERS = {"category_list": "categories", "province_list": "provinces"}
FILTERS = (*[field.name for field in fields(ReportScope)], *_SAVED_LIST_FILTERS)


def run_sheet(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str | None = None,
    **filters: Any,
) -> DataFrame:
    """Compute one of the :data:`SHEETS` and, if ``path`` is given, overwrite the Parquet table there.

    ``filters`` override the sheet's defaults. Valid keys are the fields of :class:`ReportScope`, plus
    ``category_list`` and ``province_list``, which name saved member lists. A province filter also controls
    whether listings without a province are included. The recommendation sheet also accepts ``input_code``
    and saved ``recommendations``; if none are passed, it computes them from all lines, ignoring the filters.

    Raises ``ValueError`` for an unknown sheet or filter, before anything is read or written.
    """
    if name not in SHEETS:
        raise ValueError(f"There is no sheet {name!r}; choose from {', '.join(SHEETS)}")
    sheet = SHEETS[name]
    valid_keys = (*FILTERS, *sheet.settings)
    if unknown_keys := sorted(filters.keys() - valid_keys):
        raise ValueError(
            f"{name} has no filter {', '.join(unknown_keys)}; choose from {', '.join(valid_keys)}"
        )

    settings = {
        setting: filters.pop(setting)
        for setting in sheet.settings
        if setting in filters
    }
    for list_filter, member_filter in _SAVED_LIST_FILTERS.items():
        if (list_name := filters.pop(list_filter, None)) is not None:
            if member_filter in filters:
                raise ValueError(
                    f"Give either {list_filter} or {member_filter}, not both"
                )
            filters[member_filter] = get_list_members(
                read_table(spark, data_dir, "member_lists"), list_name, "member"
            )
    if filters.get("provinces") is not None:
        filters.setdefault("known_province_only", False)

    tables = read_tables(spark, data_dir, "invoice_lines", "outlets", *sheet.tables)
    report_df = sheet.report(*tables, scope=replace(sheet.scope, **filters), **settings)
    return report_df if path is None else publish_table(report_df, path)
