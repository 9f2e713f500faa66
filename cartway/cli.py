"""The command line: one subcommand for each job that a scheduler would start."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartway.jobs import dashboards, loads, merges
from cartway.jobs.exploration import explore_extracts
from cartway.jobs.extracts import EXTRACTS, copy_to_csv, export_extracts
from cartway.jobs.nightly import (
    NightlyPaths,
    cluster_territories,
    publish_recommendations,
    publish_routes,
    run_nightly,
    stage_lines,
)
from cartway.jobs.refresh import Delivery, refresh_night
from cartway.jobs.rule_files import (
    publish_basket_rules,
    publish_workbook_rules,
    run_large_basket_job,
)
from cartway.jobs.sheets import FILTERS, SHEETS, run_sheet
from cartway.operators.baskets import invoice_baskets
from cartway.operators.catalog import product_catalog
from cartway.operators.clustering import DEFAULT_CLUSTERS, ClusterSettings
from cartway.operators.product_graph import product_graph
from cartway.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from cartway.operators.visit_routes import order_visits
from cartway.plans.registry import discover_queries
from cartway.reports import routes as route_reports
from cartway.reports.scope import SAVED_SCOPE
from cartway.session import build_session
from cartway.sources.extracts import read_extract
from cartway.sources.folders import publish_table
from cartway.sources.results import read_recommendations, read_routes
from cartway.sources.tables import read_tables, stream_table
from cartway.streaming import baskets, exports, recommendations, rules, sales

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Each job with the tables that it reads.
_LOAD_JOBS = {
    "invoices": (loads.load_invoices, ["invoice_csv"]),
    "outlets": (loads.load_outlets, ["outlet_csv"]),
    "visits": (loads.load_visits, ["visit_csv"]),
}
_MERGE_JOBS = {
    "invoices": (merges.merge_invoices, ["invoice_lines", "invoice_csv"]),
    "outlets": (merges.merge_outlets, ["route_outlets", "outlet_csv"]),
}
# Each streaming job with its streamed and its static tables.
_STREAMING_JOBS = {
    "invoice-exports": (exports.track_invoice_exports, ["invoice_csv"], []),
    "dc-monthly-sales": (sales.track_dc_monthly_sales, ["invoice_lines"], ["outlets"]),
    "product-catalog": (sales.track_product_catalog, ["invoice_lines"], []),
    "visit-sales": (sales.track_visit_sales, ["visit_plan", "invoice_lines"], []),
    "invoice-baskets": (baskets.track_invoice_baskets, ["invoice_lines"], []),
    "basket-rules": (rules.track_basket_rules, ["invoice_lines"], []),
    "recommendations": (recommendations.track_recommendations, ["invoice_lines"], []),
}


def _thresholds_from_args(args: Arguments) -> Thresholds:
    return Thresholds(
        args.min_support, args.min_confidence, args.min_lift, args.max_itemset_length
    )


def _filters_from_args(args: Arguments) -> dict[str, object]:
    given = {name: getattr(args, name, None) for name in (*FILTERS, "input_code")}
    return {name: value for name, value in given.items() if value is not None}


def _save_if_requested(result: DataFrame, args: Arguments) -> DataFrame:
    return publish_table(result, args.save) if args.save else result


def nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish rules, recommendations and routes from the CSV extracts."""
    return run_nightly(
        spark,
        NightlyPaths(args.lines_csv, args.route_outlets_csv, args.output_dir),
        _thresholds_from_args(args),
        ClusterSettings(args.cluster_size, args.seed),
    )


def next_night(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the delivered exports, publish the night anew and report what changed."""
    stored = read_tables(spark, args.data_dir, "invoice_lines", "route_outlets")
    delivery = Delivery(*read_tables(spark, args.data_dir, "invoice_csv", "outlet_csv"))
    clusters = ClusterSettings(args.cluster_size, args.seed)
    return refresh_night(
        *stored, delivery, args.output_dir, _thresholds_from_args(args), clusters
    )


def workbook_file(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the rules, or only the recommendations, as the report workbooks read them."""
    if args.recommendations_only:
        return _run_recommendations(spark, args.lines_csv, args.output_csv)
    return publish_workbook_rules(
        spark, args.lines_csv, args.output_csv, _thresholds_from_args(args)
    )


def basket_rules(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the basket rules alone."""
    lines = stage_lines(spark, args.lines_csv)
    return publish_basket_rules(
        invoice_baskets(lines),
        product_catalog(lines),
        args.rules_csv,
        _thresholds_from_args(args),
    )


def recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the recommendations alone."""
    return _run_recommendations(spark, args.lines_csv, args.recommendations_csv)


def _run_recommendations(spark: SparkSession, lines_csv: str, path: str) -> DataFrame:
    lines = stage_lines(spark, lines_csv)
    return publish_recommendations(product_graph(lines), product_catalog(lines), path)


def routes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish routes alone, offering the recommendations of a saved file."""
    lines = stage_lines(spark, args.lines_csv)
    route_outlets = read_extract(spark, args.route_outlets_csv, "route_outlets")
    clustered = cluster_territories(
        lines, route_outlets, ClusterSettings(args.cluster_size, args.seed)
    )
    visits = order_visits(clustered)
    catalog = product_catalog(lines)
    return publish_routes(visits, catalog, args.recommendations_csv, args.routes_csv)


def route_sheet(spark: SparkSession, args: Arguments) -> DataFrame:
    """List each stop of a saved routes file with the next stop, the distance and the offers."""
    return _save_if_requested(
        route_reports.build_route_sheet(read_routes(spark, args.routes_csv)), args
    )


def large_baskets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the rules of large baskets, as a JSON settings file says."""
    return run_large_basket_job(spark, args.settings_json)


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile the invoice and customer extracts."""
    reports = explore_extracts(spark, args.lines_csv, args.outlets_csv, args.output_dir)
    return reports["numeric_columns"]


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the CSV extracts of the Parquet tables."""
    tables = read_tables(spark, args.data_dir, *EXTRACTS)
    if args.lossless:
        copy_to_csv(dict(zip(EXTRACTS, tables)), args.output_dir)
    else:
        export_extracts(*tables, args.output_dir)


def sheet(spark: SparkSession, args: Arguments) -> DataFrame:
    """Work out one sales sheet under the given filters."""
    return run_sheet(
        spark, args.data_dir, args.name, args.save, **_filters_from_args(args)
    )


def recommendation_sheet(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the saved recommendations of one product or of all, under the given filters."""
    saved = read_recommendations(spark, args.recommendations_csv)
    return run_sheet(
        spark,
        args.data_dir,
        "recommendation_table",
        args.save,
        recommendations=saved,
        **_filters_from_args(args),
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the tables behind the three dashboards."""
    scope = replace(SAVED_SCOPE, **_filters_from_args(args))
    lines, outlets, marks = read_tables(
        spark, args.data_dir, "invoice_lines", "outlets", "mark_selections"
    )
    dashboards.refresh_sales_overview(lines, outlets, marks, args.output_dir, scope)
    dashboards.refresh_region_sales(lines, outlets, args.output_dir, scope)
    dashboards.refresh_dc_performance(lines, outlets, args.output_dir, scope)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load delivered CSV records into a typed table and a quarantine."""
    _run_table_job(spark, args, *_LOAD_JOBS[args.kind])


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge delivered CSV records into the stored lines or the routing table."""
    _run_table_job(spark, args, *_MERGE_JOBS[args.kind])


def _run_table_job(
    spark: SparkSession, args: Arguments, job: Callable, tables: list[str]
) -> None:
    inputs = read_tables(spark, args.data_dir, *tables)
    job(*inputs, f"{args.output_dir}/table", f"{args.output_dir}/quarantine")


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a streaming job up to date with the files that have arrived."""
    job, streamed, static = _STREAMING_JOBS[args.job]
    inputs = [stream_table(spark, args.data_dir, table) for table in streamed]
    return job(*inputs, *read_tables(spark, args.data_dir, *static), args.output_dir)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one named query with its default settings."""
    return _save_if_requested(discover_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """The parser; the parsed arguments hold the chosen command as ``run``."""
    parser = argparse.ArgumentParser(prog="cartway", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="set or override a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(run=run)
        for name, allowed in choices.items():
            command.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for path in paths:
            command.add_argument(path)
        return command

    nights = add(nightly, "lines_csv", "route_outlets_csv", "output_dir"), add(
        next_night, "data_dir", "output_dir"
    )
    command = add(workbook_file, "lines_csv", "output_csv")
    command.add_argument(
        "--recommendations-only",
        action="store_true",
        help="publish those instead of the rules",
    )
    for mining in (*nights, command, add(basket_rules, "lines_csv", "rules_csv")):
        mining.add_argument(
            "--min-support", type=float, default=DEFAULT_THRESHOLDS.min_support
        )
        mining.add_argument(
            "--min-confidence", type=float, default=DEFAULT_THRESHOLDS.min_confidence
        )
        mining.add_argument(
            "--min-lift", type=float, default=DEFAULT_THRESHOLDS.min_lift
        )
        mining.add_argument(
            "--max-itemset-length",
            type=int,
            help="fail if a longer set of products is frequent",
        )
    add(recommend, "lines_csv", "recommendations_csv")
    routes_only = add(
        routes, "lines_csv", "route_outlets_csv", "recommendations_csv", "routes_csv"
    )
    for clustering in (*nights, routes_only):
        clustering.add_argument(
            "--cluster-size", type=int, default=DEFAULT_CLUSTERS.size
        )
        clustering.add_argument("--seed", type=int, default=DEFAULT_CLUSTERS.seed)

    sheets = add(sheet, "data_dir", name=list(SHEETS)), add(
        recommendation_sheet, "recommendations_csv", "data_dir"
    )
    for single in sheets:
        single.add_argument("--input-product", type=int, dest="input_code")
        single.add_argument("--category-list", help="the name of a saved member list")
        single.add_argument("--province-list", help="the name of a saved member list")
    for filtered in (add(refresh, "data_dir", "output_dir"), *sheets):
        filtered.add_argument("--days", nargs=2, type=date.fromisoformat)
        filtered.add_argument("--dc-range", nargs=2)
        filtered.add_argument("--local-province-range", nargs=2)
        filtered.add_argument("--categories", nargs="+")
        filtered.add_argument("--provinces", nargs="+")

    add(large_baskets, "settings_json")
    add(explore, "lines_csv", "outlets_csv", "output_dir")
    command = add(export, "data_dir", "output_dir")
    command.add_argument(
        "--lossless",
        action="store_true",
        help="keep zero-quantity lines and empty text",
    )
    add(load, "data_dir", "output_dir", kind=list(_LOAD_JOBS))
    add(merge, "data_dir", "output_dir", kind=list(_MERGE_JOBS))
    add(stream, "data_dir", "output_dir", job=list(_STREAMING_JOBS))
    for saving in (
        add(query, "data_dir", name=sorted(discover_queries())),
        add(route_sheet, "routes_csv"),
        *sheets,
    ):
        saving.add_argument(
            "--save", metavar="PATH", help="also store the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the start of its result. A failed job ends with its error."""
    args = build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(build_session(settings=settings), args)
    if result is not None:
        result.show()
