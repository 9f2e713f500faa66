"""Queries for territory clustering, visit routing and daily visit plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from cartway.jobs.extracts import copy_to_csv
from cartway.jobs.nightly import (
    NightlyPaths,
    cluster_territories,
    publish_recommendations,
    publish_routes,
    run_nightly,
)
from cartway.jobs.refresh import Delivery, refresh_night
from cartway.operators import clustering, routing, territories
from cartway.operators.catalog import product_catalog
from cartway.operators.product_graph import product_graph
from cartway.operators.rows import keep_first_per_key
from cartway.operators.territories import DAY_ROUTE
from cartway.operators.visit_routes import order_visits
from cartway.reports import routes as route_reports
from cartway.sources.results import read_routes
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import checkpoint, new_run_dir, run_concurrently

_ROUTING_INPUTS = ("invoice_lines", "route_outlets")
_MEMBERSHIP = ("customer_code", "salesman_code", "cluster_count", "cluster_label")


def _load_routed_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return territories.routed_stops(*read_tables(spark, data_dir, *_ROUTING_INPUTS))


def _load_day_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return territories.day_stops(
        *read_tables(spark, data_dir, "visit_plan", "route_outlets")
    )


def nightly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly batch on CSV extracts and return counts for the three published outputs."""
    run_dir = new_run_dir(spark, "nightly")
    inputs = {table: read_table(spark, data_dir, table) for table in _ROUTING_INPUTS}
    return run_nightly(
        spark,
        NightlyPaths(**copy_to_csv(inputs, run_dir, compress=True), output_dir=run_dir),
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch before and after merging new exports, and report what was added, removed or kept."""
    existing_tables = read_tables(spark, data_dir, *_ROUTING_INPUTS)
    delivery = Delivery(*read_tables(spark, data_dir, "invoice_csv", "outlet_csv"))
    return refresh_night(*existing_tables, delivery, new_run_dir(spark, "nightly"))


def visit_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each salesman's clusters in visit order, with ten recommended products per outlet."""
    return _publish_routes(spark, data_dir, new_run_dir(spark, "routes"))


def route_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish routes and build the salesman's route sheet: stop, next stop, distance and recommendations."""
    run_dir = new_run_dir(spark, "routes")
    _publish_routes(spark, data_dir, run_dir)
    return route_reports.build_route_sheet(read_routes(spark, f"{run_dir}/routes"))


def _publish_routes(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    lines, route_outlets = read_tables(spark, data_dir, *_ROUTING_INPUTS)
    recommendations_path = f"{folder}/recommendations"
    catalog = checkpoint(product_catalog(lines))
    _, visits = run_concurrently(
        spark,
        lambda: publish_recommendations(
            product_graph(lines), catalog, recommendations_path
        ),
        lambda: order_visits(cluster_territories(lines, route_outlets)),
    )
    return publish_routes(visits, catalog, recommendations_path, f"{folder}/routes")


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first invoice line in file order for each customer and product."""
    key_cols = ["customer_code", "product_code"]
    lines = read_table(spark, data_dir, "invoice_lines").select(
        *key_cols, "row_id", "invoice_number", "invoice_date", "base_qty", "net_amount"
    )
    return keep_first_per_key(lines, key_cols)


def territory_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase features for clustering and any reason for exclusion from routing."""
    return territories.stop_status(*read_tables(spark, data_dir, *_ROUTING_INPUTS))


def territory_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit purchase-pattern centroids for each territory, one per 45 outlets."""
    centres = clustering.fit_centres(
        clustering.by_purchases(_load_routed_stops(spark, data_dir))
    )
    product_weights = inline(arrays_zip("features", "weights")).alias(
        "product_code", "weight"
    )
    return centres.select("salesman_code", "centre_no", product_weights, "member_count")


def balanced_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each salesman's outlets by purchase similarity, with at most 45 per cluster."""
    clustered_stops = clustering.balanced_clusters(_load_routed_stops(spark, data_dir))
    return clustered_stops.select(*_MEMBERSHIP, "centre_no", "centre_distance")


def geographic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each salesman's outlets by location, with at most 45 per cluster."""
    clustered_stops = clustering.geographic_clusters(
        _load_routed_stops(spark, data_dir)
    )
    return clustered_stops.select(*_MEMBERSHIP, "centre_latitude", "centre_longitude")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each cluster's outlets that buy each product, identifying the top product."""
    return clustering.cluster_profiles(
        clustering.balanced_clusters(_load_routed_stops(spark, data_dir))
    )


def cluster_route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stops, endpoints and travel distance of each cluster's route."""
    clustered_stops = cluster_territories(
        *read_tables(spark, data_dir, *_ROUTING_INPUTS)
    )
    route_keys = ["cluster_label", "salesman_code", "territory_size"]
    return routing.route_lengths(
        routing.sequence_stops(clustered_stops, route_keys), route_keys
    )


def cluster_stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances within each cluster; the 45-stop limit bounds the output to 22 rows per stop."""
    clustered_stops = cluster_territories(
        *read_tables(spark, data_dir, *_ROUTING_INPUTS)
    )
    return routing.stop_distances(clustered_stops, ["cluster_label"])


def stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between outlets that a salesman is scheduled to visit on the same day."""
    return route_reports.compute_same_day_distances(_load_day_stops(spark, data_dir))


def day_route_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each daily route using the nearest-neighbour heuristic."""
    sequenced_stops = routing.sequence_stops(
        _load_day_stops(spark, data_dir), DAY_ROUTE
    )
    return sequenced_stops.select(
        *DAY_ROUTE, "customer_code", "sequence_id", "leg_distance"
    )


def improved_day_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improve each daily route with 2-opt until no segment reversal shortens it."""
    sequenced_stops = routing.sequence_stops(
        _load_day_stops(spark, data_dir), DAY_ROUTE, improve=True
    )
    return sequenced_stops.select(
        *DAY_ROUTE, "customer_code", "stop_count", "sequence_id", "leg_distance"
    )


def day_route_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily route's planned length with its nearest-neighbour length."""
    return route_reports.compute_day_route_savings(_load_day_stops(spark, data_dir))
