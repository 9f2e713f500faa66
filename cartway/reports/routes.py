"""Reports on the salesmen's routes and daily visit plans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartway.functions.amounts import safe_divide
from cartway.functions.geometry import distance, position
from cartway.functions.items import format_items
from cartway.operators.routing import (
    legs_in_order,
    route_lengths,
    sequence_stops,
    stop_distances,
)
from cartway.operators.territories import DAY_ROUTE


def build_route_sheet(saved_routes: DataFrame) -> DataFrame:
    """Return each stop in a routes file with its next stop, cumulative distance and ranked offers.

    The window is partitioned by cluster, so its size is bounded by the cluster size, not the territory size.
    """
    stop_columns = [
        "customer_code",
        "salesman_code",
        "latitude",
        "longitude",
        "cluster_label",
        "sequence_id",
    ]
    offer = when(col("offer_code") != 0, struct("offer_rank", "offer_code"))
    stops = saved_routes.groupBy(*stop_columns, "top_code").agg(
        sort_array(collect_list(offer)).alias("offers")
    )
    route_window = Window.partitionBy("cluster_label").orderBy("sequence_id")
    legs = stops.withColumn(
        "leg_distance",
        zeroifnull(distance(position(), lag(position()).over(route_window))),
    )
    return legs.select(
        *stop_columns,
        lead("customer_code").over(route_window).alias("next_customer"),
        "leg_distance",
        F.sum("leg_distance").over(route_window).alias("distance_so_far"),
        "top_code",
        format_items("offers.offer_code").alias("offer_codes"),
    )


def compute_day_route_savings(day_stops: DataFrame) -> DataFrame:
    """Compare each daily route's length in planned order and in nearest-neighbour order."""
    planned_legs = legs_in_order(
        day_stops, DAY_ROUTE, [asc_nulls_last("seq_no"), "customer_code"]
    )
    planned_lengths = planned_legs.groupBy(*DAY_ROUTE).agg(
        F.sum("leg_distance").alias("planned_length")
    )
    greedy_lengths = route_lengths(sequence_stops(day_stops, DAY_ROUTE), DAY_ROUTE)
    return greedy_lengths.join(planned_lengths, DAY_ROUTE).select(
        *DAY_ROUTE,
        "stop_count",
        "planned_length",
        col("route_length").alias("greedy_length"),
        safe_divide(col("route_length"), col("planned_length")).alias("length_ratio"),
    )


def compute_same_day_distances(day_stops: DataFrame) -> DataFrame:
    """Compute the distance and number of shared days for customer pairs on a salesman's daily routes.

    Plans recur, so days with the same customer set, identified by two 64-bit hashes, are
    deduplicated before generating pairs.
    """
    hashes = {
        f"shops_{salt}": bit_xor(xxhash64(lit(salt), "customer_code"))
        for salt in (0, 1)
    }
    distinct_plans = (
        day_stops.groupBy(*DAY_ROUTE)
        .agg(*[hash_expr.alias(name) for name, hash_expr in hashes.items()])
        .groupBy("salesman_code", *hashes)
        .agg(F.min("plan_date").alias("plan_date"), count("*").alias("days"))
    )
    return (
        stop_distances(
            day_stops.join(distinct_plans.drop(*hashes), DAY_ROUTE),
            [*DAY_ROUTE, "days"],
        )
        .groupBy("salesman_code", "from_customer", "to_customer")
        .agg(F.sum("days").alias("shared_days"), F.max("distance").alias("distance"))
    )
