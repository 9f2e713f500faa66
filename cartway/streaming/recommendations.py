"""Similar-product recommendations, updated incrementally instead of rebuilt from the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from cartway.operators.baskets import item_quantities
from cartway.operators.product_graph import (
    EDGE,
    UNIT,
    edge_weights,
    invoice_vectors,
    product_graph,
)
from cartway.operators.rows import append
from cartway.operators.similarity import LIST_LENGTH, similar_products
from cartway.sources.stored import StoredTable
from cartway.streaming.batches import (
    process_available_batches,
    empty_batch,
    read_previous_state,
    read_table_or_empty,
)
from cartway.workspace import checkpoint, run_concurrently


def track_recommendations(
    lines: DataFrame, folder: str, count: int = LIST_LENGTH
) -> DataFrame:
    """Maintain the product graph and the similar-product lists.

    Each batch retracts its invoices' previous contributions to the graph and adds their updated
    ones. Other invoices are not reprocessed.
    """
    spark = lines.sparkSession
    invoices_table = StoredTable(spark, f"{folder}/invoices", ["invoice_number"])
    graph_table = StoredTable(spark, f"{folder}/graph")
    recommendations_table = StoredTable(spark, f"{folder}/lists")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        vectors = checkpoint(invoice_vectors(item_quantities(batch_df)))
        edges = edge_weights(vectors)
        if batch_id > 0:
            previous_vectors = checkpoint(
                read_previous_state(invoices_table, batch_id, vectors)
            )
            vectors = checkpoint(_merge_invoice_vectors(previous_vectors, vectors))
            edges = _update_graph(
                graph_table.read(before=batch_id),
                edge_weights(previous_vectors),
                edge_weights(vectors),
            )
        run_concurrently(
            spark,
            lambda: invoices_table.update(vectors, batch_id),
            lambda: graph_table.replace(edges, batch_id),
        )
        recommendations_table.replace(
            similar_products(graph_table.read(), count), batch_id
        )

    process_available_batches(lines, folder, process_batch)
    return read_table_or_empty(
        recommendations_table,
        lambda: similar_products(product_graph(empty_batch(lines)), count),
    )


def _merge_invoice_vectors(*vectors: DataFrame) -> DataFrame:
    entries = inline(arrays_zip("products", "quantities")).alias(
        "product_code", "base_qty"
    )
    lines = append(*vectors).select("invoice_number", entries)
    return invoice_vectors(
        item_quantities(lines.withColumn("base_qty", col("base_qty") / UNIT))
    )


def _update_graph(
    graph: DataFrame, retracted_edges: DataFrame, added_edges: DataFrame
) -> DataFrame:
    measures = ("weight", "invoice_count")
    negated_edges = retracted_edges.withColumns({name: -col(name) for name in measures})
    combined_edges = append(graph, negated_edges, added_edges)
    return combined_edges.groupBy(*EDGE).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
