"""Job that segments customers into sales tiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartway.functions.amounts import sum_or_zero
from cartway.functions.predicates import all_not_null
from cartway.operators.tiers import fit_tiers
from cartway.sources.folders import publish_table
from cartway.workspace import checkpoint


def tier_customers(
    lines: DataFrame, scores_path: str, max_tiers: int = 10
) -> DataFrame:
    """Return each customer's total sales and tier, selecting the number of tiers from the data.

    The score of every candidate tier count is published to ``scores_path``, so the
    selection can be audited.
    """
    customer_sales = checkpoint(
        lines.filter(all_not_null("customer_code"))
        .groupBy("customer_code")
        .agg(sum_or_zero("net_amount").alias("sales_amount"))
    )
    model = fit_tiers(customer_sales, "sales_amount", max_tiers=max_tiers)
    scores_table = pa.table(
        {
            "tier_count": pa.array(model.scores.keys(), pa.int32()),
            "score": pa.array(model.scores.values(), pa.float64()),
        }
    )
    scores_df = lines.sparkSession.createDataFrame(scores_table)
    publish_table(
        scores_df.withColumn("is_chosen", scores_df.tier_count == model.tier_count),
        scores_path,
    )
    return customer_sales.withColumns(
        {"tier": model.tier_of("sales_amount"), "tier_count": lit(model.tier_count)}
    )
