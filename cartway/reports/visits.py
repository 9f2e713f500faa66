"""Reports that relate the visit plan to customers and sales.

Visits are joined to outlets on both the customer and the salesman.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from cartway.functions.amounts import safe_divide, sum_or_zero
from cartway.functions.dates import month_start
from cartway.functions.predicates import all_not_null
from cartway.operators.joins import lookup_join
from cartway.operators.measures import join_outlet_dims, aggregate_sales
from cartway.operators.rows import append

ASSIGNMENT_KEYS = ["customer_code", "salesman_code"]
_VISIT_MEASURES = {
    "planned_calls": "in_plan",
    "made_calls": "visit_call",
    "effective_calls": "effective_call",
    "total_minutes": "visit_minutes",
}


def summarise_customer_visits(outlets: DataFrame, visit_plan: DataFrame) -> DataFrame:
    """Aggregate visits per customer and assigned salesman, filling in zeros for unvisited customers."""
    visit_totals = visit_plan.groupBy(*ASSIGNMENT_KEYS).agg(
        count("*").alias("visit_rows"),
        *[
            F.sum(source_column).alias(name)
            for name, source_column in _VISIT_MEASURES.items()
        ],
        F.max("plan_date").alias("last_plan_date"),
    )
    assignments = outlets.select(*ASSIGNMENT_KEYS).distinct()
    return assignments.join(visit_totals, ASSIGNMENT_KEYS, "left").fillna(
        0, ["visit_rows", *_VISIT_MEASURES]
    )


def summarise_salesman_activity(
    lines: DataFrame, outlets: DataFrame, visit_plan: DataFrame
) -> DataFrame:
    """Aggregate monthly calls and sales per salesman.

    The two fact tables are aggregated separately and then unioned to avoid join fan-out.
    """
    assignments = (
        outlets.filter(all_not_null(*ASSIGNMENT_KEYS))
        .select(*ASSIGNMENT_KEYS)
        .distinct()
    )
    monthly_sales = aggregate_sales(
        lines.filter(all_not_null("invoice_date")), ["customer_code", month_start()]
    )
    monthly_calls = (
        visit_plan.filter(all_not_null("plan_date"))
        .groupBy(*ASSIGNMENT_KEYS, month_start("plan_date"))
        .agg(
            F.sum("visit_call").alias("made"),
            F.sum("effective_call").alias("effective"),
        )
    )
    activity = append(
        join_outlet_dims(monthly_sales, assignments, ["salesman_code"]),
        lookup_join(monthly_calls, assignments, ASSIGNMENT_KEYS, "left_semi"),
    )
    monthly_totals = activity.groupBy("salesman_code", "month_start").agg(
        sum_or_zero("sales_amount").alias("sales_amount"),
        zeroifnull(F.sum("made")).alias("made_calls"),
        zeroifnull(F.sum("effective")).alias("effective_calls"),
    )
    return monthly_totals.withColumns(
        {
            "strike_rate": safe_divide(col("effective_calls"), col("made_calls")),
            "sales_per_call": safe_divide(col("sales_amount"), col("made_calls")),
        }
    )
