"""Market baskets, frequent itemsets and association rules."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, size

from cartway.functions.items import format_items
from cartway.functions.predicates import all_not_null
from cartway.jobs import rule_files
from cartway.jobs.extracts import copy_to_csv
from cartway.operators import baskets, itemsets, rules
from cartway.operators.catalog import product_catalog
from cartway.operators.measures import join_outlet_dims
from cartway.operators.ranking import with_row_index
from cartway.reports import rules as rule_reports
from cartway.sources.folders import write_text
from cartway.sources.results import read_rules
from cartway.sources.tables import read_table, read_tables
from cartway.workspace import checkpoint, new_run_dir

# With fewer baskets than this, items that co-occur by chance would count as frequent itemsets.
MIN_REGION_BASKETS = 100
EXPLORATION_SUPPORT = 0.01


def _baskets(
    spark: SparkSession, data_dir: str, item: str = "product_code"
) -> DataFrame:
    return checkpoint(
        baskets.invoice_baskets(read_table(spark, data_dir, "invoice_lines"), item)
    )


def _describe_itemsets(itemsets_df: DataFrame, support: str) -> DataFrame:
    return itemsets_df.select(
        format_items("items").alias("item_codes"),
        size("items").alias("item_count"),
        "basket_count",
        (col("basket_count") / col("total_baskets")).alias(support),
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled association rules, with one row per consequent product."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    output_path = new_run_dir(spark, "rules")
    return rule_files.publish_basket_rules(
        baskets.invoice_baskets(lines_df), product_catalog(lines_df), output_path
    )


def large_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone job that mines rules from invoices with ten or more products and adds revenue."""
    run_dir = new_run_dir(spark, "large-baskets")
    csv_paths = copy_to_csv(
        {"invoice_lines": read_table(spark, data_dir, "invoice_lines")},
        run_dir,
        compress=True,
    )
    settings = {
        "min_lift": rules.DEFAULT_THRESHOLDS.min_lift,
        "min_confidence": rules.DEFAULT_THRESHOLDS.min_confidence,
        "transaction_file_name": csv_paths["invoice_lines"],
        "output_file_name": f"{run_dir}/rules",
    }
    write_text(spark, f"{run_dir}/settings.json", json.dumps(settings))
    return rule_files.run_large_basket_job(spark, f"{run_dir}/settings.json")


def workbook_rules_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rules mined from a CSV extract in the report workbook format and return the file's cells."""
    run_dir = new_run_dir(spark, "workbook-rules")
    csv_paths = copy_to_csv(
        {"invoice_lines": read_table(spark, data_dir, "invoice_lines")},
        run_dir,
        compress=True,
    )
    return rule_files.publish_workbook_rules(
        spark, csv_paths["invoice_lines"], f"{run_dir}/rules"
    )


def rules_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rules in wide format, with one column per item position, and return the file's cells."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return rule_files.export_wide_rules(lines_df, new_run_dir(spark, "wide-rules"))


def rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rules file and return its distinct rules with their first items, for the rule sheet."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    output_path = new_run_dir(spark, "rules")
    rule_files.publish_basket_rules(
        baskets.invoice_baskets(lines_df), product_catalog(lines_df), output_path
    )
    return rule_reports.extract_rule_pairs(read_rules(spark, output_path))


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products per invoice, which are the input to association rule mining."""
    return baskets.invoice_baskets(read_table(spark, data_dir, "invoice_lines")).select(
        "invoice_number",
        size("items").alias("item_count"),
        format_items("items").alias("item_codes"),
    )


def large_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with ten or more purchased products, net of returns and with infrequent items pruned."""
    return baskets.large_baskets(read_table(spark, data_dir, "invoice_lines")).select(
        "invoice_number",
        "bought_count",
        size("items").alias("kept_count"),
        format_items("items").alias("item_codes"),
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets that appear on at least 5% of invoices, ranked by descending support."""
    min_support = rules.DEFAULT_THRESHOLDS.min_support
    itemsets_df = checkpoint(
        itemsets.frequent_itemsets(_baskets(spark, data_dir), min_support)
    )
    summary_df = _describe_itemsets(itemsets_df, "support")
    ranked_df = with_row_index(summary_df, [desc("basket_count"), "item_codes"])
    return ranked_df.select(
        *summary_df.columns, (col("row_index") + 1).cast("int").alias("support_rank")
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets with at least 1% support, for exploration. Despite the name, support values are exact."""
    itemsets_df = itemsets.frequent_itemsets(
        _baskets(spark, data_dir), EXPLORATION_SUPPORT
    )
    return _describe_itemsets(itemsets_df, "support_estimate").drop("basket_count")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules without confidence or lift thresholds, to include weak associations and substitutes."""
    thresholds = rules.Thresholds(min_confidence=0, min_lift=0)
    rules_df = rules.mine_rules(_baskets(spark, data_dir), thresholds)
    return rules_df.select(*rules.format_rule_sides(), *rules.METRICS)


def subcategory_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between subcategories rather than individual products."""
    rules_df = rules.mine_rules(_baskets(spark, data_dir, "subcategory"))
    return rules_df.select(*rules.format_rule_sides(), *rules.MAIN_METRICS)


def regional_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for each sales region with at least MIN_REGION_BASKETS invoices, in one job."""
    lines_df, outlets_df = read_tables(spark, data_dir, "invoice_lines", "outlets")
    group_cols = ["region_name"]
    regional_lines_df = join_outlet_dims(
        lines_df, outlets_df.filter(all_not_null(*group_cols)), group_cols
    )
    baskets_df = checkpoint(baskets.invoice_baskets(regional_lines_df, by=group_cols))
    return rules.mine_rules(
        baskets_df, by=group_cols, min_baskets=MIN_REGION_BASKETS
    ).select(
        *group_cols,
        *rules.format_rule_sides(),
        col("total_baskets").alias("region_baskets"),
        *rules.MAIN_METRICS,
    )


def rule_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rules by antecedent and consequent product category."""
    catalog_df = product_catalog(read_table(spark, data_dir, "invoice_lines"))
    rules_df = rules.mine_rules(_baskets(spark, data_dir))
    return rule_reports.summarise_rules_by_category(
        rules.annotate_rules(rules_df, catalog_df)
    )


def monthly_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each rule's metrics by month to show seasonal and declining associations."""
    return rule_reports.compute_monthly_rule_metrics(
        read_table(spark, data_dir, "invoice_lines")
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules and the invoices they cover for each of twelve threshold combinations."""
    return rule_reports.sweep_thresholds(_baskets(spark, data_dir))


def rule_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to recommend products that each customer has never purchased."""
    customer_baskets_df = baskets.customer_baskets(
        read_table(spark, data_dir, "invoice_lines")
    )
    return rule_reports.recommend_cross_sell(
        rules.mine_rules(_baskets(spark, data_dir)), customer_baskets_df
    )
