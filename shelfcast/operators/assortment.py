"""ABC analysis: classify products by cumulative share of sales, from top sellers to the long tail.

The standard approach sorts all products and computes a running total. This module only computes the class cutoffs,
as sales-weighted quantiles of sales, so no task has to sort an entire category or assortment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from shelfcast.functions.numeric import total
from shelfcast.operators.aggregation import latest_value
from shelfcast.operators.columns import drop_null_rows
from shelfcast.operators.joins import join_group_aggregates, null_safe_join
from shelfcast.operators.quantiles import (
    WEIGHT_SCALE,
    to_weight_units,
    compute_weighted_quantiles,
)
from shelfcast.sources.workspace import materialize

# Cumulative share of sales covered by each class together with the classes before it.
ABC_CLASS_THRESHOLDS = {"A": 0.8, "B": 0.95}
TAIL_CLASS = "C"


def classify_products_by_sales(
    log_df: DataFrame,
    thresholds: Mapping[str, float] = ABC_CLASS_THRESHOLDS,
    tail_class: str = TAIL_CLASS,
) -> DataFrame:
    """Return each product's latest `category`, net `sales`, overall `sales_class` and within-category `category_class`.

    A product gets the first class whose threshold exceeds the cumulative share of higher-selling products, so ties get
    the same class. Products without positive sales are excluded from the shares and assigned to `tail_class`.
    """
    by_product = drop_null_rows(log_df, "product_id").groupBy("product_id")
    sales = (total(to_weight_units("sales_volume")) / WEIGHT_SCALE).alias("sales")
    products = materialize(
        by_product.agg(latest_value("category", ["entry_id"]).alias("category"), sales)
    )
    class_names = sorted(thresholds, key=thresholds.get)
    overall_cutoffs, category_cutoffs = (
        _class_sales_cutoffs(products, keys, sorted(thresholds.values()))
        for keys in ([], ["category"])
    )
    categories = materialize(
        null_safe_join(
            products.groupBy("category").count(), category_cutoffs, ["category"], "left"
        )
    )
    joined_df = join_group_aggregates(
        products, categories, ["category"], "count", ["product_id"]
    )

    def assign_class(cutoffs_col: str) -> Column:
        cases = [
            when(col("sales") >= col(cutoffs_col)[i], name)
            for i, name in enumerate(class_names)
        ]
        return coalesce(*cases, lit(tail_class))

    return joined_df.withColumn("overall", overall_cutoffs.scalar()).select(
        *products.columns,
        assign_class("overall").alias("sales_class"),
        assign_class("least_sales").alias("category_class"),
    )


def _class_sales_cutoffs(
    products: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Return, per group, the sales value at which the cumulative share reaches each threshold, in descending sales order."""
    probabilities = {f"border_{i}": threshold for i, threshold in enumerate(thresholds)}
    cutoffs = compute_weighted_quantiles(
        products.withColumn("order", -col("sales")),
        keys,
        "order",
        "sales",
        probabilities,
    )
    return cutoffs.select(
        *keys, array([-col(name) for name in probabilities]).alias("least_sales")
    )
