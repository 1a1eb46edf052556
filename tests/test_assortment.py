"""Test ABC sales classification on a hand-computed example."""

import pytest

from shelfcast.operators.assortment import classify_products_by_sales
from shelfcast.operators.columns import create_literal_dataframe
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def log(spark):
    """Positive net sales total 100, of which milk and bread make up exactly 80. Rice and salt tie at the 95% cutoff."""
    sales_rows = [
        ("milk", "Dry", 70.0),
        ("milk", "Fresh", -10.0),
        ("milk", None, None),
        ("bread", "Fresh", 20.0),
    ]
    sales_rows += [
        ("tea", None, 13.0),
        ("rice", None, 3.0),
        ("salt", None, 3.0),
        ("figs", "Fresh", 1.0),
    ]
    sales_rows += [
        ("returned", "Dry", -5.0),
        ("unsold", "Fresh", None),
        (None, "Fresh", 999.0),
    ]
    schema = "entry_id long, product_id string, category string, sales_volume double"
    return create_literal_dataframe(
        spark, [(n, *row) for n, row in enumerate(sales_rows)], schema
    )


def test_class_ends_at_product_reaching_cumulative_share_and_includes_ties(log):
    assert collect_sorted_rows(classify_products_by_sales(log)) == [
        ("bread", "Fresh", 20, "A", "A"),
        ("figs", "Fresh", 1, "C", "C"),
        ("milk", "Fresh", 60, "A", "A"),
        ("returned", "Dry", -5, "C", "C"),
        ("rice", None, 3, "B", "A"),
        ("salt", None, 3, "B", "A"),
        ("tea", None, 13, "B", "A"),
        ("unsold", "Fresh", 0, "C", "C"),
    ]


def test_accepts_custom_classes_in_any_order_and_validates_thresholds(log):
    classes = dict(
        collect_sorted_rows(
            classify_products_by_sales(log, {"sells": 1.0, "top": 0.5}, "idle"),
            "product_id",
            "sales_class",
        )
    )
    assert [
        classes[product_id] for product_id in ("milk", "bread", "figs", "unsold")
    ] == ["top", "sells", "sells", "idle"]
    with pytest.raises(ValueError, match="from 0 to 1"):
        classify_products_by_sales(log, {"A": 80})
