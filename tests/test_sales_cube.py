from datetime import date
from itertools import product

import pytest

from orderlake.analytics.sales import sales_cube
from orderlake.schema import PRODUCT_SCHEMA, STAGED_ORDER_SCHEMA
from tests.support.rows import assert_same_rows, create_df, group_rows, staged

GROUPING_FLAGS = {
    "order_month": "all_months",
    "region": "all_regions",
    "category": "all_categories",
}
CATEGORIES = {"P1": "Toys", "P2": "Tools", "P3": None}


def make_edge_case_sales() -> list[dict]:
    """Build three sales per dimension combination: two for C1, one for a rarer, empty or null ID."""
    months = (date(2025, 3, 1), date(2025, 4, 1), None)
    combinations = product(months, ("North", "", None), (*CATEGORIES, "UNLISTED", None))
    other_customers = ("C2", None, "C3", "", "C4", "c4", "C5")
    return [
        staged(
            customer_id=customer, order_date=month, region=region, product_id=product_id
        )
        | {"order_month": month, "category": CATEGORIES.get(product_id)}
        for n, (month, region, product_id) in enumerate(combinations)
        for customer in ("C1", "C1", other_customers[n % len(other_customers)])
    ]


@pytest.mark.parametrize("sales", [[], make_edge_case_sales()], ids=["empty", "odd"])
def test_every_subtotal_counts_distinct_customers(spark, sales):
    expected = []
    for flags in product((False, True), repeat=len(GROUPING_FLAGS)):
        group_columns = [
            name
            for name, is_rolled_up in zip(GROUPING_FLAGS, flags)
            if not is_rolled_up
        ]
        for key, rows in group_rows(sales, *group_columns).items():
            dimensions = (
                dict.fromkeys(GROUPING_FLAGS)
                | dict(zip(group_columns, key))
                | dict(zip(GROUPING_FLAGS.values(), flags))
            )
            measures = {
                "order_count": len(rows),
                "units": sum(row["quantity"] for row in rows),
                "revenue": sum(row["order_total"] for row in rows),
                "customers": len({row["customer_id"] for row in rows} - {None, ""}),
            }
            expected.append(dimensions | measures)

    catalog = [
        {"product_id": product_id, "category": category}
        for product_id, category in CATEGORIES.items()
    ]
    cube_df = sales_cube(
        create_df(spark, sales, STAGED_ORDER_SCHEMA),
        create_df(spark, catalog, PRODUCT_SCHEMA),
    )
    assert_same_rows(cube_df, expected)
